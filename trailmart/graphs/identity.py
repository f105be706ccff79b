"""Cross-device identity resolution: group clients that share logins, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from trailmart.functions.text import null_if_empty
from trailmart.operators.flatten import flatten
from trailmart.operators.graph import connected_components
from trailmart.operators.groups import Groups
from trailmart.runtime import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Return each client with its identity's id (minimum client id) and client and login counts."""
    logins_df = flatten(events, "client_id", null_if_empty("user_id").alias("login"))
    client_logins_df = materialize(logins_df.filter("client_id IS NOT NULL").distinct())

    # Represent each login by its minimum client id, so that all graph nodes are clients.
    login_groups = Groups.of(client_logins_df.filter("login IS NOT NULL"), "login")
    login_owners_df = login_groups.with_totals(owner=F.min("client_id")).rows()
    components_df = connected_components(
        login_owners_df.selectExpr("client_id AS a", "owner AS b")
    )

    unique_logins_df = login_owners_df.filter("client_id = owner").select(
        "client_id", "login"
    )
    clients_df = (
        unique_logins_df.unionByName(
            client_logins_df.select("client_id"), allowMissingColumns=True
        )
        .groupBy("client_id")
        .agg(count("login").alias("logins"))
        .join(components_df.withColumnRenamed("node", "client_id"), "client_id", "left")
        .withColumn("component", coalesce("component", "client_id"))
    )
    identity_groups = Groups.of(materialize(clients_df), "component").with_totals(
        identity_id=F.min("client_id"), client_cnt=count("*"), login_cnt=F.sum("logins")
    )
    return identity_groups.rows().select(
        "client_id", "identity_id", "client_cnt", "login_cnt"
    )
