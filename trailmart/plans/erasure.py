"""Privacy erasure: rewrite the stored events and marts without the given clients' data."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from trailmart.functions.aggregates import total
from trailmart.operators.flatten import get_attribute, flatten
from trailmart.operators.joins import broadcast_if_small
from trailmart.plans.build import (
    BuildSettings,
    compute_marts,
    store_mart,
    read_stored_marts,
    list_unfinished_marts,
)
from trailmart.runtime import materialize, materialize_concurrently, temporary_scratch
from trailmart.sources.events import EVENT_WRITE_OPTIONS
from trailmart.sources.inputs import ParquetTable
from trailmart.sources.partitions import write_if_absent

_CLIENT_ID_COLUMN = "user_pseudo_id"
_KEY_COLUMNS = ("session_key", "user_key")


@dataclass(frozen=True)
class _EventSubset:
    """Event source for a subset of the events at `location`; `of_day` holds its shard-day rows."""

    location: str
    events: DataFrame
    of_day: DataFrame

    def read(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        return self.of_day if day else self.events


def erase_clients(
    settings: BuildSettings,
    clients: DataFrame,
    destination: str,
    events_unchanged: bool = False,
) -> BuildSettings:
    """Rewrite a build's events and marts, excluding the `user_pseudo_id` values in `clients`.

    Other clients' rows are copied. Only rows that shared a session or user key with an erased
    client are recomputed, since their ordering and durations change. Snapshots for other dates and
    superseded versions are not copied, so no file in the new tables contains an erased row.

    The erasure list is persisted first, at `<destination>/clients`. Rerunning an interrupted call
    resumes with that persisted list. This job deletes nothing: erasure is complete only once the
    owner of the old tables has deleted both those tables and the list.

    Set `events_unchanged` only if all marts were built from the current events. Client keys are
    then read from the session mart, which saves a scan of the events.

    Returns:
        Settings for the new tables, `<destination>/events` and `<destination>/marts`.
    """
    spark = clients.sparkSession
    events = settings.source.read(spark)
    marts = read_stored_marts(spark, settings)
    source = ParquetTable(f"{destination}/events")
    new_settings = replace(settings, source=source, target=f"{destination}/marts")

    erased_ids = write_if_absent(
        clients.select(_CLIENT_ID_COLUMN).distinct(), f"{destination}/clients"
    )
    erased_ids = broadcast_if_small(erased_ids)
    retained_events = write_if_absent(
        _anti_join(events, erased_ids), source.location, **EVENT_WRITE_OPTIONS
    )

    with temporary_scratch(spark):
        if events_unchanged:
            client_keys = marts["session_mart"].select(
                col("client_id").alias(_CLIENT_ID_COLUMN), *_KEY_COLUMNS
            )
        else:
            client_keys = materialize(
                flatten(events, _CLIENT_ID_COLUMN, *_KEY_COLUMNS).distinct()
            )
        user_keys, session_keys = _find_affected_keys(client_keys, erased_ids)
        # Filter by client first to avoid searching the attribute bags of unrelated events.
        affected_ids = materialize(
            client_keys.join(session_keys, "session_key")
            .select(_CLIENT_ID_COLUMN)
            .distinct()
        )
        candidates = retained_events.join(
            broadcast_if_small(affected_ids), _CLIENT_ID_COLUMN, "left_semi"
        )
        day_events = _semi_join_events(
            _anti_join(settings.source.read(spark, settings.shard_day), erased_ids),
            session_keys,
        )
        affected_source = _EventSubset(
            source.location, _semi_join_events(candidates, session_keys), day_events
        )

        def rewrite_mart(name: str, rebuilt_df: DataFrame) -> None:
            unaffected_df = _anti_join(marts[name], user_keys)
            if "session_key" in unaffected_df.columns:
                unaffected_df = _anti_join(unaffected_df, session_keys)
            else:
                # Other users in these sessions have events elsewhere, so keep their stored rows.
                rebuilt_df = rebuilt_df.join(user_keys, "user_key", "left_semi")
            store_mart(new_settings, name, unaffected_df.unionByName(rebuilt_df))

        pending = list_unfinished_marts(spark, new_settings)
        compute_marts(
            spark, replace(new_settings, source=affected_source), pending, rewrite_mart
        )
    return new_settings


def summarize_table_sizes(spark: SparkSession, settings: BuildSettings) -> DataFrame:
    """Count `rows` in the events and each mart, and sum `seconds` in the session and user marts."""
    duration_cols = {
        "session_mart": "session_session_time",
        "user_mart": "user_total_session_time",
    }

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        seconds = total(duration_cols[name]) if name in duration_cols else lit(None)
        return df.agg(lit(name), count("*"), seconds.cast("double"))

    tables = {
        "tracked_events": settings.source.read(spark),
        **read_stored_marts(spark, settings),
    }
    summaries = (summarize_table(name, df) for name, df in tables.items())
    return reduce(DataFrame.union, summaries).toDF("table_name", "rows", "seconds")


def _find_affected_keys(
    client_keys: DataFrame, erased_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the erased clients' user keys and the session keys to recompute.

    A session is recomputed if a retained client in it shares a session or user key with an erased
    client. Every mart has a user key, so erased rows can be found without joining on the much
    larger set of their session keys.
    """
    erased_keys = client_keys.join(erased_ids, _CLIENT_ID_COLUMN, "left_semi")
    retained_keys = _anti_join(client_keys, erased_ids)
    shared_keys = (
        retained_keys.join(erased_keys.select(key), key, "left_semi")
        for key in _KEY_COLUMNS
    )
    user_keys, session_keys = materialize_concurrently(
        erased_keys.select("user_key").distinct(),
        reduce(DataFrame.unionByName, shared_keys).select("session_key").distinct(),
    )
    return broadcast_if_small(user_keys), broadcast_if_small(session_keys)


def _semi_join_events(events: DataFrame, keys_df: DataFrame) -> DataFrame:
    (join_key,) = keys_df.columns
    return events.join(keys_df, get_attribute(join_key) == col(join_key), "left_semi")


def _anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df, keys_df.columns, "left_anti").select(df.columns)
