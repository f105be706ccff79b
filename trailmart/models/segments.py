"""Behavioural segmentation of clients with k-means."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, log1p

from trailmart.models.clustering import fit_kmeans
from trailmart.operators.flatten import flatten
from trailmart.rules import SiteRules
from trailmart.runtime import materialize

_COUNTER_COLUMNS = (
    "pageview_cnt",
    "detail_view_cnt",
    "calc_cnt",
    "counsel_cnt",
    "purchase_cnt",
)
BEHAVIOUR_FEATURES = ("session_cnt", *_COUNTER_COLUMNS)


def build_client_features(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Compute the `BEHAVIOUR_FEATURES` counts for each client over all its events."""
    return (
        flatten(events, "client_id", "session_id", "event_name", "page_title")
        .filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            count_distinct("session_id").alias("session_cnt"),
            *rules.counters(*_COUNTER_COLUMNS)
        )
    )


def train_segments(clients: DataFrame, path: str, num_segments: int = 6) -> None:
    """Fit k-means on standardized log counts and save the scaler and model as a pipeline.

    `clients` must not be empty. Most clients have the same counts as many others, so the points are
    deduplicated and weighted by frequency before clustering.
    """
    scaler = StandardScaler(inputCol="log_counts", outputCol="features", withMean=True)
    scaler_model = scaler.fit(_with_log_counts(clients))
    weighted_points = materialize(
        clients.groupBy(*BEHAVIOUR_FEATURES).agg(count("*").alias("weight"))
    )
    kmeans_model = fit_kmeans(
        scaler_model.transform(_with_log_counts(weighted_points)), num_segments
    )
    PipelineModel([scaler_model, kmeans_model.setPredictionCol("segment")]).save(path)


def assign_segments(clients: DataFrame, path: str) -> DataFrame:
    """Assign each client, seen in training or not, to the `segment` of the nearest saved centroid."""
    predictions = PipelineModel.load(path).transform(_with_log_counts(clients))
    return predictions.select(*clients.columns, "segment")


def _with_log_counts(clients: DataFrame) -> DataFrame:
    return clients.withColumn(
        "log_counts", array_to_vector(array(*map(log1p, BEHAVIOUR_FEATURES)))
    )
