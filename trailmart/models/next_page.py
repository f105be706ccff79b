"""Predict the most likely next pages, for prefetching and navigation hints.

The model is a table of the most frequent next pages at three backoff levels: the page, its template
without IDs, and the whole site. Coarser levels fill any prediction slots left by finer ones, so even
an unseen page gets a prediction.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from trailmart.functions.times import to_micros
from trailmart.functions.urls import page_template
from trailmart.operators.flatten import SESSION_KEYS

NUM_PREDICTIONS = 3

_PAGE, _TEMPLATE, _SITE = range(3)


def train_next_page(transitions: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train on `build_page_transitions` rows completed before `cutoff` and save the model."""
    contexts = array("page_path", page_template(), lit(""))
    # Spark also applies the rank limit before the shuffle, so large contexts do not cause skew.
    rank_window = Window.partitionBy("level", "context").orderBy(
        desc("count"), "next_path"
    )
    ranked_paths = sort_array(collect_list(struct("rank", "next_path")))
    model = (
        transitions.filter(col("next_timestamp") < to_micros(cutoff))
        .select(posexplode(contexts).alias("level", "context"), "next_path")
        .groupBy("level", "context", "next_path")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= NUM_PREDICTIONS)
        .groupBy("level", "context")
        .agg(ranked_paths["next_path"].alias("paths"))
    )
    model.write.parquet(model_path)


def predict_next_page(
    transitions: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Return predicted and actual next pages for non-exit views at or after `cutoff`."""
    model = transitions.sparkSession.read.parquet(model_path)

    def get_successors(level: int, *column_names: str) -> DataFrame:
        return (
            model.filter(col("level") == level)
            .select("context", "paths")
            .toDF(*column_names)
        )

    site_wide_paths = get_successors(_SITE, "site", "paths").select("paths").scalar()
    candidates = concat(
        *map(
            _coalesce_to_empty_array,
            (col("by_page"), col("by_template"), site_wide_paths),
        )
    )
    return (
        transitions.filter(
            (col("event_timestamp") >= to_micros(cutoff)) & isnotnull("next_path")
        )
        .withColumn("template", page_template())
        .join(get_successors(_PAGE, "page_path", "by_page"), "page_path", "left")
        .join(get_successors(_TEMPLATE, "template", "by_template"), "template", "left")
        .select(
            *SESSION_KEYS,
            "path_position",
            "page_path",
            "next_path",
            F.slice(array_distinct(candidates), 1, NUM_PREDICTIONS).alias(
                "predicted_paths"
            ),
        )
    )


def _coalesce_to_empty_array(paths: Column) -> Column:
    return coalesce(paths, array())
