"""Test that skew-aware windows match standard windows and balance rows across partitions."""

import random
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from trailmart.operators.groups import Groups
from trailmart.operators.measures import (
    lead_value,
    last_non_null,
    row_position,
    lag_value,
    running_sum,
)
from trailmart.operators.quantiles import quantile, with_ranks
from trailmart.operators.skew import find_hot_keys

SKEWED_KEYS = [None] * 6 + ["hot"] * 6 + list("abcdefgh")


@pytest.fixture(params=["whole", "split"])
def groups_and_rows(request, spark):
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")
    rng = random.Random(1)
    # Values are sparse, with a long run of nulls, so some splits have no value to forward-fill.
    rows = [
        {
            "key": rng.choice(SKEWED_KEYS),
            "time": time,
            "value": (
                rng.randint(-9, 9)
                if rng.random() < 0.3 and not 60 < time < 340
                else None
            ),
        }
        for time in rng.sample(range(400), 400)
    ]
    groups = Groups.of(spark.createDataFrame(pa.Table.from_pylist(rows)), "key")
    assert (groups.hot is not None) == (request.param == "split")
    rows.sort(key=lambda row: (str(row["key"]), row["time"]))
    return groups, {
        key: list(group) for key, group in groupby(rows, lambda row: row["key"])
    }


def test_window_measures_and_totals_match_python_reference(groups_and_rows):
    groups, rows_by_key = groups_and_rows
    windowed_groups = groups.with_sequence(
        ["time"],
        position=row_position(),
        so_far=running_sum("value"),
        before=lag_value("value"),
        after=lead_value("value"),
        known=last_non_null("value"),
        known_before=last_non_null("value", include_row=False),
    ).with_totals(size=count("*"))

    expected = {}
    for rows in rows_by_key.values():
        values = [row["value"] for row in rows]
        forward_filled = list(
            accumulate(values, lambda last, value: last if value is None else value)
        )
        expected_measures = zip(
            range(1, len(rows) + 1),
            accumulate(value or 0 for value in values),
            [None, *values],
            [*values[1:], None],
            forward_filled,
            [None, *forward_filled],
        )
        expected |= {
            row["time"]: (*measures, len(rows))
            for row, measures in zip(rows, expected_measures)
        }
    result = windowed_groups.rows().collect()
    assert len(result) == len(expected)
    assert {row.time: tuple(row[3:]) for row in result} == expected


def test_total_can_overwrite_its_input_column(groups_and_rows):
    groups, rows_by_key = groups_and_rows
    for row in groups.with_totals(time=F.min("time")).rows().collect():
        assert row.time == rows_by_key[row.key][0]["time"]


def test_quantiles_match_numpy(groups_and_rows):
    groups, rows_by_key = groups_and_rows
    probabilities = (0, 0.5, 0.9, 1)
    ranked_df = with_ranks(groups, "value").rows()
    for key, *actual in (
        ranked_df.groupBy("key")
        .agg(*(quantile("value", q) for q in probabilities))
        .collect()
    ):
        values = [row["value"] for row in rows_by_key[key] if row["value"] is not None]
        assert actual == (
            pytest.approx(np.quantile(values, probabilities)) if values else [None] * 4
        )


@pytest.mark.usefixtures("split_hot_keys")
def test_only_keys_exceeding_average_partition_size_are_hot(spark):
    df = spark.range(800).selectExpr(
        "CASE WHEN id >= 400 THEN id WHEN id >= 300 THEN 0 END AS k"
    )
    hot_keys = find_hot_keys(df, "k")
    assert list(hot_keys.parts.values()) == [3]
    assert [row.k for row in df.where(hot_keys.contains()).distinct().collect()] == [
        None
    ]


def test_row_numbering_balances_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(400_000, numPartitions=1).selectExpr(
        "'k' AS key", "0 AS time"
    )
    numbered_df = (
        Groups.of(duplicates_df, "key").with_sequence(["time"], n=row_position()).rows()
    )
    result = numbered_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert sorted(result["n"]) == list(range(1, 400_001))
    assert result["task"].value_counts().max() <= len(result) / 6
