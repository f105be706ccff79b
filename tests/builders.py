"""Helpers for building small event tables in tests."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmart import schema

# 2025-10-01 00:00 UTC in epoch seconds: the default session id and the base time for `at` offsets.
START = 1_759_276_800
ABSENT = object()

DETAIL = "홈>암보험>상세"
APPLY = "홈>암보험>청약진행>1.1약관"
SIGNED = "홈>암보험>청약진행>5.1가입완료"

_SCHEMAS = {
    "tracked_events": schema.EVENT_SCHEMA,
    "event_feed": schema.FEED_SCHEMA,
    "shard_lines": schema.LINE_SCHEMA,
    "metric_patterns": schema.METRIC_PATTERN_SCHEMA,
    "attribute_plan": schema.ATTRIBUTE_PLAN_SCHEMA,
}


def event_timestamp_at(at: float) -> int:
    """Return the timestamp `at` seconds after START, in epoch microseconds."""
    return START * 1_000_000 + round(at * 1_000_000)


def entry(key: str | None, value: str | int | None) -> dict:
    value_field = "int_value" if isinstance(value, int) else "string_value"
    return {"key": key, "value": {value_field: value}}


def event(
    client_id="a",
    at=0.0,
    name="page_view",
    *,
    session=START,
    login=None,
    title=ABSENT,
    url=ABSENT,
    source=None,
    params=(),
    properties=None,
    **columns,
) -> dict:
    """Build a nested event. ABSENT omits an event parameter, while None gives it a null value."""
    standard_params = {
        "ga_session_id": session,
        "page_title": title,
        "page_location": url,
    }
    param_pairs = [
        *(
            (key, value)
            for key, value in standard_params.items()
            if value is not ABSENT
        ),
        *params,
    ]
    return {
        "event_date": "20251001",
        "event_timestamp": None if at is None else event_timestamp_at(at),
        "event_name": name,
        "user_pseudo_id": client_id,
        "user_id": login,
        "session_traffic_source_last_click": {"manual_campaign": {"source": source}},
        "event_params": [entry(*pair) for pair in param_pairs],
        "user_properties": [entry(*pair) for pair in (properties or {}).items()],
        **columns,
    }


def make_deliveries(events: Iterable[dict], first_id: int = 0) -> list[dict]:
    received_at = datetime(2025, 10, 28, tzinfo=timezone.utc)
    return [
        {"delivery_id": delivery_id, "received_at": received_at, **row}
        for delivery_id, row in enumerate(events, first_id)
    ]


def make_arrow_table(
    rows: Sequence[dict], table_schema: StructType = schema.EVENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession,
    rows: Sequence[dict],
    table_schema: StructType = schema.EVENT_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def with_read_counter(spark, events):
    """Return the events as a DataFrame, and an accumulator counting rows read across all jobs."""
    counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    df = make_df(spark, events).coalesce(1)
    return df.mapInArrow(count_rows, df.schema), counter


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, table_schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
