"""Daily batch build of all six marts."""

import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from trailmart.functions.aggregates import total
from trailmart.marts import event, funnel, page, session, user
from trailmart.marts.snapshots import BUILD_DATE_COLUMN, read_snapshot, write_snapshot
from trailmart.operators.flatten import materialize_attributes
from trailmart.operators.skew import find_hot_keys
from trailmart.rules import SiteRules
from trailmart.runtime import run_concurrently, temporary_scratch
from trailmart.sources.events import parse_day
from trailmart.sources.folders import Folder
from trailmart.sources.inputs import EventSource
from trailmart.sources.partitions import recover_pending_replacements


class MartSpec(NamedTuple):
    """Specification for building and validating a mart.

    Attributes:
        key: The mart's declared key column.
        control: SQL expression summed into a control total, as a quick completeness check.
        orders_sessions: Whether `build` accepts a `hot_sessions` argument.
        single_day: Whether the mart covers only the shard day.
    """

    build: Callable[..., DataFrame]
    key: str
    control: str
    orders_sessions: bool = False
    single_day: bool = False


_FUNNEL_SPEC = MartSpec(funnel.funnel_mart, "funnel_key", "int(funnel_step != '0')")
MARTS = {
    "event_mart": MartSpec(
        event.event_mart, "event_key", "event_order", orders_sessions=True
    ),
    "page_mart": MartSpec(
        page.page_mart, "page_key", "page_order", orders_sessions=True
    ),
    "session_mart": MartSpec(
        session.session_mart, "session_key", "session_event_cnt", orders_sessions=True
    ),
    "user_mart": MartSpec(user.user_mart, "user_key", "user_session_cnt"),
    "funnel_a_mart": _FUNNEL_SPEC,
    "funnel_b_mart": _FUNNEL_SPEC._replace(single_day=True),
}

_ATTRIBUTES = [
    name for mart in (event, page, session, user, funnel) for name in mart.ATTRIBUTES
]


@dataclass(frozen=True)
class BuildSettings:
    """Configuration for a build. Each mart is stored by name under `target`."""

    source: EventSource
    target: str
    rules: SiteRules
    shard_day: str
    build_date: date

    def __post_init__(self) -> None:
        if not self.source.location or not self.target:
            raise ValueError("a build needs a source and a target")
        if f"{self.target.rstrip('/')}/".startswith(
            f"{self.source.location.rstrip('/')}/"
        ):
            raise ValueError("the target must lie outside the source")
        if type(self.build_date) is not date:
            raise ValueError(f"build_date must be a date, got {self.build_date!r}")
        parse_day(self.shard_day)

    def finish_marker(self) -> str:
        """Return the name of the completion marker file for snapshots built with these settings."""
        inputs = repr((self.source, self.rules, self.shard_day))
        return f"_FINISHED-{hashlib.sha256(inputs.encode()).hexdigest()[:16]}"


def build_marts(
    spark: SparkSession, settings: BuildSettings, rebuild: bool = False
) -> list[str]:
    """Build the unfinished marts under `settings.target` and return their names.

    Readers never see a partially written mart. Marts already built for the same date with the
    same settings are skipped unless `rebuild` is set.
    """
    pending = list(MARTS) if rebuild else list_unfinished_marts(spark, settings)
    compute_marts(spark, settings, pending, partial(store_mart, settings))
    return pending


def compute_marts(
    spark: SparkSession,
    settings: BuildSettings,
    mart_names: Collection[str],
    write: Callable[[str, DataFrame], None],
) -> None:
    """Validate the source, then compute and `write` the named marts concurrently.

    Attribute extraction and hot session detection run once and are shared across marts. Only the
    single-day mart rereads the source, to load that day's shard.
    """
    rules = settings.rules
    events, day_events = settings.source.read(spark), settings.source.read(
        spark, settings.shard_day
    )
    with temporary_scratch(spark):
        if not all(MARTS[name].single_day for name in mart_names):
            events = materialize_attributes(events, _ATTRIBUTES, rules.strict_keys)
        needs_ordering = any(MARTS[name].orders_sessions for name in mart_names)
        hot_sessions = find_hot_keys(events, "session_key") if needs_ordering else None

        def compute_mart(name: str) -> None:
            spec = MARTS[name]
            build_kwargs = (
                {"hot_sessions": hot_sessions} if spec.orders_sessions else {}
            )
            input_df = day_events if spec.single_day else events
            write(
                name, spec.build(input_df, rules, settings.build_date, **build_kwargs)
            )

        run_concurrently(spark, [partial(compute_mart, name) for name in mart_names])


def list_unfinished_marts(spark: SparkSession, settings: BuildSettings) -> list[str]:
    for name in MARTS:
        recover_pending_replacements(spark, f"{settings.target}/{name}")
    marker = settings.finish_marker()
    return [
        name
        for name in MARTS
        if not _snapshot_folder(spark, settings, name).has(marker)
    ]


def store_mart(settings: BuildSettings, name: str, rows: DataFrame) -> None:
    """Write a mart's snapshot, followed by its completion marker."""
    write_snapshot(rows, f"{settings.target}/{name}", settings.build_date)
    _snapshot_folder(rows.sparkSession, settings, name).mark(settings.finish_marker())


def read_stored_marts(
    spark: SparkSession, settings: BuildSettings
) -> dict[str, DataFrame]:
    """Return a build's stored snapshots, keyed by mart name."""
    return {
        name: read_snapshot(spark, f"{settings.target}/{name}", settings.build_date)
        for name in MARTS
    }


def build_report(spark: SparkSession, settings: BuildSettings) -> DataFrame:
    """Report the row count, key uniqueness metrics and control total of each stored mart."""
    summaries = (
        _summarize_mart(name, df)
        for name, df in read_stored_marts(spark, settings).items()
    )
    return reduce(DataFrame.union, summaries)


def _snapshot_folder(spark: SparkSession, settings: BuildSettings, name: str) -> Folder:
    return Folder(
        spark, f"{settings.target}/{name}/{BUILD_DATE_COLUMN}={settings.build_date}"
    )


def _summarize_mart(name: str, mart_df: DataFrame) -> DataFrame:
    key, row_count = MARTS[name].key, col("rows")
    return (
        mart_df.groupBy(key)
        .agg(
            count("*").alias("rows"), F.sum(expr(MARTS[name].control)).alias("control")
        )
        .agg(
            lit(name).alias("mart"),
            total(row_count).alias("row_cnt"),
            count(key).alias("distinct_key_cnt"),
            total(when(isnull(key), row_count)).alias("null_key_rows"),
            total(when(isnotnull(key) & (row_count > 1), row_count)).alias(
                "shared_key_rows"
            ),
            total("control").alias("control_total"),
        )
    )
