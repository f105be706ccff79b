"""Spark session setup, and shared scratch storage for truncating DataFrame lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trailmart.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_name = ContextVar("scratch_name", default=f"trailmart-{uuid.uuid4().hex}")


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("trailmart")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every expression doubles the calls needed to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch directory shared by all executors."""
    return f"{_get_shared_dir(spark)}/{_scratch_name.get()}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the context, and delete it on exit.

    DataFrames materialized inside the context cannot be used after it exits.
    """
    dir_name = f"trailmart-{uuid.uuid4().hex}"
    scratch_dir = Folder(spark, f"{_get_shared_dir(spark)}/{dir_name}")
    token = _scratch_name.set(dir_name)
    try:
        yield
    finally:
        _scratch_name.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating its lineage.

    The table survives executor loss and gives the optimizer accurate size statistics.
    """
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, "stage"))


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` to a new Parquet table at `path` and read it back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent jobs concurrently, so that straggler tasks do not leave the cluster idle.

    The jobs must not share a plan with lambda functions, which Spark cannot optimize concurrently.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="trailmart-", ignore_cleanup_errors=True)
