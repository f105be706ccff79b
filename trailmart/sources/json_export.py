"""Parse and load JSON Lines exports: one event per line, one directory per shard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    translate,
    try_parse_json,
    try_url_decode,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from trailmart.functions.json_values import (
    is_json_object,
    variant_schema,
    parse_by_level,
    cast_variant,
)
from trailmart.operators.flatten import prevent_filter_pushdown
from trailmart.runtime import materialize, temporary_scratch
from trailmart.schema import EVENT_COLUMNS, EVENT_SCHEMA, LINE_SCHEMA
from trailmart.sources.events import day_range, empty_dataframe
from trailmart.sources.folders import Folder
from trailmart.sources.partitions import replace_partitions

STATUS_LOADED = "loaded"

LOADED_SCHEMA = StructType(
    [LINE_SCHEMA["line_id"], *EVENT_SCHEMA, LINE_SCHEMA["shard_name"]]
)
QUARANTINE_SCHEMA = "line_id bigint, json_line string, status string, shard_name string"
TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# In order of precedence: a day's final shard supersedes its intraday shard.
_SHARD_PREFIXES = ("events_", "events_intraday_")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARTITION_PREFIX_PATTERN = "^shard_name=(__HIVE_DEFAULT_PARTITION__)?"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `json_line`, adding `status` and `event` columns. Supports streaming DataFrames.

    The status is 'blank', 'malformed' (not exactly one JSON object), 'bad_timestamp' (not a 64-bit
    integer, quoted or unquoted) or 'loaded'. Unknown fields are ignored, duplicate keys keep their
    last value, and a field of the wrong type or shape becomes null without affecting other fields.
    """
    line = col("json_line")
    # The parser ignores anything after the first value. To detect trailing text, wrap the line in
    # an array ending with its own hash: such text either breaks the array or displaces the hash.
    line_hash = xxhash64(line).cast("string")
    wrapped_line = concat(lit("["), line, lit(","), line_hash, lit("]"))
    fast_path_event = try_variant_get("_sealed", "$[0]", variant_schema(EVENT_SCHEMA))
    # Only lines that are malformed or have duplicate keys reach this fallback parser.
    fallback_values = from_json(wrapped_line, "array<string>", _STRICT_JSON_OPTIONS)
    raw_event = (
        when(~is_json_object(line), None)
        .when(
            try_variant_get("_sealed", "$[1]", "string") == line_hash, fast_path_event
        )
        .when(get(fallback_values, 1) == line_hash, parse_by_level(line, EVENT_SCHEMA))
    )
    status = (
        when(line.isNull() | line.rlike(r"^\s*\z"), "blank")
        .when(isnull("event"), "malformed")
        .when(isnull("event.event_timestamp"), "bad_timestamp")
        .otherwise(STATUS_LOADED)
    )
    parsed = lines.withColumn("_sealed", try_parse_json(wrapped_line))
    for expr in (raw_event, cast_variant(col("event"), EVENT_SCHEMA)):
        parsed = prevent_filter_pushdown(
            parsed.select(*lines.columns, expr.alias("event")), "event"
        )
    return parsed.select(*lines.columns, status.alias("status"), "event")


def split_by_status(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into nested events and rejected lines with their raw text and status."""
    is_loaded = col("status") == STATUS_LOADED
    source_columns = [
        name for name in parsed.columns if name not in ("json_line", "status", "event")
    ]
    events = parsed.filter(is_loaded).select(*source_columns, "event.*")
    return events, parsed.filter(~is_loaded).drop("event")


def load_lines(
    lines: DataFrame,
    events_path: str,
    quarantine_path: str,
    partition: str = "shard_name",
) -> None:
    """Parse each line once and write it to the event table or the quarantine table.

    Both tables are partitioned by the column `partition`; reloading a partition overwrites it.
    """
    rejected_text = when(col("status") != STATUS_LOADED, col("json_line"))
    parsed = parse_lines(lines).withColumn("json_line", rejected_text)
    with temporary_scratch(lines.sparkSession):
        events, rejected = split_by_status(materialize(parsed))
        replace_partitions({events_path: events, quarantine_path: rejected}, partition)


def read_load_results(
    spark: SparkSession, events_path: str, quarantine_path: str
) -> DataFrame:
    """Read every stored line with its status. Event columns are null for quarantined lines."""
    events = spark.read.schema(LOADED_SCHEMA).parquet(events_path)
    rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    lines = events.withColumn("status", lit(STATUS_LOADED)).unionByName(rejected, True)
    # An empty partition value is read back as null.
    return lines.fillna({"shard_name": ""})


def write_shard_files(lines: DataFrame, root: str) -> None:
    """Write archived lines back to text files, partitioned by shard."""
    # JSON treats CR and LF alike, but only LF is a line separator here, so replace embedded LFs.
    text = translate(coalesce("json_line", lit("")), "\n", "\r")
    writer = lines.select(text.alias("value"), "shard_name").write.partitionBy(
        "shard_name"
    )
    writer.text(root, lineSep="\n")


def to_shard_lines(text_df: DataFrame) -> DataFrame:
    """Convert a text source to `json_line` and `shard_name`, taken from each file's directory."""
    dir_name = regexp_extract("_metadata.file_path", r"([^/]*)/[^/]*\z", 1)
    # Decode twice: the path is a URI, and the partition value was also escaped on write.
    shard_name = regexp_replace(
        _url_decode(_url_decode(dir_name)), _PARTITION_PREFIX_PATTERN, ""
    )
    return text_df.select(
        shard_name.alias("shard_name"), col("value").alias("json_line")
    )


def select_shard_folders(
    spark: SparkSession, root: str, first_day: str, last_day: str
) -> list[str]:
    """Return the preferred shard directory for each day in the range, skipping missing days.

    Directories are named `<shard>` or `shard_name=<shard>`.
    """
    shard_dirs = {
        name.removeprefix("shard_name="): name for name in Folder(spark, root).names()
    }
    selected = []
    for day in day_range(first_day, last_day):
        candidates = [
            shard_dirs[prefix + day]
            for prefix in _SHARD_PREFIXES
            if prefix + day in shard_dirs
        ]
        selected += candidates[:1]
    return selected


def read_shard_range(
    spark: SparkSession, root: str, first_day: str, last_day: str
) -> DataFrame:
    """Parse the shards of a date range into shard_day, shard_name, status and event columns."""
    paths = [
        f"{root}/{name}"
        for name in select_shard_folders(spark, root, first_day, last_day)
    ]
    if paths:
        lines = to_shard_lines(spark.read.options(**TEXT_READ_OPTIONS).text(paths))
    else:
        lines = empty_dataframe(spark, LINE_SCHEMA)
    event = when(col("status") == STATUS_LOADED, col("event"))
    return parse_lines(lines).select(
        right("shard_name", lit(8)).alias("shard_day"),
        "shard_name",
        "status",
        *(event[name].alias(name) for name in EVENT_COLUMNS),
    )


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
