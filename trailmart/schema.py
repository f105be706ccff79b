"""Input table schemas and schema validation."""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required source field is missing or has the wrong data type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_struct(*names: str) -> StructType:
    return _struct(**{name: StringType() for name in names})


BAG_COLUMNS = ("event_params", "user_properties")
VALUE_FIELDS = ("string_value", "int_value")
BAG_TYPE = ArrayType(
    _struct(
        key=StringType(), value=_struct(string_value=StringType(), int_value=LongType())
    )
)

EVENT_SCHEMA = _struct(
    event_date=StringType(),
    event_timestamp=LongType(),
    event_name=StringType(),
    user_pseudo_id=StringType(),
    user_id=StringType(),
    platform=StringType(),
    is_active_user=BooleanType(),
    device=_string_struct("operating_system"),
    traffic_source=_string_struct("source", "medium", "name"),
    session_traffic_source_last_click=_struct(
        manual_campaign=_string_struct(
            "source", "medium", "campaign_name", "content", "term"
        )
    ),
    event_params=BAG_TYPE,
    user_properties=BAG_TYPE,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.fieldNames())

FEED_SCHEMA = StructType(
    _struct(delivery_id=LongType(), received_at=TimestampType()).fields
    + EVENT_SCHEMA.fields
)
LINE_SCHEMA = _struct(
    line_id=LongType(), shard_name=StringType(), json_line=StringType()
)
METRIC_PATTERN_SCHEMA = _string_struct("metric", "name_pattern", "title_pattern")
ATTRIBUTE_PLAN_SCHEMA = _string_struct("attribute_name", "bag", "bag_key", "slot")


def select_event_schema(columns: Iterable[str]) -> StructType:
    """Return the event schema pruned to the given top-level columns."""
    return StructType([EVENT_SCHEMA[name] for name in columns])


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise a SchemaError listing every expected field that is missing or mistyped in `actual`.

    Extra fields are allowed at any nesting level, since export schemas gain fields over time.
    """
    mismatches = list(_find_schema_mismatches(actual, expected, ()))
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = (*path, field.name)
            if field.name in actual.fieldNames():
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{'.'.join(field_path)} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual != expected:
        yield f"{'.'.join(path)} is {actual.simpleString()}, not {expected.simpleString()}"
