"""Parse JSON into a declared schema without coercing mismatched values.

Parsing produces a value with the declared structure and a variant at each leaf. `cast_variant`
then casts the leaves that are valid for their declared type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, schema_of_variant, struct, transform, when
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StructType


def variant_schema(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{f.name}: {variant_schema(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{variant_schema(data_type.elementType)}>"
    return "variant"


def parse_by_level(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse a JSON object or array of objects into a value with variant leaves.

    Duplicate fields resolve to their last occurrence. This is slower than parsing the text as a
    single variant, which rejects duplicate fields.
    """
    if isinstance(schema, ArrayType):
        elements = from_json(text, "array<string>")
        return transform(
            elements, lambda element: parse_by_level(element, schema.elementType)
        )

    def parse_field(name: str, data_type: DataType) -> Column:
        if isinstance(data_type, StructType | ArrayType):
            return parse_by_level(
                from_json(text, f"{name} string")[name], data_type
            ).alias(name)
        return from_json(text, f"{name} variant")[name].alias(name)

    return when(
        is_json_object(text), struct(*(parse_field(f.name, f.dataType) for f in schema))
    )


def is_json_object(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast variant leaves to their declared types, returning null for mismatched values.

    Integers and booleans may be quoted or unquoted. String fields accept any scalar.
    """
    if isinstance(data_type, StructType):
        fields = (
            cast_variant(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: cast_variant(element, data_type.elementType)
        )

    text = value.try_cast("string")
    if isinstance(data_type, LongType):
        is_valid = text.rlike(r"^-?[0-9]+\z")
    elif isinstance(data_type, BooleanType):
        is_valid = text.isin("true", "false")
    else:
        # Only object and array types have type parameters in angle brackets.
        is_valid = ~schema_of_variant(value).contains("<")
    return when(is_valid, text.try_cast(data_type))
