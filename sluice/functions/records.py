"""Column expressions that turn raw text fields into typed values, with error codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StringType

# Error codes, in the order in which they are checked: the first that applies wins.
UNREADABLE_FILE = "UNREADABLE_FILE"
INVALID_UTF8 = "INVALID_UTF8"
MALFORMED_JSON = "MALFORMED_JSON"
MALFORMED_LINE = "MALFORMED_LINE"
TOO_MANY_FIELDS = "TOO_MANY_FIELDS"
MISSING_REQUIRED = "MISSING_REQUIRED"
BAD_VALUE = "BAD_VALUE"

# An integer as text: optional sign and decimal digits, white space around allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
# An integer inside a JSON string: optional sign and decimal digits, nothing else.
STRICT_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A calendar date as 4-digit year, 1-2 digit month and day joined by '-', nothing else.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATE_PATTERN = "yyyy-M-d"

# Variant types that hold a JSON integer within 64-bit range.
JSON_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def text_to_long(raw: Column) -> Column:
    """The integer written in ``raw``, or NULL when it is not an integer within 64 bits."""
    return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(LongType()))


def text_to_date(raw: Column) -> Column:
    """The date written as ``yyyy-M-d`` in ``raw``, or NULL when it is not a real date."""
    return F.when(raw.rlike(DATE_TEXT), F.try_to_date(raw, DATE_PATTERN))


def convert_text(raw: Column, data_type: DataType) -> Column:
    """Convert a text field to ``data_type``; NULL marks a value that does not convert."""
    if isinstance(data_type, StringType):
        return raw
    if isinstance(data_type, LongType):
        return text_to_long(raw)
    if isinstance(data_type, DateType):
        return text_to_date(raw)
    return raw.try_cast(data_type)


def json_string(value: Column, type_name: Column) -> Column:
    """The JSON string held in a variant, or NULL when it holds another type."""
    return F.when(type_name == "STRING", F.try_variant_get(value, "$", "string"))


def json_long(value: Column, type_name: Column) -> Column:
    """A JSON integer, or a JSON string of sign and digits, within 64 bits; else NULL.

    Fractions such as ``1.5`` (or ``41.0``), booleans and out-of-range numbers give NULL.
    """
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(type_name.isin(JSON_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when(
            (type_name == "STRING") & as_text.rlike(STRICT_INTEGER_TEXT),
            as_text.try_cast(LongType()),
        )
    )


def convert_json(value: Column, data_type: DataType, type_name: Column | None = None) -> Column:
    """Convert a variant field to ``data_type``; NULL marks a value of the wrong kind.

    ``type_name`` is the field's ``schema_of_variant``; pass it when it is already computed.
    """
    if type_name is None:
        type_name = F.schema_of_variant(value)
    if isinstance(data_type, StringType):
        return json_string(value, type_name)
    if isinstance(data_type, LongType):
        return json_long(value, type_name)
    return F.try_variant_get(value, "$", data_type.simpleString())


def first_error(*conditions: tuple[Column, str]) -> Column:
    """The code of the first condition that holds, else NULL."""
    out = None
    for cond, code in conditions:
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out if out is not None else F.lit(None).cast("string")
