"""Record operators: CSV and JSON lines into typed rows, with one error code per failing row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluice.functions.records import (
    BAD_VALUE,
    MALFORMED_JSON,
    MALFORMED_LINE,
    MISSING_REQUIRED,
    TOO_MANY_FIELDS,
    convert_json,
    convert_text,
    first_error,
)

# The header line of the weather CSV files; any line containing it is a header.
WEATHER_HEADER = "City,Temp,Month,Date"

# JSON options: unquoted keys and single-quoted strings are accepted.
JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "PERMISSIVE"}

# Key of the object that is put behind a text to find out where the text ends.
SEAL = "__hash of the text before"


def is_header(header: str = WEATHER_HEADER, column: str = "value"):
    """True for lines that contain ``header`` anywhere (case-sensitive); false for NULL lines."""
    return F.coalesce(F.col(column).contains(header), F.lit(False))


def drop_header(df: DataFrame, header: str = WEATHER_HEADER, column: str = "value") -> DataFrame:
    """Drop every line that contains ``header`` anywhere; a NULL line is kept (and fails later)."""
    return df.where(~is_header(header, column))


def csv_to_rows(
    df: DataFrame,
    columns: list[str],
    column: str = "value",
    error: str = "error",
) -> DataFrame:
    """Split ``column`` at commas into string fields named by position.

    Trailing commas are removed first and a line that is then empty has no fields; quotes and
    white space mean nothing.  Absent fields are NULL and '' stays ''.  A line with more fields
    than ``columns`` gets ``error = TOO_MANY_FIELDS`` and NULL fields.  Other columns are kept.
    """
    parts, n = "__parts", "__n"
    stripped = F.regexp_replace(F.col(column), r",+\z", "")
    with_parts = df.withColumn(
        parts, F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))
    ).withColumn(n, F.size(parts))
    too_many = F.col(n) > len(columns)
    fields = [F.when(~too_many, F.get(F.col(parts), i)).alias(c) for i, c in enumerate(columns)]
    keep = [c for c in df.columns if c not in columns and c != error]
    return with_parts.select(
        *keep, *fields, F.when(too_many, F.lit(TOO_MANY_FIELDS)).alias(error)
    )


def quoted_records(df: DataFrame, columns: list[str], column: str = "value", out: str = "records", error: str = "error") -> DataFrame:
    """Parse lines that list several records of single-quoted values one after another.

    ``out`` is an array of structs with one text field per name in ``columns``.  Commas separate all values,
    and one more after the last is allowed; values hold no comma and no single quote.  A line of any other
    form gets ``error = MALFORMED_LINE`` and a NULL array.  Other columns are kept.
    """
    parts = F.split(F.regexp_replace(F.col(column), r",\z", ""), ",", -1)
    quoted = F.forall("__parts", lambda p: p.rlike(r"^'[^']*'\z"))
    fits = F.coalesce(quoted & (F.size("__parts") % len(columns) == 0), F.lit(False))

    def field(at: int):
        """The values of one field; whole arrays are read, so that long lines take linear time."""
        own = F.filter("__parts", lambda _, i: i % len(columns) == at)
        return F.transform(own, lambda p: F.substring(p, F.lit(2), F.length(p) - 2)).alias(columns[at])

    staged = df.withColumn("__parts", parts).withColumn("__fits", fits)
    keep = [c for c in df.columns if c not in (out, error)]
    zipped = F.arrays_zip(*[field(i) for i in range(len(columns))])
    kind = "array<struct<" + ", ".join(f"`{c}`: string" for c in columns) + ">>"
    return staged.select(*keep, F.when(F.col("__fits"), zipped).cast(kind).alias(out), F.when(~F.col("__fits"), MALFORMED_LINE).alias(error))


def enforce_schema(
    df: DataFrame,
    schema: StructType,
    error: str = "error",
    on_error: str = "route",
) -> DataFrame:
    """Convert text fields to the types of ``schema`` and enforce its required fields.

    ``error`` keeps an earlier code if there is one, else gets the first that applies:
    ``MISSING_REQUIRED`` when a required field is NULL (or '' for a non-string type), then
    ``BAD_VALUE`` when a present, non-empty field does not convert.  '' in a non-string field
    that is not required becomes NULL.  On error every typed field is NULL.  With
    ``on_error="fail"`` the first failing row fails the query instead.
    """
    typed, missing, bad = {}, [], []
    for f in schema.fields:
        raw = F.col(f.name)
        if isinstance(f.dataType, StringType):
            typed[f.name] = raw
            absent = raw.isNull()
        else:
            absent = raw.isNull() | (raw == "")
            value = convert_text(raw, f.dataType)
            typed[f.name] = F.when(~absent, value)
            bad.append(~absent & value.isNull())
        if not f.nullable:
            missing.append(absent)
    checks = []
    if missing:
        checks.append((_any(missing), MISSING_REQUIRED))
    if bad:
        checks.append((_any(bad), BAD_VALUE))
    prior = F.col(error) if error in df.columns else F.lit(None).cast("string")
    code = F.coalesce(prior, first_error(*checks))
    return _finish(df, schema, typed, code, error, on_error)


def json_to_rows(
    df: DataFrame,
    schema: StructType,
    keys: Mapping[str, str] | None = None,
    column: str = "value",
    error: str = "error",
    on_error: str = "route",
) -> DataFrame:
    """Parse one JSON object per row of ``column`` into the fields of ``schema``.

    ``keys`` maps each field to its JSON key (default: the field name in lower case).  Keys are
    case-sensitive, other keys are ignored and a repeated key keeps its last value.  ``error``:
    ``MALFORMED_JSON`` when the text, white space aside, is not one object (cut off, an array,
    ``null``, ``true``, a number, empty or blank); ``MISSING_REQUIRED`` when a required key is
    absent or null; ``BAD_VALUE`` when a value has the wrong kind: a string field needs a JSON
    string, an integer field a JSON integer or a string of sign and digits within 64 bits.
    Parsing keeps the JSON type of each value, so ``"42"`` and ``42`` are told apart.
    """
    keys = dict(keys or {f.name: f.name.lower() for f in schema.fields})
    parsed = "__json"
    json_schema = ", ".join(f"`{keys[f.name]}`: VARIANT" for f in schema.fields)
    # The text becomes the first of two array elements, and its hash the second.  An object followed by
    # anything else breaks the array or moves the hash, which no text can supply for itself.
    seal = F.xxhash64(column).cast("string")
    sealed = F.concat(F.lit("["), F.col(column), F.lit(f',{{"{SEAL}":"'), seal, F.lit('"}]'))
    pair = F.from_json(sealed, f"array<struct<{json_schema}, `{SEAL}`: STRING>>", JSON_OPTIONS)
    with_json = df.withColumn(parsed, pair)
    obj = F.get(F.col(parsed), F.lit(0))
    # The JSON type of each field, computed once per row and read by several checks.
    type_cols = {f.name: f"__type_{i}" for i, f in enumerate(schema.fields)}
    for f in schema.fields:
        with_json = with_json.withColumn(type_cols[f.name], F.schema_of_variant(obj[keys[f.name]]))
    malformed = obj.isNull() | ~F.get(F.col(parsed), F.lit(1))[SEAL].eqNullSafe(seal)
    typed, missing, bad = {}, [], []
    for f in schema.fields:
        raw = obj[keys[f.name]]
        type_name = F.col(type_cols[f.name])
        absent = raw.isNull() | (type_name == "VOID")
        value = convert_json(raw, f.dataType, type_name)
        typed[f.name] = value
        if not f.nullable:
            missing.append(absent)
        bad.append(~absent & value.isNull())
    checks = [(malformed, MALFORMED_JSON)]
    if missing:
        checks.append((_any(missing), MISSING_REQUIRED))
    checks.append((_any(bad), BAD_VALUE))
    out = _finish(with_json, schema, typed, first_error(*checks), error, on_error)
    return out.drop(parsed, *type_cols.values())


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _finish(df, schema, typed, code, error, on_error):
    if on_error not in ("route", "fail"):
        raise ValueError("on_error must be 'route' or 'fail'")
    if on_error == "fail":
        code = F.when(
            code.isNotNull(), F.raise_error(F.concat(F.lit("row rejected: "), code))
        ).otherwise(code).cast("string")
    names = [f.name for f in schema.fields]
    keep = [c for c in df.columns if c not in names and c != error]
    code_col = "__code"
    staged = df.withColumn(code_col, code)
    ok = F.col(code_col).isNull()
    return staged.select(
        *keep,
        *[F.when(ok, typed[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields],
        F.col(code_col).alias(error),
    )
