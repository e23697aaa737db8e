"""From archive lines to typed records.

A line is good when it is exactly one JSON object in strict JSON: no ``NaN``,
single quotes, trailing commas or trailing text; white space around it is
allowed and a repeated key keeps its last value.  Spark's JSON reader accepts
trailing text after a complete value, so each line is parsed wrapped in
``[`` and ``]`` as an array: trailing text or a second value then either breaks
the array or gives it more than one element, and ``null`` or a scalar gives an
element that is not an object.  One ``from_json`` call both validates the line
and extracts the fields, entirely in the JVM.

Fields are extracted as text and converted afterwards (see
``skein.functions.columns.loose_bigint``), so ``"12"``, ``12.0`` and ``12.7``
all load as 12 and a value that does not fit its column becomes NULL without
losing the row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.specs import TableSpec

# Strict JSON: these reader features would accept input that is not JSON.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
}

REC = "_rec"
STATUS = "_status"

# Reasons recorded for quarantined lines.
REASON_BLANK = "blank line"
REASON_MALFORMED = "malformed JSON"
REASON_MULTIPLE = "more than one JSON value"
REASON_NOT_OBJECT = "not a JSON object"
REASON_BAD_UTF8 = "invalid UTF-8"


def record_schema(keys: Iterable[str], variant_keys: Iterable[str] = ()) -> T.StructType:
    """Struct of the keys to extract: text for most, variant where types matter."""
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [T.StructField(k, T.VariantType()) for k in variant_keys]
    return T.StructType(fields)


def _fits_in_object(text: Column) -> Column:
    """Whether ``text`` is one member's value when put into an object."""
    member = F.from_json(F.concat(F.lit('[{"r":'), text, F.lit("}]")), "array<struct<r: string>>", JSON_OPTIONS)
    return F.coalesce(F.size(member), F.lit(0)) == 1


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, with nothing after it.

    The parser stops at the end of what surrounds the value, and no text can
    close both an array and an object by itself.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    return (F.coalesce(F.size(element), F.lit(0)) == 1) & _fits_in_object(text)


def parse_lines(lines: DataFrame, keys: Sequence[str], variant_keys: Sequence[str] = (),
                line_col: str = "line", typed_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``_rec`` (the extracted fields) and ``_status`` (NULL or a reason).

    With ``typed_keys`` there is also ``_typed``, which holds these keys as
    variants where the line has a string "true" or "false" somewhere.

    Lines flagged by the archive reader as invalid UTF-8 (a ``bad_utf8``
    column) are rejected with that reason.
    """
    line = F.col(line_col)
    schema = T.ArrayType(record_schema(keys, variant_keys))
    arr = F.from_json(F.concat(F.lit("["), line, F.lit("]")), schema, JSON_OPTIONS)
    # The parse is the output of a generator, so filters on the status cannot
    # be pushed below it and inline (and repeat) the parse in every branch.
    # Only the few lines that could mislead the first parse get another.
    found = [arr.alias("_arr"), F.when(line.rlike(r"\}\s*\]"), _fits_in_object(line)).alias("_fits")]
    if typed_keys:
        typed = F.from_json(line, record_schema([], typed_keys), JSON_OPTIONS)
        found.append(F.when(line.rlike('"(true|false)"'), typed).alias("_typed"))
    parsed = lines.select("*", F.inline(F.array(F.struct(*found))))
    a = F.col("_arr")
    status = (F.when(F.trim(line, F.lit(" \t\r\n")) == "", F.lit(REASON_BLANK))
               .when(a.isNull(), F.lit(REASON_MALFORMED))
               .when(F.size(a) != 1, F.lit(REASON_MULTIPLE))
               .when(F.get(a, 0).isNull(), F.lit(REASON_NOT_OBJECT))
               # The parser stops at the array's end, which such a line may bring
               # itself.  As a member of an object the line can't close the array.
               .when(~F.col("_fits"), F.lit(REASON_MALFORMED)))
    if "bad_utf8" in lines.columns:
        status = F.when(F.col("bad_utf8"), F.lit(REASON_BAD_UTF8)).otherwise(status)
    return (parsed.withColumn(REC, F.get(a, 0))
                  .withColumn(STATUS, status)
                  .drop("_arr", "_fits"))


# Texts that a JSON value other than a string can have.
_NOT_ONLY_STRING = r"^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*)$"


def _typed(key: str) -> Column:
    """The last ``key`` of the line as a variant, which keeps its JSON type."""
    return F.from_json(F.col("line"), record_schema([], [key]), JSON_OPTIONS)[key]


def _required_status(required: Sequence[str]) -> Column:
    """The status, with lines set aside in which a required key is no JSON string.

    Only lines whose value could be something else are parsed again to tell.
    """
    status = F.col(STATUS)
    for key in required:
        text = F.col(REC)[key]
        absent = text.isNull() | (text.rlike(_NOT_ONLY_STRING) & (F.schema_of_variant(_typed(key)) != "STRING"))
        status = F.when(status.isNull() & absent, F.lit(f"missing {key}")).otherwise(status)
    return status


def _quoted_boolean(key: str) -> Column:
    """Whether the line has the string "true" or "false" for ``key``, which is neither number nor boolean."""
    return F.coalesce(F.col(REC)[key].isin("true", "false") & (F.schema_of_variant(F.col("_typed")[key]) == "STRING"),
                      F.lit(False))


def classify(lines: DataFrame, spec: TableSpec, keep: Sequence[str] = ("file", "line_no", "line")) -> DataFrame:
    """Typed columns of ``spec`` plus ``_status`` and the ``keep`` columns, one row per line."""
    plain = [c.name for c in spec.columns if c.compute is None and c.dtype != "string"]
    parsed = parse_lines(lines, spec.keys, typed_keys=plain)
    rec = F.col(REC)
    status = _required_status(spec.required).alias(STATUS)
    kept = [F.col(c) for c in keep if c in lines.columns]
    cols = [F.when(~_quoted_boolean(c.name), value).alias(c.name)
            if c.name in plain else value
            for c, value in zip(spec.columns, spec.select_exprs(rec))]
    return parsed.select(*kept, *cols, status)


def project(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """One typed row per good line, in the column order of ``spec``."""
    return classify(lines, spec, keep=()).where(F.col(STATUS).isNull()).select(*spec.names)


def quarantine(lines: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Bad lines with ``file, line_no, line, reason``."""
    if spec is None:
        parsed = parse_lines(lines, [])
        status = F.col(STATUS)
    else:
        parsed = parse_lines(lines, spec.keys)
        status = _required_status(spec.required)
    return (parsed.select("file", "line_no", "line", status.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def good_line(lines: DataFrame) -> DataFrame:
    """Adds boolean ``good``: the line is exactly one strict JSON object."""
    return parse_lines(lines, []).withColumn("good", F.col(STATUS).isNull()).drop(REC, STATUS)


def json_type(value: Column, text: Column) -> Column:
    """JSON type name of a variant value: object, array, string, boolean, null, integer or number.

    ``text`` is the same value extracted as text; it separates an integer
    from a number with a zero fraction, which the variant encoding merges.
    """
    t = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
             .when(t.startswith("OBJECT"), F.lit("object"))
             .when(t.startswith("ARRAY"), F.lit("array"))
             .when(t == "STRING", F.lit("string"))
             .when(t == "BOOLEAN", F.lit("boolean"))
             .when(t == "VOID", F.lit("null"))
             .when(text.rlike(r"^-?\d+$"), F.lit("integer"))
             .otherwise(F.lit("number")))


def filter_by_value_type(lines: DataFrame, field: str, type_name: str) -> DataFrame:
    """Good lines whose last ``field`` key holds a JSON value of ``type_name``.

    The type name is matched without regard to case; ``number`` also matches
    integers.
    """
    parsed = parse_lines(lines, [field])
    kind = json_type(_typed(field), F.col(REC)[field])
    wanted = type_name.lower()
    match = kind.isin("integer", "number") if wanted == "number" else kind == F.lit(wanted)
    return (parsed.where(F.col(STATUS).isNull())
                  .where(match)
                  .select("file", "line_no"))


def filter_column_type(df: DataFrame, column: str, type_name: str) -> DataFrame:
    """Rows of a typed table whose ``column`` has SQL type ``type_name`` (any case).

    On a typed table every value has the column's type, so this keeps all rows
    or none; ``filter_by_value_type`` looks at the JSON type in raw lines.
    """
    return df.where(F.upper(F.typeof(F.col(column))) == F.lit(type_name.upper()))


def raw_json_fields(lines: DataFrame, json_keys: Sequence[str], int_keys: Sequence[str]) -> DataFrame:
    """Keys that no profile keeps, straight from the raw lines.

    ``json_keys`` come back as compact JSON text of their last value (``false``,
    ``1720000600``, ``"text"``); ``int_keys`` as integers with the loose
    conversion of the loaders.
    """
    from skein.functions.columns import loose_bigint

    parsed = parse_lines(lines, [*int_keys, *(k for k in json_keys if k not in int_keys)])
    rec = F.col(REC)
    # A key present with the value null reads as NULL; the key list tells it
    # apart from a missing key, which stays NULL.
    keys = F.json_object_keys(F.col("line"))

    def written(key: str) -> Column:
        """The value as the line has it.  Strings need their quotes back, and fractions their own digits."""
        number = rf'"{re.escape(key)}"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'
        same = F.filter(F.regexp_extract_all("line", F.lit(number), 1),
                        lambda n: n.try_cast("double") == rec[key].try_cast("double"))
        return (F.when(F.schema_of_variant(_typed(key)) == "STRING", F.to_json(_typed(key)))
                .when(rec[key].rlike(r"^-?\d+(\.\d+)?([eE].*)?$") & ~rec[key].rlike(r"^-?\d+$"),
                      F.coalesce(F.try_element_at(same, F.lit(-1)), rec[key]))
                .otherwise(rec[key]))

    cols = [F.when(F.array_contains(keys, k), F.coalesce(written(k), F.lit("null"))).alias(f"{k}_json")
            for k in json_keys]
    cols += [loose_bigint(rec[k]).alias(k) for k in int_keys]
    return parsed.where(F.col(STATUS).isNull()).select("file", "line_no", *cols)


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of archives of one kind (``comments`` or ``submissions``)."""
    return lines.where(F.col("file").endswith(f"_{kind}.zst"))


ID_REQUIRED = ("id",)


def classify_status(lines: DataFrame, required: Sequence[str] = ID_REQUIRED) -> DataFrame:
    """The lines with ``_status``: NULL for a good object carrying every ``required`` key."""
    parsed = parse_lines(lines, list(required))
    return parsed.withColumn(STATUS, _required_status(required)).drop(REC)
