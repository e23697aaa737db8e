"""Archives of any kind as one table with the columns that the caller declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.columns import archive_kind, loose_bigint, loose_boolean
from skein.sources.records import JSON_OPTIONS, REC, STATUS, parse_lines, record_schema
from skein.sources.tables import Tables


def _is_string(key: str) -> Column:
    """Whether the line's value of ``key`` is a JSON string.  This parses the line again, so ask only where in doubt."""
    value = F.from_json("line", record_schema([], [key]), JSON_OPTIONS)[key]
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _convert(text: Column, key: str, dtype: T.DataType) -> Column:
    """The text of a JSON value as ``dtype``, or null where it does not fit."""
    if isinstance(dtype, T.StringType):
        return F.when(~text.rlike(r"^[\[{]") | _is_string(key), text)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.from_json(text, dtype, JSON_OPTIONS)
    quoted = F.col("line").contains(F.concat(F.lit('"'), text, F.lit('"'))) & _is_string(key)
    word = text.isin("true", "false")
    if isinstance(dtype, T.BooleanType):
        value = loose_boolean(text)
    elif isinstance(dtype, T.IntegralType):
        value = loose_bigint(text).try_cast(dtype)
    elif isinstance(dtype, T.NumericType):
        value = F.when(word, (text == "true").cast("int").cast(dtype)).otherwise(text.try_cast(dtype))
    else:
        return text.try_cast(dtype)
    return F.when(~word | ~quoted, value)


def read_declared(lines: DataFrame, columns: str | T.StructType) -> DataFrame:
    """The good lines of ``lines(line, ...)`` with just the declared columns, such as ``"id string, score bigint"``.

    A column takes the value of the key with exactly its name, upper and lower
    case told apart; a line without the key gives null.  Only the declared keys
    are taken out of a line, and what a column holds doesn't depend on the
    others.  Keys may stand in any order and differ from line to line.

    Whole numbers also come from fractions (cut toward zero) and numeric
    strings, and from true and false as 1 and 0; booleans also from 0 and 1;
    text also from numbers and booleans, but not from lists or objects.  Lists,
    objects and maps can be declared as such.  What doesn't fit is null and
    never costs the row.  Bad lines (see ``skein.sources.records``) give no row.
    """
    schema = T.StructType.fromDDL(columns) if isinstance(columns, str) else columns
    names = schema.fieldNames()
    parsed = parse_lines(lines, names).where(F.col(STATUS).isNull())
    # By position, since two names may differ only in case.
    record = F.col(REC).cast(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))]))
    return parsed.withColumn(REC, record).select(*[
        _convert(F.col(REC)[f"c{i}"], f.name, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


POST_COLUMNS = ("id string, subreddit string, author string, created_utc bigint, score bigint, over_18 boolean, "
                "title string, body string, retrieved_on bigint")


def run_scan_typed_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and submissions as one table, with some columns of either kind and one that no profile keeps."""
    lines = Tables(spark, data_dir).lines
    return read_declared(lines.where(archive_kind("file").isNotNull()), POST_COLUMNS)
