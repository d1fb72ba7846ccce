"""Parsing of JSON text lines into typed records.

Product metadata arrives as lenient JSON (single quotes, any backslash
escape); the newest review drop as strict JSON. Both are parsed with
``from_json`` so the work stays in the JVM, is split across tasks like any
other projection, and lets the optimizer prune unused fields from the parser.
Lines that do not parse are kept apart instead of failing the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse import schemas
from reviewhouse.session import scratch_dir

# Lenient rules of the product dump: single-quoted strings, and a backslash
# before any character yields that character.
LENIENT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}

# Strict JSON: double quotes only, standard escapes, no NaN literals.
STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Numbers as JSON writes them; a cast alone would also take "5d".
NUMBER = r"^\s*-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# The parser puts a bare NaN in quotes, which tells it from the text NaN.
NOT_FINITE = ('"NaN"', '"Infinity"', '"-Infinity"')


def _parse(lines: DataFrame, line_col: str, schema: T.StructType, options: dict) -> DataFrame:
    """Add ``_record``: the fields of the line's one JSON object as text, NULL when it is not one.

    The parser ignores what follows a root value, so the line is read as the first element of an
    array whose second one is a mark that no line can know. Both have to come out, and nothing else.
    All fields are read as text, because a value of another type would end the record.
    The one-row generator keeps the parse from being repeated where the record is used.
    """
    mark = uuid.uuid4().hex
    fields = [T.StructField(f.name, T.StringType()) for f in schema.fields]
    as_text = T.ArrayType(T.StructType([*fields, T.StructField("_mark", T.StringType())]))
    parsed = F.from_json(F.concat(F.lit("["), F.col(line_col), F.lit(f',{{"_mark":"{mark}"}}]')), as_text, options)
    rows = lines.select("*", F.explode(F.array(parsed)).alias("_records"))
    alone = F.coalesce((F.size("_records") == 2) & (F.get("_records", F.lit(1))["_mark"] == mark), F.lit(False))
    return rows.withColumn("_record", F.when(alone, F.get("_records", F.lit(0)))).drop("_records")


def _typed(line: Column, field: T.StructField, options: dict) -> Column:
    """A field of ``_record`` as its type; NULL when the value does not fit."""
    value, kind = F.col("_record")[field.name], field.dataType
    if isinstance(kind, T.StringType):
        # A list or an object also comes as text. Only for what looks like one, the value's own kind is looked up.
        variant = F.from_json(line, f"`{field.name}` variant", options)[field.name]
        if field.name in schemas.RAW_FIELDS:
            return value
        return F.when(~value.rlike(r"^[\[{]") | (F.schema_of_variant(variant) == "STRING"), value)
    if isinstance(kind, T.DoubleType):
        return F.when(value.rlike(NUMBER) | value.isin(*NOT_FINITE), F.btrim(value, F.lit('"')).try_cast(kind))
    if isinstance(kind, T.LongType):
        return F.when(value.rlike(r"^\s*-?\d+\s*$"), value.try_cast(kind))
    return F.from_json(value, kind)


def _record_fields(schema: T.StructType, line_col: str, options: dict) -> list[Column]:
    return [_typed(F.col(line_col), f, options).alias(f.name) for f in schema.fields]


def parse_product_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Product records of the lines that parse under the lenient rules.

    One row per line that is one JSON object, with the ``keep`` columns and the nine product
    fields. A value that does not fit its type (a text price, a category list
    without paths) is NULL and the row is kept. No dedup and no other filter.
    """
    parsed = _parse(lines, line_col, schemas.PRODUCT_RECORD, LENIENT_OPTIONS)
    return parsed.where(F.col("_record").isNotNull()).select(*keep, *_record_fields(schemas.PRODUCT_RECORD, line_col, LENIENT_OPTIONS))


# Reasons given for quarantined product lines.
UNPARSEABLE = "unparseable"
NO_KEY = "no_key"


def product_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that give no keyed product record, with the reason.

    ``unparseable`` when the line is not one JSON object under the lenient
    rules, ``no_key`` when it parses but ``asin`` is NULL or absent. The other
    columns of the line are passed through unchanged.
    """
    parsed = _parse(lines, line_col, schemas.PRODUCT_RECORD, LENIENT_OPTIONS)
    reason = F.when(F.col("_record").isNull(), F.lit(UNPARSEABLE)).when(
        F.col("_record")["asin"].isNull(), F.lit(NO_KEY)
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("_record")
    )


def parse_review_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "shard")) -> DataFrame:
    """Review records of the lines that are one strict JSON object.

    Fields are taken by name; absent fields are NULL and unknown ones ignored.
    Numeric text becomes its number; any other value that does not fit its
    field's type is NULL and the row is kept.
    """
    parsed = _parse(lines, line_col, schemas.REVIEW_RECORD, STRICT_OPTIONS)
    return parsed.where(F.col("_record").isNotNull()).select(*keep, *_record_fields(schemas.REVIEW_RECORD, line_col, STRICT_OPTIONS))


def review_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines of a review drop that are not one strict JSON object, unchanged."""
    parsed = _parse(lines, line_col, schemas.REVIEW_RECORD, STRICT_OPTIONS)
    return parsed.where(F.col("_record").isNull()).drop("_record")


def read_json_inferred(lines: DataFrame, line_col: str = "line", lenient: bool = False) -> DataFrame:
    """Read JSON texts of a table with a schema inferred from all of them.

    They are written as text files first, one text a line, and read by ``read_json_files``.
    """
    path = scratch_dir(lines.sparkSession, "json-lines")
    # A line break between JSON tokens is white space, as is the carriage return that replaces it.
    lines.select(F.translate(line_col, "\n", "\r").alias("line")).write.text(path)
    return read_json_files(lines.sparkSession, path, lenient)


def read_json_files(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Read files of JSON lines, plain or gzip, with a schema inferred from all lines.

    Inference is a full pass over the files; the parse is a second pass.
    ``lenient`` accepts single quotes and any backslash escape. Corrupt lines
    appear in ``_corrupt_record``.
    """
    reader = spark.read.option("lineSep", "\n")
    if lenient:
        reader = reader.options(allowSingleQuotes="true", allowBackslashEscapingAnyCharacter="true")
    return reader.json(path)


def _json_kind(variant_type: Column) -> Column:
    """JSON kind of a value from its variant type name."""
    return (
        F.when(variant_type.startswith("OBJECT"), F.lit("object"))
        .when(variant_type.startswith("ARRAY"), F.lit("array"))
        .when(variant_type == "STRING", F.lit("string"))
        .when(variant_type == "BOOLEAN", F.lit("boolean"))
        .when(variant_type == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _kind_of_text(value: Column) -> Column:
    """JSON kind of a value by its look."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value.startswith("{"), F.lit("object"))
        .when(value.startswith("["), F.lit("array"))
        .when(value.isin("true", "false"), F.lit("boolean"))
        .when(value.rlike(NUMBER), F.lit("number"))
        .otherwise(F.lit("string"))
    )


def json_field_profile(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count lines per top-level (field, kind) of strict JSON objects.

    ``kind`` is string, number, boolean, array, object or null by the value's
    JSON form. Lines that are not one strict JSON object, by the same test as
    ``review_line_rejects``, are counted in one row with field ``*`` and kind
    ``unparseable``. A field that a line repeats counts once for each kind. The
    counts are partial aggregates, so a field present on every line costs one
    row per task before the shuffle.

    An object inside a line that repeats a field has no variant form; the values
    of such a line are judged by their look, so text like "4.0" counts as a number.
    """
    parsed = _parse(lines.select(line_col), line_col, schemas.REVIEW_RECORD, STRICT_OPTIONS)
    line = F.when(F.col("_record").isNotNull(), F.col(line_col))

    def kinds(value_type: str, kind) -> Column:
        entries = F.map_entries(F.from_json(line, f"map<string,{value_type}>", STRICT_OPTIONS))
        return F.transform(entries, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("kind")))

    exact = kinds("variant", lambda v: F.coalesce(F.when(v.isNull(), F.lit("null")), _json_kind(F.schema_of_variant(v))))
    bad = F.array(F.struct(F.lit("*").alias("field"), F.lit(UNPARSEABLE).alias("kind")))
    found = F.when(line.isNull(), bad).otherwise(F.coalesce(exact, kinds("string", _kind_of_text)))
    counts = parsed.select(F.inline(F.array_distinct(found))).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("lines"))
    # The row of unparseable lines is there even if none is.
    none = lines.sparkSession.range(1).select(F.lit("*").alias("field"), F.lit(UNPARSEABLE).alias("kind"), F.lit(0).cast("long").alias("lines"))
    return counts.unionByName(none).groupBy("field", "kind").agg(F.sum("lines").alias("lines"))
