"""Landed ';'-separated sample lines: permissive parsing and validation.

A landed line holds the eleven features then the grade, separated by ';',
with no header and no quoting.  Parsing is by position and permissive: a
field that is not a plain decimal becomes NULL, short lines are padded with
NULL and fields after the twelfth are ignored.  Validation is strict and
names the first problem of each malformed line.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oenolab.functions.numbers import checked_decimal, is_plain_decimal, plain_decimal
from oenolab.schema import EXCELLENT, FEATURES, HEADER_LINE, LABEL, LABELLED_TEXT_SCHEMA, POOR

_FIELDS = "_fields"
_TEXT = "_text"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_header(text: Column) -> Column:
    return F.lower(text) == F.lit(HEADER_LINE.lower())


def is_record(text: Column) -> Column:
    """A line gives a record unless it is empty or a header (after CR removal)."""
    return (text != F.lit("")) & ~is_header(text)


def _fields(text: Column) -> Column:
    return F.split(text, ";", -1)


def parsed_columns(fields: Column, number: Callable[[Column], Column] = plain_decimal) -> list[Column]:
    """The eleven features, read by ``number``, and the grade taken from split fields by position."""
    cols = [number(F.get(fields, i)).alias(name) for i, name in enumerate(FEATURES)]
    grade = F.get(fields, len(FEATURES))
    cols.append(F.nullif(grade, F.lit("")).alias(LABEL))
    return cols


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "source_file", "line_no")) -> DataFrame:
    """One typed record per non-empty, non-header line, repeats included."""
    text = strip_carriage_return(F.col(line_col))
    staged = lines.select(*keep, text.alias(_TEXT)).where(is_record(F.col(_TEXT)))
    return staged.select(*keep, *parsed_columns(_fields(F.col(_TEXT))))


def is_complete_record(text: Column) -> Column:
    """True when a line (after CR removal) gives a record fit for training.

    That is: its first eleven fields are plain decimals and its twelfth is
    exactly Excellent or Poor; later fields are ignored.  This equals
    parsing the line and then requiring every feature present and the grade
    binary, but tests the text once instead of repeating the number parsing
    inside a filter.
    """
    fields = _fields(text)
    numbers_ok = F.forall(F.slice(fields, 1, len(FEATURES)), lambda f: is_plain_decimal(f))
    grade_ok = F.coalesce(F.get(fields, len(FEATURES)).isin(EXCELLENT, POOR), F.lit(False))
    return (F.size(fields) > F.lit(len(FEATURES))) & numbers_ok & grade_ok


def parse_complete_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "source_file", "line_no")) -> DataFrame:
    """The typed records of lines graded Excellent or Poor with all eleven features present."""
    text = strip_carriage_return(F.col(line_col))
    staged = lines.select(*keep, text.alias(_TEXT)).where(is_complete_record(F.col(_TEXT)))
    # a column of its own, so that each line is split once for all its numbers
    staged = staged.select(*keep, _fields(F.col(_TEXT)).alias(_FIELDS))
    return staged.select(*keep, *parsed_columns(F.col(_FIELDS), checked_decimal))


def malformed_reason(text: Column) -> Column:
    """The first problem of a line (after CR removal), NULL for a good record.

    In order: ``empty``, ``header``, ``field_count`` (not exactly twelve
    fields), ``bad_number`` (one of the first eleven is not a plain decimal),
    ``bad_grade`` (the twelfth is not exactly Excellent or Poor).
    """
    fields = _fields(text)
    numbers_ok = F.forall(F.slice(fields, 1, len(FEATURES)), lambda f: is_plain_decimal(f))
    grade = F.get(fields, len(FEATURES))
    return (
        F.when(text == F.lit(""), F.lit("empty"))
        .when(is_header(text), F.lit("header"))
        .when(F.size(fields) != F.lit(len(FEATURES) + 1), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~F.coalesce(grade.isin(EXCELLENT, POOR), F.lit(False)), F.lit("bad_grade"))
    )


def flag_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with ``line_id, source_file, line_no, reason``."""
    reason = malformed_reason(strip_carriage_return(F.col("line")))
    return (
        lines.select("line_id", "source_file", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def line_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, records, malformed and well-formed lines, landing span.

    One pass with a partial aggregate per file, so a file that holds a large
    share of all lines is combined map-side before the shuffle.
    """
    text = strip_carriage_return(F.col("line"))
    reason = malformed_reason(text)
    return (
        lines.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(is_record(text)).alias("n_records"),
            F.count_if(reason.isNotNull()).alias("n_malformed"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select(
            "source_file",
            "n_lines",
            "n_records",
            "n_malformed",
            (F.col("n_lines") - F.col("n_malformed")).alias("n_well_formed"),
            "first_landed_at",
            "last_landed_at",
        )
    )


def _read_fields(spark, path: str, names: list[str], sep: str) -> DataFrame:
    """The fields of each line of text files, without empty lines and headers (the names in any case)."""
    text = strip_carriage_return(F.col("value"))
    lines = spark.read.text(path, lineSep="\n").select(text.alias(_TEXT))
    header = sep.join(names).lower()
    lines = lines.where((F.col(_TEXT) != "") & (F.lower(_TEXT) != F.lit(header)))
    return lines.select(F.split(_TEXT, re.escape(sep), -1).alias(_FIELDS))


def _typed(field: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.nullif(field, F.lit(""))
    if isinstance(kind, T.DoubleType):
        return plain_decimal(field)
    return F.trim(field).try_cast(kind)


def read_delimited(spark, path: str, schema: T.StructType | str = LABELLED_TEXT_SCHEMA, sep: str = ";") -> DataFrame:
    """Read delimited text files by position into a declared schema, as :func:`parse_lines` reads landed lines.

    An unparsable or empty field becomes NULL, short lines are padded and extra fields are ignored, however
    many there are. Quotes are text like any other.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = _read_fields(spark, path, fields.names, sep)
    return rows.select(*(_typed(F.get(_FIELDS, i), x.dataType).alias(x.name) for i, x in enumerate(fields)))


def read_delimited_inferred(spark, path: str, names: list[str] | None = None, sep: str = ";") -> DataFrame:
    """Read delimited text files with given column names and types inferred from all values.

    Inference needs an extra pass; declare a schema with :func:`read_delimited` for production jobs.
    """
    names = list(names or (*FEATURES, LABEL))
    rows = _read_fields(spark, path, names, sep)
    return _with_inferred_types(rows.select(*(F.nullif(F.trim(F.get(_FIELDS, i)), F.lit("")).alias(x) for i, x in enumerate(names))), names)


_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def parse_lines_inferred_types(lines: DataFrame, names: tuple[str, ...] = (*FEATURES, LABEL)) -> DataFrame:
    """Split landed lines into named columns and infer each column's type.

    Empty and header lines are skipped.  A column whose present fields are
    all integers becomes bigint, one whose fields all read as numbers
    (``nan`` and ``inf`` included, as a data-frame library reads them)
    becomes double, and any other column stays text.  Missing and empty
    fields are NULL.  Inference is one distributed aggregate whose result
    is a handful of booleans, so no rows reach the driver.
    """
    text = strip_carriage_return(F.col("line"))
    fields = _fields(F.col(_TEXT))
    staged = lines.select("line_id", text.alias(_TEXT)).where(is_record(F.col(_TEXT)))
    raw = staged.select(
        "line_id",
        *[F.nullif(F.trim(F.get(fields, i)), F.lit("")).alias(name) for i, name in enumerate(names)],
    )
    return _with_inferred_types(raw, names)


def _with_inferred_types(raw: DataFrame, names) -> DataFrame:
    """The text columns ``names`` of ``raw`` as bigint, double or text, whichever fits all present values."""
    checks = []
    for name in names:
        c = F.col(name)
        checks.append(F.coalesce(F.bool_and(F.when(c.isNotNull(), c.rlike(_INTEGER))), F.lit(False)).alias(f"{name}__int"))
        checks.append(F.coalesce(F.bool_and(F.when(c.isNotNull(), c.try_cast("double").isNotNull())), F.lit(False)).alias(f"{name}__num"))
    verdict = raw.agg(*checks).first()
    typed = [F.col(x) for x in raw.columns if x not in names]
    for name in names:
        if verdict[f"{name}__int"]:
            typed.append(F.col(name).try_cast("bigint").alias(name))
        elif verdict[f"{name}__num"]:
            typed.append(F.col(name).try_cast("double").alias(name))
        else:
            typed.append(F.col(name))
    return raw.select(*typed)
