"""Jobs over the landed ';'-separated lines: parsing, validation, file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenolab.functions.numbers import PLAIN_DECIMAL
from oenolab.schema import FEATURES, HEADER_LINE
from oenolab.session import fresh_dir
from oenolab.sources import delimited
from oenolab.sources.tables import TASTING_LINES, read_table, write_parquet

_TEXT_CTE = f"""
WITH t AS (
  SELECT line_id, source_file, line_no, landed_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM tasting_lines),
f AS (SELECT *, string_split(text, ';') AS fields,
             text <> '' AND lower(text) <> '{HEADER_LINE.lower()}' AS is_record FROM t),
r AS (SELECT *, CASE
        WHEN text = '' THEN 'empty'
        WHEN lower(text) = '{HEADER_LINE.lower()}' THEN 'header'
        WHEN len(fields) <> 12 THEN 'field_count'
        WHEN len(list_filter(fields[1:11], lambda x: NOT regexp_matches(x, '{PLAIN_DECIMAL}'))) > 0 THEN 'bad_number'
        WHEN fields[12] IS NULL OR fields[12] NOT IN ('Excellent', 'Poor') THEN 'bad_grade'
      END AS reason FROM f)
"""

_PARSED = ",\n       ".join(
    f"TRY_CAST(nullif(regexp_extract(fields[{i + 1}], '{PLAIN_DECIMAL}', 1), '') AS DOUBLE) AS {name}"
    for i, name in enumerate(FEATURES)
)

# One typed record per non-empty, non-header line.
PARSE_TASTING_LINES_SQL = _TEXT_CTE + f"""
SELECT line_id, source_file, line_no,
       {_PARSED},
       nullif(fields[12], '') AS quality
FROM r WHERE is_record
"""

# Malformed lines with their first problem.
FLAG_MALFORMED_LINES_SQL = _TEXT_CTE + "SELECT line_id, source_file, line_no, reason FROM r WHERE reason IS NOT NULL"

# Per-file line, record and malformed counts.
LINE_QUALITY_BY_FILE_SQL = _TEXT_CTE + """
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE is_record) AS n_records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_malformed,
       count(*) - count(*) FILTER (WHERE reason IS NOT NULL) AS n_well_formed,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM r GROUP BY source_file
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TASTING_LINES)


def parse_tasting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines read by position into the labelled schema, permissively."""
    return delimited.parse_lines(_lines(spark, tables_dir))


def parse_lines_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines split into the twelve named columns with inferred types."""
    return delimited.parse_lines_inferred_types(_lines(spark, tables_dir))


def flag_malformed_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every malformed line with its reason to a quarantine table and return it.

    The quarantine table is Parquet at ``quarantine_path`` (a fresh folder
    below the shared folder when not given), replaced on every run.
    """
    path = quarantine_path or fresh_dir(spark, "quarantine")
    write_parquet(delimited.flag_malformed_lines(_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


def line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, records, malformed and well-formed lines."""
    return delimited.line_quality_by_file(_lines(spark, tables_dir))
