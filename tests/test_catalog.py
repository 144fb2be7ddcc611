"""Catalog registration of landed text and published Parquet tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import as_bag
from oenolab.plans import setup
from oenolab.schema import HEADER_LINE
from oenolab.sources import catalog
from oenolab.sources.delimited import parse_lines, read_delimited
from oenolab.sources.tables import TASTING_LINES, WINE_SAMPLES, read_table


def test_text_table_matches_the_line_parser(spark, tables):
    lines = read_table(spark, tables, TASTING_LINES)
    landing = os.path.join(tempfile.mkdtemp(prefix="oenolab-landing-"), "lines")
    lines.select(F.concat(F.col("line_id").cast("string"), F.lit(";"), F.col("line")).alias("value")).write.text(landing)
    first = setup.register_labelled_text_table(spark, landing).collect()
    second = setup.register_labelled_text_table(spark, landing).collect()
    want = parse_lines(lines).drop("source_file", "line_no").collect()
    assert as_bag(first) == as_bag(want)
    assert as_bag(second) == as_bag(first)


def test_published_table_replaces_earlier_output(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="oenolab-publish-"), "unlabelled")
    n = read_table(spark, tables, WINE_SAMPLES).count()
    assert setup.publish_unlabelled_table(spark, tables, out).count() == n
    again = setup.publish_unlabelled_table(spark, tables, out)
    assert again.count() == n
    assert catalog.scan_table(spark, setup.UNLABELLED_TABLE).count() == n


def test_missing_location_raises(spark):
    with pytest.raises(FileNotFoundError):
        catalog.register_text_table(spark, "nowhere_lines", "/nonexistent/landing")


def test_published_lines_are_the_parsed_records(spark):
    """Lines made up for this test: a header, an empty line, odd numbers, a stray quote, short and very wide lines."""
    good = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56"
    rows = ["1;2", HEADER_LINE.upper(), "", f"{good};11d;Poor", f'{good};9.4;"Poor', f"{good};9.4;Poor;" + ";" * 30_000, f"{good};9.4;Excellent\r", f"{good};nan;"]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")
    landing = os.path.join(tempfile.mkdtemp(prefix="oenolab-landing-"), "lines")
    lines.select(F.concat_ws(";", "line_id", "line").alias("value")).write.text(landing)
    setup.register_labelled_text_table(spark, landing, "odd_lines")
    found = spark.table("odd_lines").collect()
    assert as_bag(found) == as_bag(parse_lines(lines, keep=("line_id",)).collect())
    assert {x.line_id: (x.alcohol, x.quality) for x in found} == {
        0: (None, None), 3: (None, "Poor"), 4: (9.4, '"Poor'), 5: (9.4, "Poor"), 6: (9.4, "Excellent"), 7: (None, None)
    }
    lines.select("line").write.text(f"{landing}-files")
    assert as_bag(read_delimited(spark, f"{landing}-files").collect()) == as_bag([tuple(x)[1:] for x in found])
