"""The exploration job: counts, cleaning and the profile numbers behind the plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.functions.grades import is_valid_grade
from oenolab.operators import counting, profile, sampling
from oenolab.plans.lines import PARSE_TASTING_LINES_SQL
from oenolab.schema import PAIR_FEATURES
from oenolab.session import fresh_dir
from oenolab.sources.delimited import parse_lines
from oenolab.sources.tables import TASTING_LINES, read_table, write_parquet

# Record and class totals of the landed lines.
EXPLORE_COUNTS_SQL = (
    "SELECT count(*) AS n_records, count(*) FILTER (WHERE quality IS NOT NULL AND quality <> '1') AS n_valid, "
    "count(*) FILTER (WHERE quality = 'Excellent') AS n_excellent, count(*) FILTER (WHERE quality = 'Poor') AS n_poor "
    "FROM (" + PARSE_TASTING_LINES_SQL + ")"
)

SAMPLE_FRACTION = 0.5
SAMPLE_SEED = 83


def explore_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Count records and grades, then profile a seeded half sample of the valid ones.

    Writes under ``output_dir``: ``label_counts`` (rows per raw grade, NULL
    included), ``alcohol_histogram``, ``alcohol_box_stats`` and
    ``pair_bin_counts`` (all on the sample).  Returns one row of class
    totals: records, valid records, Excellent and Poor records.
    """
    spark = records.sparkSession
    write_parquet(counting.label_counts(spark, records, view="wine_records"), f"{output_dir}/label_counts")
    valid = records.where(is_valid_grade(F.col("quality")))
    half = sampling.bernoulli_sample(valid, SAMPLE_FRACTION, SAMPLE_SEED, key="line_id")
    write_parquet(profile.feature_histograms(half, ["alcohol"]), f"{output_dir}/alcohol_histogram")
    write_parquet(profile.box_stats_by_class(half, ["alcohol"]), f"{output_dir}/alcohol_box_stats")
    write_parquet(profile.pair_bin_counts(half, PAIR_FEATURES), f"{output_dir}/pair_bin_counts")
    return counting.class_counts_from_records(records)


def explore_wine_quality(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Explore the landed lines; profile tables go to ``output_dir``."""
    records = parse_lines(read_table(spark, tables_dir, TASTING_LINES))
    return explore_records(records, output_dir or fresh_dir(spark, "explore"))
