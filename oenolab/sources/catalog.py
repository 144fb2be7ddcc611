"""Catalog tables over files: register, replace and scan.

Registrations are external: the catalog entry points at a folder, and
dropping it leaves the files in place.  ``USING csv`` / ``USING parquet``
tables need no Hive metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenolab.session import path_exists


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a registration if it exists; the files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_text_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the text files at ``location`` as external table ``name``: one column ``value``, one row a line.

    An earlier registration of the same name is dropped first (its files stay).
    Raises ``FileNotFoundError`` when the location does not exist.
    """
    if not path_exists(spark, location):
        raise FileNotFoundError(f"landing location {location!r} does not exist; nothing to register as {name}")
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {name} (value STRING) USING text OPTIONS ('lineSep' '\\n') LOCATION '{_quote_path(location)}'")
    return spark.table(name)


def register_parquet_table(spark: SparkSession, name: str, location: str, columns_ddl: str | None = None) -> DataFrame:
    """Register a Parquet folder as external table ``name``, replacing an earlier registration."""
    if not path_exists(spark, location):
        raise FileNotFoundError(f"Parquet location {location!r} does not exist; nothing to register as {name}")
    drop_table(spark, name)
    cols = f"({columns_ddl}) " if columns_ddl else ""
    spark.sql(f"CREATE TABLE {name} {cols}USING parquet LOCATION '{_quote_path(location)}'")
    return spark.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table."""
    return spark.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Name ``df`` as a session view and run ``query`` against it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)
