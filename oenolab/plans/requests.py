"""Jobs over scoring requests: payload parsing and per-client error counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.functions.numbers import PLAIN_DECIMAL
from oenolab.operators.ranking import selected_quantiles
from oenolab.schema import FEATURES
from oenolab.session import checkpointed
from oenolab.sources import requests
from oenolab.sources.tables import SCORE_REQUESTS, read_table

_N = len(FEATURES)

# Request-level error text and feature string, with the same order of checks as the parser.
_REQUEST_CTE = f"""
WITH req AS (SELECT request_id, any_value(client_ref) AS client_ref, any_value(payload) AS payload,
                    count(*) AS deliveries
             FROM score_requests GROUP BY request_id),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM req),
t AS (SELECT *, json_type(doc, '$.feature') AS ftype,
             CASE WHEN json_type(doc, '$.feature') = 'VARCHAR' THEN json_extract_string(doc, '$.feature') END AS text
      FROM j),
k AS (SELECT *, string_split(text, ';') AS tokens FROM t),
e AS (SELECT *, CASE
        WHEN payload IS NULL THEN 'payload is missing'
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'payload is not a JSON object'
        WHEN ftype IS NULL THEN 'key ''feature'' is missing'
        WHEN ftype <> 'VARCHAR' THEN 'key ''feature'' does not hold a string'
        WHEN len(tokens) < {_N} THEN 'expected {_N} values, got ' || len(tokens)
        WHEN list_position(list_transform(tokens[1:{_N}], lambda x: NOT regexp_matches(x, '{PLAIN_DECIMAL}')), true) > 0
          THEN 'value ' || list_position(list_transform(tokens[1:{_N}], lambda x: NOT regexp_matches(x, '{PLAIN_DECIMAL}')), true) || ' is not a plain number'
      END AS error FROM k)
"""

_FEATURES = ",\n       ".join(
    f"CASE WHEN error IS NULL THEN TRY_CAST(nullif(regexp_extract(tokens[{i + 1}], '{PLAIN_DECIMAL}', 1), '') AS DOUBLE) END AS {f}"
    for i, f in enumerate(FEATURES)
)

# Eleven features and the error text per request.
PARSE_REQUEST_FEATURES_SQL = _REQUEST_CTE + f"""
SELECT request_id,
       {_FEATURES},
       error
FROM e
"""

# Requests, deliveries and invalid requests per client.
REQUEST_ERRORS_BY_CLIENT_SQL = _REQUEST_CTE + """
SELECT client_ref, count(*) AS n_requests, CAST(sum(deliveries) AS BIGINT) AS n_deliveries,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_invalid,
       count(*) FILTER (WHERE error IS NOT NULL) / count(*) AS invalid_share
FROM e GROUP BY client_ref
"""

# Per client, over distinct requests: requests, those received over an hour after sending, delays.
REQUEST_DELAY_BY_CLIENT_SQL = """
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
d AS (SELECT client_ref, epoch_us(received_at) - epoch_us(sent_at) AS delay_us FROM r)
SELECT client_ref, count(*) AS n_requests, count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       avg(delay_us) / 1000000.0 AS mean_delay_s, max(delay_us) / 1000000.0 AS max_delay_s
FROM d GROUP BY client_ref
"""

# Per client, over distinct requests: the median and 95th percentile of the delay.
REQUEST_DELAY_QUANTILES_SQL = """
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
d AS (SELECT client_ref, CAST(epoch_us(received_at) - epoch_us(sent_at) AS DOUBLE) AS delay_us FROM r)
SELECT client_ref, count(*) AS n_requests, quantile_cont(delay_us, 0.5) / 1000000 AS median_delay_s,
       quantile_cont(delay_us, 0.95) / 1000000 AS p95_delay_s
FROM d GROUP BY client_ref
"""

LATE_AFTER_SECONDS = 3600.0
DELAY_QUANTILES = {"median_delay_s": 0.5, "p95_delay_s": 0.95}


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORE_REQUESTS)


def parse_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request: the eleven features, or NULLs and an error text."""
    return requests.parse_request_features(_requests(spark, tables_dir))


def requests_with_deliveries(raw: DataFrame) -> DataFrame:
    """One row per request id with its delivery count; copies collapse map-side."""
    return raw.groupBy("request_id").agg(
        F.any_value("client_ref").alias("client_ref"),
        F.any_value("sent_at").alias("sent_at"),
        F.any_value("payload").alias("payload"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def request_errors(raw: DataFrame, key: str) -> DataFrame:
    """Per ``key``: distinct requests, deliveries and requests that cannot be scored."""
    per_request = requests_with_deliveries(raw)
    parts = requests.with_request_parts(per_request, keep=(key, "deliveries"))
    return (
        parts.select(key, "deliveries", F.col("error").isNotNull().alias("_invalid"))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum("deliveries").alias("n_deliveries"),
            F.count_if("_invalid").alias("n_invalid"),
        )
    )


def request_errors_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, deliveries, invalid requests and their share."""
    counts = request_errors(_requests(spark, tables_dir), "client_ref")
    return counts.select(
        "client_ref", "n_requests", "n_deliveries", "n_invalid",
        (F.col("n_invalid") / F.col("n_requests")).alias("invalid_share"),
    )


def _delays(raw: DataFrame, key: str) -> DataFrame:
    """``key`` and the delay in microseconds of every distinct request."""
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))
    return requests.one_row_per_request(raw).select(key, delay_us.alias("_delay_us"))


def request_delays(raw: DataFrame, key: str = "client_ref", late_after_s: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per ``key``, over distinct requests: requests, late ones, mean and longest delay in seconds.

    The delay runs from the client's sending time to receipt.  Deliveries
    of one request are identical copies, so each request counts once; the
    per-key aggregate combines map-side, so a client sending a large share
    of the requests reaches the shuffle as one buffer per task.
    """
    # Whole microseconds are summed exactly; seconds come after the aggregate.
    per_request = _delays(raw, key)
    micros = F.lit(1_000_000.0)
    return per_request.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("_delay_us") > F.lit(int(late_after_s * 1_000_000))).alias("n_late"),
        (F.avg("_delay_us") / micros).alias("mean_delay_s"),
        (F.max("_delay_us") / micros).alias("max_delay_s"),
    )


def request_delay_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: distinct requests, those received over an hour late, mean and longest delay."""
    return request_delays(_requests(spark, tables_dir), "client_ref")


def request_delay_quantiles(raw: DataFrame, key: str = "client_ref") -> DataFrame:
    """Per ``key``, over distinct requests: requests, and the exact median and 95th percentile of the delay in seconds.

    Clocks that run ahead give negative delays, which count like others.
    """
    found = selected_quantiles(checkpointed(_delays(raw, key)), [key], "_delay_us", DELAY_QUANTILES)
    return found.select(key, F.col("n").alias("n_requests"), *((F.col(x) / 1_000_000.0).alias(x) for x in DELAY_QUANTILES))


def request_delay_quantiles_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: distinct requests, and the median and 95th percentile of their delay."""
    return request_delay_quantiles(_requests(spark, tables_dir), "client_ref")
