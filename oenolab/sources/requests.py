"""Scoring requests: JSON payloads holding a ';'-separated feature string.

A request is ``{"feature": "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4"}``.
Tokens after the eleventh (such as a grade) are ignored.  A bad request is
kept as a row with NULL features and an ``error`` text instead of failing
the job, so one malformed payload never stops a table of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oenolab.functions.numbers import checked_decimal, is_plain_decimal
from oenolab.schema import FEATURES

_N = len(FEATURES)


_DOC = "_doc"
_TOKENS = "_tokens"


#: Follows the payload in a JSON list. Text after a complete payload ends the list early, lengthens it or breaks it.
_LAST = ',{"feature":"last"}]'


def _parsed(payload: Column) -> Column:
    """A list of two objects if the payload is one JSON value that is an object or null. Only the key 'feature' is read."""
    return F.from_json(F.concat(F.lit("["), payload, F.lit(_LAST)), "array<struct<feature:variant>>", {"allowSingleQuotes": "false"})


def _feature_text(doc: Column) -> Column:
    """The string under the key 'feature' in what :func:`_parsed` made of a payload."""
    return F.try_variant_get(F.get(doc, 0)["feature"], "$", "string")


def _error(payload: Column, doc: Column, tokens: Column) -> Column:
    """What is wrong with a payload, given what :func:`_parsed` made of it and the tokens of its feature text."""
    value = F.get(doc, 0)["feature"]
    first = F.slice(tokens, 1, _N)
    bad_pos = F.array_position(F.transform(first, lambda t: ~is_plain_decimal(t)), F.lit(True))
    return (
        F.when(payload.isNull(), F.lit("payload is missing"))
        .when(doc.isNull() | (F.size(doc) != 2) | F.get(doc, 0).isNull(), F.lit("payload is not a JSON object"))
        .when(value.isNull(), F.lit("key 'feature' is missing"))
        .when(F.schema_of_variant(value) != F.lit("STRING"), F.lit("key 'feature' does not hold a string"))
        .when(F.size(tokens) < F.lit(_N), F.concat(F.lit(f"expected {_N} values, got "), F.size(tokens).cast("string")))
        .when(bad_pos > 0, F.concat(F.lit("value "), bad_pos.cast("string"), F.lit(" is not a plain number")))
    )


def request_error(payload: Column) -> tuple[Column, Column]:
    """Return ``(feature_text, error)`` for a JSON payload column.

    ``error`` is NULL exactly when the payload is a JSON object whose key
    ``feature`` (exact case) holds a string of at least eleven
    ';'-separated tokens, the first eleven being plain decimals.  To use
    both parts of many rows, prefer :func:`with_request_parts`, which
    parses each payload once.
    """
    doc = _parsed(payload)
    text = _feature_text(doc)
    return text, _error(payload, doc, F.split(text, ";", -1))


def with_request_parts(requests: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """``keep`` columns plus ``_tokens`` of the feature text and ``error``, each payload parsed and split once.

    The parse, the split and the checks are separate projections, so the
    optimizer keeps the parsed document and its tokens as columns instead of
    repeating the work inside every check that refers to them.
    """
    parsed = requests.select(*keep, F.col(payload_col).alias("_payload"), _parsed(F.col(payload_col)).alias(_DOC))
    parsed = parsed.select("*", F.split(_feature_text(F.col(_DOC)), ";", -1).alias(_TOKENS))
    return parsed.select(*keep, _TOKENS, _error(F.col("_payload"), F.col(_DOC), F.col(_TOKENS)).alias("error"))


def parse_request_payloads(requests: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Eleven named doubles and ``error`` per request row (no de-duplication)."""
    parts = with_request_parts(requests, payload_col, keep)
    ok = F.col("error").isNull()
    feats = [F.when(ok, checked_decimal(F.get(_TOKENS, i))).alias(name) for i, name in enumerate(FEATURES)]
    return parts.select(*keep, *feats, "error")


def one_row_per_request(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Keep one delivery per request id; deliveries of an id are identical copies.

    ``dropDuplicates`` runs as a partial plus final aggregate on the id, so
    repeated deliveries collapse map-side before the shuffle.
    """
    return requests.dropDuplicates([key])


def parse_request_features(requests: DataFrame) -> DataFrame:
    """One row per request id: the eleven features and ``error``."""
    return parse_request_payloads(one_row_per_request(requests))
