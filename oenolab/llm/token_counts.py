"""Token counts with a digest cache: a text that was ever counted is not encoded again."""

from __future__ import annotations

import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.llm.inputs import read_documents, text_or_empty, tokenizer_file
from oenolab.llm.tokens import JsonTokenizer, PieceTokenizer, TextEncoder, slices
from oenolab.session import fresh_dir, path_exists

CONTEXT_TOKENS = 4096


@cache
def _encoder(path: str, spaced: bool) -> TextEncoder:
    """One per Python worker, so that its memo serves all tasks that the worker runs."""
    return TextEncoder(PieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path, spaced))


def tokenizer_version(path: str, spaced: bool = True) -> str:
    """Digest of all that decides a count besides the text: the vocabulary file and how it is applied."""
    return hashlib.sha256(Path(path).read_bytes() + bytes([spaced])).hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache_path: str, spaced: bool = True) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``tokenizer`` is a sentencepiece ``.model`` or a ``.json`` of the tokenizers library (see
    ``JsonTokenizer`` for ``spaced``); every executor must find it at that path. ``cache_path`` is a
    folder of Parquet files with the counts of earlier runs, by content and tokenizer digest. Only
    distinct texts that it lacks are encoded; their counts are appended to it. NULL counts as empty
    text, with 0 tokens. Repeated rows stay, and other columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer, spaced)
    texts = docs.select("doc_id", text_or_empty().alias("content"))
    digest = F.unhex(F.sha2("content", 256)).alias("digest")

    def stored() -> DataFrame:
        counts = spark.read.schema("digest binary, n_tokens bigint, version string").parquet(cache_path)
        # two runs at once may both have added a text
        return counts.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches):
        encoder = _encoder(tokenizer, spaced)
        for batch in batches:
            ends = [np.diff(encoder.encode(part).ends, prepend=0) for _, part in slices(batch.column("content"))]
            counts = pa.array(np.concatenate(ends or [np.empty(0)]).astype("int64"))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    misses = texts.select(digest, "content").distinct()
    if path_exists(spark, cache_path):
        misses = misses.join(stored().select("digest"), "digest", "left_anti")
    (
        misses.mapInArrow(encode, "digest binary, n_tokens bigint")
        .withColumn("version", F.lit(version))
        .write.mode("append")
        .parquet(cache_path)
    )
    keyed = texts.select("doc_id", F.octet_length("content").cast("long").alias("n_bytes"), digest)
    return keyed.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context window.

    The cache starts empty, so each run counts all texts. Pass a lasting ``cache_path`` to
    ``count_tokens`` to keep counts between runs.
    """
    counts = count_tokens(
        read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), fresh_dir(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
