"""Quality scores from compression: text compresses better with a dictionary of its own kind."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from oenolab.llm.inputs import read_documents, stored
from oenolab.sources.tables import read_table

#: Labelled rows of each class that a model is fitted on at most.
FIT_ROWS = 3000
#: Pieces of a long text that a dictionary learns from, spread over the whole text, and the characters of each.
PIECES, PIECE_CHARS = 6, 1000
DICTIONARY_BYTES = 32_768
#: Bytes compressed at once. Short pieces keep the dictionaries' share of the result high in long texts.
PIECE_BYTES = 1024
#: Documents with at least this score are kept.
KEEP_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights that turn compressed sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _own_lines(*classes: list[str]) -> list[list[str]]:
    """The texts without the lines that both classes have, which say nothing about quality."""
    shared = set.intersection(*({line for text in x for line in text.split("\n")} for x in classes))
    return [["\n".join(line for line in text.split("\n") if line not in shared) for text in x] for x in classes]


def _dictionary(texts: list[str]) -> bytes:
    samples = [x.encode() for x in texts if x]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples for training: their own text serves
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


@cache
def _compressors(good: bytes, bad: bytes) -> list:
    out = []
    for data in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=1)
        out.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        )
    return out


def size_features(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised difference of its two compressed sizes, and how far it compresses at all."""
    as_good, as_bad = (x.compress for x in _compressors(good, bad))
    sizes = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode()
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes[i] = len(data), sum(map(len, map(as_good, pieces))), sum(map(len, map(as_bad, pieces)))
    raw, g, b = sizes.T
    difference = (b - g) / np.maximum(b + g, 1)
    ratio = np.log((b + g + 1) / (2 * raw + 1))
    return np.column_stack([np.ones(len(texts)), 10 * difference, ratio, 10 * difference * ratio, ratio**2])


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method with a little shrinkage."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def _spread(text: Column) -> Column:
    """The whole text, or pieces from its beginning to its end if it is long."""
    step = (F.length(text) - PIECE_CHARS) / (PIECES - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(PIECE_CHARS)))
    return F.when(F.length(text) <= PIECES * PIECE_CHARS, text).otherwise(F.array_join(pieces, "\n"))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    Of each class, the ``FIT_ROWS`` rows with the smallest hash of their id are used, half of them for
    the dictionaries and half, with their whole texts, for the weights. Ids with both labels and NULL labels are
    left out. None if a class lacks texts for either half.
    """
    single = labels.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most"))
    single = single.where("label = most").select("doc_id", "label").withColumn("turn", F.xxhash64("doc_id"))
    chosen = [single.where(F.col("label") == x).orderBy("turn").limit(FIT_ROWS) for x in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * FIT_ROWS
    rows = docs.select("doc_id", "text").join(ids, "doc_id").where("text <> ''").select("label", "turn", "text")
    rows = stored(rows, "labelled-texts")
    half = F.pmod("turn", F.lit(2))
    samples = rows.where(half == 0).select("label", "turn", _spread(F.col("text")).alias("text")).collect()
    samples = [[x.text for x in sorted(samples, key=lambda x: (x.turn, x.text)) if x.label == label] for label in (0, 1)]
    if not all(samples):
        return None
    bad, good = (_dictionary(x) for x in _own_lines(*samples))

    def measure(batches):
        for batch in batches:
            x = size_features(batch.column("text").to_pylist(), good, bad)
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(x.tolist(), pa.list_(pa.float64()))], ["label", "x"])

    measured = rows.where(half == 1).select("label", "text").mapInArrow(measure, "label int, x array<double>").collect()
    y = np.array([x.label for x in measured], dtype=float)
    if len(set(y)) < 2:
        return None
    order = sorted(range(len(y)), key=lambda i: (y[i], measured[i].x))  # the same sums on any cluster
    return QualityModel(good, bad, _calibrate(np.array([measured[i].x for i in order]), y[order]))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability that the whole text is good.

    NULL and empty texts score 0: they hold nothing to keep. Without a model every other text scores 1.
    A column that is already named ``score`` is replaced.
    """

    def score(batches):
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            if model:
                x = size_features(texts, model.good, model.bad)
                p = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            else:
                p = np.ones(len(texts))
            p[[i for i, t in enumerate(texts) if not t]] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def _held_out():
    """Ids that are never learned from, so that scores can be tested on them."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels").where(~_held_out()))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
