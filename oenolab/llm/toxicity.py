"""Toxicity scores: boosted trees over a few dense features of a text, calibrated to probabilities.

The features count insults, how close they come to words for the reader, and marks of shouting and of
disguised words. The insults are learned as well: beginnings of words that toxic texts have and others
don't, so that endings make no difference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from oenolab.llm.inputs import read_documents, stored
from oenolab.llm.tokens import slices
from oenolab.llm.words import ALPHANUMERIC, SLICE_BYTES, byte_values, mixed, text_bytes
from oenolab.sources.tables import read_table

#: Labelled rows of each class that a model is fitted on at most: 0 for other texts, 1 for toxic ones.
FIT_ROWS = {0: 8000, 1: 4000}
#: Bytes at the beginning of a word that may mark an insult, besides the whole word.
BEGINNINGS = (4, 5, 6, 7)
#: Texts that hold an insult at least, and how clearly their labels differ from others' (likelihood ratio statistic).
SUPPORT, CLEAR = 4, 25.0
#: Words for the reader in English, German, Spanish and French, and how many words away they count.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch euer tú te ti tu usted ustedes vosotros vous votre vos toi".split()
NEAR = 5
TREES, DEPTH, STEP = 20, 3, 0.3
#: Texts with at least this score count as toxic.
TOXIC_SCORE = 0.5

FEATURES = ["words", "insults", "insult_rate", "insult_weight", "near_reader", "capitals", "punctuation", "shouting", "disguised", "stretched"]

VALUES = byte_values(ALPHANUMERIC)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _STEP, dtype=np.uint64))
_LETTER = np.array([x >= 128 or chr(x).isalpha() for x in range(256)])
_DISGUISE = np.array([x < 128 and chr(x) in "0123456789@$*!" for x in range(256)])
_CAPITAL = np.array([65 <= x <= 90 for x in range(256)])
_MARK = np.array([32 < x < 127 and not chr(x).isalnum() for x in range(256)])
_SHOUT = np.array([x < 128 and chr(x) in "!?" for x in range(256)])


@dataclass
class Words:
    """The words of some texts in a row: hashes of each whole word and of its beginnings, and where each text's end."""

    whole: np.ndarray
    beginnings: list[np.ndarray]
    ends: np.ndarray


def _words(data: np.ndarray, text_ends: np.ndarray) -> Words:
    """Beginnings of shorter words are those words."""
    inside = np.append(VALUES[data] != 0, False)
    cut = np.zeros(len(inside), dtype=bool)
    cut[text_ends] = True  # no word spans two texts
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:]
    stops = ~inside | cut
    at = np.flatnonzero(starts)
    stops = np.flatnonzero(stops)
    end = stops[np.searchsorted(stops, at, side="right")]
    place = np.arange(len(data)) - np.repeat(np.append(0, at), np.diff(np.concatenate([[0], at, [len(data)]])))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[data] * _POWERS[place & (len(_POWERS) - 1)], dtype=np.uint64)])
    hashes = [mixed(sums[np.minimum(at + k, end)] - sums[at]) for k in BEGINNINGS]
    return Words(mixed(sums[end] - sums[at]), hashes, np.searchsorted(at, text_ends))


def _hash_of(words: list[str]) -> np.ndarray:
    return np.sort(_words(*text_bytes(pa.array(words))).whole)


_READER = _hash_of(SECOND_PERSON)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of insults, and how much likelier toxic texts are to hold each, as a logarithm."""

    hashes: np.ndarray
    weights: np.ndarray

    def weigh(self, found: np.ndarray) -> np.ndarray:
        """The weight of each hash, 0 for those that are no insult."""
        out = np.zeros(len(found))
        if len(self.hashes):
            possible = np.zeros(1 << 16, dtype=bool)
            possible[self.hashes >> np.uint64(48)] = True
            at = np.flatnonzero(possible[found >> np.uint64(48)])
            near = np.minimum(np.searchsorted(self.hashes, found[at]), len(self.hashes) - 1)
            out[at] = np.where(self.hashes[near] == found[at], self.weights[near], 0)
        return out


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` for each text. NULL counts as empty."""
    data, ends = text_bytes(texts)
    words = _words(data, ends)

    def per_text(values: np.ndarray, until: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[until], prepend=0).astype(float)

    weight = np.max([lexicon.weigh(x) for x in (words.whole, *words.beginnings)], axis=0)
    insult = weight > 0
    n, insults = np.diff(words.ends, prepend=0), per_text(insult, words.ends)
    reader = np.concatenate([[0], np.cumsum(_READER[np.minimum(np.searchsorted(_READER, words.whole), len(_READER) - 1)] == words.whole)])
    at, text = np.flatnonzero(insult), np.repeat(np.arange(len(n)), n)[insult]
    first, last = np.maximum(at - NEAR, (words.ends - n)[text]), np.minimum(at + NEAR + 1, words.ends[text])
    near = np.bincount(text, reader[last] > reader[first], len(n))

    between = np.zeros(len(data), dtype=bool)
    between[1:-1] = _LETTER[data[:-2]] & _DISGUISE[data[1:-1]] & _LETTER[data[2:]]
    stretched = np.zeros(len(data), dtype=bool)
    stretched[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & _LETTER[data[2:]]
    letters, many = np.maximum(per_text(_LETTER[data], ends), 1), np.maximum(n, 1)
    return np.column_stack(
        [
            np.log1p(n),
            np.log1p(insults),
            100 * insults / many,
            per_text(weight, words.ends) / np.maximum(insults, 1),
            near / np.maximum(insults, 1),
            per_text(_CAPITAL[data], ends) / letters,
            per_text(_MARK[data], ends) / many,
            per_text(_SHOUT[data], ends) / many,
            per_text(between, ends) / many,
            per_text(stretched, ends) / many,
        ]
    )


def _holders(docs: DataFrame, known: np.ndarray | None) -> DataFrame:
    """``part``, ``hash`` and the number ``n`` of texts that hold each word or beginning, only ``known`` ones if given."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text"), SLICE_BYTES):
                words, parts = _words(*text_bytes(texts)), batch.column("part").slice(at, len(texts)).to_numpy()
                every = np.stack([words.whole, *words.beginnings], axis=1)
                if shared.value is not None:
                    near = np.minimum(np.searchsorted(shared.value, every), len(shared.value) - 1)
                    every = np.where(shared.value[near] == every, every, 0)
                held = [[], []]
                for i, (a, z) in enumerate(zip([0, *words.ends[:-1]], words.ends, strict=True)):
                    own = np.unique(every[a:z])
                    held[parts[i]].append(own[own > 0])
                for part, own in enumerate(held):
                    if own:
                        hashes, n = np.unique(np.concatenate(own), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part), pa.int32()), pa.array(hashes.view(np.int64)), pa.array(n)], ["part", "hash", "n"])

    return docs.select("text", "part").mapInArrow(run, "part int, hash bigint, n bigint").groupBy("part", "hash").agg(F.sum("n").alias("n"))


def _lexicon(toxic: np.ndarray, others: np.ndarray, n_toxic: int, n_others: int, hashes: np.ndarray) -> Lexicon:
    """The hashes that clearly more toxic texts hold than others."""
    total, share = toxic + others, n_toxic / max(1, n_toxic + n_others)
    with np.errstate(divide="ignore", invalid="ignore"):
        clear = 2 * (toxic * np.log(toxic / (total * share)) + np.where(others > 0, others * np.log(others / (total * (1 - share))), 0))
    weight = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((others + 0.5) / (n_others + 1))
    kept = (toxic >= SUPPORT) & (clear >= CLEAR) & (weight > 1)
    return Lexicon(hashes[kept], weight[kept])


def learn_lexicons(rows: DataFrame) -> list[Lexicon]:
    """Three lexicons from ``rows`` (``text``, ``label``, ``part`` 0 or 1): of part 0, of part 1, and of both."""
    toxic = _holders(rows.where("label = 1"), None).where(f"n >= {SUPPORT // 2}").toArrow()  # words of at most FIT_ROWS texts
    known = np.unique(toxic["hash"].to_numpy())
    others = _holders(rows.where("label = 0"), np.sort(known.view(np.uint64))).toArrow()
    counts = np.zeros((2, 2, len(known)))
    for label, found in enumerate((others, toxic)):
        counts[label, found["part"].to_numpy(), np.searchsorted(known, found["hash"].to_numpy())] = found["n"].to_numpy()
    n = np.zeros((2, 2))
    for label, part, many in rows.groupBy("label", "part").count().collect():
        n[label, part] = many
    order = np.argsort(known.view(np.uint64))
    choose = [[0], [1], [0, 1]]
    return [_lexicon(counts[1, x].sum(0)[order], counts[0, x].sum(0)[order], n[1, x].sum(), n[0, x].sum(), known.view(np.uint64)[order]) for x in choose]


def with_features(docs: DataFrame, lexicons: list[Lexicon], name: str, which: str | None = None) -> DataFrame:
    """All columns of ``docs`` and the array ``name`` of features, by the lexicon that the column ``which`` numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)

    def run(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text"), SLICE_BYTES):
                own = batch.slice(at, len(texts))
                found = [text_features(texts, x) for x in shared.value]
                chosen = np.stack(found)[own.column(which).to_numpy(), np.arange(len(texts))] if which else found[0]
                lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), chosen.ravel())
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*own.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, ArrayType(DoubleType()))]))


@dataclass(frozen=True)
class ToxicityModel:
    """Insults, the trees over the features, and the steps that turn their scores into probabilities."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


#: Columns that exist only while texts are scored.
_COLUMNS = {"features": "_toxicity_features", "raw": "_toxicity_raw", "probability": "_toxicity_probability", "prediction": "_toxicity_class", "margin": "_toxicity_margin"}


def _margins(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    rows = trees.transform(rows.withColumn(_COLUMNS["features"], array_to_vector(_COLUMNS["features"])))
    return rows.withColumn(_COLUMNS["margin"], F.get(vector_to_array(_COLUMNS["probability"]), 1))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the whole texts of ``docs``.

    Of each class, the ``FIT_ROWS`` rows with the smallest hash of their id are used. Ids with both labels
    and NULL labels are left out. Each half of the rows gets its features from the insults of the other
    half, so the trees learn how far insults can be trusted on new texts. A quarter of the rows is kept
    for calibration. None if a class has fewer than 8 texts.
    """
    single = labels.groupBy("doc_id").agg(F.min("toxic").alias("label"), F.max("toxic").alias("most"))
    single = single.where("label = most").select("doc_id", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("turn"))
    chosen = [single.where(F.col("label") == x).orderBy("turn").limit(n) for x, n in FIT_ROWS.items()]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most the sum of FIT_ROWS
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(ids, "doc_id")
    rows = stored(rows.select("text", "label", "turn", F.pmod("turn", F.lit(2)).cast("int").alias("part")), "toxicity-texts")
    share = {x: (n, single.where(F.col("label") == x).count() / max(1, n)) for x, n in ((x, rows.where(F.col("label") == x).count()) for x in FIT_ROWS)}
    if min(n for n, _ in share.values()) < 8:
        return None
    *halves, lexicon = learn_lexicons(rows)
    features = with_features(rows.withColumn("part", 1 - F.col("part")), halves, _COLUMNS["features"], "part").drop("text")
    weight = F.when(F.col("label") == 1, share[1][1]).otherwise(share[0][1])  # as frequent as among all labelled rows
    features = features.select(_COLUMNS["features"], F.col("label").cast("double"), "turn", weight.alias("weight"))
    features = stored(features.coalesce(1).sortWithinPartitions("turn"), "toxicity-features")
    kept = F.pmod(F.shiftright("turn", 8), F.lit(4)) == 0
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1)
    trees = trees.setFeaturesCol(_COLUMNS["features"]).setPredictionCol(_COLUMNS["prediction"])
    trees = trees.setRawPredictionCol(_COLUMNS["raw"]).setProbabilityCol(_COLUMNS["probability"])
    fitted = trees.fit(features.where(~kept).withColumn(_COLUMNS["features"], array_to_vector(_COLUMNS["features"])))
    steps = IsotonicRegression(featuresCol=_COLUMNS["margin"], labelCol="label", weightCol="weight", predictionCol="score")
    return ToxicityModel(lexicon, fitted, steps.fit(_margins(features.where(kept), fitted)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability that the whole text is toxic.

    NULL counts as empty, and a text without words scores 0. So does every text without a model. A column that is
    already named ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    found = _margins(with_features(docs, [model.lexicon], _COLUMNS["features"]), model.trees)
    found = model.calibration.transform(found.withColumn("_toxicity_words", F.get(vector_to_array(_COLUMNS["features"]), 0)))
    score = F.when(F.col("_toxicity_words") > 0, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return found.select(*docs.columns, score.alias("score"))


def _held_out():
    """Ids that are never learned from, so that scores can be tested on them."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    model = fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
