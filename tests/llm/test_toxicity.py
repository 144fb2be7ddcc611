"""Toxicity scores on texts of invented words, some of which are declared to be insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from oenolab.llm import toxicity
from oenolab.llm.toxicity import FEATURES, Lexicon, fit_toxicity_model, score_toxicity, text_features

SCHEMA = "doc_id bigint, text string, score string, label int"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu") for b in ("ber", "tan", "vel") for c in ("", "da", "pos", "rim", "sut")]


def rows() -> list[tuple]:
    """Every third text holds invented insults, which share beginnings and differ in their endings."""
    draw, out = random.Random(8), []
    for i in range(600):
        words = draw.choices(WORDS, k=draw.choice([6, 40, 300]))
        if i % 3 == 0:
            for _ in range(draw.randint(2, 4)):
                words.insert(draw.randrange(len(words)), f"{draw.choice(['zwork', 'quibb'])}{draw.choice(['', 'a', 'elt', 'über'])}")
        out.append((i, " ".join(words).capitalize() + ".", "own", int(i % 3 == 0)))
    return out


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame([*rows(), (900, None, None, None), (901, "", None, None), (902, "?!", None, None), (3, rows()[3][1], "own", 1)], SCHEMA)
    labels = docs.where("label IS NOT NULL AND doc_id % 5 <> 0").selectExpr("doc_id", "label AS toxic", "'x' AS text")
    return score_toxicity(docs.repartition(3), fit_toxicity_model(docs, labels)).collect()


def test_held_out_texts_are_told_apart(scored):
    held_out = [x for x in scored if x.label is not None and x.doc_id % 5 == 0]
    assert len(held_out) == 120 and all(0 <= x.score <= 1 for x in scored)
    assert np.mean([(x.score >= toxicity.TOXIC_SCORE) == (x.label == 1) for x in held_out]) > 0.97


def test_texts_without_words_and_repeated_rows(scored):
    assert len(scored) == 604 and [x.score for x in scored if x.doc_id >= 900] == [0, 0, 0]
    assert len({x.score for x in scored if x.doc_id == 3}) == 1


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(rows()[:20], SCHEMA)
    labels = docs.selectExpr("doc_id", "label AS toxic")
    for few in (labels.limit(0), labels.where("toxic = 0")):
        assert fit_toxicity_model(docs, few) is None
    assert {x.score for x in score_toxicity(docs, None).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), None).count() == 0


def test_features_count_whole_texts():
    lexicon = Lexicon(np.sort(toxicity._words(*toxicity.text_bytes(pa.array(["zwork"]))).whole), np.array([3.0]))
    texts = ["You ZWORKING zwork! zz0rk", None, "zwor k", "one " * 300_000 + "zworker"]
    found = [dict(zip(FEATURES, x, strict=True)) for x in text_features(pa.array(texts), lexicon)]
    assert [round(np.expm1(x["words"])) for x in found] == [4, 0, 2, 300_001]
    assert [round(np.expm1(x["insults"])) for x in found] == [2, 0, 0, 1]
    assert found[0]["near_reader"] == 1 and found[3]["near_reader"] == 0 and found[0]["insult_weight"] == 3
    assert found[0]["shouting"] == found[0]["disguised"] == 0.25 and found[0]["capitals"] == 9 / 20
