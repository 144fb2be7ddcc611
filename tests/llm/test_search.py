"""Ranked search against plain scoring of every document. All texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from oenolab.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, score string"
ITEMS = "item_id bigint, text string, rank string"


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    held = [(x[0], Counter(words(x[1]))) for x in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n, total = len(held), sum(x[2] for x in held)
    df = Counter(w for _, c, _ in held for w in c)
    texts: dict = {}
    for x in items:
        texts.setdefault(x[0], set()).update(words(x[1]))
    out = []
    for item, terms in texts.items():
        ranked = []
        for i, c, size in held:
            m = 100 - 90 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms if w in c)
            if score > 0:
                ranked.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(ranked)[:10], 1)]
    return sorted(out, key=str)


def test_search_matches_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    terms = [f"w{i}É" for i in range(300)]
    text = lambda n: " ".join(terms[int(draw.paretovariate(0.4)) % 300].title() for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 40, 200])), "own") for i in range(700)]
    docs += [(700 + i, docs[3][1], "own") for i in range(30)] + [docs[5], docs[5], (None, docs[5][1], None), (900, None, None), (901, "", None), (902, "?!", None)]
    docs += [(950, text(30_000), None)]
    items = [(i, text(draw.choice([1, 8, 40])), "own") for i in range(40)] + [(50, docs[3][1], None), (51, None, None), (52, "absent", None), (1, "W7É", None)]
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    want = plain_ranking(docs, items)
    assert sorted(map(tuple, search.search_documents(*frames).collect()), key=str) == want
    monkeypatch.setattr(search, "BLOCK_BYTES", 500)  # several passes
    assert sorted(map(tuple, search.search_documents(*frames).collect()), key=str) == want


@pytest.mark.parametrize("seed", range(5))
def test_search_stops_early_and_loses_nothing(seed):
    draw = np.random.default_rng(seed)
    lists, whole = [], np.zeros(20_000, dtype=np.int64)
    for _ in range(4):
        docs = np.sort(draw.choice(20_000, 9000, replace=False))
        scores = (1000 / draw.random(9000)).astype(np.int64)
        whole[docs] += scores
        lists.append(search.ScoreList.of(docs, scores))
    docs, scores = search.best_documents(lists, 1, 10, 20_000)
    best = np.sort(whole)[-10:]
    assert sorted(scores.tolist())[-10:] == best.tolist() and (whole[docs] == scores).all()
    assert set(np.flatnonzero(whole >= best[0])) == set(docs.tolist())


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search.search_documents(docs.limit(0), items).count() == search.search_documents(docs, items.limit(0)).count() == 0
