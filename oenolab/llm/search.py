"""Ranked search: the documents that score highest for the words of a query.

Each task turns its documents into one list per word, highest score first, and searches these lists by
the best position algorithm. A list's best position is the last one up to which every document has been
seen, whichever list it was seen in. No unseen document can score more than the sum of the lists' next
scores, so the search stops as soon as that sum is below the last of the best documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oenolab.llm.inputs import read_documents, stored
from oenolab.llm.tokens import slices
from oenolab.llm.words import ALPHANUMERIC, SLICE_BYTES, byte_values, word_hashes
from oenolab.sources.tables import read_table

#: Documents returned for each query.
BEST = 10
#: Query text that is searched for in one pass over the documents. More queries take further passes.
BLOCK_BYTES = 4 << 20
#: Entries of the lists that a task holds at once.
LIST_ENTRIES = 4_000_000
#: Positions read from each list at first. Every further step reads twice as many.
FIRST_STEP = 32

VALUES = byte_values(ALPHANUMERIC)

POSTINGS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
FOUND = "query int, doc_id bigint, score bigint"


@dataclass
class Queries:
    """Distinct words of some queries: their ids, the sorted hashes of all words, and each query's word numbers."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def _queries(texts: dict) -> Queries:
    parts = [np.unique(word_hashes(pa.array(x, pa.string()), VALUES)[0]) for x in texts.values()]
    vocabulary = np.unique(np.concatenate(parts)) if parts else np.empty(0, dtype=np.uint64)
    return Queries(list(texts), vocabulary, [np.searchsorted(vocabulary, x) for x in parts])


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries, block by block. Rows that share an id are one query."""
    texts, size, now = {}, 0, object()
    for row in items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).orderBy("item_id").toLocalIterator():
        if size >= BLOCK_BYTES and row.item_id != now:
            yield _queries(texts)
            texts, size = {}, 0
        now = row.item_id
        texts.setdefault(now, []).append(row.text)
        size += len(row.text)
    if texts:
        yield _queries(texts)


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: its words in all, and the words of ``vocabulary`` that it holds, with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        for batch in batches:
            for at, texts in slices(batch.column("text"), SLICE_BYTES):
                words, ends = word_hashes(texts, VALUES)
                near = np.minimum(np.searchsorted(known, words), len(known) - 1)
                text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
                hit = known[near] == words
                pairs, counts = np.unique(text[hit] * len(known) + near[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % len(known), counts)]
                sizes = pa.array(np.diff(ends, prepend=0), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), sizes, *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, POSTINGS)


@dataclass
class ScoreList:
    """A word's documents in ascending order with their scores, and the same from the highest score down."""

    docs: np.ndarray
    scores: np.ndarray
    order: np.ndarray
    rank: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, scores: np.ndarray) -> ScoreList:
        order = np.argsort(-scores, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return cls(docs, scores, order, rank)


def best_documents(lists: list[ScoreList], least: int, better: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (numbers below ``size``) that may be among the best ``better``, with their whole scores.

    Only scores of ``least`` or more count. Of equal scores all are found, so that the caller may order them.
    """
    seen = [np.zeros(len(x.docs) + 1, dtype=bool) for x in lists]
    best = [0] * len(lists)  # every place before it has been seen
    known = np.zeros(size, dtype=bool)
    docs, scores, step = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], FIRST_STEP
    while True:
        bound = sum(int(x.scores[x.order[at]]) for x, at in zip(lists, best, strict=True) if at < len(x.docs))
        if bound < least or not bound:
            break
        new = np.unique(np.concatenate([x.docs[x.order[at : at + step]] for x, at in zip(lists, best, strict=True)]))
        new = new[~known[new]]
        known[new] = True
        total = np.zeros(len(new), dtype=np.int64)
        for i, x in enumerate(lists):  # direct access to the new documents in every list
            at = np.minimum(np.searchsorted(x.docs, new), len(x.docs) - 1)
            hit = x.docs[at] == new
            total[hit] += x.scores[at[hit]]
            seen[i][x.rank[at[hit]]] = True
            best[i] += int(np.argmin(seen[i][best[i] :]))
        docs.append(new)
        scores.append(total)
        every = np.concatenate(scores)
        if len(every) >= better:
            least = max(least, int(np.partition(every, len(every) - better)[len(every) - better]))
        step *= 2
    every = np.concatenate(scores)
    kept = every >= max(least, 1)
    return np.concatenate(docs)[kept], every[kept]


def _search(postings: DataFrame, queries: Queries, n_docs: int, n_words: int, weights: np.ndarray) -> DataFrame:
    """The best documents of each task for each query."""
    shared = postings.sparkSession.sparkContext.broadcast((queries.terms, weights))

    def run(batches):
        terms, weight = shared.value
        top: list[list[tuple]] = [[] for _ in terms]  # (-score, id is NULL, id), best first

        def search(held: list[pa.RecordBatch]):
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, n = rows.column("doc_id").to_pylist(), rows.column("n").to_numpy()
            term = rows.column("terms").combine_chunks().flatten().to_numpy()
            count = rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(ids)), rows.column("terms").combine_chunks().value_lengths().to_numpy())
            length = 10 + 90 * n * n_docs // n_words
            score = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
            order = np.argsort(term, kind="stable")
            cuts = np.searchsorted(term[order], np.arange(len(weight) + 1))
            lists = {t: ScoreList.of(doc[order[a:z]], score[order[a:z]]) for t, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if z > a}
            for query, own in enumerate(terms):
                least = -top[query][-1][0] if len(top[query]) == BEST else 1
                found = best_documents([lists[t] for t in own.tolist() if t in lists], least, BEST, len(ids))
                rows = [(-s, ids[d] is None, ids[d] or 0) for d, s in zip(*(x.tolist() for x in found), strict=True)]
                top[query] = sorted(top[query] + rows)[:BEST]

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= LIST_ENTRIES:
                search(held)
                held, size = [], 0
        if held:
            search(held)
        rows = [{"query": q, "doc_id": None if none else i, "score": -s} for q, x in enumerate(top) for s, none, i in x]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    return postings.where("size(terms) > 0").mapInArrow(run, FOUND)


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``BEST`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Words are runs of letters, digits and characters beyond ASCII; case of A to Z makes no difference. A
    document scores for each different word of the item. Rare words count more, and so do words that make
    up much of the document. Equal scores are ranked by ascending ``doc_id``, NULL last, and repeated rows each
    take a rank. Documents that score 0 are left out, so items without words, or with NULL text, have no row. Items
    that share an ``item_id`` are one item. Other columns are ignored.

    Items are read to the driver in blocks of ``BLOCK_BYTES``; each further block takes a further pass.
    """
    spark, found = docs.sparkSession, []
    for queries in _blocks(items):
        if not len(queries.vocabulary):
            continue
        postings = stored(_postings(docs, queries.vocabulary), "postings")
        n_docs, n_words = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        holding = np.zeros(len(queries.vocabulary), dtype=np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in holding.tolist()])
        best = _search(postings, queries, n_docs, n_words, weights)
        ids = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(F.broadcast(ids), "query").drop("query"))  # the ids of one block
    if not found:
        return items.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search_documents(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
