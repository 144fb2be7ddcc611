"""Benchmark passages in training documents, found by searching suffix arrays of the documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from oenolab.llm.inputs import read_documents
from oenolab.llm.tokens import slices
from oenolab.llm.words import ALPHANUMERIC, SLICE_BYTES, byte_values, word_hashes
from oenolab.sources.tables import read_table

#: Consecutive words that make a passage. A shorter item counts as a whole.
WINDOW = 10
#: Benchmark text that is searched for at once. Larger benchmarks are searched for block by block.
BLOCK_BYTES = 16 << 20

VALUES = byte_values(ALPHANUMERIC)


def _spelled(ranks: np.ndarray) -> np.ndarray:
    """Each row of word numbers as a byte string that sorts like the row; 0 ends it."""
    digits = np.stack([ranks // 255**3 % 255, ranks // 255**2 % 255, ranks // 255 % 255, ranks % 255], axis=-1)
    digits = np.where(ranks[..., None] > 0, digits + 1, 0).astype(np.uint8)
    return np.ascontiguousarray(digits.reshape(len(ranks), 4 * ranks.shape[1])).view(f"S{4 * ranks.shape[1]}").ravel()


def _windows(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The next ``WINDOW`` word numbers from each place, 0 from the first 0 on."""
    rows = np.concatenate([ranks, np.zeros(WINDOW, dtype=ranks.dtype)])[at[:, None] + np.arange(WINDOW)]
    return np.where(np.minimum.accumulate(rows > 0, axis=1), rows, 0)


class Benchmark:
    """Suffixes of benchmark items, to be searched for in suffix arrays of documents."""

    def __init__(self, item_ids: list, texts: list[str]):
        words, ends = word_hashes(pa.array(texts, pa.string()), VALUES)
        self.vocabulary = np.unique(words)
        ranks = np.searchsorted(self.vocabulary, words) + 1
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        length = np.minimum(ends - starts, WINDOW)
        count = np.where(length > 0, ends - starts - length + 1, 0)  # windows of each item
        item = np.repeat(np.arange(len(texts)), count)
        at = starts[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        rows = _windows(ranks, at)
        rows[np.arange(WINDOW) >= length[item][:, None]] = 0
        self.keys, inverse = np.unique(_spelled(rows), return_inverse=True)
        self.length = np.zeros(len(self.keys), dtype=np.int64)
        self.length[inverse] = length[item]
        order = np.argsort(inverse, kind="stable")
        self.items = np.split(np.array(item_ids, dtype=object)[item[order]], np.cumsum(np.bincount(inverse))[:-1]) if len(item) else []

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """Words of each text, and each occurrence of a suffix: its text, first word there, number of the suffix."""
        words, ends = word_hashes(texts, VALUES)
        sizes, found = np.diff(ends, prepend=0), []
        if not len(words) or not len(self.keys):
            return sizes, found
        near = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        ranks = np.where(self.vocabulary[near] == words, near + 1, 0)
        # a text's last word is followed by a 0, as words of other texts belong to no match
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(words)) + text
        spread = np.zeros(len(words) + len(texts), dtype=np.int64)
        spread[place] = ranks
        # suffixes with a word that no item has within the shortest window match nothing
        stops = np.flatnonzero(spread == 0)
        known = np.flatnonzero(spread)
        left = np.append(stops, len(spread))[np.searchsorted(stops, known)] - known
        known = known[left >= self.length.min()]
        suffixes = _spelled(_windows(spread, known))
        order = np.argsort(suffixes, kind="stable")
        array = suffixes[order]
        first = np.searchsorted(array, self.keys)
        # all suffixes that begin with the key; no byte of a word number is 255 after a word's first three
        last = np.searchsorted(array, np.char.add(self.keys, b"\xff")) if len(array) else first
        where = np.searchsorted(place, known)
        for key in np.flatnonzero(last > first):
            for i in where[order[first[key] : last[key]]]:
                found.append((int(text[i]), int(i - (ends[text[i]] - sizes[text[i]])), int(key)))
        return sizes, found


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``docs``, with the benchmark passages that each whole text holds.

    Words are runs of letters, digits and characters beyond ASCII; case of A to Z makes no difference.
    A passage is ``WINDOW`` consecutive words of an item, or the whole of a shorter one. Adds
    ``n_words``, ``passages`` (word positions ``first`` and ``after`` of the longest matching runs, in
    order and apart from each other) and ``items`` (ids of the items that occur, each once). NULL texts
    and texts without words match nothing. Columns of these names are replaced.

    The benchmark is read to the driver and sent to the executors in blocks of ``BLOCK_BYTES``; each
    further block is searched for in a further pass over the same rows.
    """
    spans = ArrayType(StructType([StructField("first", LongType()), StructField("after", LongType())]))
    added = [StructField("n_words", LongType()), StructField("passages", spans), StructField("items", ArrayType(LongType()))]
    docs = docs.drop(*(x.name for x in added))
    names, schema = docs.columns, StructType([*docs.schema.fields, *added])

    def search(shared, fresh: bool):
        def run(batches):
            block = shared.value
            for batch in batches:
                for at, texts in slices(batch.column("text"), SLICE_BYTES):
                    own = batch.slice(at, len(texts))
                    sizes, found = block.search(texts)
                    runs = [[] for _ in range(len(texts))] if fresh else [[(x["first"], x["after"]) for x in r] for r in own.column("passages").to_pylist()]
                    items = [set() for _ in range(len(texts))] if fresh else [set(x) for x in own.column("items").to_pylist()]
                    for text, first, key in found:
                        runs[text].append((first, first + int(block.length[key])))
                        items[text].update(x for x in block.items[key] if x is not None)
                    columns = [sizes, [_joined(x) for x in runs], [sorted(x) for x in items]]
                    arrays = [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([*(own.column(x) for x in names), *arrays], schema.names)

        return run

    span = pa.struct([("first", pa.int64()), ("after", pa.int64())])
    kinds = [pa.int64(), pa.list_(span), pa.list_(pa.int64())]
    for number, block in enumerate(_blocks(benchmark)):
        docs = docs.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(block), number == 0), schema)
    return docs


def _joined(runs: list[tuple[int, int]]) -> list[dict]:
    """Runs that touch or overlap as one."""
    out: list[list[int]] = []
    for first, after in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], after)
        else:
            out.append([first, after])
    return [{"first": a, "after": z} for a, z in out]


def _blocks(benchmark: DataFrame):
    ids, texts, size, sent = [], [], 0, False
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield Benchmark(ids, texts)
            ids, texts, size, sent = [], [], 0, True
    if ids or not sent:
        yield Benchmark(ids, texts)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items that occur."""
    found = find_passages(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["after"] - x["first"])
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )
