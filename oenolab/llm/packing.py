"""Packing documents into training sequences without changing their order."""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from oenolab.llm.inputs import read_documents, tokenizer_file
from oenolab.llm.token_counts import _encoder
from oenolab.llm.tokens import slices

WINDOW = 4096
END_ID = 2
#: Costs of a cut in tokens of padding: between sentences of a document, and inside a sentence.
SENTENCE_CUT, WORD_CUT = 2, 16
#: Distance of the extra cuts that long sentences get.
LONG_SENTENCE = 64
#: Text bytes that are encoded at once. The arrays of a slice take many times its size in every worker.
SLICE_BYTES = 2_000_000
#: Tokens that are planned at once.
PLANNED_TOKENS = 1 << 20

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def choose_cuts(at: list[int], cost: list[int], window: int) -> list[int]:
    """Positions out of ``at`` that end windows of at most ``window`` tokens at the least total cost.

    The cost is each window's padding plus ``cost`` of each cut. ``at`` ascends from above 0, its last
    entry is the end, and no two neighbours are over ``window`` apart. The cheapest plan up to a
    position extends the cheapest one of the window before it. A queue whose entries only rise holds
    the candidates, so that each position is entered and dropped once.
    """
    before, queue, came = [0, *at], deque([(0, 0)]), [0] * (len(at) + 1)
    for i, (here, cut) in enumerate(zip(at, cost, strict=True), 1):
        while here - before[queue[0][1]] > window:
            queue.popleft()
        least, came[i] = queue[0]
        value = least + window + cut  # padding is window - here + start; positions cancel but for the end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    out, i = [], len(at)
    while i:
        out.append(before[i])
        i = came[i]
    return out[::-1]


class Packer:
    """Packs a stream of documents; ``rows`` gives the pieces of finished sequences."""

    def __init__(self, first_id: int, window: int = WINDOW):
        self.window, self.next_id = window, first_id
        self.ids, self.stops = np.empty(0, dtype="<u4"), np.empty(0, dtype=np.int64)
        self.docs: list[tuple] = []  # doc_id, its tokens, tokens packed before, tokens here

    def add(self, doc_ids: list, ids: np.ndarray, sizes: np.ndarray, stops: np.ndarray) -> None:
        self.stops = np.concatenate([self.stops, stops + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.docs += [(d, n, 0, n) for d, n in zip(doc_ids, sizes.tolist(), strict=True)]

    def rows(self, last: bool) -> list[tuple]:
        """Pieces of all full sequences planned so far; what follows them is packed with later documents.

        With ``last`` the rest is cut into sequences of a power of two, which need no padding.
        """
        if not len(self.ids):
            return []
        ends = np.cumsum([x[3] for x in self.docs])
        stops = np.unique(np.concatenate([self.stops[self.stops > 0], ends]))
        gaps = np.diff(stops, prepend=0)
        more = [np.arange(z - n + LONG_SENTENCE, z, LONG_SENTENCE) for z, n in zip(stops, gaps, strict=True) if n > LONG_SENTENCE]
        at = np.unique(np.concatenate([stops, *more]))
        cost = np.where(np.isin(at, ends), 0, np.where(np.isin(at, stops), SENTENCE_CUT, WORD_CUT))
        cuts = choose_cuts(at.tolist(), cost.tolist(), self.window)
        rest = cuts[-2] if len(cuts) > 1 else 0
        if last:
            left, cuts = cuts[-1] - rest, cuts[:-1]
            while left:  # the largest powers first
                part = 1 << (left.bit_length() - 1)
                left -= part
                cuts.append((cuts[-1] if cuts else 0) + part)
        else:
            cuts = cuts[:-1]
        return self._cut(np.array(cuts, dtype=np.int64), ends)

    def _cut(self, cuts: np.ndarray, ends: np.ndarray) -> list[tuple]:
        done = int(cuts[-1]) if len(cuts) else 0
        edges = np.unique(np.concatenate([[0], cuts, ends[ends < done]]))
        starts, stops = edges[:-1], edges[1:]
        doc, window = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
        first = np.concatenate([[0], cuts])[window]
        data, out = memoryview(self.ids.tobytes()), []
        for a, z, d, w, f in zip(*(x.tolist() for x in (starts, stops, doc, window, first)), strict=True):
            doc_id, total, packed, here = self.docs[d]
            out.append((doc_id, packed + a - int(ends[d]) + here, z - a, zlib.crc32(data[4 * a : 4 * z]), total, self.next_id + w, a - f))
        self.next_id += len(cuts)
        left = int(np.searchsorted(ends, done, "right"))
        docs = self.docs[left:]
        if docs:
            doc_id, total, packed, here = docs[0]
            over = here - (int(ends[left]) - done)
            docs[0] = (doc_id, total, packed + over, here - over)
        self.docs, self.ids, self.stops = docs, self.ids[done:], self.stops[self.stops > done] - done
        return out


def _with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, ends, end_id).astype("<u4", copy=False)


def pack_documents(docs: DataFrame, tokenizer: str, spaced: bool, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Packs whole documents, each closed by ``end_id``, into sequences of at most ``window`` tokens.

    Documents keep the order in which each partition of ``docs`` holds them, and no row moves between
    partitions. Cuts between documents are free; cuts at sentence ends and inside long sentences cost
    a little, and the cheapest plan over cuts and padding is taken. Returns one row per piece of a
    document: where it starts in its document and in its sequence, its length, and the CRC-32 of its
    ids as little-endian unsigned 32-bit integers. NULL or empty text is one piece with the end id
    alone. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    names = [x.split()[0] for x in PIECES.split(", ")]

    def pack(batches):
        encoder, packer = _encoder(tokenizer, spaced), Packer(TaskContext.get().partitionId() << 32, window)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

        for batch in batches:
            for at, part in slices(batch.column("text"), SLICE_BYTES):
                found = encoder.encode(part, sentences=True)
                sizes = np.diff(found.ends, prepend=0) + 1
                stops = np.setdiff1d(found.stops, found.ends)
                stops += np.searchsorted(found.ends, stops, "left")  # moved by the end ids before
                doc_ids = batch.column("doc_id").slice(at, len(part)).to_pylist()
                packer.add(doc_ids, _with_end(found.ids, found.ends, end_id), sizes, stops)
                if len(packer.ids) >= PLANNED_TOKENS:
                    yield table(packer.rows(last=False))
        yield table(packer.rows(last=True))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into windows of 4096 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), spaced=False)
