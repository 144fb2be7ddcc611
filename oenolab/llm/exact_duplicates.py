"""Exact duplicates through an extendible-hash index that lives in files all executors share.

A key is the leading bits of a digest. The directory maps each key prefix to a bucket; while a bucket
holds too much, the directory doubles and the bucket splits. Each bucket has one owner task, which
chains texts whose digests collide and compares their bytes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.llm.inputs import read_documents
from oenolab.session import fresh_dir

#: White space that makes no difference between texts.
BLANKS = b" \t\n\x0b\x0c\r"
#: Text bytes of a bucket at most, copies counted once, and directory cells counted per such bucket.
BUCKET_BYTES, CELLS = 64 << 20, 8

ENTRY = "doc_id bigint, n_chars bigint, n_bytes bigint, digest binary"
TEXTS = "cell bigint, digest binary, content binary, n_chars bigint, doc_id bigint, copies bigint"
GROUPS = "digest binary, keep_chars bigint, keep_id bigint, group_size bigint"


def prefix(depth: int) -> Column:
    """The first ``depth`` bits of the digest as a number."""
    return F.shiftright(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), 32 - depth)


def directory(cells: list[int], most: int) -> list[int]:
    """The bucket of each cell, given the bytes of each of a power of two cells.

    Starts with one bucket. A bucket of more than ``most`` bytes splits by its next bit.
    """
    buckets, stack, number = [0] * len(cells), [(0, len(cells))], 0
    while stack:
        a, z = stack.pop()
        if z - a > 1 and sum(cells[a:z]) > most:
            half = (a + z) // 2
            stack += [(half, z), (a, half)]
        else:
            buckets[a:z] = [number] * (z - a)
            number += 1
    return buckets


def _better(a: tuple, b: tuple) -> tuple:
    """The row that stays: most code points, then the smallest id."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, x[1]))


def _combined(rows) -> dict[bytes, tuple]:
    """Per distinct content: the code points and id of the row that stays, and the number of rows."""
    found: dict[bytes, tuple] = {}
    for content, n_chars, doc_id, copies in rows:
        old = found.get(content)
        found[content] = (*_better((n_chars, doc_id), old[:2]), copies + old[2]) if old else (n_chars, doc_id, copies)
    return found


def build_index(docs: DataFrame, entries: DataFrame, path: str) -> None:
    """Writes one row per distinct text of ``docs`` to ``path``; ``entries`` are their digests and sizes."""
    spark = docs.sparkSession
    distinct = entries.groupBy("digest").agg(F.first("n_bytes").alias("n_bytes"))
    total = distinct.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(31, (total * CELLS // BUCKET_BYTES).bit_length())
    cells = [0] * (1 << depth)
    for row in distinct.groupBy(prefix(depth).alias("cell")).agg(F.sum("n_bytes").alias("n")).collect():
        cells[row.cell] = row.n  # at most 2 * CELLS numbers for each full bucket
    bucket_of = directory(cells, BUCKET_BYTES)

    def texts(batches):
        for batch in batches:
            rows = ((x or "" for x in batch.column("text").to_pylist()), batch.column("doc_id").to_pylist())
            found = _combined((t.encode().translate(None, BLANKS), len(t), i, 1) for t, i in zip(*rows, strict=True))
            digests = [hashlib.sha256(x).digest() for x in found]
            cell = [bucket_of[int.from_bytes(x[:4]) >> (32 - depth)] for x in digests]
            columns = [cell, digests, list(found), *(list(x) for x in zip(*found.values(), strict=True))] if found else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names)

    def owner(batches):
        """Rows come in the order of their digests. One digest's distinct texts are held at a time."""
        now, chain = None, []

        def closed():
            rows = [(now, *x) for x in _combined(chain).values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.binary(), *[pa.int64()] * 3], strict=True)],
                ["digest", "keep_chars", "keep_id", "group_size"],
            )

        for batch in batches:
            rows = zip(*(batch.column(x).to_pylist() for x in ("digest", "content", "n_chars", "doc_id", "copies")), strict=True)
            for digest, *row in rows:
                if digest != now and chain:
                    yield closed()
                    chain = []
                now = digest
                chain.append(row)
                if len(chain) > 1:  # copies from other tasks collapse at once
                    chain = [(content, *x) for content, x in _combined(chain).items()]
        if chain:
            yield closed()

    names = [x.split()[0] for x in TEXTS.split(", ")]
    kinds = [pa.binary() if x.endswith("binary") else pa.int64() for x in TEXTS.split(", ")]
    owned = docs.mapInArrow(texts, TEXTS).repartition(max(bucket_of) + 1, "cell").sortWithinPartitions("digest")
    owned.mapInArrow(owner, GROUPS).write.parquet(path)


def mark_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """One row per row of ``docs``: the group of its text and whether the row stays.

    Texts are equal when they are identical without the characters of ``BLANKS``; NULL counts as empty.
    Of equal texts, the row with the most code points stays, then the one with the smallest ``doc_id``.
    Repeated rows that agree in both are all marked as kept; a NULL id loses to any other. Other columns
    are ignored. ``folder`` is a new folder in storage that driver and executors share; the index and
    the digests stay there.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")

    def entries(batches):
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            contents = [x.encode().translate(None, BLANKS) for x in texts]
            columns = [list(map(len, texts)), list(map(len, contents)), [hashlib.sha256(x).digest() for x in contents]]
            kinds = [pa.int64(), pa.int64(), pa.binary()]
            made = [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], [x.split()[0] for x in ENTRY.split(", ")])

    docs.mapInArrow(entries, ENTRY).write.parquet(f"{folder}/entries")
    found = spark.read.parquet(f"{folder}/entries")
    build_index(docs, found, f"{folder}/index")
    kept = (F.col("n_chars") == F.col("keep_chars")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.join(spark.read.parquet(f"{folder}/index"), "digest").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return mark_duplicates(read_documents(spark, tables_dir), fresh_dir(spark, "exact-duplicates"))
