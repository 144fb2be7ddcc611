"""Token ids as compact files: frequent ids take one byte, with the byte counts kept apart.

Ids are replaced by their rank in falling frequency, so frequent ones become small numbers. Each
number is written in one to four bytes, least first. Control bytes hold four byte counts each (two
bits a number) and lie apart from the data, so a reader finds all numbers of a block by table lookup.
Files are Parquet with one row per block of documents, so any store that Spark reaches can hold them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.llm.inputs import read_documents, tokenizer_file
from oenolab.llm.token_counts import _encoder
from oenolab.llm.tokens import slices
from oenolab.session import fresh_dir

END_ID = 2
#: Ids of a block at least, unless the file ends.
BLOCK_IDS = 1 << 18
_POWERS = 1 << (2 * np.arange(4, dtype=np.uint8))
#: For each control byte, which of the 16 bytes of four numbers are stored.
STORED = np.arange(4) <= ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3)[:, :, None]


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, dtype="<u4")
    padded[: len(numbers)] = numbers
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) * _POWERS).sum(axis=1, dtype=np.uint8)
    kept = STORED[control].reshape(-1, 4)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``encode_numbers`` has written."""
    kept = STORED[np.frombuffer(control, dtype=np.uint8)].reshape(-1, 4)
    out = np.zeros(kept.shape, dtype=np.uint8)
    out[kept] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").ravel()[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, spaced: bool = True, end_id: int = END_ID) -> np.ndarray:
    """Writes the ids of all documents to ``path`` in ascending ``doc_id`` order; returns the ids by rank.

    Each document is encoded once, without added special tokens, and closed by ``end_id``. NULL text
    counts as empty. Rows that share a ``doc_id`` are all written, in the order of their ids' bytes.
    ``path`` must be new. Readers need the returned table, which has one entry per vocabulary id.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    size = Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True)
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def encode(batches):
        encoder = _encoder(tokenizer, spaced)
        for batch in batches:
            for at, part in slices(batch.column("text")):
                found = encoder.encode(part)
                data = np.insert(found.ids, found.ends, end_id).astype(kind).tobytes()
                ends = (found.ends + np.arange(1, len(part) + 1)) * np.dtype(kind).itemsize
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(np.concatenate([[0], ends]).astype("<i8")), pa.py_buffer(data)]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), ids], ["doc_id", "ids"])

    def tally(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for x in batch.column("ids"):
                total += np.bincount(np.frombuffer(x.as_buffer(), dtype=kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    encoded_path = fresh_dir(spark, "encoded-documents")
    docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary").write.parquet(encoded_path)
    encoded = spark.read.parquet(encoded_path)
    total = np.zeros(size, dtype=np.int64)  # one number per vocabulary id, however many documents there are
    for row in encoded.select("ids").mapInArrow(tally, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        total[row.id] = row.n
    by_rank = np.argsort(-total, kind="stable").astype("<u4")
    rank = np.empty(size, dtype="<u4")
    rank[by_rank] = np.arange(size)

    def blocks(batches):
        part, before, doc_ids, numbers, held = TaskContext.get().partitionId(), 0, [], [], 0

        def pack() -> pa.RecordBatch:
            control, data = encode_numbers(np.concatenate(numbers))
            row = {"part": part, "before": before, "doc_ids": doc_ids, "sizes": [len(x) for x in numbers], "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                doc_ids.append(doc_id)
                numbers.append(rank[np.frombuffer(ids.as_buffer(), dtype=kind)])
                held += len(numbers[-1])
                if held >= BLOCK_IDS:
                    yield pack()
                    before, doc_ids, numbers, held = before + held, [], [], 0
        if numbers:
            yield pack()

    schema = pa.schema(
        [("part", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())]
    )
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(
        blocks, "part bigint, before bigint, doc_ids array<bigint>, sizes array<bigint>, control binary, data binary"
    ).write.parquet(path)
    return by_rank


def read_token_files(spark: SparkSession, path: str, by_rank: np.ndarray) -> DataFrame:
    """One row per written document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The CRC-32 is over the document's ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = sorted(files.groupBy("part").agg(F.sum(size).alias("n")).collect())  # one row per file
    before = dict(zip([x.part for x in parts], np.cumsum([0, *(x.n for x in parts)]).tolist(), strict=False))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = by_rank[decode_numbers(row["control"], row["data"], int(ends[-1]))]
                data, starts = memoryview(ids.tobytes()), ends - row["sizes"]
                crc = [zlib.crc32(data[4 * a : 4 * z]) for a, z in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [row["doc_ids"], starts + before[row["part"]] + row["before"], row["sizes"], crc]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's ids in ``doc_id`` order, then reads position, length and checksum from the files."""
    path = fresh_dir(spark, "token-files")
    by_rank = write_token_files(read_documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path, by_rank)
