"""A manifest of a dataset: hash trees over all documents, kept as append logs in shared storage.

Each language has a tree over its documents, and one more tree joins the languages' roots. Up to eight
neighbours share a parent. A builder owns an aligned block of leaves and appends the nodes above them in
the order in which they are completed. Where a node lies in the log then follows from its level and its
number alone, so a proof is read by address. The roots of the blocks are the leaves of the next tier.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Columns that a leaf covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Children of a node at most, levels above the leaves of a block, and leaves of a full block.
RUN, LEVELS = 8, 4
BLOCK = RUN**LEVELS
DIGEST = 32

SEGMENT = "tree string, block bigint, size bigint, leaves bigint, nodes binary"
STEPS = "array<struct<place:int,siblings:binary>>"
PROOF = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest() -> Column:
    """SHA-256 of a document's fields. Each is preceded by its length in bytes, and NULL is a dash."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, FIELDS)), 256))


def parent(children: bytes) -> bytes:
    """The node above one to ``RUN`` digests, which are hashed as hexadecimal text."""
    return sha256(children.hex().encode()).digest()


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    return next(x for x in range(64) if RUN**x >= leaves)


def completion_log(leaves: list[bytes], height: int) -> bytes:
    """All nodes of a tree in the order in which they are completed, leaves included."""
    log, waiting = [], [b""] * (height + 1)
    for count, node in enumerate(leaves, 1):
        log.append(node)
        for level in range(height):
            waiting[level] += node
            if count % RUN ** (level + 1) and count < len(leaves):
                break
            node, waiting[level] = parent(waiting[level]), b""
            log.append(node)
    return b"".join(log)


def position(level: int, number: int, leaves: int) -> int:
    """Where the log of a tree with so many leaves holds a node, ``number`` counting its level from 0.

    The node follows its last leaf, the nodes completed before that leaf, and those below itself that the
    same leaf completes.
    """
    last = min((number + 1) * RUN**level, leaves) - 1
    return level + sum(last // RUN**x for x in range(height_of(last + 1) + 1))


def siblings(log: bytes, leaf: int, leaves: int) -> list[dict]:
    """Per level of a block from the leaves up: the place in its run, and the other nodes of the run."""
    steps, width, number = [], leaves, leaf
    top = len(log) // DIGEST - 1
    for level in range(LEVELS):
        if position(level, number, leaves) == top:
            break
        first = number - number % RUN
        at = [position(level, x, leaves) * DIGEST for x in range(first, min(first + RUN, width)) if x != number]
        steps.append({"place": number % RUN, "siblings": b"".join(log[x : x + DIGEST] for x in at)})
        width, number = -(-width // RUN), number // RUN
    return steps


def fold(node: bytes, steps: list[dict]) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for step in steps:
        at = step["place"] * DIGEST
        node = parent(step["siblings"][:at] + node + step["siblings"][at:])
    return node


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows``, written to ``path``, with their ``place`` in their ``tree`` by ``order``, from 0, and its ``size``.

    Rows are sorted in ranges. Only the number of rows of each range and tree is summed up in one place.
    """
    spark = rows.sparkSession
    by = ["tree", *order]
    rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("turn", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path).withColumn("range", F.shiftright("turn", 33))
    ranges = found.groupBy("tree", "range").agg(F.min("turn").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return found.join(ranges, ["tree", "range"]).withColumn("place", F.col("turn") + F.col("shift")).drop("turn", "shift", "range")


def _grow(leaves: DataFrame, folder: str) -> tuple[list[str], DataFrame]:
    """Writes the logs of all trees over ``leaves`` (``tree``, ``size``, ``place``, ``digest``), tier by tier.

    Returns the tiers' paths from the leaves up, and the ``digest`` of each tree's root.
    """
    spark, tiers = leaves.sparkSession, []

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        digests, first = rows.column("digest").to_pylist(), rows.slice(0, 1).to_pylist()[0]
        height = LEVELS if first["size"] > BLOCK else height_of(len(digests))
        names = ["tree", "block", "size"]
        record = {x: first[x] for x in names} | {"leaves": len(digests), "nodes": completion_log(digests, height)}
        numbers = [(x, pa.int64()) for x in ("block", "size", "leaves")]
        return pa.Table.from_pylist([record], pa.schema([("tree", pa.string()), *numbers, ("nodes", pa.binary())]))

    while True:
        rows = leaves.select("tree", F.expr(f"place div {BLOCK}").alias("block"), "size", "place", "digest")
        tiers.append(f"{folder}-{len(tiers)}")
        rows.groupBy("tree", "block").applyInArrow(build, SEGMENT).write.parquet(tiers[-1])
        segments = spark.read.schema(SEGMENT).parquet(tiers[-1])
        size = F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size")
        leaves = segments.select("tree", F.col("block").alias("place"), size, F.substring("nodes", -DIGEST, DIGEST).alias("digest"))
        if leaves.where("place > 0").isEmpty():
            return tiers, leaves.select("tree", "digest")


@dataclass(frozen=True)
class Manifest:
    """Where a manifest lies: addresses of documents, and the tiers of both kinds of trees from the leaves up."""

    addresses: str
    languages: str
    language_tiers: list[str]
    corpus_tiers: list[str]


def write_manifest(docs: DataFrame, folder: str) -> Manifest:
    """Writes the trees over ``docs`` to ``folder``, a new folder in storage that all machines share.

    Leaves cover ``FIELDS``; other columns are ignored. In each language they ascend by ``doc_id``, NULL
    first. Rows that share an id are ordered by their digest, and each has its own leaf. Languages are
    ordered by their UTF-8 bytes, NULL first. An empty table has trees without nodes.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # NULL apart from the empty string, and first
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"))
    leaves = _numbered(leaves, ["doc_id", "digest"], f"{folder}/leaves")
    language_tiers, roots = _grow(leaves, f"{folder}/language-log")
    leaves.select("doc_id", "digest", "tree", "place").write.parquet(f"{folder}/addresses")
    roots = roots.select(F.lit("corpus").alias("tree"), F.col("tree").alias("language"), "digest")
    roots = _numbered(roots, ["language"], f"{folder}/roots")
    corpus_tiers, _ = _grow(roots, f"{folder}/corpus-log")
    roots.select("language", "place", "digest").write.parquet(f"{folder}/languages")
    return Manifest(f"{folder}/addresses", f"{folder}/languages", language_tiers, corpus_tiers)


#: Steps above a leaf or segment, the root of its language, and how many of the steps lie above that root.
ABOVE = f"above {STEPS}, subroot binary, joined int"


def _steps_down(segments: DataFrame) -> DataFrame:
    """The steps from each leaf of ``segments`` to the root, given those above each segment (``ABOVE``)."""
    steps = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.binary())]))
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("above", steps), ("subroot", pa.binary()), ("joined", pa.int32())])

    def run(batches):
        for batch in batches:
            for x in batch.to_pylist():
                same = {name: x[name] for name in ("tree", "subroot", "joined")}
                rows = [
                    same | {"place": x["block"] * BLOCK + leaf, "above": siblings(x["nodes"], leaf, x["leaves"]) + x["above"]}
                    for leaf in range(x["leaves"])
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return segments.mapInArrow(run, f"tree string, place bigint, {ABOVE}")


def _with_steps_above(tiers: list[str], above: DataFrame) -> DataFrame:
    """The segments of the lowest of ``tiers`` with the steps above each, given the steps ``above`` each tree."""
    above = above.withColumn("place", F.lit(0).cast("bigint"))
    for path in reversed(tiers):
        segments = above.sparkSession.read.schema(SEGMENT).parquet(path)
        segments = segments.join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        above = _steps_down(segments)
    return segments


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Whether each row of ``docs`` is still as the manifest has it.

    Returns ``doc_id``; its recorded ``leaf``; ``subroot`` of its language; ``root``; ``proof_sha256``, a
    digest of the siblings from the leaf up; ``folded_root``, which the row as it is now and these
    siblings lead to; and ``verified``, whether that is the root. Rows are found by ``doc_id``; those that
    share one are matched in the order of their digests. A row that the manifest lacks is not verified,
    and has NULL elsewhere.
    """
    spark = docs.sparkSession
    turn = Window.partitionBy("doc_id").orderBy("digest")
    now = docs.select("doc_id", leaf_digest().alias("digest")).withColumn("turn", F.row_number().over(turn))
    known = spark.read.parquet(manifest.addresses).withColumn("turn", F.row_number().over(turn))
    same = now["doc_id"].eqNullSafe(known["doc_id"]) & (now["turn"] == known["turn"])
    claims = now.join(known, same, "left").select(
        now["doc_id"], now["digest"].alias("now"), "tree", F.expr(f"place div {BLOCK}").alias("block"), F.expr(f"place % {BLOCK}").alias("leaf")
    )

    corpus = _with_steps_above(manifest.corpus_tiers, spark.createDataFrame([("corpus", [], None, 0)], f"tree string, {ABOVE}"))
    languages = spark.read.parquet(manifest.languages).select("place", F.col("language").alias("tree"), F.col("digest").alias("subroot"))
    above = _steps_down(corpus).select("place", "above", F.size("above").alias("joined")).join(languages, "place").drop("place")
    segments = _with_steps_above(manifest.language_tiers, above)

    names = ["doc_id", *(x.split()[0] for x in PROOF.split(", "))]
    schema = pa.schema([(x, pa.bool_() if x == "verified" else pa.string()) for x in names]).set(0, pa.field("doc_id", pa.int64()))

    def prove(log: pa.Table, rows: pa.Table) -> pa.Table:
        log, out = log.to_pylist(), []
        for row in rows.to_pylist():
            if not log:
                out.append({"doc_id": row["doc_id"], "verified": False})
                continue
            nodes, leaves, above = log[0]["nodes"], log[0]["leaves"], log[0]["above"]
            steps = siblings(nodes, row["leaf"], leaves) + above
            at = position(0, row["leaf"], leaves) * DIGEST
            leaf, folded = nodes[at : at + DIGEST], fold(row["now"], steps)
            root = fold(log[0]["subroot"], steps[len(steps) - log[0]["joined"] :])
            proof = parent(b"".join(x["siblings"] for x in steps))
            out.append(dict(zip(names, [row["doc_id"], leaf.hex(), log[0]["subroot"].hex(), root.hex(), proof.hex(), folded.hex(), folded == root], strict=True)))
        return pa.Table.from_pylist(out, schema)

    # both sides are dealt by tree and block, so a large language is spread over its blocks
    return segments.groupBy("tree", "block").cogroup(claims.groupBy("tree", "block")).applyInArrow(prove, f"doc_id bigint, {PROOF}")
