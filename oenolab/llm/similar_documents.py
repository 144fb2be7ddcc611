"""Groups of documents that share most of their five-word runs, found by an exact similarity join.

Two sets with a Jaccard similarity of at least 0.8 have a common member among the first fifth of each,
in any order that all sets follow. With rare shingles first, few other sets share one. Sets that share
one are compared if their sizes and the places of the shared shingle still allow the similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oenolab.llm.components import connected_components
from oenolab.llm.inputs import read_documents, stored
from oenolab.llm.tokens import slices
from oenolab.llm.words import INK, SLICE_BYTES, byte_values, mixed, word_hashes
from oenolab.session import checkpointed

SHINGLE_WORDS = 5
#: Sets link when ``100 * shared >= PERCENT * all``.
PERCENT = 80
#: A shingle that makes up at least this share of all shingles goes last, so there are at most 2**20 of them.
FREQUENT = 2.0**-20
#: Up to this many documents, ids are sent to all executors; above, documents are joined by a shuffle.
SENT_IDS = 4_000_000

VALUES = byte_values(INK)
_FACTORS = mixed(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
#: Unlike orders in which the sets of a token are lined up.
ORDERS = 4
#: Parts of the hash range in which a set's members are counted, to rule out pairs before whole sets are sent.
RANGES = 512
#: Members of a set that tell whether a pair has been met before. Further ones may repeat pairs, but lose none.
EARLY_MEMBERS = 8
#: Columns of 64 bits each. A bit tells whether an odd number of a set's members fall on it, so two sets differ in at least
#: as many members as they do in bits.
PARITIES = ("parity_0", "parity_1", "parity_2", "parity_3")


@dataclass
class ShingleSets:
    """Distinct shingles of each text in a row, sorted; where each text's end; and a number for each whole set."""

    members: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def shingle_sets(texts: pa.Array) -> ShingleSets:
    words, ends = word_hashes(texts, VALUES)
    n = np.diff(ends, prepend=0)
    count = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + (ends - n)[text]
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    h = np.zeros(len(at), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        h += np.where(i < n[text], padded[at + i], np.uint64(0)) * factor if (n < SHINGLE_WORDS).any() else padded[at + i] * factor
    h = mixed(h) >> np.uint64(1)
    cuts, sets = np.cumsum(count), []
    for a, z in zip((cuts - count).tolist(), cuts.tolist(), strict=True):
        x = np.sort(h[a:z])
        sets.append(x[np.append(True, x[1:] != x[:-1])] if len(x) > 1 else x)
    size = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    members = np.concatenate(sets) if sets else h
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(members + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(size)
    return ShingleSets(members, ends, mixed(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64))


def parities(found: ShingleSets) -> list[np.ndarray]:
    """The ``PARITIES`` of each set."""
    starts = np.concatenate([[0], found.ends[:-1]]).astype(np.int64) if len(found.ends) else found.ends
    bit, column = np.uint64(1) << (found.members & np.uint64(63)), (found.members >> np.uint64(6)) % np.uint64(len(PARITIES))
    columns = []
    for i in range(len(PARITIES)):
        upto = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(np.where(column == i, bit, np.uint64(0)))])
        columns.append((upto[found.ends] ^ upto[starts]).view(np.int64))
    return columns


def _table(columns: list, schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[k]) for x, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


SURVEY = "doc_id bigint, shingle bigint, n bigint, set_key bigint, " + ", ".join(f"{x} bigint" for x in PARITIES)


def _survey(batches):
    """Size, key and parities of each document's set, and the shingles that may be frequent, with their counts.

    A shingle with a share of all shingles has that share in some task, so no frequent one is missed.
    """
    seen, total = [], 0
    for batch in batches:
        for at, texts in slices(batch.column("text"), SLICE_BYTES):
            found = shingle_sets(texts)
            total += len(found.members)
            seen.append(found.members)
            none = pa.nulls(len(texts), pa.int64())
            sizes = np.diff(found.ends, prepend=0)
            yield _table([batch.column("doc_id").slice(at, len(texts)), none, sizes, found.keys, *parities(found)], SURVEY)
            if sum(map(len, seen)) > 4_000_000:
                yield _repeated(seen)
                seen = []
    yield _repeated(seen)


def _repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    members = np.sort(np.concatenate(sets)) if sets else np.empty(0, dtype=np.uint64)
    starts = np.flatnonzero(np.append(True, members[1:] != members[:-1])) if len(members) else np.empty(0, dtype=np.int64)
    count = np.diff(starts, append=len(members))
    kept = count >= max(2, FREQUENT * len(members))
    none = pa.nulls(int(kept.sum()), pa.int64())
    return _table([none, members[starts[kept]].view(np.int64), count[kept], none, *[none] * len(PARITIES)], SURVEY)


PREFIXES = "token bigint, set_key bigint, size bigint, place bigint"


def _needed(n, m):
    """Members that sets of ``n`` and ``m`` members must share to link."""
    return F.ceil(PERCENT * (n + m) / F.lit(100 + PERCENT))


def _possible(n, i, m, j):
    """Whether sets of ``n`` and ``m`` members may link if the first they share is at places ``i`` and ``j``."""
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (F.least(n - i, m - j) >= _needed(n, m))


def _near_parities(n, m):
    """Whether parities of sets of ``n`` and ``m`` members, the former's named ``a_``, differ in few enough bits for a link."""
    bits = [F.bit_count(F.col(x).bitwiseXOR(F.col(f"a_{x}"))) for x in PARITIES]
    return sum(bits[1:], bits[0]) <= n + m - 2 * _needed(n, m)


def _prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The rarest fifth of each set, one row per member. ``frequent`` holds frequent shingles, rarer ones first."""
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.uint64) + np.uint64(1 << 63)))

    def run(batches):
        known, rank = shared.value
        for batch in batches:
            for _, texts in slices(batch.column("text"), SLICE_BYTES):
                found = shingle_sets(texts)
                members = found.members
                if len(known):
                    near = np.minimum(np.searchsorted(known, members), len(known) - 1)
                    members = np.where(known[near] == members, rank[near], members)
                size = np.diff(found.ends, prepend=0)
                _, first = np.unique(found.keys, return_index=True)  # copies within the slice go once
                tokens, owner = [], []
                for i in first[size[first] > 0].tolist():
                    own = np.sort(members[found.ends[i] - size[i] : found.ends[i]])
                    tokens.append(own[: size[i] - -(-PERCENT * size[i] // 100) + 1])
                    owner.append(i)
                if not owner:
                    continue
                count = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
                token, text = np.concatenate(tokens), np.repeat(owner, count)
                place = np.arange(len(token)) - np.repeat(np.cumsum(count) - count, count)
                token ^= np.uint64(1 << 63)  # as signed numbers, tokens keep the order of their places
                yield _table([token.view(np.int64), found.keys[text], size[text], place], PREFIXES)

    return docs.select("text").mapInArrow(run, PREFIXES)


def _shared(prefixes: DataFrame) -> DataFrame:
    """Prefix members that several sets have, with two sets for each to be compared with first, if they may link.

    ``near`` is the set before it in one of a few orders. ``central`` is the set that has the member earliest: it has the
    fewest rare members of its own, as the text has from which others were edited. Such texts often link only through it.
    """
    turn = F.xxhash64("set_key", F.col("token") % ORDERS)
    token = Window.partitionBy("token")
    line = token.orderBy("turn", "set_key")
    before = [F.lag(x).over(line).alias(f"near_{x}") for x in ("set_key", "size", "place")]
    ends = [F.min("set_key").over(token).alias("low"), F.max("set_key").over(token).alias("high")]
    first = F.min(F.struct("place", "size", "set_key")).over(token).alias("first")
    rows = prefixes.repartition("token").withColumn("turn", turn).select("*", *before, *ends, first)
    rows = rows.where("low <> high").where(~F.col("near_set_key").eqNullSafe(F.col("set_key")))  # copies of a set
    fits = _possible(F.col("size"), F.col("place"), F.col("near_size"), F.col("near_place"))
    leads = _possible(F.col("size"), F.col("place"), F.col("first.size"), F.col("first.place"))
    central = F.when(leads & (F.col("first.set_key") != F.col("set_key")), F.col("first.set_key")).alias("central")
    return rows.select("token", "set_key", "size", "place", F.when(fits, F.col("near_set_key")).alias("near"), central)


def _remaining_pairs(shared: DataFrame, groups: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of sets that may link and are not in one group yet, from members that sets of several groups have.

    ``keys`` has the parities of each set.
    """
    grouped = shared.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_key"))
    several = grouped.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main")
    )
    rows = stored(grouped.join(several.where("low <> high").select("token", "main"), "token").drop("near", "central"), "mixed-groups")
    early = rows.groupBy("set_key").agg(F.slice(F.array_sort(F.collect_list("token")), 1, EARLY_MEMBERS).alias("early"))
    rows = rows.join(early, "set_key").join(keys.select("set_key", *PARITIES), "set_key")
    # one side of each pair lies outside the token's largest group, so that group is never paired with itself
    a = rows.where("component <> main").select("token", *(F.col(x).alias(f"a_{x}") for x in rows.columns if x != "token"))
    pairs = a.join(rows, "token").where(
        (F.col("a_component") != F.col("component"))
        & ((F.col("component") == F.col("main")) | (F.col("a_set_key") < F.col("set_key")))
        & _possible(F.col("a_size"), F.col("a_place"), F.col("size"), F.col("place"))
        & _near_parities(F.col("a_size"), F.col("size"))
        & (F.coalesce(F.array_min(F.array_intersect("a_early", "early")), F.col("token")) >= F.col("token"))
    )
    return _ordered(pairs, "a_set_key", "set_key")


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


SETS = "set_key bigint, members binary"


def _sets(docs: DataFrame, keys: DataFrame, pairs: DataFrame, written) -> DataFrame:
    """``set_key`` and ``members``, as ``written`` puts them, of each set in ``pairs``. ``keys`` has one ``doc_id`` for each set."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(keys, "set_key").select("doc_id")
    wanted = checkpointed(wanted)
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)

    def run(batches):
        for batch in batches:
            for _, texts in slices(batch.column("text"), SLICE_BYTES):
                found = shingle_sets(texts)
                yield _table([found.keys, [written(x) for x in np.split(found.members, found.ends[:-1])]], SETS)

    return docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(run, SETS)


def _kept(pairs: DataFrame, sets: DataFrame, kind: str, alike) -> DataFrame:
    """The ``pairs`` whose sets, arrays of ``kind``, are ``alike``."""

    def run(batches):
        for batch in batches:
            sides = zip(batch.column("x"), batch.column("y"), strict=True)
            kept = [i for i, (x, y) in enumerate(sides) if alike(*(np.frombuffer(v.as_buffer(), dtype=kind) for v in (x, y)))]
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    sided = pairs.join(sets.select(F.col("set_key").alias("b"), F.col("members").alias("y")), "b")
    sided = sided.join(sets.select(F.col("set_key").alias("a"), F.col("members").alias("x")), "a")
    return sided.select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint").distinct()


def _links(docs: DataFrame, keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of set keys whose sets link.

    Two sets share no more members in a part of the hash range than the smaller number that either has there. These numbers
    are sent first. Whole sets are sent only for pairs that the sum of the smaller numbers still allows.
    """

    def needed(n: int, m: int) -> int:
        return -(-PERCENT * (n + m) // (100 + PERCENT))

    def numbers(members: np.ndarray) -> bytes:
        return np.bincount((members % np.uint64(RANGES)).astype(np.int64), minlength=RANGES).astype("<u4").tobytes()

    def possible(x: np.ndarray, y: np.ndarray) -> bool:
        return np.minimum(x, y).sum(dtype=np.int64) >= needed(int(x.sum(dtype=np.int64)), int(y.sum(dtype=np.int64)))

    def linked(x: np.ndarray, y: np.ndarray) -> bool:
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        return np.count_nonzero(y[at] == x) >= needed(len(x), len(y))

    pairs = stored(_kept(pairs, _sets(docs, keys, pairs, numbers), "<u4", possible), "possible-pairs")
    return _kept(pairs, _sets(docs, keys, pairs, lambda x: x.tobytes()), "<u8", linked)


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words end at white space, and case of A to Z makes no difference. A text's set holds its distinct
    runs of five words; a shorter text has one run. Texts link when they share at least 80 % of the runs
    that either has. ``component_id`` is the smallest ``doc_id`` that links lead to, its own included.
    NULL and empty texts, and texts without words, have no run and link with nothing. Copies count as
    one text until the last step. Rows that share a ``doc_id`` are grouped by their own texts. Other
    columns are ignored.

    Sets are first compared with a few neighbours in each shared run, and with the set that has the fewest
    rarer runs besides it. That ties most groups together.
    Pairs that are still apart are then compared one by one, so that no link is missed.
    """
    docs = docs.select("doc_id", "text")
    survey = stored(docs.mapInArrow(_survey, SURVEY), "shingle-survey")
    sizes = survey.where("set_key IS NOT NULL").select("doc_id", "set_key", F.col("n").alias("n_shingles"), *PARITIES)
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    counts = survey.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= max(2.0, FREQUENT * total)).orderBy("n", "shingle").toArrow()  # at most 1 / FREQUENT
    frequent = frequent["shingle"].to_numpy().view(np.uint64)

    keys = sizes.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), *(F.min(x).alias(x) for x in PARITIES)  # copies of a set have the same
    )
    shared = stored(_shared(_prefixes(docs, frequent)), "shared-shingles")
    near = shared.select("set_key", F.explode(F.array("near", "central")).alias("near")).where("near IS NOT NULL")
    near = stored(_ordered(near, "near", "set_key"), "near-pairs")
    links = stored(_links(docs, keys, near), "links")
    rest = _remaining_pairs(shared, connected_components(links), keys).join(near, ["a", "b"], "left_anti")
    links = links.unionByName(_links(docs, keys, stored(rest, "remaining-pairs")))
    groups = connected_components(links).withColumnRenamed("node", "set_key")

    joined = keys.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    first = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(first, "component").select("set_key", "component_id")
    return sizes.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of similar documents."""
    return group_similar(read_documents(spark, tables_dir))
