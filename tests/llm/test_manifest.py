"""Manifests against a plain recursive hash tree. All rows are made up for these tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from oenolab.llm import manifest
from oenolab.session import fresh_dir

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def proof(tree: list[list[str]], at: int) -> list[str]:
    found = []
    for nodes in tree[:-1]:
        found += [x for i, x in enumerate(nodes) if i // 8 == at // 8 and i != at]
        at //= 8
    return found


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 100, 513])
def test_positions_address_the_log(leaves):
    nodes = [sha256(str(i).encode()).digest() for i in range(leaves)]
    log = manifest.completion_log(nodes, manifest.height_of(leaves))
    for level, row in enumerate(levels([x.hex() for x in nodes])):
        for number, node in enumerate(row):
            at = manifest.position(level, number, leaves) * 32
            assert log[at : at + 32].hex() == node


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, block_levels):
    """Blocks of 8 leaves give several tiers; blocks of 4,096 give one."""
    monkeypatch.setattr(manifest, "LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**block_levels)
    rows = [(i * 7, f"s{i % 3}", "en", i, f"Text {i} é", "own") for i in range(150)]
    rows += [(1, None, None, None, None, None), (2, "", "", 0, "", "own"), (3, "s", "fr", 5, "Bon", "own"), (3, "s", "fr", 5, "Bon", "own")]
    rows += [(1000 + i, "s", f"l{i}", 1, "x", "own") for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    written = manifest.write_manifest(docs, fresh_dir(spark, "test-manifest"))
    now = docs.selectExpr("doc_id", "source", "lang", "n_chars", "IF(doc_id % 2 = 0, lower(text), text) AS text", "digest")
    now = now.unionByName(spark.createDataFrame([(9999, "s", "en", 1, "added", "own")], SCHEMA))
    found = manifest.verify_documents(written, now).collect()

    langs = sorted({x[2] for x in rows}, key=lambda x: (x is not None, x))
    trees = {k: levels([leaf(x) for x in sorted((r for r in rows if r[2] == k), key=lambda x: x[0])]) for k in langs}
    corpus = levels([trees[k][-1][0] for k in langs])
    want = []
    for at, k in enumerate(langs):
        for i, row in enumerate(sorted((r for r in rows if r[2] == k), key=lambda x: x[0])):
            siblings = proof(trees[k], i) + proof(corpus, at)
            same = row[0] % 2 == 1 or (row[4] or "") == (row[4] or "").lower()
            want.append((row[0], trees[k][0][i], trees[k][-1][0], corpus[-1][0], digest(*siblings), same))
    got = [(x.doc_id, x.leaf, x.subroot, x.root, x.proof_sha256, x.verified) for x in found if x.doc_id != 9999]
    assert sorted(got) == sorted(want)
    assert all((x.folded_root == x.root) == x.verified for x in found if x.doc_id != 9999)
    assert [(x.leaf, x.verified) for x in found if x.doc_id == 9999] == [(None, False)]


def test_manifest_of_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_documents(manifest.write_manifest(none, fresh_dir(spark, "test-manifest")), none).count() == 0
