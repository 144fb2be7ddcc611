"""Corpus operators against plain Python on small, partly odd texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from oenolab.llm import exact_duplicates, similar_documents, token_counts, token_files
from oenolab.llm.components import connected_components
from oenolab.llm.contextual_identifiers import find_identifiers
from oenolab.llm.decontamination import find_passages
from oenolab.llm.main_text import extract_main_text, main_text
from oenolab.llm.packing import choose_cuts, pack_documents
from oenolab.llm.quality import fit_quality_model, score_quality
from oenolab.llm.similar_documents import group_similar
from oenolab.llm.tokens import JsonTokenizer, PieceTokenizer, TextEncoder
from oenolab.session import fresh_dir

SCHEMA = "doc_id bigint, text string, score string"
WORDS = [f"word{i}" for i in range(3000)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


BASE = prose(1, 200).split(" ")
TEXTS = [
    None,
    "",
    " \t\n",
    "Two words",
    "two  WORDS ́é<|endoftext|>",
    " ".join(BASE),
    " ".join(["changed", *BASE[1:]]),
    " ".join(BASE[:100] + [prose(2, 100)]),
    " ".join(BASE).replace(" ", "\n", 7),
    prose(3, 30_000),
    "a\n\n\nb  c\r\nd",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts under their position, a repeated row, a row without id, and a column whose name operators add."""
    rows = [(i, x, "own") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "Two words", None)], SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_encoder_gives_the_ids_of_whole_texts(tokenizers, name):
    path, draw = f"{tokenizers}/{name}", random.Random(4)
    tokenizer = PieceTokenizer(path) if name.endswith("model") else JsonTokenizer(path, name.startswith("byte"))
    if name.endswith("model"):
        whole = tokenizer.model.encode
    else:
        whole = lambda x: tokenizer.whole.encode(x, add_special_tokens=False).ids  # the library on the whole text
    signs = [*"ab Z\n \t.,'!?éß9́\x1cİ中", "the", "\r\n", "'s", "▁", "　"]
    texts = TEXTS + ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(500)]
    found = TextEncoder(tokenizer).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(found.ids, found.ends[:-1])] == [whole(x or "") for x in texts]


def test_token_counts_are_reused(spark, docs, tokenizers):
    path, cache = f"{tokenizers}/piece_bpe_32k.model", fresh_dir(spark, "test-cache")
    first = sorted(map(str, token_counts.count_tokens(docs, path, cache).collect()))
    rows = spark.read.parquet(cache).count()
    assert len(first) == docs.count() and rows == len({x or "" for x in TEXTS})
    assert sorted(map(str, token_counts.count_tokens(docs, path, cache).collect())) == first
    assert spark.read.parquet(cache).count() == rows


def test_token_files_round_trip(spark, docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    folder = fresh_dir(spark, "test-files")
    rows = token_files.read_token_files(spark, folder, token_files.write_token_files(docs, folder, path)).collect()
    tokenizer, end = JsonTokenizer(path, True).whole, 0
    assert len(rows) == docs.count()
    for row in sorted(rows, key=lambda x: x.start):
        text = "Two words" if row.doc_id is None else TEXTS[row.doc_id]
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (end, len(ids), zlib.crc32(ids.tobytes()))
        end += len(ids)


def test_numbers_of_all_sizes_round_trip():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], dtype="<u4")
    assert token_files.decode_numbers(*token_files.encode_numbers(numbers), len(numbers)).tolist() == numbers.tolist()


def test_packing_places_every_token_once(docs, tokenizers):
    rows = pack_documents(docs.dropDuplicates(["doc_id"]), f"{tokenizers}/word_bpe_49k.json", spaced=False, window=256).collect()
    for key, total in (("doc_id", "doc_tokens"), ("sequence_id", None)):
        place = "start" if total else "offset"
        for group in {x[key] for x in rows}:
            at = 0
            for x in sorted((x for x in rows if x[key] == group), key=lambda x: x[place]):
                assert x[place] == at
                at += x.length
            assert at == x[total] if total else at <= 256


def test_cuts_are_the_cheapest():
    draw = random.Random(5)
    for _ in range(60):
        at = np.cumsum([draw.randint(1, 9) for _ in range(9)]).tolist()
        cost, best = [draw.randint(0, 5) for _ in at], {0: 0}
        for here, cut in zip(at, cost, strict=True):
            best[here] = min(v + 12 - (here - p) + cut for p, v in best.items() if here - p <= 12)
        cuts = choose_cuts(at, cost, 12)
        price = dict(zip(at, cost, strict=True))
        assert sum(12 - (z - a) + price[z] for a, z in zip([0, *cuts], cuts, strict=False)) == best[at[-1]]


def test_exact_duplicates_match_plain_grouping(spark, docs):
    rows = exact_duplicates.mark_duplicates(docs, fresh_dir(spark, "test-index")).collect()
    groups: dict = {}
    for doc_id, text, _ in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    want = [(i, min(v)[2], len(v), hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for _, _, i in v]
    assert sorted(map(str, want)) == sorted(str((x.doc_id, x.keep_id, x.group_size, x.text_sha256)) for x in rows)


def test_directory_splits_only_full_buckets():
    assert exact_duplicates.directory([1, 1, 1, 1], 4) == [0, 0, 0, 0]
    assert exact_duplicates.directory([9, 1, 1, 1], 4) == [0, 1, 2, 2]


def test_similar_documents(docs):
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in group_similar(docs).collect()}
    assert [found[i] for i in (0, 1, 2, 3)] == [(0, 0), (0, 1), (0, 2), (1, 3)]
    assert found[5] == (196, 5) and found[6] == (196, 5) and found[8][1] == 5 and found[7][1] == 7


def test_groups_match_comparing_all_pairs(spark):
    """Edited copies around the limit, texts made of shared passages, chains of copies, and repeated texts."""
    draw, texts = random.Random(31), []
    passages = [prose(100 + i, 25) for i in range(6)]
    for i in range(25):
        words = prose(200 + i, draw.choice([3, 12, 60, 300])).split(" ")
        for _ in range(6):  # each copy differs from the one before
            texts.append(" ".join(words))
            for j in draw.sample(range(len(words)), max(1, len(words) // draw.choice([20, 60, 100]))):
                words[j] = f"edit{draw.random()}"
        texts.append(" ".join(draw.sample(passages, 5)))
    texts += texts[:5]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (x.split(" ") for x in texts)]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 80 * len(x | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {i: (len(sets[i]), g) for i, g in enumerate(group)}
    assert len(set(group)) < len(group) - 30


def test_pairs_of_common_and_rarer_passages_are_compared(spark):
    """The rarer runs come first in both texts, and only there do their places allow the pair."""
    common, rarer = prose(20, 86), prose(21, 18)
    docs = spark.createDataFrame([(i, f"{common} {x} {rarer}") for i, x in enumerate(["one", "two"])], "doc_id bigint, text string")
    frequent = similar_documents.shingle_sets(pa.array([common])).members
    shared = similar_documents._shared(similar_documents._prefixes(docs, frequent))
    apart = spark.createDataFrame([], "node bigint, component bigint")
    keys = docs.mapInArrow(similar_documents._survey, similar_documents.SURVEY).where("set_key IS NOT NULL")
    assert similar_documents._remaining_pairs(shared, apart, keys).count() == 1


def test_edits_of_one_text_meet_it_first(spark):
    """The edited texts link with the first text alone, so nearly all pairs to compare must be pairs with it."""
    texts = [" ".join(BASE)]
    for i in range(40):
        words = list(BASE)
        for j in range(i % 9, 200, 50):
            words[j] = f"edit{i}x{j}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    base = similar_documents.shingle_sets(pa.array(texts[:1]))
    shared = similar_documents._shared(similar_documents._prefixes(docs, base.members))
    met = {x.set_key for x in shared.where(f"central = {base.keys[0]}").select("set_key").distinct().collect()}
    assert len(met) == 40
    assert {x.component_id for x in group_similar(docs).collect()} == {0}


def test_parities_differ_in_no_more_bits_than_sets_in_members():
    texts = [None, "", prose(50, 3), *(prose(51, n) for n in (60, 70, 900)), prose(52, 60)]
    found = similar_documents.shingle_sets(pa.array(texts, pa.string()))
    bits = list(zip(*(x.view(np.uint64).tolist() for x in similar_documents.parities(found)), strict=True))
    sets = [set(x.tolist()) for x in np.split(found.members, found.ends[:-1])]
    for x, own in zip(bits, sets, strict=True):
        for y, other in zip(bits, sets, strict=True):
            assert sum((i ^ j).bit_count() for i, j in zip(x, y, strict=True)) <= len(own ^ other)
    assert bits[0] == (0, 0, 0, 0) and bits[3] != bits[6]


def test_passages(spark, docs):
    items = [(1, " ".join(BASE[50:65]).upper()), (2, "TWO, words"), (3, None), (4, "?!"), (1, "absent word")]
    rows = {x.doc_id: x for x in find_passages(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert [tuple(x) for x in rows[5].passages] == [(50, 65)] and rows[5]["items"] == [1] and rows[5].score == "own"
    assert rows[3]["items"] == [2] and rows[0].passages == [] and rows[7].passages != [] and rows[9].passages == []


def edit_distance(x: list, y: list) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 30), (50, 50)], "a bigint, b bigint")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == dict.fromkeys(range(21), 0) | {30: 30, 40: 30}


def test_identifiers(spark):
    # made up for this test: an address, a network address and a card number that passes its check
    text = "write to a.b@mail.example.com from 10.0.0.255 not 10.0.0.256 with 4111 1111 1111 1111 é +1 (555) 010-9999"
    row, none = find_identifiers(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert [text[int(a) : int(z)] for _, a, z in (x.split(":") for x in row.spans.split(","))][0] == "a.b@mail.example.com"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest() and none.spans == ""


def test_identifiers_in_long_runs(spark):
    # made up for this test: a long table of digits, and an address with very many parts
    text = f"{'7 ' * 100_000}\nx@{'a.' * 20_000}b"
    row = find_identifiers(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.n_card, row.n_email, row.spans) == (0, 1, f"email:200001:{len(text)}")


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def test_known_identifiers_match_plain_patterns(spark):
    # random signs, made up for this test
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda x: re.sub("[^0-9]", "", x)
    valid = {
        "email": lambda x: True,
        "ip": lambda x: all(int(y) <= 255 for y in x.split(".")),
        "card": lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x)),
        "phone": lambda x: 10 <= len(digits(x)) <= 15,
    }
    draw = random.Random(9)
    signs = ["a@b.c", "@", ".", "_", "%", "-", "+", "+1", " ", "  ", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "7", "25", "é", "中", "\n", "x"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(1500)]
    rows = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in rows:
        found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p) in enumerate(plain.items()) for m in re.finditer(p, texts[row.doc_id]) if valid[k](m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(x for _, _, x in sorted(found)).encode()).hexdigest(), texts[row.doc_id]


def test_identifiers_in_very_long_words(spark):
    # made up for this test
    texts = [x * 1_000_000 + " a@b.c" for x in ("a", "7", "中", "a.", "7.", "+", "-")]
    rows = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {x.n_email for x in rows} == {1}


def test_identifiers_of_repeated_rows(spark):
    # made up for this test
    text = "write to a.b@mail.example.com or c.d@mail.example.com from 10.0.0.255"
    once, *rows = (find_identifiers(spark.createDataFrame([(1, text)] * n, "doc_id bigint, text string")).collect() for n in (1, 3))
    assert once[0].n_email == 2 and rows == [once * 3]


def test_quality_scores_tell_kinds_of_text_apart(spark):
    good = [(i, prose(i, 80)) for i in range(60)]
    bad = [(i + 100, "!!! ".join(prose(i, 80).upper().split(" "))) for i in range(60)]
    frame = spark.createDataFrame([*good, *bad, (900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:40] + bad[:40]], "doc_id bigint, quality int")
    scores = dict(map(tuple, score_quality(frame, fit_quality_model(frame, labels)).select("doc_id", "score").collect()))
    assert all(scores[i] > 0.7 for i, _ in good[40:]) and all(scores[i] < 0.3 for i, _ in bad[40:]) and scores[900] == 0
    assert fit_quality_model(frame, labels.limit(0)) is None


def test_main_text(spark):
    page = (
        "<body class='has-sidebar'><header><h1>Site</h1></header><div class=menu><a href=1>One</a></div>"
        "<div class=wrap><h1>Head &amp; line</h1><p>A long  paragraph, with <a href=x>a link</a>, says things.<p>And one more of them"
        "<ul><li>item one is long enough<li>item two</ul></div><div id=comments><p>I like this article very much indeed</p></div>"
        "<form>Name</form><script>var x = '</p>';</script><footer>end</footer>"
    )
    assert main_text(page) == "Head & line A long paragraph, with a link, says things. And one more of them item one is long enough item two"
    rows = extract_main_text(spark.createDataFrame([(1, None), (2, ""), (3, "<p>x")], "page_id bigint, html string")).orderBy("page_id").collect()
    assert [(x.text, x.n_chars) for x in rows] == [("", 0), ("", 0), ("x", 1)]


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "with-comments", "ad-free", "sidebar-wrapper", "comments"])
def test_wrappers_named_like_surroundings_keep_their_article(name):
    text, more = prose(30, 60), prose(31, 60)
    around = f"<div class=menu><a href=1>One</a></div><div class='comment-list'><p>{prose(32, 9)}</p></div>"
    assert main_text(f"<body>{around}<div class='{name}'><p>{text}</p><p>{more}</p></div></body>") == f"{text} {more}"
    assert main_text(f"<body>{around}<article class='{name}'><p>{text}</p></article></body>") == text


def test_long_comments_are_no_article():
    text = prose(33, 40)
    assert main_text(f"<article><p>{text}</p></article><div id=comments><p>{prose(34, 300)}</p></div>") == text


def test_articles_of_several_elements():
    a, b, c = (prose(i, 60) for i in (40, 41, 42))
    menu = "<ul>" + "<li><a href=1>One</a>" * 9 + "</ul>"
    for page in (
        f"<div><p>{a}</p><p>{b}</p></div><div><p>{c}</p></div>",
        f"<article><p>{a}</p></article><article><p>{b}</p><p>{c}</p></article>",
        f"<main><article><p>{a}</p></article><p>{b}</p><article><p>{c}</p></article></main>",
        f"<article><p>{a}</p><article><p>{b}</p></article><p>{c}</p></article>",
    ):
        assert main_text(f"<body>{menu}{page}{menu}</body>") == f"{a} {b} {c}"
