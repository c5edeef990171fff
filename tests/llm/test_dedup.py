"""Deduplication jobs against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlake.llm.components import connected_components
from bidlake.llm.fingerprints import fingerprint_edits, similar_pairs
from bidlake.llm.neardups import near_duplicates
from bidlake.llm.passages import cut_repeated_passages, doubling_widths
from bidlake.llm.suffixes import cut_repeated_strings, merge_front_coded

WORD = r"[^\x20\x09-\x0D]+"


def shingles(text, width):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def covered(parts, width):
    """Positions covered by `width` parts in a row that an earlier text has."""
    first, out = {}, []
    for i, text in enumerate(parts):
        gone = [False] * len(text)
        for k in range(len(text) - width + 1):
            if first.setdefault(tuple(text[k:k + width]), i) < i:
                gone[k:k + width] = [True] * width
        out.append(gone)
    return out


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_all_pairs(spark, documents, texts, width):
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r for r in near_duplicates(spark, documents, width).collect()}
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(root))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in found.items())


@pytest.fixture(scope="module")
def family():
    """Made-up copies of one text, each with other words changed, so that many pairs are just similar enough."""
    draw = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    out = []
    for i in range(1500):
        words = list(base)
        for k in draw.sample(range(200), draw.randint(3, 7)):
            words[k] = f"edit{i}"
        out.append(" ".join(words))
    return out


def all_similar_pairs(texts):
    sets = [shingles(t, 5) for t in texts]
    number = {s: i for i, s in enumerate(set().union(*sets))}
    has = np.zeros((len(sets), len(number)), np.float32)
    for row, one in zip(has, sets):
        row[[number[s] for s in one]] = 1
    has = has[:, has.sum(axis=0) > 1]
    shared, size = has @ has.T, np.array([len(s) for s in sets])
    alike = (100 * shared >= 80 * (size[:, None] + size - shared)) & (shared > 0)
    return {(int(a), int(b)) for a, b in np.argwhere(alike) if a < b}


def test_no_link_is_lost_in_a_large_family(spark, family):
    root = list(range(len(family)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in all_similar_pairs(family):
        a, b = sorted((top(a), top(b)))
        root[b] = a
    docs = spark.createDataFrame(list(enumerate(family)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(spark, docs).collect()}
    assert found == {i: top(i) for i in range(len(family))}


def test_repeated_passages_equal_brute_force(spark, documents, texts):
    words = [re.findall(WORD, t or "") for t in texts]
    gone = covered(words, 13)
    for r in cut_repeated_passages(spark, documents).collect():
        kept = " ".join(w for w, g in zip(words[r.doc_id], gone[r.doc_id]) if not g)
        assert (r.n_words, r.n_removed) == (len(words[r.doc_id]), sum(gone[r.doc_id]))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert r.text == (kept if r.n_removed else texts[r.doc_id]) and r.lang == "en"


def test_window_lengths_double():
    assert doubling_widths(13) == [7, 13] and doubling_widths(50) == [7, 13, 25, 50] and doubling_widths(5) == [5]


def test_repeated_strings_equal_brute_force(spark, documents, texts):
    raw = [(t or "").encode() for t in texts]
    gone = covered(raw, 50)
    for r in cut_repeated_strings(spark, documents).collect():
        cut = gone[r.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(raw[r.doc_id], cut) if not g) and r.n_bytes == len(cut)
        spans = [i for i in range(len(cut) + 1) if (cut[i - 1] if i else False) != (cut[i] if i < len(cut) else False)]
        assert [x for s in r.spans for x in (s.start, s.stop)] == spans


def test_loser_tree_sorts_and_knows_common_prefixes():
    runs = [[b"", b"ab", b"abc"], [], [b"aa", b"ab", b"b\0"], [b"b", b"b"], [b"abd"]]

    def prefix(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    order, shared = merge_front_coded([(r, [prefix(a, b) for a, b in zip([b"", *r], r)]) for r in runs])
    flat = [s for r in runs for s in r]
    merged = [flat[i] for i in order]
    assert merged == sorted(flat) and shared == [prefix(a, b) for a, b in zip([b"", *merged], merged)]


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (3, 6), (20, 21), (5, 5), (21, 20)], "a long, b long")
    found = {r.node: r.root for r in connected_components(spark, links).collect()}
    assert {k: v for k, v in found.items() if k != v} == {6: 3, 7: 3, 8: 3, 9: 3, 21: 20}


def test_edited_fingerprints(documents, texts):
    text = [t or "" for t in texts]
    for r in fingerprint_edits(documents).collect():
        own, after = text[r.doc_id], text[r.doc_id - 1]
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        one, two = shingles(own, 5), shingles(edited, 5)
        true = len(one & two) / len(one | two) if one | two else 1.0
        assert abs(r.near_edited - true) < 0.2


def test_similar_pairs_equal_all_pairs(spark, family):
    texts = [*family, family[5], family[5]]
    found = similar_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.a, r.b) for r in found) == sorted(all_similar_pairs(texts))


def test_similar_pairs_are_confirmed(documents, texts):
    pairs = {(r.a, r.b) for r in similar_pairs(documents).collect()}
    assert {(3, 60), (3, 61)} <= pairs
    for a, b in pairs:
        one, two = shingles(texts[a], 5), shingles(texts[b], 5)
        assert a < b and len(one & two) >= 0.8 * len(one | two)


def test_empty_tables_and_null_ids(spark, documents, no_documents):
    for job in (lambda d: near_duplicates(spark, d), lambda d: cut_repeated_passages(spark, d),
                lambda d: cut_repeated_strings(spark, d), fingerprint_edits):
        assert job(no_documents).count() == 0
    text = "some words that are said twice in a row of many words here and there today " * 2
    rows = spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string").withColumn("n_words", F.lit("x"))
    assert {r.doc_id: r.kept for r in near_duplicates(spark, rows).collect()} == {None: True, 1: True}
    assert {r.doc_id: r.n_removed > 0 for r in cut_repeated_passages(spark, rows).collect()} == {None: True, 1: False}
    assert {r.doc_id: len(r.spans) for r in cut_repeated_strings(spark, rows).collect()} == {None: 1, 1: 0}
    assert fingerprint_edits(rows).count() == 2
