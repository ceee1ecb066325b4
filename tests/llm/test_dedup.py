"""Duplicate search of all kinds against brute force, on small texts invented for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from quarry.llm import exact_dedup
from quarry.llm.components import connected_components
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.line_dedup import within_edits, without_repeated_lines
from quarry.llm.ngram_join import similar_documents
from quarry.llm.repeated_text import SuffixFamily, without_repeats

SCHEMA = "doc_id long, text string, source string, key string, line long, root int"


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = []
    for _ in range(60):
        body = [rng.choice(words) for _ in range(rng.randint(30, 160))]
        texts.append(" ".join(body))
        for _ in range(rng.randint(0, 3)):
            near = body.copy()
            for _ in range(rng.randint(0, 6)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
    passage = " ".join(rng.choice(words) for _ in range(70))
    texts += [f"{x}\n{passage}\n{x[::-1]}" for x in texts[:12]]
    texts += [None, None, "", " \t\n", "one", "ONE", "one two", "A b c d e", "a b c d e", "a b c d e f", "é" * 150, "é" * 150, "ab" * 3000, texts[0].upper(), texts[0], texts[0]]
    return [(i, x, None, "k", 1, 2) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()
    top = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = sorted((top[i], top[j]), reverse=True)
                top = {k: new if v == old else v for k, v in top.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(x), top[i]) for i, x in sets.items()}
    assert len(set(top.values())) < len(top) - 20


def test_exact_duplicates(docs, rows):
    texts = {i: lower(text).encode() for i, text, *_ in rows}
    last, size = {}, Counter(texts.values())
    for i, text in texts.items():
        last[text] = i
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect()}
    assert found == {i: (last[x], size[x], last[x] == i, hashlib.sha256(x).hexdigest()) for i, x in texts.items()}


def test_fingerprints_of_chunks_combine():
    base, prime = exact_dedup.BASES[0], exact_dedup.PRIMES[0]

    def plain(data: bytes) -> int:
        return sum((x + 1) * pow(base, i, prime) for i, x in enumerate(data)) % prime

    assert exact_dedup.combine(plain(b"some "), plain(b"text"), 5, base, prime) == plain(b"some text")


def test_texts_with_equal_fingerprints_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "fingerprints", lambda data, at: at[1:] * 0 + 7)
    docs = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "abc"), (4, "xyzw")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_duplicates(docs).collect()} == {(1, 3), (2, 2), (3, 3), (4, 4)}


def test_repeated_passages(docs, rows):
    texts = {i: (text or "").encode() for i, text, *_ in rows}
    windows = Counter(x[k:k + 200] for x in texts.values() for k in range(len(x) - 199))
    want = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if windows[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        want[i] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, g in zip(text, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert found == want
    assert any(x[2] == 1 and 0 < x[1] < x[0] for x in want.values())


def test_suffix_family_finds_matches_across_batches():
    import numpy as np
    rng = np.random.default_rng(1)
    family, values = SuffixFamily(), rng.integers(0, 3000, 4000).astype(np.uint64)
    for batch in np.split(values, [10, 500, 501, 900, 2500]):
        family.add(batch)
    assert (family.repeated == (np.bincount(values.astype(int))[values.astype(int)] > 1)).all()
    assert all(len(a[0]) >= 2 * len(b[0]) for a, b in zip(family.levels, family.levels[1:]))


def test_edit_distance_within_a_band():
    rng = random.Random(2)

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b):
                new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
            row = new
        return row[-1]

    for _ in range(5000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(2))
        assert [within_edits(a, b, k) for k in range(4)] == [distance(a, b) <= k for k in range(4)]


def test_repeated_lines(spark):
    line = "a line that is long enough to be cut into three segments of some length each"
    changed, moved, other = line.replace("long", "lung"), "x" + line[:-1], line.replace("segments", "other bits")
    rows = [(1, f"{line}\nshort\n{other}", "s"), (2, f"short\n{changed}\nshort", "s"), (3, f"{moved}\nits own line of twenty characters", None), (4, None, "s"), (5, "", "s"), (6, line, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in without_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 3, 0), 2: ("", 3, 3), 3: ("its own line of twenty characters", 2, 1), 4: (None, 0, 0), 5: ("", 1, 0), 6: ("", 1, 1)}


def test_short_lines_with_small_differences_are_repeated(spark):
    """Lines of 20 characters are compared by their edits like longer ones; those below, or 3 edits apart, stay."""
    lines = ["Thanks, see you there", "Thanks see you there", "Thanks, see you here!", "Thinks so, see you there", "Read on, my friend.", "Read on my friend."]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in without_repeated_lines(docs).collect()}
    near = [[j for j in range(i) if min(len(a), len(lines[j])) >= 20 and within_edits(a, lines[j], 2)] for i, a in enumerate(lines)]
    assert near == [[], [0], [0], [], [], []]
    assert found == {0: 0, 1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_empty_tables(empty):
    for job in (similar_documents, exact_duplicates, without_repeats, without_repeated_lines):
        assert job(empty).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (500, 500)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("texts", [["one"], ["one two"], ["one two", "ONE two"], ["a b c", None], ["a b c d"], ["a b c d e f"], ["w " * 900_000, "x y"]])
def test_few_short_texts_are_joined(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same = len(texts) == 2 and lower(texts[0]) == lower(texts[1])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (0 if x is None else max(len(set(zip(*(x.split()[k:] for k in range(5))))), 1), 0 if same else i) for i, x in enumerate(texts)}


def test_line_dedup_of_a_long_text_with_odd_columns(spark):
    text = "\n".join(f"this is line number {i % 50_000:09d}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text, "a", 5, 6.0)], "doc_id long, text string, gone string, key int, row double")
    row = without_repeated_lines(docs, edits=0).first()
    assert (row.n_lines, row.n_removed, row.gone, row.key, row["row"]) == (100_000, 50_000, "a", 5, 6.0)
    assert row.text == text[:len(text) // 2]


def test_passage_in_very_many_texts(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    docs = spark.createDataFrame([(i, f"{i * 7919} starts {passage} ends {i * 104729}") for i in range(3000)], "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in without_repeats(docs).collect()}
    assert all(passage not in x and x.startswith(str(i * 7919)[:1]) for i, x in found.items())
    assert max(map(len, found.values())) < 30
