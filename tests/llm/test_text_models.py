"""Classifiers, sampling, mixing, vector search and tokens. All texts are invented for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from quarry.llm import toxicity
from quarry.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, Encoder, decoded, encoded, read_ranks
from quarry.llm.importance_sample import importance_sample
from quarry.llm.labelled_sample import labelled_sample
from quarry.llm.language_id import fit_languages, with_language
from quarry.llm.nearest import encode, estimate, nearest
from quarry.llm.source_mix import mixed_sources
from quarry.llm.toxicity import fit_toxicity, with_toxicity


def test_tokens_equal_those_of_the_reference_library(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdeéß 中\n\t'sAB12😀<|endoftext|>\x00\x1c\xa0") for _ in range(rng.randint(0, 200))) for _ in range(300)]
    texts += ["".join(rng.choice("ab \n\x1c\x85\u3000é1,") for _ in range(200_000)), "no,spaces\n" * 10_000, "x  y " * 40_000]
    texts += [None, "", " ", "  a  b ", "a" * 3000, "ab" * 2000, "don't we'll", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, x, "old") for i, x in enumerate(texts)], "doc_id long, text string, ids string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)) as file:
        known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.readlines()), special_tokens={})
    for row in decoded(encoded(docs)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert decoded(encoded(docs.limit(0))).count() == 0
    both = encoded(docs, data="text_bytes")
    assert both.columns == ["doc_id", "text", "ids", "text_bytes"]
    assert both.where("text_bytes <> encode(coalesce(text, ''), 'UTF-8')").count() == 0


def test_labelled_sample_draws_the_smallest_hashes_of_each_label(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    label = F.when(F.col("doc_id") % 1000 == 0, "rare").when(F.col("doc_id") % 7 != 0, "common")
    labelled = docs.select("doc_id", label.alias("label"))
    got = {name: set() for name in ("rare", "common")}
    for row in labelled_sample(docs, labelled.unionByName(labelled), 50).collect():
        got[row.label].add(row.doc_id)
    hashes = labelled.where("label = 'common'").select(F.xxhash64("doc_id").alias("draw"), "doc_id").collect()
    assert got == {"rare": set(range(0, 20000, 1000)), "common": {x.doc_id for x in sorted(hashes)[:50]}}
    assert labelled_sample(docs, labelled.limit(0), 50).count() == 0


def brute_nearest(rows, asked, k):
    out = {}
    for q, query in asked:
        scored = sorted((-float((np.array(v) * np.array(query)).sum()), i) for i, v in rows if i != q)
        out[q] = [i for _, i in scored[:k]]
    return out


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(32).tolist()) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 1600)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (2004, [float("inf")] * 32), (2005, [1.0, 2.0]), rows[5]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = nearest(vectors, vectors.where("vec_id % 100 = 0"), 20).orderBy("query_id", "rank").collect()
    want = brute_nearest(rows, [x for x in rows if x[0] % 100 == 0], 20)
    got = {}
    for row in found:
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert got.keys() == want.keys()
    assert got[0] == want[0]
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_codes_leave_few_vectors_to_compare():
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((5000, 64)) * rng.uniform(0.5, 2, (5000, 1))
    queries = rng.standard_normal((40, 64))
    codes, step, error = encode(vectors)
    near = estimate(codes, step, queries)
    exact = queries @ vectors.T / np.linalg.norm(queries, axis=1)[:, None] / np.linalg.norm(vectors, axis=1).max()
    assert (np.abs(near - exact) <= error).all()
    reach = np.sort(near - error, axis=1)[:, -20]
    assert (near + error >= reach[:, None]).sum(1).max() < 100


def test_each_entry_knows_the_next_shorter_one():
    tokens = [bytes([i]) for i in range(256)] + [b"in", b"th", b"the", b"ther", b"ing", b" th", b"thing"]
    encoder = Encoder({token: i for i, token in enumerate(tokens)})
    for i, token in enumerate(tokens):
        shorter = encoder.shorter[i]
        assert (b"" if shorter is None else tokens[shorter]) == max((x for x in tokens if x != token and token.startswith(x)), key=len, default=b"")
    rng = random.Random(4)
    for _ in range(2000):
        piece = "".join(rng.choices("thingre", k=rng.randrange(1, 12))).encode()
        assert [tokens[x] for x in encoder.encode_piece(piece)] == encoder.merged(piece, len(tokens))


def language_texts():
    rng = random.Random(6)
    syllables = {"en": "the ing tion and wh er ly", "fr": "eau ou é aux tre ment è", "de": "sch ei ung ß ein der ü"}
    return [(i, "".join(rng.choice(syllables[lang].split()) + rng.choice(["", " "]) for _ in range(60)), lang) for i, lang in enumerate(list(syllables) * 80)]


def test_language_of_held_out_texts(spark):
    rows = language_texts()
    odd = [(900, None, "en"), (901, "", None), (902, "123 !! 😀", "fr"), (903, "中文", None), (904, "the " * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    model = fit_languages(docs, docs.where("doc_id % 4 <> 2").select("doc_id", F.col("lang").alias("label")))
    found = {r.doc_id: r for r in with_language(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i % 4 == 2]) > 0.95
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert found[903].lang_pred != "und" and found[904].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    none = fit_languages(docs, docs.limit(0).select("doc_id", F.col("lang").alias("label")))
    assert {r.lang_pred for r in with_language(docs, none).collect()} == {"und"}


def test_pipeline_fills_and_needs_no_language(spark):
    rows = [(i, text, lang if i % 4 else None) for i, text, lang in language_texts()] + [(900, "123 !!", "en"), (901, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in known_language(spark, docs, "").collect()}
    assert found.keys() == {i for i, _, _ in language_texts()}
    assert np.mean([found[i] == lang for i, _, lang in language_texts() if i % 4 == 0]) > 0.95
    unlabelled = known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert {r.doc_id for r in unlabelled} == found.keys() and {r.lang for r in unlabelled} == {None}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        words = ["".join(rng.choice(["an", "the", "re", "on", "ti", "es"]) for _ in range(rng.randint(1, 3))) for _ in range(80)]
        if i % 4 == 0:
            for k in range(0, 80, 20):
                words[k] = rng.choice(["zonkhead", "zonkheads", "blurgface", "blurgfaced"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int").withColumn("ratio", F.lit("old"))
    model = fit_toxicity(docs, docs.where("doc_id % 5 <> 0").select("doc_id", F.col("toxic").alias("label")))
    found = {r.doc_id: r for r in with_toxicity(docs, model).collect()}
    assert np.mean([found[i].predicted == toxic for i, _, toxic in rows if i % 5 == 0]) > 0.9
    assert 0 <= found[900].score == found[901].score <= 1
    assert {r.predicted for r in with_toxicity(docs, fit_toxicity(docs, docs.limit(0).select("doc_id", F.col("toxic").alias("label")))).collect()} == {0}


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    """A rare expression counts however many other labelled texts there are, and whatever the models' parts."""
    rows = [(i, "they rest on the stones " * 3 + ("zonkhead " if i % 2 else "") + ("thest " * 3 if i == 11 else ""), i % 2) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)
    asked = spark.createDataFrame([(1, "thest"), (2, "they rest on the stones"), (3, None)], "doc_id long, text string")
    scores = []
    for strings in (1 << 20, 50):
        monkeypatch.setattr(toxicity, "PART_STRINGS", strings)
        model = fit_toxicity(docs, docs.select("doc_id", "label"))
        scores.append([r.ratio for r in toxicity._with_ratio(asked, model["parts"]).orderBy("doc_id").collect()])
    assert len(model["parts"]) > 1
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)
    assert scores[0][0] > 0.5 > scores[0][1] and scores[0][2] == 0


def test_importance_sample_prefers_good_documents(spark):
    rng = random.Random(8)
    good, bad = [f"w{i}" for i in range(50)], [f"z{i}!!" for i in range(50)]
    rows = [(i, " ".join(rng.choice(bad if i % 4 == 0 else good) for _ in range(60)), int(i % 4 != 0)) for i in range(400)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("rank", F.lit("old"))
    found = {r.doc_id: r for r in importance_sample(docs, docs.where("doc_id % 2 = 0 or doc_id % 3 = 0").select("doc_id", "label"), share=0.7).collect()}
    assert len(found) == len(rows) and sum(r.kept for r in found.values()) == round(0.7 * len(rows))
    assert not any(found[i].kept for i in range(0, 400, 4))
    assert found[900].log_weight == found[901].log_weight == 0
    assert importance_sample(docs.limit(0), docs.select("doc_id", "label")).count() == 0


def by_hand(sizes: dict) -> dict:
    """Targets by sharing again and again what goes over three times a source's size."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in sizes if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mix_of_sources(spark):
    rng = random.Random(9)
    size = {"a": 900, "b": 20, "c": 5, None: 60}
    rows = [(k * 1000 + i, "w " * rng.randint(1, 30), s) for k, (s, n) in enumerate(size.items()) for i in range(n)] + [(9000, None, "d"), (9001, " ", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("old"))
    found = mixed_sources(docs).toPandas()
    words = {s: sum(len(t.split()) for _, t, x in rows if x == s and t) for s in [*size, "d"]}
    want = by_hand(words)
    taken = dict.fromkeys(want, 0)
    for r in found.to_dict("records"):
        source = r["source"] if isinstance(r["source"], str) else None
        taken[source] += r["taken"]
        assert r["target"] == pytest.approx(want[source]) and r["source_size"] == words[source]
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
    assert all(abs(taken[s] - want[s]) <= 30 for s in want)
    again = mixed_sources(docs.repartition(7)).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixed_sources(docs.limit(0)).count() == 0
