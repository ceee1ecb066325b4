"""Every stage of the pipeline, and all of them, on small documents invented for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, first_lines, known_language, mixed, one_of_each_group, tokens

ODD = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operations use for columns of their own.
CLASHING = ["score", "lang_pred", "n_lines", "n_removed", "gone", "line_key", "key", "row", "id", "time", "times", "taken", "size", "component_id", "rows", "first", "root"]


def documents():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    rows = [(i, x, "en", "web" if i % 2 else "book", len(x)) for i, x in enumerate(texts)]
    near = texts[0].rsplit(" ", 1)[0] + " other"
    rows += [(20, near, "en", "web", len(near)), (21, texts[1], "en", "web", 1), (22, None, None, None, None), (23, "", "en", "web", 0), (24, "12 ! 34", None, None, 7),
             (25, "x y", None, "web", 3), rows[2], rows[2], (None, texts[3], "en", "web", 1), (5, "the same number, another text with some words", "en", "web", 1)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), ODD).withColumns({x: F.lit("own") for x in CLASHING})


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, docs, name, stage):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns and found.count() > 0
    assert {tuple(r) for r in found.select(*CLASHING).distinct().collect()} == {("own",) * len(CLASHING)}
    assert stage(spark, docs.limit(0), "").count() == 0


def ids(df):
    return sorted((r.doc_id if r.doc_id is not None else -1) for r in df.collect())


def test_language_stage_drops_texts_without_letters(spark, docs):
    found = known_language(spark, docs, "")
    assert ids(found) == sorted([*range(12), 2, 2, 5, 20, 21, 25, -1])
    assert found.where("lang is null").count() == 0


def test_near_copies_leave_one_row(spark, docs):
    found = one_of_each_group(spark, docs, "")
    # 20 and 21 resemble 0 and 1, the null doc_id comes before its equal 3, and 2 was there three times.
    assert ids(found) == sorted([-1, *(i for i in range(12) if i != 3), 5, 22, 23, 24, 25])


def test_texts_without_copies_are_not_moved(spark):
    """They come in the order of the input, also when the tables that decide are too large to be sent to every task."""
    docs = spark.range(0, 300, 1, 4).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.hex(F.xxhash64("id", F.lit(i))) for i in range(8))).alias("text"))
    copy = docs.where("doc_id = 7").select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = [r.doc_id for r in one_of_each_group(spark, docs.unionByName(copy), "").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == list(range(300))

def test_lines_are_cut_and_counted(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(1, line, None, None, 1), (2, f"{line}\nand the rest", None, None, 1), (3, line, None, None, 1), (4, None, None, None, None)], ODD)
    assert {(r.doc_id, r.text, r.n_chars) for r in first_lines(spark, docs, "").collect()} == {(1, line, len(line)), (2, "and the rest", 12), (4, None, None)}


def test_mix_repeats_whole_rows(spark, docs):
    found = [tuple(r)[:5] for r in mixed(spark, docs, "").collect()]
    assert set(found) <= set(documents()) and found.count(documents()[20]) <= 3


def test_tokens_decode_to_the_text(spark, docs):
    rows = tokens(spark, docs, "").collect()
    assert len(rows) == len(documents()) and all(r.round_trip for r in rows)


def test_run_applies_all_stages(spark, tmp_path):
    spark.createDataFrame(documents(), ODD).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and all(r.round_trip for r in found)
    assert not {20, 21, 22, 23, 24} & {r.doc_id for r in found}
