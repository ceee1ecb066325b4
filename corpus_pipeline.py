"""From raw documents to token ids: a corpus for training, in five stages.

Each stage takes the documents that the one before it kept, and its decisions hold for all later
ones. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import encoded
from quarry.llm.hash_filter import with_may_contain
from quarry.llm.language_id import UNKNOWN, fit_languages, with_language
from quarry.llm.line_dedup import without_repeated_lines
from quarry.llm.ngram_join import similar_documents
from quarry.llm.source_mix import mixed_sources
from quarry.session import stored


def _with_rows(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all columns but the text as one, so that none of their names clashes with an operation's."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` from what ``_with_rows`` made of it."""
    return [changed.get(c, F.col("text") if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in some language, a null ``lang`` filled by what the others teach.

    Texts without letters, null and empty ones included, go. Without any ``lang`` to learn from, it stays null.
    Repeated rows are treated alike, and all columns stay.
    """
    model = fit_languages(docs.select("doc_id", "text"), docs.select("doc_id", F.col("lang").alias("label")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = with_language(_with_rows(docs), model).where(F.col("lang_pred") != UNKNOWN)
    return known.select(*_columns(docs, lang=F.coalesce("row.lang", "lang_pred")))


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones. A document goes when nothing else is left of it.

    Null, empty and blank texts stay, and so do rows that repeat doc_id and text, all cut alike. ``n_chars``
    follows the text; all other columns stay as they are.
    """
    cut = without_repeated_lines(_with_rows(docs)).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else F.lit(None)
    return cut.select(*_columns(docs, n_chars=size))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies.

    Of rows that repeat doc_id and text one stays, whatever their other columns hold. Texts without words have no near
    copies. A null doc_id comes before all others. When a doc_id recurs with another text, each is judged by itself.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = _with_rows(docs).withColumn("key", key)
    groups = stored(similar_documents(keyed.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id"), "near-copies")
    ids = stored(keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")), "document-keys")
    place = F.struct("doc_id", "key")
    first = groups.distinct().join(ids, "key").groupBy("component_id").agg(F.min(place).alias("first"))
    stays = first.select(F.col("first.key").alias("key"), F.lit(True).alias("stays"))
    # Texts that stay as they are, mostly nearly all, aren't shuffled: only those that go or repeat are looked up.
    changed = stored(ids.join(stays, "key", "left").where("stays is null or rows > 1").select("key", "stays", "rows"), "changed-documents")
    rows = with_may_contain(keyed, changed.select("key"), "key", "looked_up")
    looked_up = rows.where("looked_up").join(changed, "key", "left")
    repeated = looked_up.where("stays").groupBy("key").agg(F.first("text").alias("text"), F.first("row").alias("row"))
    parts = [x.select(*_columns(docs)) for x in (rows.where("not looked_up"), looked_up.where("rows is null"), repeated)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them: a row for each time.

    Texts without words, null ones included, have nothing to add and go. A null source is one of its own. Rows that
    repeat a doc_id are taken equally often. All columns stay.
    """
    taken = mixed_sources(docs.select("doc_id", "text", "source")).where("taken > 0")
    times = stored(taken.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times")), "taken-documents")
    rows = _with_rows(docs).join(times, F.col("doc_id").eqNullSafe(F.col("id")))
    return rows.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*_columns(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text. A null text has no ids; repeated rows stay."""
    rows = encoded(docs.select("doc_id", "source", "lang", "text"), data="decoded")
    return rows.select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids",
                       (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("line dedup", first_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
