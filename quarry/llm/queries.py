"""The corpus operations as jobs over a folder of tables, each returning its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import decoded, encoded
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.importance_sample import importance_sample
from quarry.llm.language_id import fit_languages, with_language
from quarry.llm.line_dedup import without_repeated_lines
from quarry.llm.nearest import nearest
from quarry.llm.ngram_join import similar_documents
from quarry.llm.repeated_text import without_repeats
from quarry.llm.secrets import with_secrets
from quarry.llm.source_mix import mixed_sources
from quarry.llm.toxicity import fit_toxicity, with_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by its id alone."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document among those with at least 75 % of their five-word shingles in common."""
    return similar_documents(_table(spark, root, "documents"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, root, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def token_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    rows = decoded(encoded(_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).drop("text"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return without_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_duplicates(_table(spark, root, "documents"))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 4) == 2
    model = fit_languages(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mixed_sources(_table(spark, root, "documents"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 5) == 0
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return with_toxicity(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes or more that occur anywhere else."""
    return without_repeats(_table(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def good_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """A draw of the documents that resemble those labelled as good."""
    return importance_sample(_table(spark, root, "documents"), _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: counts by kind, and all spans as text."""
    found = with_secrets(_table(spark, root, "documents").select("doc_id", "text")).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), count("random"))
