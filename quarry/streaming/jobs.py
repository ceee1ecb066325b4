"""Streaming jobs: per-session conversion labels from hits, and running answer accuracy per
question part from the learning log. Both read their input as a file stream with a declared
schema, write through :class:`VersionedTable`, and resume from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.sessions import is_target_action
from quarry.session import work_dir
from quarry.sources.tables import SCHEMAS, read_table, table_path
from quarry.streaming.tables import VersionedTable

LABEL_SCHEMA = "session_id STRING, target INT, last_hit_date DATE"
ACCURACY_SCHEMA = "part INT, answered BIGINT, correct BIGINT, accuracy DOUBLE"


def stream_source(root: str, name: str) -> str:
    """Source path of a table for the file stream source, which lists a directory or a glob; the
    glob also covers a table stored as one file."""
    return table_path(root, name) + "*"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- session labels from hits

def session_labels(hits_batch: DataFrame) -> DataFrame:
    """Per session of one batch: whether any hit is a target action, and the latest hit date."""
    return (hits_batch.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.max(is_target_action(F.col("event_action")).cast("int")).alias("target"),
                 F.max("hit_date").alias("last_hit_date")))


def merge_labels(current: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert by session_id; max-merging makes a replayed or repeated row change nothing."""
    c = current.select("session_id", F.col("target").alias("_ct"), F.col("last_hit_date").alias("_cd"))
    joined = c.join(update, "session_id", "full_outer")
    return joined.select("session_id",
                         F.greatest(F.coalesce("_ct", F.lit(0)), F.coalesce("target", F.lit(0))).cast("int").alias("target"),
                         F.greatest("_cd", "last_hit_date").alias("last_hit_date"))


def start_session_labels(spark: SparkSession, source: str, table: VersionedTable, checkpoint: str,
                         max_files_per_trigger: int = 64) -> StreamingQuery:
    hits = (spark.readStream.schema(SCHEMAS["hits"]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source).select("session_id", "hit_date", "event_action"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_version(merge_labels(table.previous(batch_id), session_labels(batch)), batch_id)

    return (hits.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hits_stream_session_labels_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the label stream over the hits table, stop, restart from the checkpoint (which must
    find nothing new), and return the label table."""
    out = out or work_dir(spark, "hits_stream_labels")
    table = VersionedTable(spark, f"{out}/table", LABEL_SCHEMA)
    for _ in range(2):
        _run(start_session_labels(spark, stream_source(root, "hits"), table, f"{out}/checkpoint"))
    return table.read()


# ---------------------------------------------------------------- running part accuracy

def start_part_accuracy(spark: SparkSession, source: str, questions: DataFrame, table: VersionedTable,
                        checkpoint: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    log = (spark.readStream.schema(SCHEMAS["interactions"]).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(source).select("row_id", "content_id", "content_type_id", "answered_correctly"))
    q = questions.select(F.col("question_id").alias("_qid"), F.col("part"))
    answered = log.where(F.col("content_type_id") == 0).join(q, F.col("content_id") == F.col("_qid"), "inner")
    # Copies share their row_id; the state store remembers every row_id seen, across restarts.
    unique = answered.dropDuplicates(["row_id"])
    totals = unique.groupBy("part").agg(F.count(F.lit(1)).alias("answered"),
                                        F.count_if(F.col("answered_correctly") == 1).alias("correct"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # used twice below, and its state should be updated once
        changed = batch.select(F.col("part").cast("int"), F.col("answered").cast("bigint"), F.col("correct").cast("bigint"),
                               (F.col("correct") / F.col("answered")).cast("double").alias("accuracy"))
        kept = table.previous(batch_id).join(changed.select("part"), "part", "left_anti")
        table.write_version(kept.unionByName(changed), batch_id)
        batch.unpersist()

    return (totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def learning_log_stream_part_accuracy_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the accuracy stream over the learning log, restart it once from its checkpoint, and
    return the totals table."""
    out = out or work_dir(spark, "part_accuracy_stream")
    table = VersionedTable(spark, f"{out}/table", ACCURACY_SCHEMA)
    questions = read_table(spark, root, "questions", ["question_id", "part"])
    for _ in range(2):
        _run(start_part_accuracy(spark, stream_source(root, "interactions"), questions, table, f"{out}/checkpoint"))
    return table.read()
