"""Streaming jobs: results after a stop and restart with new files equal the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import learning, sessions
from quarry.sources.tables import read_table
from quarry.streaming import jobs
from quarry.streaming.tables import VersionedTable
from tests.compare import assert_same_rows


def _write_parts(df, folder, parts):
    """Split ``df`` into ``parts`` files by a hash of all columns, so copies can land in any file."""
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        tagged.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def test_session_labels_survive_restart(spark, small_root):
    hits = sessions.hits(spark, small_root)
    staging = tempfile.mkdtemp(prefix="run-")
    _write_parts(hits.unionByName(hits.limit(50)), staging, 3)
    source = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    table = VersionedTable(spark, f"{out}/table", jobs.LABEL_SCHEMA)
    for p in range(3):
        os.rename(os.path.join(staging, f"part{p}"), os.path.join(source, f"part{p}"))
        jobs._run(jobs.start_session_labels(spark, source + "/*", table, f"{out}/ckpt", max_files_per_trigger=1))
    assert_same_rows(table.read().collect(), jobs.session_labels(hits).collect())


def test_part_accuracy_survives_restart(spark, small_root):
    log = learning.interactions(spark, small_root)
    staging = tempfile.mkdtemp(prefix="run-")
    _write_parts(log.unionByName(log.limit(200)), staging, 3)
    source = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    questions = read_table(spark, small_root, "questions", ["question_id", "part"])
    table = VersionedTable(spark, f"{out}/table", jobs.ACCURACY_SCHEMA)
    for p in range(3):
        os.rename(os.path.join(staging, f"part{p}"), os.path.join(source, f"part{p}"))
        jobs._run(jobs.start_part_accuracy(spark, source + "/*", questions, table, f"{out}/ckpt", 1))
    want = learning.part_accuracy(log, questions, digits=None)
    assert_same_rows(table.read().collect(), want.collect())
