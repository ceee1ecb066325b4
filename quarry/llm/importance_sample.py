"""Choice of documents that resemble good ones, by importance resampling.

Two models give the chance of a text from the hashed words and pairs of words in it: one of the good
documents, one of all. The logarithm of their ratio weighs a document. Adding Gumbel noise to the
weights and taking the largest sums draws documents without replacement in proportion to the ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform
from quarry.llm.labelled_sample import labelled_sample
from quarry.llm.text_arrays import LOWER, flat_bytes, mix, pieces, word_hashes
from quarry.operators.ranking import rank_within
from quarry.session import stored

BUCKETS = 10_000


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and pairs of neighbours, and the row that each belongs to."""
    data, at = flat_bytes(texts)
    words, first = word_hashes(LOWER[data], at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    together = row[1:] == row[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[together]
    return (np.r_[words, pairs] % np.uint64(BUCKETS)).astype(np.int64), np.r_[row, row[1:][together]]


def _chances(docs: DataFrame) -> np.ndarray:
    """The share of each bucket among all words and pairs of the documents."""
    def count(batches):
        for batch in batches:
            counts = sum((np.bincount(_features(x.column("text"))[0], minlength=BUCKETS) for x in pieces(batch, "text")), np.zeros(BUCKETS, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(BUCKETS)
    counts[found.column("bucket").to_numpy()] += found.column("n").to_numpy()
    return counts / counts.sum()


def importance_sample(docs: DataFrame, labelled: DataFrame, share: float | None = None, per_label: int = 20_000, seed: int = 0) -> DataFrame:
    """Weigh all documents and draw a share of them: (doc_id, log_weight, draw, kept).

    Takes ``doc_id`` and ``text``; other columns are ignored. ``labelled`` has doc_id and label, 1 for good
    documents, of which up to ``per_label`` make the model of good ones. The other model covers all
    documents. Without ``share``, as large a part is kept as is good among the labelled. One row comes
    back for each input row. A document without words has weight 0, and one without a doc_id is drawn
    like any other. Without good documents to learn from all weights are 0, and the draw is even.
    """
    good = labelled.where("label = 1")
    if share is None:
        share = labelled.where("label in (0, 1)").agg(F.avg("label")).first()[0]
        share = 1.0 if share is None else share
    target, raw = _chances(labelled_sample(docs, good, per_label)), _chances(docs)
    ratios = np.log(target / raw) if not np.allclose(target, 1 / BUCKETS) else np.zeros(BUCKETS)

    def weigh(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                feature, row = _features(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.bincount(row, ratios[feature], piece.num_rows).astype(float))], names=["doc_id", "log_weight"])

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, docs.select("doc_id").schema.add("log_weight", "double"))
    noise = -F.log(-F.log((uniform(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed) * (1 - 2e-12)) + 1e-12))
    drawn = stored(weighed.withColumn("draw", F.col("log_weight") + noise), "weighed-documents")
    ranked = rank_within(drawn.withColumn("last", -F.col("draw")), [], ["last", "doc_id"])
    return ranked.select("doc_id", "log_weight", "draw", (F.col("rank") < round(share * drawn.count())).alias("kept"))
