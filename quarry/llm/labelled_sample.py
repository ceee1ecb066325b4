"""A sample of labelled documents whose size is bounded, for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def labelled_sample(docs: DataFrame, labelled: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` texts of every label: (label, text, doc_id).

    ``labelled`` has doc_id and label. The documents with the smallest hashes of doc_id are drawn, so a rerun
    gives the same sample, whatever the number of machines. Hashes spread evenly, so those under a bound that
    follows from the size of a label hold the sample: only about ``per_label`` ids of a label are ever sorted,
    however many documents or partitions it has. Only the drawn ids are broadcast to the scan of the texts.
    """
    ids = labelled.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    ids = stored(ids.withColumn("draw", F.xxhash64("doc_id")), "labelled-ids")
    # Twice the sample and some more: too few would fall under the bound with a chance below 1 in 10^30.
    share = F.least(F.lit(1.0), (2.0 * per_label + 500) / F.count("*"))
    bounds = ids.groupBy("label").agg(((share - 0.5) * float(2**64)).alias("bound"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    drawn = (ids.join(bounds, "label").where("cast(draw as double) <= bound").withColumn("place", place)
             .where(F.col("place") <= per_label).select("doc_id", "label"))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("label", "text", "doc_id")
