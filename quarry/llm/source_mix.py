"""Mixing of document sources to target weights by weighted fair queueing, in DataFrame operations only.

Every document gets a virtual finish time: the words of its source up to its middle, in shuffled
order, divided by the words the source should give. (Counting to the middle leaves a source at most
half a document away from its share, where counting to the end could leave it a whole one short.)
Taking documents by finish time until the budget is used fills all sources at the same pace. A source that should give more than it has is
gone through again, up to the allowed number of times.

Both running sums, one per source and one over all documents, are taken over slices first and within
a slice after, so that neither a source nor the whole mix is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per slice of the running sums, about.
SLICE_ROWS = 5_000


def source_targets(sizes: DataFrame, weight: Column, repeats: int) -> DataFrame:
    """Words that each source should give: (source, source_size, target), from (source, source_size).

    All sources together give as many words as they have. A source's share follows its weight, but
    stops at ``repeats`` times its size, and what it leaves goes to the others by weight. With sources
    ordered by the share at which they stop, the first one that need not stop sets the share for itself
    and all after it. The ordering holds one row per source.
    """
    limit = F.col("source_size") * repeats
    by_stop = Window.orderBy(limit / F.col("weight"), "rank")
    before = F.coalesce(F.sum(limit).over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    ranked = (sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", weight).withColumn("share", (total - before) / onward))
    free = F.col("share") * F.col("weight") < limit
    share = F.first(F.when(free, F.col("share")), ignorenulls=True).over(by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.withColumn("common", share).select(
        "source", "source_size", F.least(limit.cast("double"), F.coalesce(F.col("common") * F.col("weight"), limit.cast("double"))).alias("target"))


def mixed_sources(docs: DataFrame, weight: Column | None = None, repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. ``weight`` is an expression of
    ``rank``, the place of a source by name (a null source comes last); without it sources weigh 1, 2, 3,
    1, 2, 3 and so on. Returns one row per input row: doc_id, source, size (its words, 0 for a null text),
    source_size, target (words its source should give), taken (words the mix takes of it, repeats counted).

    A document is taken whole, up to ``repeats`` times. The mix ends with the last document that fits into
    the budget, which is the number of words of all documents, so a source may miss its target by about
    half of its last document. The order is drawn from doc_id and ``seed``, hence a rerun gives the same mix.
    """
    if weight is None:
        weight = (F.col("rank") - 1) % 3 + 1
    rows = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(source_targets(sizes, weight, repeats), "source-targets")
    count, budget = rows.agg(F.count("*"), F.sum("size")).first()
    slices = count // SLICE_ROWS + 1

    draw = F.xxhash64(F.lit(seed), "doc_id")
    drawn = (rows.withColumn("draw", draw).withColumn("slice", F.pmod(F.shiftright("draw", 20), F.lit(slices)))
             .withColumn("group", F.xxhash64("source", F.col("source").isNull())))
    earlier = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(drawn.groupBy("group", "slice").agg(F.sum("size").alias("words")).select(
        "group", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")), "source-slices")
    within = Window.partitionBy("group", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (drawn.withColumn("reached", F.sum("size").over(within)).join(starts, ["group", "slice"])
              .join(targets.withColumn("group", F.xxhash64("source", F.col("source").isNull())).drop("source"), "group")
              .withColumn("reached", F.col("reached") + F.col("start")))
    placed = stored(placed.select("doc_id", "source", "size", "source_size", "target", "draw", "reached"), "queued-documents")

    def finish(copy: Column) -> Column:
        return F.try_divide(copy * F.col("source_size") + F.col("reached") - F.col("size") / 2, F.col("target"))

    def step(time: Column) -> Column:
        return F.least(F.floor(time * slices), F.lit(2 * slices))

    copies = (placed.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .select("size", "draw", finish(F.col("copy")).alias("finish")).withColumn("step", step(F.col("finish"))))
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    full = (copies.groupBy("step").agg(F.sum("size").alias("words")).withColumn("used", F.sum("words").over(so_far))
            .where(F.col("used") > (budget or 0)).orderBy("step").select("step", (F.col("used") - F.col("words")).alias("before")).first())
    if full is None:
        fits = [F.lit(True)] * repeats
    else:
        queue = Window.orderBy("finish", "draw").rangeBetween(Window.unboundedPreceding, 0)
        end = (copies.where(F.col("step") == full["step"]).withColumn("used", F.sum("size").over(queue) + full["before"])
               .where(F.col("used") <= budget).orderBy(F.desc("finish"), F.desc("draw")).select("finish", "draw").first()) or (-1.0, 0)
        times = [finish(F.lit(k)) for k in range(repeats)]
        fits = [(step(t) < full["step"]) | (t < end[0]) | ((t == end[0]) & (F.col("draw") <= end[1])) for t in times]
    taken = sum((F.when((F.col("size") > 0) & x, F.col("size")).otherwise(0) for x in fits), F.lit(0))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
