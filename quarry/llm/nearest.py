"""Nearest vectors by inner product, found through short codes.

A random rotation spreads a vector evenly over its components, so that one byte for each of them tells the
vector well. From a code and two numbers, the width of its steps and the length of what it leaves out, follow
an estimate of the inner product with a query and a bound that its error can't pass. Vectors whose upper bound
doesn't reach the k-th best lower bound are out; the few others are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

#: Vectors and queries that meet in one task, about.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 2_048
#: Steps from zero to the largest component of a code, and what rounding may add to an error, in lengths of the vector.
STEPS, ROUNDING = 127, 1e-5


def rotation(size: int) -> np.ndarray:
    """The random rotation for vectors with so many components."""
    turned, upper = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return (turned * np.sign(np.diag(upper))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's code after rotation, the width of its steps, and the length of what the code leaves out.

    Widths and lengths count the longest vector as 1."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    step = np.abs(turned).max(1) / STEPS
    codes = np.rint(turned / step[:, None]).astype(np.int8)
    missed = np.linalg.norm(turned - codes * step[:, None], axis=1) + ROUNDING
    share = (length / length.max()).astype(np.float32)
    return codes, step * share, missed * share


def estimate(codes: np.ndarray, step: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimated inner products with the directions of the queries, one row for each query."""
    asked = (queries / np.linalg.norm(queries, axis=1)[:, None]).astype(np.float32) @ rotation(queries.shape[1])
    return asked @ codes.T.astype(np.float32) * step


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        number, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False)
        vectors = pc.list_flatten(table.column("vector")).to_numpy().astype(np.float64).reshape(len(number), -1)
        rows, row_ids, queries, query_ids = vectors[~asks], number[~asks], vectors[asks], number[asks]
        out: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            codes, step, error = encode(rows)
            # A query's own rows may be among the best by the codes, so as many more are let through.
            place = max(len(rows) - k - np.unique(row_ids, return_counts=True)[1].max(), 0)
            for i in range(0, len(queries), 128):
                some = queries[i:i + 128]
                near = estimate(codes, step, some)
                reach = np.partition(near - error, place, axis=1)[:, place]
                open_ = near + error >= reach[:, None]
                for j, query in enumerate(some):
                    at = np.flatnonzero(open_[j])
                    at = at[row_ids[at] != query_ids[i + j]]
                    # Summed row by row, so that equal vectors get the same score to the last bit.
                    score = (rows[at] * query).sum(1)
                    best = np.lexsort((row_ids[at], -score))[:k]
                    out.append((np.full(len(best), query_ids[i + j]), row_ids[at[best]], score[best]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (number[:0], number[:0], np.zeros(0))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` (long) and ``vector`` (array of float or double). Rank counts from 1, ties go
    to the smaller vec_id, and a query is never its own neighbour. With fewer vectors all are returned.
    Null and zero vectors and those with a null or non-finite component take no part, and vectors of
    different sizes never meet. Of rows that repeat a vec_id and its vector one counts.

    Every query is compared with every vector, in blocks, but exactly with few. Of equal vectors only the
    ``k`` + 1 with the smallest vec_id can be among the nearest, so no more enter.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", "vector").where("vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0)).distinct()

    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = stored(usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place"), "vectors")
    asked = stored(usable(queries), "queries")
    blocks, query_blocks = rows.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int, asks: bool) -> DataFrame:
        return df.select("vec_id", "vector", F.lit(asks).alias("asks"), F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    met = dealt(rows, "block", blocks, "query_block", query_blocks, False).unionByName(dealt(asked, "query_block", query_blocks, "block", blocks, True))
    found = met.groupBy("block", "query_block", "size").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
