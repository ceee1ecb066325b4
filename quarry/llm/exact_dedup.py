"""Exact duplicates found by composable polynomial fingerprints.

A text's fingerprint is the sum of its bytes times rising powers of a base, modulo a prime. The
fingerprints of two stretches combine by shifting the second by the length of the first, so a text
of any length is hashed in chunks. Only texts whose fingerprint recurs are compared byte by byte:
their chunks meet in an aggregate of the smallest and the largest chunk at each place, which are
equal exactly when all texts of the group are. Such an aggregate starts in the tasks that read the
texts, so thousands of copies send one chunk per task, and no group is ever held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hash_filter import filter_of, may_contain
from quarry.llm.text_arrays import LOWER, flat_bytes, pieces
from quarry.session import stored

CHUNK = 1 << 20
#: Two primes and the base used with each.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo prime, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.r_[out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)]
    return out[:count]


def combine(left: int, right: int, left_length: int, base: int, prime: int) -> int:
    """The fingerprint of two stretches joined, from their own fingerprints."""
    return (left + pow(base, left_length, prime) * right) % prime


def fingerprints(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The fingerprint of every text (see ``flat_bytes``), both residues in one number."""
    residues = []
    longest = int(np.diff(at).max(initial=0))
    for base, prime in zip(BASES, PRIMES, strict=True):
        powers = _powers(base, prime, min(longest, CHUNK))
        out = np.zeros(len(at) - 1, np.uint64)
        if longest <= CHUNK:
            lengths = np.diff(at)
            full = lengths > 0
            place = np.arange(len(data)) - np.repeat(at[:-1], lengths)
            if full.any():
                out[full] = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], at[:-1][full]) % np.uint64(prime)
        else:
            for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                total = 0
                for left in range(start, end, CHUNK):
                    chunk = data[left:min(left + CHUNK, end)].astype(np.uint64) + np.uint64(1)
                    total = combine(total, int((chunk * powers[:len(chunk)]).sum() % np.uint64(prime)), left - start, base, prime)
                out[i] = total
        residues.append(out)
    return ((residues[0] << np.uint64(31)) | residues[1]).view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, at = flat_bytes(piece.column("text"))
            data = LOWER[data]
            text = memoryview(data)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(at)), pa.array(fingerprints(data, at)),
                 pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.string())],
                names=["doc_id", "n_bytes", "fingerprint", "text_sha256"])


def _chunks_of_recurring(recurring: Broadcast):
    """Chunks of the texts whose fingerprint the filter may contain."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, at = flat_bytes(piece.column("text"))
                data = LOWER[data]
                found = fingerprints(data, at)
                hit = np.flatnonzero(may_contain(recurring.value, found))
                rows = [(int(found[i]), int(at[i + 1] - at[i]), k, data[left:min(left + CHUNK, at[i + 1])].tobytes())
                        for i in hit for k, left in enumerate(range(at[i], at[i + 1], CHUNK))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["fingerprint", "n_bytes", "place", "chunk"])
    return run


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents have the same text, A-Z and a-z being the same letters, and which of them stays.

    Takes ``doc_id`` and ``text``; other columns are ignored, and a null text counts as empty. Returns
    one row per input row: doc_id, keep_id (the largest doc_id with that text, which stays), group_size,
    kept, text_sha256 (of the lower-cased text), n_bytes. Of repeated rows with the largest doc_id all
    are marked as kept, since nothing tells them apart. A row without doc_id is never kept for a group
    that has one.
    """
    texts = docs.select("doc_id", "text")
    rows = stored(texts.mapInArrow(_hashed, texts.select("doc_id").schema.add("n_bytes", "long").add("fingerprint", "long").add("text_sha256", "string")), "fingerprints")
    recurring = rows.groupBy("fingerprint", "n_bytes").count().where("count > 1 and n_bytes > 0")
    words = docs.sparkSession.sparkContext.broadcast(filter_of(recurring.select("fingerprint")))
    compared = texts.mapInArrow(_chunks_of_recurring(words), "fingerprint long, n_bytes long, place long, chunk binary")
    unequal = stored(compared.groupBy("fingerprint", "n_bytes", "place").agg((F.min("chunk") != F.max("chunk")).alias("unequal"))
                     .where("unequal").select("fingerprint", "n_bytes").distinct(), "fingerprint-collisions")
    told_apart = rows.join(unequal.withColumn("collides", F.lit(True)), ["fingerprint", "n_bytes"], "left").withColumn(
        "text_class", F.when(F.col("collides"), F.col("text_sha256")).otherwise(F.lit("")))
    key = ["fingerprint", "n_bytes", "text_class"]
    groups = stored(told_apart.groupBy(key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "equal-texts")
    return told_apart.join(groups, key).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "n_bytes")
