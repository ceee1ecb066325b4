"""Lines that repeat across documents, up to a few typing differences, removed but for the first.

Lines within ``edits`` insertions, deletions and substitutions of each other are found by parts: cut one
of two such lines into ``edits`` + 1 segments, and at least one segment occurs unchanged in the other,
moved by no more than the edits before and after it allow. Segments are indexed with their line's length
and their number. Each line looks up only those of its own substrings that could match, and lines that
meet are compared by their edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.hash_filter import filter_of, may_contain
from quarry.llm.text_arrays import mix, pieces, powers
from quarry.session import stored

BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Text bytes whose segments make one block.
BLOCK_BYTES = 8 << 20


def parities(values: np.ndarray) -> np.ndarray:
    """For each place, which of 64 kinds of values occur an odd number of times before it."""
    return np.r_[np.uint64(0), np.bitwise_xor.accumulate(np.uint64(1) << mix(values.astype(np.uint64)) % np.uint64(64))]


class Lines:
    """The lines of a piece of text, with hashes of any stretch of characters."""

    def __init__(self, texts: pa.Array, shortest: int) -> None:
        values = [x or "" for x in texts.to_pylist()]
        self.codes = np.frombuffer("\n".join([*values, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(self.codes == 10)
        starts = np.r_[0, ends[:-1] + 1]
        counts = np.array([x.count("\n") + 1 for x in values], np.int64)
        self.row = np.repeat(np.arange(len(values)), counts)
        self.number = np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)
        long = ends - starts >= shortest
        self.row, self.number, self.start, self.length = self.row[long], self.number[long], starts[long], (ends - starts)[long]
        self.sums = np.r_[np.uint64(0), np.cumsum((self.codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.codes)), dtype=np.uint64)]
        self.back = powers(INVERSE, len(self.codes) + 1)
        self.hash = self.stretch(self.start, self.length)

    def stretch(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start] + mix(length.astype(np.uint64)))


def _occurrences(shortest: int):
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                lines = Lines(piece.column("text"), shortest)
                yield pa.RecordBatch.from_arrays([*(piece.column(c).take(pa.array(lines.row)) for c in ("doc_id", "key")), pa.array(lines.number), pa.array(lines.hash.view(np.int64))],
                                                 names=["doc_id", "key", "number", "line"])
    return run


def segment_starts(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of the ``edits`` + 1 segments of lines with the given lengths, the longer ones last."""
    parts = edits + 1
    size, longer = length // parts, length % parts
    return [(size * i + np.maximum(i - (parts - longer), 0), size + (i >= parts - longer)) for i in range(parts)]


def _segments(edits: int, shortest: int, blocks: int):
    """Rows (block, asks, segments, lines): indexed segments, and substrings that could match one.

    A line looks for lines of its own length and for shorter ones. Segment ``i`` of a line that is shorter
    by ``d`` may have moved by ``i`` characters, counted from the left, and by what edits the segments after
    it leave, counted from the right.
    """
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                lines = Lines(piece.column("text"), shortest)
                once = np.unique(lines.hash, return_index=True)[1]
                start, length, line = lines.start[once], lines.length[once], lines.hash[once]
                found: dict[bool, list] = {False: [], True: []}
                for shorter in range(edits + 1):
                    for i, (at, size) in enumerate(segment_starts(length - shorter, edits)):
                        label = mix((length - shorter).astype(np.uint64) * np.uint64(64) + np.uint64(i))
                        for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                            ok = (at + move >= 0) & (at + move + size <= length) & (length - shorter >= shortest)
                            found[True].append((lines.stretch((start + at + move)[ok], size[ok]) ^ label[ok], line[ok]))
                        if not shorter:
                            found[False].append((lines.stretch(start + at, size) ^ label, line))
                for asks, some in found.items():
                    keys, own = (np.concatenate(x) for x in zip(*some, strict=True))
                    block = (mix(keys) % np.uint64(blocks)).astype(np.int64)
                    order = np.argsort(block, kind="stable")
                    block = block[order]
                    cuts = np.r_[np.flatnonzero(np.diff(block, prepend=-1)), len(block)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[cuts[:-1]]), pa.array([asks] * (len(cuts) - 1), pa.bool_()), *(pa.ListArray.from_arrays(cuts.astype(np.int32), x[order].view(np.int64)) for x in (keys, own))],
                        names=["block", "asks", "segments", "lines"])
    return run


def _meeting(table: pa.Table) -> pa.Table:
    """The segments of a block under which differing lines meet: (segment, line, asks)."""
    table = table.combine_chunks()
    asks = np.repeat(table.column("asks").to_numpy(zero_copy_only=False), [len(x) for x in table.column("lines")])
    segment, line = (np.concatenate([x.values.to_numpy() for x in table.column(c)]) for c in ("segments", "lines"))
    indexed = np.unique(segment[~asks])
    place = np.minimum(np.searchsorted(indexed, segment), max(len(indexed) - 1, 0))
    known = indexed[place] == segment if len(indexed) else np.zeros(len(segment), bool)
    segment, line, asks = segment[known], line[known], asks[known]
    order = np.lexsort((asks, line, segment))
    segment, line, asks = segment[order], line[order], asks[order]
    new = np.ones(len(segment), bool)
    new[1:] = (segment[1:] != segment[:-1]) | (line[1:] != line[:-1])
    group = np.cumsum(np.r_[True, segment[1:] != segment[:-1]][:len(segment)]) - 1
    several = np.bincount(group, new)[group] > 1 if len(group) else new
    fresh = new | np.r_[True, asks[1:] != asks[:-1]][:len(segment)]
    out = several & fresh
    return pa.table({"segment": segment[out], "line": line[out], "asks": asks[out]})


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and substitutions turn one text into the other.

    What both begin with is set aside. Of the table of distances between the beginnings of the rest, only
    a band around the diagonal matters. It goes column by column as bits that tell where distances rise
    and fall from row to row, and the distance itself is kept for the lowest row in the band.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << 2 * edits + 1) - 1
    rises, falls, distance = full >> edits << edits, 0, min(edits, len(a))
    for j, x in enumerate(b):
        match = places.get(x, 0) << edits >> j & full
        steady = ((match & rises) + rises ^ rises | match | falls) & full
        right_up, right_down = (falls | ~(steady | rises)) & full, steady & rises
        if j + edits < len(a):
            distance += 1 - (steady >> 2 * edits & 1)
            if distance > 3 * edits:
                return False
        else:
            last = len(a) - 1 - j + edits
            distance += (right_up >> last & 1) - (right_down >> last & 1) if last >= 0 else 1
        rises, falls = (right_down | ~(steady >> 1 | right_up)) & full, steady >> 1 & right_up
    return distance <= edits


def _texts(shortest: int, wanted: Broadcast):
    """Rows (line, letters, pairs, characters) of the lines that the filter may contain.

    ``letters`` and ``pairs`` tell which kinds of letters and of neighbouring letters occur an odd number of
    times. An edit changes up to two of the former and four of the latter, so lines that differ in more bits
    needn't be compared.
    """
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                lines = Lines(piece.column("text"), shortest)
                hit = np.flatnonzero(may_contain(wanted.value, lines.hash))
                start, end = lines.start[hit], (lines.start + lines.length)[hit]
                letters, pairs = parities(lines.codes), parities(lines.codes[:-1].astype(np.uint64) << np.uint64(32) | lines.codes[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.hash[hit].view(np.int64)), pa.array((letters[end] ^ letters[start]).view(np.int64)), pa.array((pairs[end - 1] ^ pairs[start]).view(np.int64)),
                     pa.array([lines.codes[s:s + n].tobytes().decode("utf-32-le", "surrogatepass") for s, n in zip(lines.start[hit].tolist(), lines.length[hit].tolist(), strict=True)], pa.string())],
                    names=["line", "letters", "pairs", "characters"])
    return run


def _links(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Those pairs (u, v) of lines that are within the edits of each other."""
    def run(batches):
        for batch in batches:
            near = [within_edits(a, b, edits) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)]
            yield batch.select(["u", "v"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(texts.toDF("u", "a"), "u").join(texts.toDF("v", "b"), "v")
    return both.select("u", "v", "a", "b").mapInArrow(run, "u long, v long")


def similar_lines(docs: DataFrame, edits: int = 2, shortest: int = 20) -> DataFrame:
    """Groups of differing lines that edits link: (node, root), hashes of lines, from the texts in ``docs``.

    Lines under ``shortest`` characters are left out. Where many lines share a segment, all are compared
    with the first of them; after that only lines of differing groups still are with each other.
    """
    texts = docs.select("text").where("text is not null")
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    met = stored(texts.mapInArrow(_segments(edits, shortest, blocks), "block long, asks boolean, segments array<long>, lines array<long>")
                 .groupBy("block").applyInArrow(_meeting, "segment long, line long, asks boolean"), "shared-segments")
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(met.select("line").distinct()))
    characters = stored(texts.mapInArrow(_texts(shortest, wanted), "line long, letters long, pairs long, characters string")
                        .groupBy("line").agg(*(F.first(c).alias(c) for c in ("letters", "pairs", "characters"))), "compared-lines")
    traits, characters = characters.drop("characters"), characters.select("line", "characters")
    indexed, asking = met.where("not asks").select("segment", F.col("line").alias("v")), met.where("asks").select("segment", F.col("line").alias("u"))
    hubs = stored(indexed.groupBy("segment").agg(F.min("v").alias("v")), "segment-hubs")
    near = stored(_links(asking.join(hubs, "segment").where("u <> v").select("u", "v").distinct(), characters, edits), "line-links")
    groups = connected_components(near)
    traits = traits.join(groups, traits.line == groups.node, "left").select("line", F.coalesce("root", "line").alias("root"), "letters", "pairs")
    alike = ((F.bit_count(F.col("letters").bitwiseXOR(F.col("letters_v"))) <= 2 * edits)
             & (F.bit_count(F.col("pairs").bitwiseXOR(F.col("pairs_v"))) <= 4 * edits))
    apart = (asking.join(traits.withColumnRenamed("line", "u"), "u").join(indexed.join(traits.toDF("v", "root_v", "letters_v", "pairs_v"), "v"), "segment")
             .where((F.col("root") != F.col("root_v")) & alike).select("u", "v").distinct())
    return connected_components(near.unionByName(_links(apart, characters, edits)))


def without_repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = 20) -> DataFrame:
    """The rows with repeated lines removed from ``text``, and their numbers before and after.

    Takes ``doc_id`` and ``text`` and keeps all other columns; ``n_lines`` and ``n_removed`` are added, or
    replaced. Lines are equal when they are so to the character, and similar when links of up to ``edits``
    edits lead from one to the other (see ``similar_lines``). Of all equal and similar lines only the first
    stays, in the order of doc_id, a null one coming first, then of the lines. Lines under ``shortest``
    characters are only compared to the character, and empty ones are left alone. A null text stays null and has no lines. Rows that repeat doc_id and text
    count as one document and stay alike.
    """
    columns = [x for x in docs.columns if x not in ("n_lines", "n_removed")]
    # The other columns travel as one, so that none of their names can clash.
    keyed = docs.select("text", F.struct(*(x for x in columns if x != "text")).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    texts = keyed.select("row.doc_id", "text", "key").where("text is not null")
    lines = stored(texts.mapInArrow(_occurrences(1), texts.select("doc_id", "key").schema.add("number", "long").add("line", "long")), "lines")
    place = F.struct("doc_id", "key", "number")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    groups = similar_lines(docs, edits, shortest)
    grouped = stored(firsts.join(groups, firsts.line == groups.node, "left").where("first <> last or root is not null")
                     .select("line", "first", F.coalesce("root", "line").alias("root")), "repeated-lines")
    stays = stored(grouped.groupBy("root").agg(F.min("first").alias("stays")), "first-lines")
    stays = stored(grouped.join(stays, "root").select("line", "stays"), "staying-lines")
    gone = stored(lines.join(stays, "line").where(place != F.col("stays")).groupBy("key")
                  .agg(F.collect_set("number").alias("gone")), "removed-lines")

    def kept(parts: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(parts).cast("long") - 1), "gone")
        return F.array_join(F.transform(numbers, lambda i: F.get(parts, i.cast("int"))), "\n")

    # Lines are split once, outside the function that picks each of them.
    cut = F.get(F.transform(F.array(F.split("text", "\n")), kept), F.lit(0))
    return keyed.join(gone, "key", "left").select(
        *(F.when(F.col("gone").isNull(), F.col("text")).otherwise(cut).alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
