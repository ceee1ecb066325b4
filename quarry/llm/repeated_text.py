"""Long passages that occur more than once, found through sorted suffixes and cut out of the texts.

Sorting every suffix of a corpus costs far more than the passages are worth. Only some suffixes are
needed: in each window of the wanted length one short string has the smallest hash, and its place, the
window's anchor, is the same wherever the window occurs. One byte in sixty is an anchor.

1. Anchors meet by the hash of their short string. Where also the whole stretch of windows around an
   anchor recurs, all of it is a repeat.
2. The remaining stretches, one of each text, are read again. In each block of hashes their suffixes
   enter a family of sorted arrays: a new batch is sorted, matched with every array that is there,
   and joins the family, where two arrays of about the same size are merged into one.
3. Each text loses the bytes that repeated windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hash_filter import filter_of, may_contain
from quarry.llm.text_arrays import flat_bytes, mix, pieces
from quarry.session import stored

PIECE = 1 << 19
#: Anchors are hashed over this part of the wanted length.
ANCHOR_PART = 0.32
#: Text bytes whose anchors make one block, and stretches that enter the sorted arrays at a time.
BLOCK_BYTES = 16 << 20
BATCH_ROWS = 4096


def stretch_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on (8 at least), from hashes of shorter ones that overlap."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    hashes = np.ndarray(len(data), "<u8", padded.data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    size = 8
    while size < length:
        step = min(size, length - size)
        hashes = hashes[:-step] * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:] if len(hashes) > step else hashes[:0]
        hashes ^= hashes >> np.uint64(31)
        size += step
    return hashes[:max(len(data) - length + 1, 0)]


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` keys in a row."""
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:len(keys) - width + 1], ahead[width - 1:len(keys)])


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of all windows of ``length`` bytes that lie within one text.

    For each: the text's row, the hash of its short string, the first of the consecutive windows that
    it anchors and their number, and a hash of the whole stretch that they cover.
    """
    size = int(length * ANCHOR_PART)
    short = stretch_hashes(data, size)
    if len(data) < length:
        short = short[:0]
    keys = (mix(short) & np.uint64(0xFFFFFF0000000000)) | np.arange(len(short), dtype=np.uint64)
    least = _sliding_least(keys, length - size + 1) if len(short) else keys
    whole = np.zeros(len(least), bool)
    row = np.repeat(np.arange(len(at) - 1), np.maximum(np.diff(at), 0))
    whole[:] = row[:len(least)] == row[length - 1:length - 1 + len(least)]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~whole[:-1] | (row[1:len(least)] != row[:max(len(least) - 1, 0)])
    first = np.flatnonzero(new & whole)
    ends = np.flatnonzero(np.r_[new[1:] | ~whole[1:], True] & whole) if len(least) else first
    place = (least[first] & np.uint64(0xFFFFFFFFFF)).astype(np.int64)
    windows = stretch_hashes_at(short, size, first, length), stretch_hashes_at(short, size, ends, length)
    extent = ((place - first) << 32 | (ends - first)).astype(np.uint64)
    return {"row": row[first], "short": short[place], "first": first - at[row[first]], "count": ends - first + 1,
            "stretch": mix(windows[0] + mix(windows[1] + mix(extent)))}


def stretch_hashes_at(short: np.ndarray, size: int, places: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from the given places on, from the hashes of every ``size`` bytes."""
    total = np.zeros(len(places), np.uint64)
    for start in [*range(0, length - size, size), length - size]:
        total = mix(total + short[places + start])
    return total


def _numbers(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("key").to_numpy()


def _all_anchors(length: int, blocks: int):
    """Rows (block, known, keys, firsts, counts, shorts, stretches): the anchors of a piece of text in a block of hashes.

    Of equal stretches in the piece one stands for all. Each of them is known to recur, and goes to a block that
    its text decides, so a passage that very many texts share doesn't meet in one task."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                found = anchors(*flat_bytes(piece.column("text")), length)
                columns = [_numbers(piece)[found["row"]], found["first"], found["count"], found["short"].view(np.int64), found["stretch"].view(np.int64)]
                _, one, same, times = np.unique(mix(found["stretch"] ^ found["short"]), return_index=True, return_inverse=True, return_counts=True)
                for known, part, spread in ((False, one, found["short"]), (True, np.flatnonzero(times[same] > 1), columns[0].view(np.uint64))):
                    block = (mix(spread[part]) % np.uint64(blocks)).astype(np.int64)
                    order = np.argsort(block, kind="stable")
                    part, block = part[order], block[order]
                    cuts = np.r_[np.flatnonzero(np.diff(block, prepend=-1)), len(block)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, known)), *(pa.ListArray.from_arrays(cuts.astype(np.int32), x[part]) for x in columns)],
                        names=["block", "known", "keys", "firsts", "counts", "shorts", "stretches"])
    return run


def _meet(length: int):
    """For a block of anchors: the stretches that recur whole, and those whose windows need a closer look.

    One stretch stands for all that are equal to it. ``ask`` is the hash by which step 2 finds it again.
    """
    def read(table: pa.Table) -> list[np.ndarray]:
        return [np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in table.column(c))]) for c in ("keys", "firsts", "counts", "shorts", "stretches")]

    def run(table: pa.Table) -> pa.Table:
        key, first, count, *_ = read(table.filter(table.column("known")))
        known = pa.table({"key": key, "first": first, "end": first + count - 1 + length, "repeats": np.ones(len(key), bool), "ask": pa.nulls(len(key), pa.int64())})
        key, first, count, short, stretch = read(table.filter(pc.invert(table.column("known"))))
        order = np.lexsort((stretch, short))
        key, first, count, short, stretch = (x[order] for x in (key, first, count, short, stretch))
        new_short = np.r_[True, short[1:] != short[:-1]][:len(short)]
        new = new_short | np.r_[True, stretch[1:] != stretch[:-1]][:len(short)]
        group = np.cumsum(new) - 1
        recurs = np.bincount(group)[group] > 1
        group = np.cumsum(new_short) - 1
        look = new & (np.bincount(group, new)[group] > 1)
        out = recurs | look
        met = pa.table({"key": key[out], "first": first[out], "end": (first + count - 1 + length)[out], "repeats": recurs[out],
                        "ask": pa.array(request(key, first).view(np.int64)[out], mask=~look[out])})
        return pa.concat_tables([known, met])
    return run


def request(key: np.ndarray, first: np.ndarray) -> np.ndarray:
    return mix(key.view(np.uint64) + mix(first.astype(np.uint64)))


def _stretches(length: int, blocks: int, wanted: Broadcast):
    """Rows (block, key, first, stretch): the bytes of the stretches that need a closer look."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                data, at = flat_bytes(piece.column("text"))
                found = anchors(data, at, length)
                key = _numbers(piece)[found["row"]]
                hit = np.flatnonzero(may_contain(wanted.value, request(key, found["first"])))
                start = at[found["row"][hit]] + found["first"][hit]
                text = memoryview(np.ascontiguousarray(data))
                ends = start + found["count"][hit] - 1 + length
                yield pa.RecordBatch.from_arrays(
                    [pa.array((mix(found["short"][hit]) % np.uint64(blocks)).astype(np.int64)), pa.array(key[hit]), pa.array(found["first"][hit]),
                     pa.array([text[a:b].tobytes() for a, b in zip(start.tolist(), ends.tolist(), strict=True)], pa.binary())],
                    names=["block", "key", "first", "stretch"])
    return run


class SuffixFamily:
    """Sorted arrays of suffixes, by the hash of their first ``length`` bytes, that grow by merging.

    Each array is at least twice as long as the next, so there are few, and each suffix is merged a
    number of times that grows with the logarithm of the total. ``repeated`` tells which suffixes have
    a match of the full length.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, hashes: np.ndarray) -> None:
        numbers = np.arange(len(hashes)) + len(self.repeated)
        self.repeated = np.r_[self.repeated, np.zeros(len(hashes), bool)]
        order = np.argsort(hashes)
        new = hashes[order], numbers[order]
        same = new[0][1:] == new[0][:-1]
        self.repeated[new[1][np.r_[False, same] | np.r_[same, False]]] = True
        for old in self.levels:
            at = np.minimum(np.searchsorted(old[0], new[0]), len(old[0]) - 1)
            match = old[0][at] == new[0]
            self.repeated[new[1][match]] = True
            # Older suffixes that equal each other are marked already, so the first of them will do.
            self.repeated[old[1][at[match]]] = True
        while self.levels and len(self.levels[-1][0]) < 2 * len(new[0]):
            old = self.levels.pop()
            joined = np.r_[old[0], new[0]]
            order = np.argsort(joined, kind="stable")
            new = joined[order], np.r_[old[1], new[1]][order]
        self.levels.append(new)


def _closer_look(length: int):
    """Rows (key, first, end): where the windows of a block's stretches occur in another stretch too."""
    def run(table: pa.Table) -> pa.Table:
        family, starts, keys = SuffixFamily(), [], []
        for rows in table.select(["key", "first", "stretch"]).combine_chunks().to_batches(BATCH_ROWS):
            data, at = _flat_binary(rows.column("stretch"))
            windows = np.diff(at) - length + 1
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            family.add(stretch_hashes(data, length)[np.repeat(at[:-1], windows) + within])
            starts.append(np.repeat(rows.column("first").to_numpy(), windows) + within)
            keys.append(np.repeat(rows.column("key").to_numpy(), windows))
        key, start = np.concatenate(keys)[family.repeated], np.concatenate(starts)[family.repeated]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
        ends = np.r_[new[1:], True][:len(key)]
        return pa.table({"key": key[new], "first": start[new], "end": start[ends] + length})
    return run


def _flat_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(x) for x in values.to_pylist()], np.int64)
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8), np.r_[0, np.cumsum(lengths)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, firsts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "firsts", "ends")), strict=True):
            data, kept, spans, at = (text or "").encode(), [], 0, 0
            for first, end in sorted(zip(firsts or (), ends or (), strict=True)):
                if first > at or not spans:
                    kept.append(data[at:first])
                    spans += 1
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(kept), spans, kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """The texts without the bytes of any ``length``-byte string that starts anywhere else too.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts count as UTF-8 bytes, a null text as
    empty, and a string never crosses texts. All occurrences go, the first one too, and what is a repeat
    is judged on the input. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (longest
    runs of removed bytes) and kept, the remaining bytes, which may end within a character. Repeated rows
    are repeats of each other.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    source = texts.where(F.octet_length("text") >= length).select("key", "text")
    lists = ", ".join(f"{x} array<long>" for x in ("keys", "firsts", "counts", "shorts", "stretches"))
    met = stored(source.mapInArrow(_all_anchors(length, blocks), f"block long, known boolean, {lists}").groupBy("block")
                 .applyInArrow(_meet(length), "key long, first long, end long, repeats boolean, ask long"), "text-anchors")
    wanted = spark.sparkContext.broadcast(filter_of(met.where("ask is not null").select("ask")))
    partly = (source.mapInArrow(_stretches(length, blocks, wanted), "block long, key long, first long, stretch binary")
              .groupBy("block").applyInArrow(_closer_look(length), "key long, first long, end long"))
    found = (met.where("repeats").select("key", "first", "end").unionByName(partly)
             .groupBy("key").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends")))
    return texts.join(stored(found, "repeated-passages"), "key", "left").select("doc_id", "text", "firsts", "ends").mapInArrow(
        _cut, docs.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
