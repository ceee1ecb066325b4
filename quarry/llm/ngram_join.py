"""Documents joined by the Jaccard similarity of their word n-grams.

The join is a product of the sparse document by n-gram table with its own transpose, taken in blocks:

1. Column blocks, each a range of n-gram hashes, find which n-grams several different texts share,
   and in how many. A text can only reach the threshold when it shares enough of its own n-grams,
   which leaves few rows for the next step. A first look at only the n-grams with the smallest hashes, about
   three in eight, rules out most texts, so that the others alone send all of theirs.
2. The rarest n-grams of each remaining row, as many as the threshold demands, tie rows that could
   match into clusters.
3. Row blocks within each cluster accumulate overlap counts and drop pairs below the bound that
   follows from the two sizes. They return links along a spanning forest, not every pair.

Equal n-gram sets count as one row throughout, so copies of a document cost nothing after step 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.hash_filter import filter_of, may_contain
from quarry.llm.text_arrays import LOWER, flat_bytes, mix, pieces, shingle_sets, word_hashes
from quarry.session import stored

PIECE = 4 << 20
#: Text bytes whose n-grams make one column block, and the size of a row block.
BLOCK_BYTES = 8 << 20
BLOCK_ROWS, BLOCK_GRAMS = 2048, 1 << 20
#: An n-gram in so many different texts of one piece is marked as common there, and only the mark
#: goes to its column block. Common n-grams rank behind all others.
COMMON = 16
COMMON_RANK = np.iinfo(np.int32).max


def _row_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of text its rows, sorted n-gram hashes, their offsets and a fingerprint of each set."""
    for batch in batches:
        for piece in pieces(batch, "text", PIECE):
            # Hashing takes some 50 bytes for each byte of text, so it goes through the piece in smaller steps.
            found = [shingle_sets(*word_hashes(LOWER[data], at), words) for data, at in (flat_bytes(x.column("text")) for x in pieces(piece, "text"))]
            grams = np.concatenate([x for x, _ in found])
            first = np.r_[0, np.cumsum(np.concatenate([np.diff(x) for _, x in found]))]
            sums = np.r_[np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64)]
            sizes = np.diff(first).astype(np.uint64)
            yield piece, grams, first, mix(sums[first[1:]] - sums[first[:-1]] + mix(sizes)).view(np.int64)


def _fingerprints(words: int):
    def run(batches):
        for piece, _, first, text_class in _row_sets(batches, words):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(first)), pa.array(text_class)],
                                             names=["doc_id", "n_shingles", "text_class"])
    return run


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Values as one binary per stretch between cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def least_shared(size: int, percent: int) -> int:
    """How many of its n-grams a set must share with any other to be ``percent`` % similar."""
    return -(-percent * size // 100)


def first_look(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's n-grams, by their hashes, the first look takes, and how many of them it must share there.

    If two sets share enough n-grams, the first k of these come within the first size - least_shared + k of either set.
    The smallest set that can be similar sets k.
    """
    return size - least_shared(size, percent) + size // 8 + 1, least_shared(size, percent) // 8 + 1


def _to_column_blocks(words: int, blocks: int, percent: int, wanted: Broadcast | None = None):
    """Rows (block, common, grams, classes, sizes): the entries of one piece of text in one column block.

    Without a filter of wanted texts, these are the entries of the first look."""
    def run(batches):
        for _, grams, first, text_class in _row_sets(batches, words):
            sizes = np.diff(first).astype(np.int32)
            once = np.zeros(len(sizes), bool)
            once[np.unique(text_class, return_index=True)[1]] = True
            if wanted is not None:
                once &= may_contain(wanted.value, text_class)
            keep = np.repeat(once, sizes)
            if wanted is None:
                looked_at = np.array([first_look(x, percent)[0] for x in sizes.tolist()], np.int64)
                keep &= np.arange(len(grams)) - np.repeat(first[:-1], sizes) < np.repeat(looked_at, sizes)
            grams, row = grams[keep], np.repeat(np.arange(len(sizes)), sizes)[keep]
            found, place, count = np.unique(grams, return_index=True, return_counts=True)
            marks, found = place[count >= COMMON], found[count >= COMMON]
            at = np.minimum(np.searchsorted(found, grams), max(len(found) - 1, 0))
            common = found[at] == grams if len(found) else np.zeros(len(grams), bool)
            for part, size in ((np.flatnonzero(common), sizes), (np.flatnonzero(~common), sizes), (marks, np.zeros_like(sizes))):
                if len(part):
                    passes = size is sizes and common[part[0]]
                    spread = mix(text_class[row[part]].view(np.uint64)) if passes else grams[part]
                    block = ((spread >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)).astype(np.int64)
                    order = np.argsort(block, kind="stable")
                    part, block = part[order], block[order]
                    cuts = np.r_[np.flatnonzero(np.diff(block, prepend=-1)), len(part)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, passes)), _packed(grams[part], cuts),
                         _packed(text_class[row[part]], cuts), _packed(size[row[part]], cuts)],
                        names=["block", "common", "grams", "classes", "sizes"])
    return run


def _shared_in_block(parts: int):
    """The n-grams of a column block that differing texts share, with how many texts have each.

    They come as rows (part, grams, classes, sizes, ranks), all entries of a text being in the same part.
    """
    def run(table: pa.Table) -> pa.Table:
        grams, classes, sizes, ranks = _shared(table)
        part = (mix(classes.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part = part[order]
        cuts = np.r_[np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        return pa.table({"part": part[cuts[:-1]], **{name: _packed(x[order], cuts) for name, x in
                                                    (("grams", grams), ("classes", classes), ("sizes", sizes), ("ranks", ranks))}})
    return run


def _shared(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    is_common = table.column("common").to_pylist()

    def read(name: str, kind: type, common: bool) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x, c in zip(table.column(name), is_common, strict=True) if c == common), kind)

    grams, classes, sizes = read("grams", np.uint64, False), read("classes", np.int64, False), read("sizes", np.int32, False)
    order = np.argsort(grams)
    ordered = grams[order]
    same = ordered[1:] == ordered[:-1]
    order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    order = order[np.lexsort((sizes[order], classes[order], grams[order]))]
    grams, classes, sizes = grams[order], classes[order], sizes[order]
    marked = np.unique(grams[sizes == 0])
    real = sizes > 0
    real[:-1] &= (grams[1:] != grams[:-1]) | (classes[1:] != classes[:-1])
    grams, classes, sizes = grams[real], classes[real], sizes[real]
    _, place, count = np.unique(grams, return_inverse=True, return_counts=True)
    ranks = np.where(np.isin(grams, marked), COMMON_RANK, count[place]).astype(np.int32)
    shared = ranks > 1
    common = read("grams", np.uint64, True)
    grams = np.r_[grams[shared], common]
    classes = np.r_[classes[shared], read("classes", np.int64, True)]
    sizes = np.r_[sizes[shared], read("sizes", np.int32, True)]
    ranks = np.r_[ranks[shared], np.full(len(common), COMMON_RANK, np.int32)]
    return grams, classes, sizes, ranks


def _possible(percent: int):
    """The texts that share enough n-grams in the first look."""
    def run(table: pa.Table) -> pa.Table:
        grams, classes, sizes = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("grams", np.uint64), ("classes", np.int64), ("sizes", np.int32)))
        order = np.lexsort((grams, classes))
        grams, classes, sizes = grams[order], classes[order], sizes[order]
        once = np.r_[True, (classes[1:] != classes[:-1]) | (grams[1:] != grams[:-1])][:len(order)]
        found, place, count = np.unique(classes[once], return_index=True, return_counts=True)
        least = np.array([first_look(x, percent)[1] for x in sizes[once][place].tolist()], np.int64)
        return pa.table({"text_class": found[count >= least]})
    return run


def _candidates(percent: int):
    """Rows that share enough n-grams, with the keys of their rarest ones.

    Two sets that reach the threshold have one of these n-grams in common, and sizes within a factor
    of 100 / percent. A key stands for an n-gram and two neighbouring steps of that factor.
    """
    def run(table: pa.Table) -> pa.Table:
        grams, classes, sizes, ranks = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in
                                        (("grams", np.uint64), ("classes", np.int64), ("sizes", np.int32), ("ranks", np.int32)))
        order = np.lexsort((grams, ranks, classes))
        grams, classes, sizes = grams[order], classes[order], sizes[order]
        once = np.r_[True, (classes[1:] != classes[:-1]) | (grams[1:] != grams[:-1])][:len(order)]
        grams, classes, sizes = grams[once], classes[once], sizes[once]
        starts = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]][:len(classes)])
        out = {"text_class": [], "size": [], "keys": [], "grams": []}
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(classes)]):
            size = int(sizes[start])
            rarest = end - start - least_shared(size, percent) + 1
            if rarest < 1:
                continue
            step = int(math.log(size) / math.log(100 / percent)) if percent < 100 else size
            keys = [mix(grams[start:start + rarest] ^ mix(np.array([x], np.uint64))) for x in (step, step + 1)]
            out["text_class"].append(int(classes[start]))
            out["size"].append(size)
            out["keys"].append(np.concatenate(keys).view(np.int64))
            out["grams"].append(grams[start:end].view(np.int64))
        lists = pa.list_(pa.int64())
        return pa.table([pa.array(out["text_class"], pa.int64()), pa.array(out["size"], pa.int32()), pa.array(out["keys"], lists), pa.array(out["grams"], lists)], names=list(out))
    return run


def _links_in_block(percent: int):
    """Links (u, v) that join every text of a row block to the first text it can reach within the block."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        classes, sizes, roots = (table.column(x).to_numpy() for x in ("text_class", "size", "root"))
        lists = table.column("grams")
        lengths = np.array([len(x) for x in lists])
        row = np.repeat(np.arange(len(classes)), lengths)
        grams = np.concatenate([x.values.to_numpy() for x in lists]).view(np.uint64)
        _, column = np.unique(grams ^ mix(roots.view(np.uint64))[row], return_inverse=True)
        by_column = np.argsort(column, kind="stable")
        rows, count = row[by_column], np.bincount(column)
        start = np.cumsum(count) - count
        first = np.cumsum(lengths) - lengths
        parent = list(range(len(classes)))

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for i in range(len(classes)):
            own = column[first[i]:first[i] + lengths[i]]
            n = count[own]
            ends = np.cumsum(n)
            overlap = np.bincount(rows[np.arange(ends[-1]) + np.repeat(start[own] - ends + n, n)], minlength=len(classes))
            near = (100 + percent) * overlap >= percent * (sizes[i].astype(np.int64) + sizes)
            for j in np.flatnonzero(near[i + 1:]) + i + 1:
                a, b = top(i), top(int(j))
                parent[max(a, b)] = min(a, b)
        ends = np.array([top(x) for x in range(len(classes))])
        linked = ends != np.arange(len(classes))
        return pa.table({"u": classes[linked], "v": classes[ends[linked]]})
    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose sets of ``words``-word n-grams are at least ``percent`` % similar.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles (size of the set) and component_id, the smallest doc_id that links lead to,
    its own included. Letters A-Z count as lower case, and words are separated by ASCII white space.
    A text with fewer words is one n-gram; a null, empty or blank text has none and is linked with
    nothing. Repeated rows stay and are linked with each other.
    """
    texts = docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = stored(texts.mapInArrow(_fingerprints(words), texts.select("doc_id").schema.add("n_shingles", "long").add("text_class", "long")), "ngram-sets")

    def shared_ngrams(wanted: Broadcast | None) -> DataFrame:
        return (texts.mapInArrow(_to_column_blocks(words, blocks, percent, wanted), "block long, common boolean, grams binary, classes binary, sizes binary")
                .groupBy("block").applyInArrow(_shared_in_block(blocks), "part long, grams binary, classes binary, sizes binary, ranks binary"))

    possible = stored(shared_ngrams(None).groupBy("part").applyInArrow(_possible(percent), "text_class long"), "ngram-possible")
    shared = shared_ngrams(docs.sparkSession.sparkContext.broadcast(filter_of(possible)))
    candidates = stored(shared.groupBy("part").applyInArrow(_candidates(percent), "text_class long, size int, keys array<long>, grams array<long>"), "ngram-candidates")

    keys = candidates.select("text_class", F.explode("keys").alias("key"))
    hubs = stored(keys.groupBy("key").agg(F.min("text_class").alias("v"), F.max("text_class").alias("w")).where("v < w").drop("w"), "ngram-keys")
    clusters = connected_components(keys.join(hubs, "key").select(F.col("text_class").alias("u"), "v"))

    members = candidates.drop("keys").join(clusters, candidates.text_class == clusters.node).drop("node")
    extent = stored(members.groupBy("root").agg(F.count("*").alias("rows"), F.sum(F.size("grams")).alias("entries")), "ngram-clusters")
    tasks = (extent.agg(F.sum("entries")).first()[0] or 0) // BLOCK_GRAMS * 4 + 12
    parts = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("entries") / BLOCK_GRAMS)).cast("int")
    own = F.pmod(F.xxhash64("text_class"), F.col("parts")).cast("int")
    dealt = (members.join(extent.select("root", parts.alias("parts")), "root").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.col("root"))))
    links = (dealt.groupBy("task", F.col("parts") > 1, F.least("own", "other"), F.greatest("own", "other"))
             .applyInArrow(_links_in_block(percent), "u long, v long"))
    roots = connected_components(links)

    grouped = stored(rows.join(roots, rows.text_class == roots.node, "left").select("doc_id", "n_shingles", F.coalesce("root", "text_class").alias("root")), "ngram-roots")
    smallest = stored(grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")), "ngram-groups")
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
