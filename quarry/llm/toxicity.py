"""Toxicity of texts by two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of letters, each given up to five letters before it, so they know an
expression in all its forms and compounds. What a class has rarely or never seen after five letters
is judged after four, and then after three, each counted by the number of different letters before.
Below that both classes share one model, counted over all documents. A rare expression therefore says
little unless one class really uses it more. The difference of the two log-likelihoods per letter
becomes a score on documents that the models haven't seen.

The models learn from every labelled text, so they grow with the labels. They are computed as tables on the
cluster, and scoring reads them in parts of bounded size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.hash_filter import filter_of, may_contain
from quarry.llm.labelled_sample import labelled_sample
from quarry.llm.language_id import LETTERS
from quarry.llm.text_arrays import flat_bytes, mix, pieces
from quarry.session import stored

#: Letters of the longest strings and of those that both classes share. A letter takes six bits: 0 is a
#: space, 1 to 26 are a to z, and the bytes of other letters fall on the rest.
LONGEST, SHARED, BITS = 6, 3, 6
SYMBOLS = np.where(LETTERS < 128, LETTERS & 31, 27 + LETTERS % 37).astype(np.int64)
#: Strings of a part of the models, about.
PART_STRINGS = 1 << 22


def letter_strings(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` letters up to each byte as a number, spaces standing before each text."""
    before = size - 1
    padded = np.zeros(len(data) + before * (len(at) - 1), np.int64)
    place = np.arange(len(data)) + np.repeat(before * np.arange(1, len(at)), np.diff(at))
    padded[place] = SYMBOLS[data]
    out = padded[place]
    for k in range(1, size):
        out |= padded[place - k] << (BITS * k)
    return out


def _counted(docs: DataFrame, size: int, by: list[str]) -> DataFrame:
    """How often each string of letters occurs, for each value of the columns ``by``."""
    def count(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                keys = [piece.column(x).to_pylist() for x in by]
                for label in sorted(set(zip(*keys, strict=True)), key=str) if by else [()]:
                    own = piece.filter(pa.array([x == label for x in zip(*keys, strict=True)])) if by else piece
                    found, n = np.unique(letter_strings(*flat_bytes(own.column("text")), size), return_counts=True)
                    yield pa.RecordBatch.from_arrays([*(pa.array([x] * len(n), own.schema.field(c).type) for x, c in zip(label, by, strict=True)), pa.array(found), pa.array(n)],
                                                     names=[*by, "letters", "n"])

    texts = docs.select(*by, "text")
    return texts.mapInArrow(count, docs.select(*by).schema.add("letters", "long").add("n", "long")).groupBy(*by, "letters").agg(F.sum("n").alias("n"))


def _discounts(seen: list[int]) -> list[float]:
    """What is taken off the counts 0, 1, 2, and 3 or more for strings that weren't seen.

    The amounts follow from how many strings were seen once to four times.
    """
    once, twice, thrice, four = (max(n, 1) for n in seen)
    share = once / (once + 2 * twice)
    amounts = [0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
    return np.clip(amounts, [0, 0.1, 0.1, 0.1], [0, 0.99, 1.9, 2.9]).tolist()


def _last(size: int) -> Column:
    return F.col("letters").bitwiseAND(F.lit((1 << BITS * size) - 1).cast("long"))


def log_ratios(counted: DataFrame, everywhere: DataFrame) -> DataFrame:
    """Rows (size, letters, ratio) for each length above the shared one: the strings that either class has,
    and how much likelier (as a logarithm) their last letter is in a toxic text after the letters before it.

    ``counted`` has the longest strings of both classes (label, letters, n), and ``everywhere`` the shared
    ones of all documents (letters, n).
    """
    counts = {LONGEST: stored(counted.groupBy("letters").agg(*(F.sum(F.when(F.col("label") == x, F.col("n")).otherwise(0)).alias(f"n{x}") for x in (0, 1))), "letter-strings")}
    for size in range(LONGEST - 1, SHARED, -1):
        counts[size] = stored(counts[size + 1].groupBy(_last(size).alias("letters")).agg(*(F.count_if(F.col(f"n{x}") > 0).alias(f"n{x}") for x in (0, 1))), "letter-strings")
    before = F.shiftright("letters", BITS).alias("before")
    totals = everywhere.groupBy(before).agg(F.sum("n").alias("total"))
    chance = (F.col("n") + 0.01) / (F.col("total") + 0.64)
    lower = everywhere.select("letters", "n", before).join(totals, "before").select(F.col("letters").alias("last"), chance.alias("back0"), chance.alias("back1"))
    out = []
    for size in range(SHARED + 1, LONGEST + 1):
        seen = counts[size].agg(*(F.count_if(F.col(f"n{x}") == k) for x in (0, 1) for k in (1, 2, 3, 4))).first()
        own = counts[size].select("*", before, _last(size - 1).alias("last"), *(
            F.element_at(F.array(*map(F.lit, _discounts(seen[4 * x:4 * x + 4]))), F.least(F.col(f"n{x}"), F.lit(3)).cast("int") + 1).alias(f"off{x}") for x in (0, 1)))
        totals = own.groupBy("before").agg(*(F.sum(f"{c}{x}").alias(f"{c}_all{x}") for c in ("n", "off") for x in (0, 1)))
        chances = (F.when(F.col(f"n_all{x}") > 0, (F.col(f"n{x}") - F.col(f"off{x}") + F.col(f"off_all{x}") * F.col(f"back{x}")) / F.col(f"n_all{x}")).otherwise(F.col(f"back{x}")).alias(f"back{x}") for x in (0, 1))
        lower = stored(own.join(totals, "before").join(lower, "last").select(F.col("letters").alias("last"), *chances), "letter-chances")
        out.append(lower.select(F.lit(size).alias("size"), F.col("last").alias("letters"), F.log(F.col("back1") / F.col("back0")).alias("ratio")))
    return reduce(DataFrame.unionByName, out)


def _look_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The ratio of each wanted string, NaN for one that the table (sorted strings, ratios) lacks."""
    strings, ratios = table
    if not len(strings):
        return np.full(len(wanted), np.nan, np.float32)
    at = np.minimum(np.searchsorted(strings, wanted), len(strings) - 1)
    return np.where(strings[at] == wanted, ratios[at], np.float32(np.nan))


def _part(strings: np.ndarray, parts: int) -> np.ndarray:
    """The part of the models that has a string and all shorter ones at its end."""
    return (mix((strings & ((1 << BITS * (SHARED + 1)) - 1)).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _parts(ratios: DataFrame) -> list[Broadcast]:
    """The models' tables, by string length, for one part after the other. Only one at a time is held here."""
    ratios = stored(ratios, "letter-ratios")
    parts = ratios.count() // PART_STRINGS + 1

    def numbered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_part(batch.column("letters").to_numpy(), parts))], names=[*batch.schema.names, "part"])

    split = ratios if parts == 1 else stored(ratios.mapInArrow(numbered, "size int, letters long, ratio double, part long"), "letter-ratio-parts")
    out = []
    for part in range(parts):
        found = (split if parts == 1 else split.where(F.col("part") == part)).toArrow()
        size, letters, ratio = (found.column(c).to_numpy() for c in ("size", "letters", "ratio"))
        order = np.argsort(letters)
        tables = {}
        for k in range(SHARED + 1, LONGEST + 1):
            own = order[size[order] == k]
            tables[k] = letters[own], ratio[own].astype(np.float32)
        out.append(ratios.sparkSession.sparkContext.broadcast(tables))
    return out


def _ratio_sums(tables: dict[int, tuple[np.ndarray, np.ndarray]], texts: pa.Array, part: int, parts: int) -> np.ndarray:
    """The difference of each text's two log-likelihoods, as far as one part of the models tells it."""
    data, at = flat_bytes(texts)
    strings = letter_strings(data, at, LONGEST)
    if parts > 1:
        inside = _part(strings, parts) == part
        strings, at = strings[inside], np.r_[0, np.cumsum(inside)][at]
    ratio = _look_up(tables[LONGEST], strings)
    for size in range(LONGEST - 1, SHARED, -1):
        unseen = np.flatnonzero(np.isnan(ratio))
        ratio[unseen] = _look_up(tables[size], strings[unseen] & ((1 << BITS * size) - 1))
    sums = np.r_[0, np.cumsum(np.nan_to_num(ratio), dtype=np.float64)]
    return sums[at[1:]] - sums[at[:-1]]


def _labelled_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows (label, text) of all labelled documents. Texts of others are left out before the join."""
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(labelled.select(F.xxhash64("doc_id").alias("id"))))

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_contain(wanted.value, batch.column("id").to_numpy())))

    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("id"))
    return texts.mapInArrow(run, texts.schema).join(labelled, "doc_id").select("label", "text")


def fit_toxicity(docs: DataFrame, labelled: DataFrame, most_tested: int = 500) -> dict:
    """Learn from the texts of both labels, 1 (toxic) and 0, in ``labelled`` (doc_id, label).

    A fifth of the texts, but no more than ``most_tested`` of each label, is kept back to turn ratios into
    scores. The models learn from all others.
    """
    labelled = labelled.where("label in (0, 1) and doc_id is not null").select("doc_id", "label").distinct()
    tested = stored(labelled_sample(docs, labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0), most_tested), "tested-texts")
    learned = stored(labelled.join(F.broadcast(tested.select("doc_id").distinct()), "doc_id", "left_anti"), "learned-labels")
    counted = stored(_counted(_labelled_texts(docs, learned), LONGEST, ["label"]), "labelled-strings")
    model = {"parts": [], "slope": 0.0, "middle": 0.0}
    if counted.select("label").distinct().count() == 2:
        model["parts"] = _parts(log_ratios(counted, stored(_counted(docs, SHARED, []), "shared-strings")))
        rated = _with_ratio(tested.select("label", "text"), model["parts"]).select("label", "ratio").toPandas()
        model["slope"], model["middle"] = _logistic(rated["ratio"].to_numpy(), rated["label"].to_numpy() == 1)
    return model


def _logistic(values: np.ndarray, known: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits 0/1 outcomes, both outcomes weighing the same."""
    if known.all() or not known.any():
        return 1.0, 0.0
    centre, scale = values.mean(), values.std() or 1.0
    x = np.c_[(values - centre) / scale, np.ones(len(values))]
    weight = np.where(known, 0.5 / known.mean(), 0.5 / (1 - known.mean()))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = x.T @ (weight * (known - p)) - 0.1 * fit * [1, 0]
        fit += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6]), step)
    return float(fit[0] / scale), float(centre - fit[1] * scale / fit[0]) if fit[0] else 0.0


def _with_ratio(docs: DataFrame, parts: list[Broadcast]) -> DataFrame:
    """The rows with ``ratio``, the difference of the two log-likelihoods per byte, 0 for an empty text."""
    def run(batches):
        for batch in batches:
            cut = list(pieces(batch, "text"))
            sums = [np.zeros(x.num_rows) for x in cut]
            for k, part in enumerate(parts):
                tables = part.value
                for piece, own in zip(cut, sums, strict=True):
                    own += _ratio_sums(tables, piece.column("text"), k, len(parts))
                if len(parts) > 1:
                    # A worker keeps what it has read of a broadcast; here only one part may stay in memory.
                    del tables, part._value
            for piece, own in zip(cut, sums, strict=True):
                size = np.maximum(np.diff(flat_bytes(piece.column("text"))[1]), 1)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(own / size)], names=[*piece.schema.names, "ratio"])

    docs = docs.drop("ratio")
    return docs.mapInArrow(run, docs.select("*").schema.add("ratio", "double"))


def with_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """The rows with ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from 0.5 on), from ``text`` alone.

    An empty or null text gets the score of one that speaks for neither side. Without texts of both labels
    to learn from, all get 0.5 and nothing is predicted to be toxic. Columns named ``score``, ``predicted``
    or ``ratio`` are replaced.
    """
    rated = _with_ratio(docs.drop("score", "predicted"), model["parts"])
    score = 1 / (1 + F.exp(F.lit(-model["slope"]) * (F.col("ratio") - model["middle"])))
    return rated.withColumn("score", score).drop("ratio").withColumn("predicted", F.when((F.col("score") >= 0.5) & F.lit(bool(model["parts"])), 1).otherwise(0))
