"""Language of texts by a string kernel.

The kernel of two texts is the number of character strings of one to four bytes that both contain,
over the geometric mean of the numbers that each contains. Its values against a few landmark texts,
made independent of each other, describe a text (Nyström's approximation), and a ridge regression
for every language separates it from the others on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.labelled_sample import labelled_sample
from quarry.llm.text_arrays import flat_bytes, pieces

LONGEST = 4
#: Strings are told apart by a hash of so many bits.
HASH_BITS = 14
#: Texts whose strings are marked at a time, 64 kB for each.
MOST_ROWS = 256
UNKNOWN = "und"
#: Bytes that aren't letters count as a space, and A-Z as a-z. Bytes from 0x80 on belong to letters, mostly.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """The weight of every string for every language, and what a text without any gets."""

    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray


def present_strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row per text with 1 for every (hashed) string that it contains."""
    data = LETTERS[data].astype(np.uint32)
    out = np.zeros((len(at) - 1, 1 << HASH_BITS), np.float32)
    row = np.repeat(np.arange(len(at) - 1) << HASH_BITS, np.diff(at))
    code = np.zeros(len(data), np.uint32)
    for size in range(1, LONGEST + 1):
        code = (code[:len(data) - size + 1] << np.uint32(8)) | data[size - 1:]
        within = row[:len(code)] == row[size - 1:]
        bucket = ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
        out.ravel()[(row[:len(code)] + bucket)[within]] = 1
        if size < LONGEST and not len(code[1:]):
            break
    return out


def _unit(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def fit_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 150, landmarks: int = 200, penalty: float = 1e-3) -> LanguageModel:
    """Learn from up to ``per_language`` texts of each label in ``labelled`` (doc_id, label).

    The texts' strings, two kilobytes for each text, are counted on the cluster and gathered here, where
    the kernel's matrices of that bounded size are solved.
    """
    def strings(batches):
        for batch in batches:
            for piece in pieces(batch, "text", rows=MOST_ROWS):
                bits = np.packbits(present_strings(*flat_bytes(piece.column("text"))).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([piece.column("label"), piece.column("doc_id"), pa.array([x.tobytes() for x in bits], pa.binary())], names=["label", "doc_id", "bits"])

    sample = labelled_sample(docs, labelled, per_language)
    found = sample.mapInArrow(strings, sample.select("label", "doc_id").schema.add("bits", "binary")).toPandas().sort_values(["label", "doc_id"], kind="stable")
    languages = sorted(found["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), np.float32), np.zeros(0))
    texts = _unit(np.unpackbits(np.frombuffer(b"".join(found["bits"]), np.uint8).reshape(len(found), -1), axis=1).astype(np.float32))
    marks = texts[np.random.default_rng(0).permutation(len(texts))[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    independent = vectors[:, keep] / np.sqrt(values[keep])
    features = (texts @ marks.T) @ independent
    features = np.c_[features, np.ones(len(features))]
    wanted = np.where(found["label"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    weight = (1 / found.groupby("label")["label"].transform("size")).to_numpy()[:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + penalty * np.eye(features.shape[1]), features.T @ (wanted * weight))
    # Products with the landmarks and with the solution can be taken in any order, so they are joined here.
    return LanguageModel(languages, (marks.T @ (independent @ solved[:-1])).astype(np.float32), solved[-1])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 for a null text, a text without
    any letter, and a model without languages. ``score``, 0 to 1, is the winner's share among the
    languages' values. Columns that are named so already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    docs = docs.drop("lang_pred", "score")

    def run(batches):
        model = LanguageModel(**shared.value)
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 18, MOST_ROWS):
                data, at = flat_bytes(piece.column("text"))
                ascii_letter = np.r_[0, np.cumsum((LETTERS[data] != 32) & (data < 128))]
                readable = ascii_letter[at[1:]] > ascii_letter[at[:-1]]
                for i in np.flatnonzero(~readable):
                    readable[i] = any(map(str.isalpha, piece.column("text")[int(i)].as_py() or ""))
                names, scores = [UNKNOWN] * len(readable), np.zeros(len(readable))
                if model.languages:
                    values = _unit(present_strings(data, at)) @ model.weights + model.offset
                    shares = np.exp(4 * (values - values.max(1, keepdims=True)))
                    scores = np.where(readable, 1 / shares.sum(1), 0.0)
                    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(values.argmax(1), readable, strict=True)]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*piece.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.select("*").schema.add("lang_pred", "string").add("score", "double"))
