"""Byte-level BPE: texts to token ids and back, equal to what the merge rules give.

A text is split by a pattern, and each piece is encoded by itself. Instead of merging pairs step by
step, the encoder walks through a piece from left to right. It takes the longest vocabulary entry
that starts at the current byte and may follow the token before it, and steps back when none may.
The shorter entries at a byte are the beginnings of the longest one, so each entry knows the next shorter one.
Two tokens may stand side by side when merging their joined bytes gives just these two, that is, when
no merge across the border comes before the merges that complete them; every such verdict is kept.
Each place in a piece is reached in one valid way only, so no entry is tried twice
and the time is linear in the piece's length.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Parts of texts whose ids a task remembers, twice at most, the longest that it remembers, and pairs of tokens
#: that it has a verdict on. Together they take about 60 MB at most.
KNOWN_PARTS, KNOWN_LENGTH, KNOWN_PAIRS = 1 << 17, 64, 1 << 17
#: Characters of a text that are encoded at a time, so that the strings and numbers in between stay few.
STRETCH = 1 << 16


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and their ids from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Encoder:
    """Encodes texts by a vocabulary whose ids give the order of merges."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = {i: token for token, i in ranks.items()}
        self.entries = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.entries.add_word(token.decode("latin-1"), (i, len(token)))
        self.entries.make_automaton()
        self.shorter = {i: self.longest_entry(token, 0, len(token) - 1) for token, i in ranks.items()}
        self.may_follow = lru_cache(KNOWN_PAIRS)(self._may_follow)
        self.edges: tuple[dict, dict] = ({}, {})
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        white = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
        self.uneven = ["\0", *(" " + x for x in white), *(x + " " for x in white)]
        self.cuts_at_spaces = pattern == SPLIT_PATTERN
        self.word_end = regex.compile(r"\S(?= )").search

    def merged(self, data: bytes, below: int, down_to: int = 1) -> list[bytes]:
        """The parts left after merging the pair of lowest rank again and again, while it is under ``below``."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while it is merged, each with the rank of the merge that ends it.

        ``side`` is 0 for the left end and 1 for the right end.
        """
        found = self.edges[side].get(token)
        if found is None:
            data, ends = self.tokens[token], len(self.ranks)
            found = [(data, ends)]
            while len(data) > 1:
                ends = self.ranks[data]
                data = self.merged(data, ends, 2)[-side]
                found.append((data, ends))
            self.edges[side][token] = found
        return found

    def _may_follow(self, left: int, right: int) -> bool:
        rank = self.ranks.get
        return not any((merge := rank(x + y)) is not None and merge < x_ends and merge <= y_ends
                       for x, x_ends in self.edge(left, 1) for y, y_ends in self.edge(right, 0))

    def encode_piece(self, data: bytes) -> list[int]:
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        may_follow = self.may_follow
        taken = [entry[0] for _, entry in self.entries.iter_long(data.decode("latin-1"))]
        for i, pair in enumerate(zip(taken, taken[1:]), 1):
            if not may_follow(*pair):
                break
        else:
            return taken
        tokens, shorter, entry = self.tokens, self.shorter, taken[i]
        del taken[i:]
        at = sum(len(tokens[x]) for x in taken)
        while True:
            while entry is not None and taken and not may_follow(taken[-1], entry):
                entry = shorter[entry]
            if entry is None:
                last = taken.pop()
                at -= len(tokens[last])
                entry = shorter[last]
            else:
                taken.append(entry)
                at += len(tokens[entry])
                if at == len(data):
                    return taken
                entry = self.longest_entry(data, at, len(data))

    def longest_entry(self, data: bytes, start: int, end: int) -> int | None:
        """The longest vocabulary entry that begins at ``start`` and ends by ``end``."""
        end = start + self.entries.longest_prefix(data[start:end].decode("latin-1"))
        while end > start:
            if (found := self.ranks.get(data[start:end])) is not None:
                return found
            end -= 1
        return None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as 32-bit integers.

        A space after any other character than white space begins a piece, so long texts are cut there.
        """
        found, at = [], 0
        while self.cuts_at_spaces and len(text) - at > STRETCH and (end := self.word_end(text, at + STRETCH)):
            found.append(self.encode_stretch(text[at:end.end()]))
            at = end.end()
        found.append(self.encode_stretch(text[at:]))
        return np.concatenate(found) if at else found[0]

    def encode_stretch(self, text: str) -> np.ndarray:
        """The ids of a text that is encoded at once.

        Where no space stands beside other white space, each space begins a piece. Such a text is cut before
        its spaces first, and only parts that aren't known yet are split by the pattern.
        """
        even = self.cuts_at_spaces and not any(x in text for x in self.uneven)
        parts = text.replace(" ", "\0 ").split("\0") if even else [text]
        ids = list(map(self.known.get, parts))
        for at, part in enumerate(parts):
            if ids[at] is None:
                ids[at] = self.remembered(part)
                if ids[at] is None:
                    # A word of letters only, with or without its space, is one piece of the pattern.
                    pieces = [part] if even and part.removeprefix(" ").isalpha() else self.split(part)
                    ids[at] = b"".join([even and self.remembered(x) or array("i", self.encode_piece(x.encode())).tobytes() for x in pieces])
                if len(part) <= KNOWN_LENGTH:
                    if len(self.known) >= KNOWN_PARTS:
                        # Parts that are still in use come back from there one by one.
                        self.known_before, self.known = self.known, {}
                    self.known[part] = ids[at]
        return np.frombuffer(b"".join(ids), np.int32)

    def remembered(self, part: str) -> bytes | None:
        return self.known.get(part) or self.known_before.get(part)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def vocabulary(df: DataFrame, path: str | None) -> dict[bytes, int]:
    """The ranks in the file, which any store that Spark reads can hold; by default that in TOKENIZER_DIR."""
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)) as file:
            return read_ranks(file.readlines())
    return read_ranks([x.value for x in df.sparkSession.read.text(path).collect()])


def encoded(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "ids", data: str | None = None) -> DataFrame:
    """The rows with a column ``ids`` (array of int) of the text's token ids; a null text has none.

    Special tokens' strings are ordinary text. With ``data``, a binary column of that name holds the bytes that the
    ids stand for, decoded by the same Python worker, where ``decoded`` would need another one for each task.
    Columns that are already named so are replaced.
    """
    # The vocabulary is a file of fixed size, about a megabyte, and goes to the executors once.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": vocabulary(docs, ranks_path)})
    added = [ids] if data is None else [ids, data]
    docs = docs.drop(*added)

    def run(batches):
        # Kept beside the ranks, so that later tasks of the same worker process find it filled.
        encoder = shared.value.get("encoder") or Encoder(shared.value["ranks"])
        shared.value["encoder"] = encoder
        for batch in batches:
            # What Arrow keeps of earlier batches would come on top of the encoder's tables.
            pa.default_memory_pool().release_unused()
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = [encoder.encode(x or "") for x in rows.column(text).to_pylist()]
                offsets = np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)
                columns = [*rows.columns, pa.ListArray.from_arrays(offsets, np.concatenate(found))]
                if data is not None:
                    columns.append(pa.array([encoder.decode(x) for x in found], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, *added])

    schema = _with(docs, ids, ArrayType(IntegerType()))
    return docs.mapInArrow(run, schema if data is None else StructType([*schema.fields, StructField(data, BinaryType())]))


def decoded(docs: DataFrame, ranks_path: str | None = None, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """The rows with a binary column ``decoded`` of the bytes that the token ids stand for; null ids give none."""
    ranks = vocabulary(docs, ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    docs = docs.drop(data)

    def run(batches):
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                lists = rows.column(ids)
                offsets = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))].astype(np.int32)
                found = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(lists.flatten())), b"")
                yield pa.RecordBatch.from_arrays([*rows.columns, found], names=[*rows.schema.names, data])

    return docs.mapInArrow(run, _with(docs, data, BinaryType()))


def _with(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema with a column added."""
    return StructType([*df.schema.fields, StructField(name, kind)])
