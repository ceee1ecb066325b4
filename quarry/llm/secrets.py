"""Secrets in texts: known formats, and random strings that a tokenizer shows up.

A byte-pair vocabulary is learned from ordinary writing, so words, names and paths fill its tokens with
several characters each. Random strings break into tokens of one or two. Strings of key characters with
few characters a token are secrets, unless they have the form of a digest or an identifier.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.llm.byte_bpe import Encoder, vocabulary
from quarry.llm.text_arrays import pieces

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

#: Strings that may be random: letters with digits, 20 characters at least.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests by their usual lengths, UUIDs, and words or numbers joined to a name, path or date.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
NAME = re.compile(r"[+/_=-]*(?:(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+|\Z))*")


def known_formats(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans (kind, start, end) of assigned passwords and tokens, access keys and long hexadecimal keys."""
    for match in ASSIGNED.finditer(text):
        if len(match.group(2)) >= SHORTEST_VALUE:
            yield "assign", match.start(), match.end()
    for match in ACCESS_KEY.finditer(text):
        yield "access", match.start(), match.end()
    for match in HEX_KEY.finditer(text):
        yield "hex", match.start(), match.end()


def looks_random(value: str, count_tokens: Callable[[str], int], characters_per_token: float) -> bool:
    """Whether a string is neither a digest nor an identifier and has so few characters a token."""
    if DIGEST.fullmatch(value) or UUID.fullmatch(value) or NAME.fullmatch(value):
        return False
    return len(value) < characters_per_token * count_tokens(value)


def find_secrets(text: str, count_tokens: Callable[[str], int], characters_per_token: float) -> list[tuple[str, int, int]]:
    """All spans of a text by their start, then their kind. Random strings within other spans aren't repeated."""
    spans = sorted(known_formats(text), key=lambda x: (x[1], KINDS.index(x[0])))
    # Spans of different kinds may overlap, so the furthest end so far tells whether a place is covered.
    found, at, covered = [], 0, 0
    for match in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][1] < match.end():
            covered = max(covered, spans[at][2])
            at += 1
        if covered <= match.start() and looks_random(match.group(), count_tokens, characters_per_token):
            found.append(("random", match.start(), match.end()))
    return sorted(spans + found, key=lambda x: (x[1], KINDS.index(x[0])))


def with_secrets(docs: DataFrame, characters_per_token: float = 1.75, ranks_path: str | None = None) -> DataFrame:
    """The rows with a column ``secrets``: an array of (kind, start, end), in code points, the end exclusive.

    Takes ``text`` and keeps all other columns; a column that is already named ``secrets`` is replaced.
    Null and empty texts have no secrets. Repeated rows are treated alike. Kinds are ``assign`` (a password,
    secret, token or API key with its value), ``access`` (access key ids), ``hex`` (24 hexadecimal digits or
    more) and ``random``. Of random strings from 20 characters on, 95 to 99 % have fewer than 1.75
    characters a token, and of ordinary words hardly any.
    """
    docs = docs.drop("secrets")
    # The vocabulary is a file of fixed size, about a megabyte.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": vocabulary(docs, ranks_path)})
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])

    def run(batches):
        encoder = shared.value.get("encoder") or Encoder(shared.value["ranks"])
        shared.value["encoder"] = encoder
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for rows in pieces(batch, "text"):
                found = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(text or "", lambda value: len(encoder.encode(value)), characters_per_token)]
                         for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, spans)], names=[*rows.schema.names, "secrets"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("secrets", ArrayType(span))]))
