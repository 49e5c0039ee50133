"""Byte-pair encoding of whole texts with a public vocabulary of words with end marks, and decoding.

A word starts as a list of symbols, each linked to its neighbours. All neighbouring
pairs that the vocabulary can merge wait in a priority queue by merge rank. The
best pair is merged into its left symbol, the links close over the gap, and the new
neighbours' pairs join the queue; entries whose symbols have changed since are
skipped when they surface. Decoding looks ids up in the vocabulary and concatenates.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.llm import words

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 150_000


def _byte_letters() -> dict[int, str]:
    """A printable letter for each byte: itself where it is printable Latin-1, else the next code point from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """A tokenizer file's vocabulary, merges, word pattern and special tokens.

    Each worker process holds one, so merges are kept as integers: left id and right id -> rank and merged id.
    """

    ids: dict[str, int]
    merged: dict[int, int]
    pattern: str
    word_end: str
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        pattern = next(x["pattern"]["Regex"] for x in saved["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        ids = saved["model"]["vocab"]
        merged = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(saved["model"]["merges"])}
        return cls(ids, merged, pattern, saved["model"]["end_of_word_suffix"], {x["content"]: x["id"] for x in saved["added_tokens"]})

    @cached_property
    def first_symbols(self) -> tuple[list[int], list[int]]:
        """The id of each byte inside a word, and at its end."""
        letters = _byte_letters()
        return [self.ids[letters[b]] for b in range(256)], [self.ids[letters[b] + self.word_end] for b in range(256)]

    @cached_property
    def words(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def specials(self) -> regex.Pattern | None:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    @cached_property
    def strings(self) -> np.ndarray:
        """The vocabulary string of each id."""
        known = self.ids | self.special
        out = np.full(max(known.values()) + 1, "", object)
        for string, i in known.items():
            out[i] = string
        return out

    def encode_word(self, word: str) -> list[int]:
        inner, last = self.first_symbols
        data = word.encode()
        symbols = [inner[b] for b in data]
        symbols[-1] = last[data[-1]]
        merged = self.merged
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Rank and merged id are one number, so the queue gives the best rank first.
        queue = [(found, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
                 if (found := merged.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            found, i, a, b = heapq.heappop(queue)
            right = after[i]
            if symbols[i] != a or right >= n or symbols[right] != b:
                continue  # one of the two has been merged since
            new = found & 0xFFFFFFFF
            symbols[i], symbols[right] = new, -1
            after[i] = following = after[right]
            if following < n:
                before[following] = i
                if (found := merged.get(new << 32 | symbols[following])) is not None:
                    heapq.heappush(queue, (found, i, new, symbols[following]))
            if (left := before[i]) >= 0 and (found := merged.get(symbols[left] << 32 | new)) is not None:
                heapq.heappush(queue, (found, left, symbols[left], new))
        return [s for s in symbols if s >= 0]

    def split(self, text: str) -> Iterator[str]:
        """The words of a text after normalisation; special tokens stay whole."""
        for part in self.specials.split(text) if self.specials else (text,):
            if part in self.special:
                yield part
            elif part:
                # Letters are lower-cased one by one, so a final sigma stays a plain one.
                yield from self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.strings[ids].tolist())


class Encoder:
    """A vocabulary with a bounded memory of encoded words, one for each task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        known, out = self.known, []
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in self.vocabulary.split(text):
            if (ids := known.get(word)) is None:
                special = self.vocabulary.special.get(word)
                ids = known[word] = np.array(self.vocabulary.encode_word(word) if special is None else [special], "<u4").tobytes()
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")


def _shared_file(spark: SparkSession, path: str) -> str:
    """Send a file to every executor; returns the name by which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> Vocabulary:
    """The vocabulary of a shared file, read once by each worker process."""
    return Vocabulary.read(SparkFiles.get(name))


def _encoded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(_vocabulary(name))
    for batch in batches:
        for piece in words.pieces(batch):
            ids = [encoder.encode(text or "") for text in piece.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))], ["id", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(name)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            piece = batch.slice(start, 256)
            column = piece.column("token_ids")
            ids, at = column.values.to_numpy(zero_copy_only=False).astype("<u4"), column.offsets.to_numpy()
            rows = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                piece.column("id"), column, pa.array([len(row) for row in rows], pa.int64()),
                pa.array([hashlib.sha256(row.tobytes()).hexdigest() for row in rows]), pa.array([vocabulary.decode(row) for row in rows], pa.string()),
            ], ["id", "token_ids", "n_tokens", "ids_sha256", "text"])


_DECODED_COLUMNS = "token_ids array<int>, n_tokens long, ids_sha256 string, text string"


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """(id, token_ids) of every whole text, without added start or end tokens.

    ``tokenizer`` is the path of a tokenizer file (JSON) that the driver can read. Special tokens
    written out in a text get their own ids. Null, empty and blank texts have no ids. Other columns are ignored.
    """
    name = _shared_file(docs.sparkSession, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(lambda batches: _encoded(batches, name), f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """(id, token_ids, n_tokens, ids_sha256, text): the text that ``token_ids`` stand for, special tokens included.

    ``ids_sha256`` is a digest of the ids as little-endian 32-bit integers, to compare runs by.
    The vocabulary's strings are joined by single spaces, word ends and lower case as they are in it.
    """
    name = _shared_file(encoded.sparkSession, tokenizer)
    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(F.col(id_column).alias("id"), F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids")) \
        .mapInArrow(lambda batches: _decoded(batches, name), f"id {kind}, {_DECODED_COLUMNS}").withColumnRenamed("id", id_column)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """The columns of ``decode`` for the texts that ``encode`` takes, in one pass of one worker process a task."""
    name = _shared_file(docs.sparkSession, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(lambda batches: _decoded(_encoded(batches, name), name), f"id {kind}, {_DECODED_COLUMNS}").withColumnRenamed("id", id_column)
