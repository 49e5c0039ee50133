"""Importance resampling: draws the documents of a corpus that look most like a target's texts.

A document's features are its runs of one to three words. Each falls into one of 10,000
buckets by the CRC-32 of its text, and a bucket gains as much as its share of the target's
features exceeds its share of the corpus. Documents are ranked by the sum of their gains
plus Gumbel noise, which makes the top of the list a sample in proportion to importance.

Texts hold few words very often and very many words rarely. So the corpus's vocabulary is
counted first, and its head is broadcast: the checksum states of the most frequent words, and
those of all pairs of the very first of them, whose buckets are then looked up. Words and runs
outside the head have their checksum taken directly, so bucket totals are exact for all.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.llm import words
from regshift.llm.frequent import most_frequent
from regshift.operators.keys import assign_dense_ids
from regshift.session import saved

BUCKETS = 10_000
#: Words whose checksum states are broadcast, and how many of these have their pairs broadcast, too.
HEAD_WORDS, PAIR_WORDS = 1 << 16, 1 << 10
#: Longer words are never part of the head, which bounds its size.
HEAD_WORD_BYTES = 64
#: A task hands over the words it has counted when it holds this many different ones.
COUNTED_WORDS = 1 << 19

#: Letters, digits and all bytes beyond ASCII belong to words, A-Z as a-z; every other byte counts as a space.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def _carry(tables: np.ndarray, state: np.ndarray, row: np.ndarray | int = 0) -> np.ndarray:
    """Look up the four bytes of each state in a row of ``tables`` (four times 256 numbers)."""
    out = np.zeros(len(state), np.uint32)
    for k in range(4):
        out ^= tables[row * 1024 + k * 256 + ((state >> np.uint32(8 * k)) & np.uint32(255))]
    return out


def _carries(longest: int) -> np.ndarray:
    """For 0 to ``longest`` bytes: what each byte of a checksum becomes when so many bytes follow."""
    one_byte = np.array([[b << 8 * k for b in range(256)] for k in range(4)], np.uint32).ravel()
    step = np.array([zlib.crc32(b"\0", int(x)) ^ zlib.crc32(b"\0") for x in one_byte], np.uint32)
    rows = [one_byte]
    for _ in range(longest):
        rows.append(_carry(step, rows[-1]))
    return np.concatenate(rows)


_CARRIES = _carries(HEAD_WORD_BYTES)


def _continued(state: np.ndarray, then: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """The checksum of two texts in a row, from the checksum of each and the second one's length."""
    while len(n_bytes) and n_bytes.any():
        step = np.minimum(n_bytes, HEAD_WORD_BYTES)
        state, n_bytes = _carry(_CARRIES, state, step), n_bytes - step
    return state ^ then


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, and for each text the index of its first word, plus the end."""
    data, at = words.text_bytes(texts)
    data = _FOLDED[data]
    starts, ends, first = words.word_spans(data, at)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = pa.py_buffer(np.ascontiguousarray(data[data != 32]))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode(), first


class Vocabulary:
    """The head of a corpus's vocabulary: checksum states of its frequent words and of their pairs."""

    def __init__(self, frequent: list[bytes]):
        self.places = {word: i for i, word in enumerate(frequent)}
        self.states = np.array([self._states(word) for word in frequent], np.uint32).reshape(-1, 2)
        n = min(len(frequent), PAIR_WORDS)
        sizes = np.array([len(word) + 1 for word in frequent[:n]], np.int64)
        self.pairs = _continued(np.repeat(self.states[:n, 0], n), np.tile(self.states[:n, 1], n), np.tile(sizes, n)).reshape(n, n)

    @staticmethod
    def _states(word: bytes) -> tuple[int, int]:
        """The checksum of a word on its own, and with the space that joins it to the word before."""
        return zlib.crc32(word), zlib.crc32(word, zlib.crc32(b" "))

    def runs(self, texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For runs of one, two and three words: the bucket of the run that starts at each word, and whether
        the text has so many words left; then for each text the index of its first word, plus the end."""
        coded, first = _tokens(texts)
        code = coded.indices.to_numpy()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = np.array([self.places.get(word, -1) for word in distinct], np.int64)
        states = np.zeros((len(distinct), 2), np.uint32)
        states[place >= 0] = self.states[place[place >= 0]]
        rare = np.flatnonzero(place < 0)
        if len(rare):
            states[rare] = [self._states(distinct[i]) for i in rare]
        n_bytes = np.array([len(word) + 1 for word in distinct], np.int64)

        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(code))
        state = states[code, 0]
        found = [(state % np.uint32(BUCKETS), left >= 1)]
        following = np.roll(code, -1)
        a, b = place[code], place[following]
        known = (a >= 0) & (a < len(self.pairs)) & (b >= 0) & (b < len(self.pairs))
        pairs = np.zeros(len(code), np.uint32)
        pairs[known] = self.pairs[a[known], b[known]]
        pairs[~known] = _continued(state[~known], states[following[~known], 1], n_bytes[following[~known]])
        found.append((pairs % np.uint32(BUCKETS), left >= 2))
        last = np.roll(code, -2)
        found.append((_continued(pairs, states[last, 1], n_bytes[last]) % np.uint32(BUCKETS), left >= 3))
        return found, first


def vocabulary(docs: DataFrame) -> Vocabulary:
    """The most frequent words of all texts, ``HEAD_WORDS`` at most."""

    def merged(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            for piece in words.pieces(batch):
                coded, _ = _tokens(piece.column("text"))
                n = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
                parts.append(pa.table({"word": coded.dictionary, "n": n}))
                if sum(part.num_rows for part in parts) > COUNTED_WORDS:
                    parts = [merged(parts)]
                    if parts[0].num_rows > COUNTED_WORDS // 2:
                        yield from parts.pop().to_batches()
        if parts:
            yield from merged(parts).to_batches()

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = most_frequent(counted.where(F.length("word") <= HEAD_WORD_BYTES), HEAD_WORDS).select("n", "word").collect()
    return Vocabulary([bytes(word) for _, word in sorted(frequent, key=lambda row: (-row[0], row[1]))])


def bucket_totals(docs: DataFrame, head: Vocabulary) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in words.pieces(batch):
                for bucket, fits in shared.value.runs(piece.column("text"))[0]:
                    total += np.bincount(bucket[fits], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down; each bucket counts once more than seen."""
    size, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(docs: DataFrame, head: Vocabulary, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast((head, gains.astype(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = shared.value
        for batch in batches:
            for piece in words.pieces(batch):
                found, first = head.runs(piece.column("text"))
                gained, features = np.zeros(first[-1] + 1, np.int64), np.zeros(first[-1] + 1, np.int64)
                for bucket, fits in found:
                    gained[1:] += np.where(fits, gains[bucket], 0)
                    features[1:] += fits
                sums = (np.cumsum(x)[first] for x in (features, gained))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(np.diff(x)) for x in (first, *sums))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs``.

    Reads ``doc_id`` (long) and ``text`` of ``docs`` and ``text`` of ``target``; other columns are ignored.
    Of the documents with at least ``least_words`` words, ``percent`` % (rounded down) are drawn: those of
    highest ``score``, the smaller ``doc_id`` first among equals. ``rank`` counts them from 1 and is null for all others.

    A null or empty text has no features and weight 0. Repeated rows have equal scores and a rank each. The noise depends
    on ``doc_id`` and ``seed`` alone, so reruns agree; rows without ``doc_id`` share theirs. An empty target favours rare buckets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    head = vocabulary(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target.select(F.col("text").cast("string").alias("text")), head))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / float(1 << 32))))
    scored = saved(weigh(docs, head, gains).withColumn("score", F.col("weight") + noise))
    long_enough = scored.where(F.col("n_words") >= least_words)
    wanted = long_enough.count() * percent // 100
    ranked = assign_dense_ids(long_enough, [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))) \
        .unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
