"""Removal of passages that repeat across a corpus, by overlapping windows of three lines and runs of words.

Every three lines in a row are hashed. A window that occurs more than once keeps
its first occurrence, by document id and position; the lines that its later
occurrences cover are removed. Lines of more than ``LINE_WORDS`` words are first
wrapped, so that a long line has windows of its own.

A passage can also begin and end in the middle of lines. For these, runs of
``RUN_WORDS`` words are windows, too. Which runs is decided by their words alone: of all
runs that begin in any ``PASSAGE_WORDS - RUN_WORDS + 1`` words in a row, that of smallest
hash is taken. So two copies of a passage of ``PASSAGE_WORDS`` words always share a run,
wherever they stand, and nothing shorter than a run is cut out of a line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regshift.llm import words
from regshift.session import saved

LINE_WORDS = 16
WINDOW = 3
PASSAGE_WORDS = 50
RUN_WORDS = 32
#: Of a line that a run only touches at its end, fewer words than these stay.
LEAST_PART = 8


def _wrapped(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts and ends, each text's first word, and the first word of every line and of every wrapped line."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, at)
    lines = words.line_heads(data, starts, first)
    place = np.arange(len(starts)) - np.repeat(lines, np.diff(np.append(lines, len(starts))))
    return data, starts, ends, first, lines, np.flatnonzero(place % LINE_WORDS == 0)


def _over(values: np.ndarray, n: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` of every ``n`` values in a row, from joins of ever longer rows."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = join(values[:-step], values[step:])
        width += step
    return values


def _line_windows(hashed: np.ndarray, first: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """First word, end and two hashes of every three wrapped lines in a row."""
    stops = np.append(heads, len(hashed))
    place = np.arange(len(hashed)) - np.repeat(heads, np.diff(stops))
    lines = np.add.reduceat(words.mix(hashed + place.astype(np.uint64)), heads)
    text = np.searchsorted(first, heads, side="right") - 1
    full = np.flatnonzero(np.arange(len(heads)) + WINDOW <= np.searchsorted(heads, first)[text + 1])
    out = []
    for seed in (1, 2):
        total = np.zeros(len(full), np.uint64)
        for i in range(WINDOW):
            total = words.mix(total * np.uint64(31) + lines[full + i] + np.uint64(seed))
        out.append(total)
    return heads[full], stops[full + WINDOW], out


def _runs(hashed: np.ndarray, first: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """First word, end and two hashes of the chosen runs, without the small parts of lines at their ends."""
    if len(hashed) < PASSAGE_WORDS:
        none = np.zeros(0, np.int64)
        return none, none, [none.astype(np.uint64)] * 2
    a, b = (_over(words.mix(hashed + np.uint64(seed)), RUN_WORDS, lambda x, y: words.mix(x * np.uint64(31) + y)) for seed in (3, 4))
    choices = PASSAGE_WORDS - RUN_WORDS + 1
    least = _over(a, choices, np.minimum)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashed))
    least[left[: len(least)] < PASSAGE_WORDS] = 0  # these would reach into the next text
    most = _over(np.pad(least, choices - 1), choices, np.maximum)
    start = np.flatnonzero((a == most) & (most > 0))
    # Where few words repeat over and over, many runs are equal; one in each stretch is enough.
    stretch = (start - first[np.searchsorted(first, start, side="right") - 1]) // choices
    new = np.ones(len(start), bool)
    new[1:] = (a[start[1:]] != a[start[:-1]]) | (stretch[1:] != stretch[:-1])
    start = start[new]
    hashes = [a[start], b[start]]

    def part(line: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (borders[line + 1] - borders[line] <= LINE_WORDS) | (size < LEAST_PART)

    borders, stop = np.append(lines, len(hashed)), start + RUN_WORDS
    line, last = (np.searchsorted(lines, x, side="right") - 1 for x in (start, stop - 1))
    begun = (start != borders[line]) & part(line, borders[line + 1] - start)
    ended = (stop != borders[last + 1]) & part(last, stop - borders[last])
    return np.where(begun, borders[line + 1], start), np.where(ended, borders[last], stop), hashes


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, list[pa.Array]]]:
    """Some texts, each one's first word, and the first word, end and two hashes of their windows."""
    for batch in batches:
        for piece in words.pieces(batch):
            data, starts, ends, first, lines, heads = _wrapped(piece.column("text"))
            if not len(heads):
                continue
            hashed = words.word_hashes(data, starts, ends, lower=False)
            for start, stop, hashes in (_line_windows(hashed, first, heads), _runs(hashed, first, lines)):
                yield piece, first, start, stop, [pa.array(x.view(np.int64)) for x in hashes]


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first hash of each window."""
    for *_, (a, _) in _found(batches):
        yield pa.RecordBatch.from_arrays([a], ["a"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each window, and its place: its first word's number in the text times 2^32, plus that after its last."""
    for piece, first, start, stop, hashes in _found(batches):
        text = np.searchsorted(first, start, side="right") - 1
        rows = pa.array(text)
        yield pa.RecordBatch.from_arrays([
            piece.column("id").take(rows), piece.column("text_hash").take(rows), pa.array((start - first[text] << 32) + stop - first[text]), *hashes,
        ], ["id", "text_hash", "span", "a", "b"])


def without_windows(text: str, spans: np.ndarray) -> tuple[str, int]:
    """The text without the words that the windows cover, and how many wrapped lines lost words."""
    data, starts, _, _, lines, heads = _wrapped(pa.array([text]))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, spans >> 32, 1)
    np.add.at(change, spans & 0xFFFFFFFF, -1)
    covered = np.cumsum(change)[:-1] > 0
    borders = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    head = np.zeros(len(starts) + 1, bool)
    head[lines] = True
    cuts, kept, at = np.append(starts, len(data)), [], 0
    for start, stop in borders.reshape(-1, 2):
        kept.append(data[at : cuts[start]].tobytes())
        if head[stop] and not head[start]:
            kept.append(b"\n")  # the rest of a line went, and the next line stays one of its own
        at = cuts[stop]
    out = b"".join([*kept, data[at:].tobytes()]).decode()
    return out.removesuffix("\n") if covered[-1] else out, int(np.logical_or.reduceat(covered, heads).sum())


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_removed", T.IntegerType()))
def _cleaned(text: pd.Series, windows: pd.Series) -> pd.DataFrame:
    rows = [(t, 0) if w is None else without_windows(t, np.asarray(w)) for t, w in zip(text, windows, strict=True)]
    return pd.DataFrame(rows, columns=["text", "n_removed"])


# Called deterministic, it would run again for a filter on its result, in a second worker process of each task.
_cleaned = _cleaned.asNondeterministic()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with struct ``cleaned``: ``text`` and ``n_removed`` (wrapped lines that lost words).

    Reads ``doc_id`` and ``text``; other columns pass through inside ``doc``. Lines are compared word by word,
    whatever white space is between, and lines without words are skipped; they go with the line before them. Of each
    distinct line at least one copy stays in the corpus. Texts of fewer than three wrapped lines never change; a null
    text stays null. Of a repeated passage inside lines, up to ``PASSAGE_WORDS - RUN_WORDS`` words may stay at either end. Rows that repeat both id and text count as one document; rows without id come first.
    """
    rows = docs.select(F.struct("*").alias("doc")).withColumns({
        "id": F.col("doc.doc_id").cast("long"), "text_hash": F.xxhash64("doc.text")})
    text = F.col("doc.text").cast("string").alias("text")
    # Most windows occur once. One hash is enough to leave them out; the few others are then compared by both.
    # What is joined is saved, so that adaptive execution can split the joins where a window is very common.
    repeated = saved(rows.select(text).mapInArrow(_hashes, "a long").groupBy("a").count().where("count > 1").select("a"))
    windows = saved(rows.select("id", "text_hash", text).mapInArrow(_windows, "id long, text_hash long, span long, a long, b long").join(repeated, "a"))
    place = F.struct("id", "text_hash", "span")
    first = saved(windows.groupBy("a", "b").agg(F.min(place).alias("first")))
    covered = windows.join(first, ["a", "b"]).where(place != F.col("first")) \
        .groupBy("id", "text_hash").agg(F.collect_set("span").alias("windows"))
    same = F.col("r.id").eqNullSafe(F.col("c.id")) & (F.col("r.text_hash") == F.col("c.text_hash"))
    return rows.alias("r").join(covered.alias("c"), same, "left").select("doc", _cleaned("doc.text", "windows").alias("cleaned"))
