"""Words and shingles of whole Arrow text columns, hashed in NumPy without a loop over words.

A word is a maximal run of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). A shingle is ``k`` words in a row; a text with fewer
words has its whole word sequence as its only shingle, and a text without words
has none. Hashes are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked on in pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 1 << 18

_POSITIONS = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One pseudo-random number for each byte value at each position of a word.
_BYTE_AT = mix(np.arange(1, _POSITIONS * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``PIECE_BYTES`` of text each, at least one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // PIECE_BYTES
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null counts as empty) and each text's start, plus the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word, plus the end."""
    inside = np.ones(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[[0, -1]] = False
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    borders = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[borders] = inside[1:-1][borders]
    last[borders - 1] = inside[1:-1][borders - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` folds A-Z to a-z first."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    if lower:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    lengths = ends - starts
    heads = np.cumsum(lengths) - lengths
    place = np.arange(heads[-1] + lengths[-1]) - np.repeat(heads, lengths)
    values = data[place + np.repeat(starts, lengths)]
    hashed = _BYTE_AT[(place % _POSITIONS) * 256 + values]
    if lengths.max() > _POSITIONS:
        # Only bytes beyond the table's positions change, so a word's hash never depends on the words around it.
        beyond = np.flatnonzero(place >= _POSITIONS)
        hashed[beyond] = mix(hashed[beyond] + (place[beyond] // _POSITIONS).astype(np.uint64))
    return np.add.reduceat(hashed, heads)


def line_heads(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The index of the first word of every line that has one; lines end at line feeds."""
    feeds = np.cumsum(np.concatenate([[0], data == 10]))
    head = np.ones(len(starts), bool)
    head[1:] = feeds[starts[1:]] != feeds[starts[:-1]]
    head[first[:-1][first[:-1] < first[1:]]] = True
    return np.flatnonzero(head)


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of ``k`` words and the index of its text, in text order, repeats kept."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes)) if len(hashes) else counts[:0]
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    out = np.zeros(len(hashes), np.uint64)
    for i in range(k):
        word = np.where(left > i, padded[i : i + len(hashes)], np.uint64(0))
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(i + 1))
    whole = (left >= k) | (np.arange(len(hashes)) == np.repeat(first[:-1], counts))
    return out[whole], text[whole]


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within it, and for each text the index of its first, plus the end."""
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    found, text = shingles(word_hashes(data, starts, ends), first, k)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(texts) + 1))
