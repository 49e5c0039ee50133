"""Measures of a text's form, the same for every language, for whole Arrow columns at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from regshift.llm import words

_CLASSES = {
    "capitals": range(ord("A"), ord("Z") + 1),
    "digits": range(ord("0"), ord("9") + 1),
    "symbols": b"#*$%&|<>{}[]_=+~^@\\",
    "exclaims": b"!?",
    "stops": b".,;:",
}
FEATURES = [
    *(f"share of {name}" for name in _CLASSES), "log words", "word length", "distinct words", "word said again at once",
    "repeated five-word runs", "repeated lines", "words a line", "lines that end a sentence",
]


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null or empty text has zeros."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, at)
    hashes = words.word_hashes(data, starts, ends)
    size, count = np.maximum(np.diff(at), 1), np.diff(first)
    some = np.maximum(count, 1)
    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(_sums(table[data], at) / size)
    columns += [np.log1p(count), _sums(ends - starts, first) / some]

    text_of_word = np.repeat(np.arange(len(count)), count)
    columns.append(_distinct(hashes, text_of_word, len(count)) / some)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_of_word[1:] == text_of_word[:-1])
    columns.append(_sums(again, first) / some)
    runs, text_of_run = words.shingles(hashes, first, 5)
    n_runs = np.bincount(text_of_run, minlength=len(count))
    columns.append(1 - _distinct(runs, text_of_run, len(count)) / np.maximum(n_runs, 1) * (n_runs > 0) - (n_runs == 0))

    heads = words.line_heads(data, starts, first)
    n_lines = np.bincount(text_of_word[heads], minlength=len(count))
    if len(heads):
        place = np.arange(len(hashes)) - np.repeat(heads, np.diff(np.append(heads, len(hashes))))
        line_hash = np.add.reduceat(words.mix(hashes + place.astype(np.uint64)), heads)
        last = data[ends[np.append(heads[1:], len(hashes)) - 1] - 1]
        text_of_line = text_of_word[heads]
        distinct = _distinct(line_hash, text_of_line, len(count))
        finished = np.bincount(text_of_line, np.isin(last, list(b'.!?"')), minlength=len(count))
    else:
        distinct = finished = np.zeros(len(count))
    lines = np.maximum(n_lines, 1)
    columns += [(n_lines - distinct) / lines, count / lines, finished / lines]
    return np.stack(columns, axis=1).astype(np.float64)


def _distinct(hashes: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, group))
    hashes, group = hashes[order], group[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])
    return np.bincount(group[new], minlength=n)
