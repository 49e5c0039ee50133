"""Quality rules that clean line by line first and judge the document by what is left.

Each line is checked for odd punctuation, for being a menu, and for stock phrases of
web pages. Lines that fail are removed; a document that loses too much of its text
with them is rejected. Counts of the whole text come along: words, symbols, repeated
lines and repeated passages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.llm import words

SPACE = " \t\n\x0b\x0c\r"
SYMBOL = re.compile(r"[#*$%&|<>]")
SENTENCE_MARK = re.compile(r"[.,;:!?…。、！？।؟،]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHOUTED = re.compile(r"!!+|\?\?+")
SEPARATORS = {"|", ">", ">>", "»", "«", "•", "·", "/", "::"}
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|uses? cookies|enable javascript"
    r"|lorem ipsum|click here to|sign up for our|subscribe to our|share on (facebook|twitter)|skip to (main )?content", re.IGNORECASE)

#: Share of its words that a document may lose with removed lines.
MOST_LOST = 0.5


def line_fault(line: str) -> str | None:
    """Why a line with at least one word is removed: ``menu``, ``punctuation`` or ``boilerplate``; None if it stays."""
    parts = line.split()
    n = len(parts)
    if n >= 4 and sum(part in SEPARATORS for part in parts) >= 0.25 * n:
        return "menu"
    if n >= 4 and len(SYMBOL.findall(line)) >= n or len(SHOUTED.findall(line)) > 0.3 * max(n, 4):
        return "punctuation"
    if n >= 60 and not SENTENCE_MARK.search(line):
        return "punctuation"
    if n <= 40 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(texts: pa.Array, k: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its words, their code points, and the words inside runs of ``k`` words that it has twice or more."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, at)
    count = np.diff(first)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(letters[ends] - letters[starts])])
    runs, text = words.shingles(words.word_hashes(data, starts, ends, lower=False), first, k)
    n_runs = np.bincount(text, minlength=len(count))
    word = first[text] + np.arange(len(runs)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = word[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(runs) else word
    inside = np.zeros(len(starts) + k + 1, np.int64)
    np.add.at(inside, twice, 1)
    np.add.at(inside, twice + k, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(inside)[: len(starts)] > 0)])
    return count, chars[first[1:]] - chars[first[:-1]], covered[first[1:]] - covered[first[:-1]]


def _clean(text: str) -> tuple[str, Counter, int, int]:
    """The text without failing lines, removed lines by reason, words removed, repeated lines."""
    kept, faults, lost, repeats, seen = [], Counter(), 0, 0, set()
    for line in text.split("\n"):
        if line.strip(SPACE):
            repeats += line in seen
            seen.add(line)
            if fault := line_fault(line):
                faults[fault] += 1
                lost += len(WORD.findall(line))
                continue
        kept.append(line)
    return "\n".join(kept), faults, lost, repeats


def clean_lines(docs: DataFrame, id_column: str = "doc_id", most_lost: float = MOST_LOST) -> DataFrame:
    """One row for each document, with these columns:

    id; ``text`` without the lines that fail; ``n_menu``, ``n_punctuation`` and ``n_boilerplate`` removed lines;
    ``lost`` share of the words removed; ``accepted``: at most ``most_lost`` was. Of the whole text: ``n_words``,
    ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that repeat an earlier one) and
    ``n_repeat_words`` (words in runs of five that occur twice or more).

    A null text counts as empty; a text without words loses nothing and is accepted. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                texts = [text or "" for text in piece.column("text").to_pylist()]
                n, chars, repeated = repeated_words(piece.column("text"))
                cleaned = [_clean(text) for text in texts]
                lost = np.array([x[2] for x in cleaned]) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"), pa.array([x[0] for x in cleaned], pa.string()),
                    *(pa.array([x[1][fault] for x in cleaned], pa.int64()) for fault in ("menu", "punctuation", "boilerplate")),
                    pa.array(lost), pa.array(lost <= most_lost), pa.array(n), pa.array(chars),
                    pa.array([len(SYMBOL.findall(text)) for text in texts], pa.int64()), pa.array([x[3] for x in cleaned], pa.int64()), pa.array(repeated),
                ], names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"id {kind}, text string, n_menu long, n_punctuation long, n_boilerplate long, lost double, accepted boolean, "
              "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, schema).withColumnRenamed("id", id_column)
