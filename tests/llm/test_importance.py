"""Importance resampling against checksums taken one by one."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from regshift.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None) -> tuple[int, list[int]]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_ranks_match_plain_python(spark, odd_docs):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{min(int(rng.paretovariate(0.7)), 999)}" for _ in range(rng.randrange(5, 90)))) for i in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    like = ["w1 w2 w3 w4 and w900", "W7 w8!w9", None, ""]
    counted = [(row.doc_id, *_features(row.text)) for row in docs.collect()]
    s, t = Counter(b for *_, found in counted for b in found), Counter(b for text in like for b in _features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    scored = []
    for doc, n_words, found in counted:
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((doc, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((row for row in scored if row[1] >= 20), key=lambda row: (-row[4], row[0] is None, row[0]))
    want = Counter((*row, i + 1 if i < len(enough) * 30 // 100 else None) for i, row in enumerate(enough)) + Counter((*row, None) for row in scored if row[1] < 20)
    got = importance.resample(docs, spark.createDataFrame([(text, 1) for text in like], "text string, doc_id int"), percent=30)
    assert Counter(map(tuple, got.collect())) == want


def test_any_vocabulary_gives_the_same_buckets():
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["the", "of", "Ünï", "x" * 200, "y" * 64, "z9", "日本語"], k=rng.randrange(6))) for _ in range(200)] + [None, ""]
    want = Counter(b for text in texts for b in _features(text)[1])
    for head in ([], [b"the"], [b"of", b"the", "ünï".encode(), b"z9"]):
        found, _ = importance.Vocabulary(head).runs(pa.array(texts))
        assert Counter(b for buckets, fits in found for b in buckets[fits].tolist()) == want


def test_no_documents(spark, no_docs, odd_docs):
    assert importance.resample(no_docs, odd_docs).collect() == []
    assert importance.resample(odd_docs, no_docs).count() == odd_docs.count()
