"""Operators on documents against brute force, library results and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from regshift.llm import bpe, jaccard_join, jobs, line_dedup, line_rules, source_mix, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_components_match_all_pairs(spark, odd_docs):
    rng = random.Random(2)
    words = [f"t{i}" for i in range(60)]
    rows = []
    for family in range(12):
        text = rng.choices(words, k=rng.randint(5, 60))
        for _ in range(rng.randint(1, 12)):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((1000 + len(rows), " ".join(copy)))
    docs = odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL").distinct().union(spark.createDataFrame(rows, "doc_id long, text string"))
    for k, percent in ((4, 85), (2, 60)):
        sets = {}
        for row in docs.collect():
            found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
            sets[row.doc_id] = {tuple(found[i : i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()
        label = {i: i for i in sets}
        for a, b in combinations(sorted(sets), 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(docs, k, percent).collect()}
        assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_components_of_odd_rows(odd_docs, no_docs):
    rows = [tuple(r) for r in jaccard_join.similar_components(odd_docs).collect()]
    assert len(rows) == odd_docs.count()
    groups = defaultdict(list)
    for doc_id, n, component in rows:
        groups[doc_id].append((n, component))
    assert groups[3] == [groups[1][0]] == [groups[2][0]] and groups[1][0][1] == 1
    assert groups[4] == [(0, 4)] and groups[5] == [(0, 5)] and len(groups[11]) == 2
    assert sorted(x[1] or 0 for x in groups[None]) == [0, 1]
    assert jaccard_join.similar_components(no_docs).count() == 0


def wrapped_lines(text: str) -> list[tuple[str, ...]]:
    out = []
    for line in text.split("\n"):
        found = WORD.findall(line)
        out += [tuple(found[i : i + line_dedup.LINE_WORDS]) for i in range(0, len(found), line_dedup.LINE_WORDS)]
    return out


def test_repeated_windows_go_and_each_line_stays_once(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice([2, 5, 40]))) for _ in range(30)]
    docs = []
    for i in range(40):
        start = rng.randrange(len(lines))
        docs.append((i, "\n".join([*rng.choices(lines, k=3), "", *lines[start : start + 5], f"own line {i}"])))
    got = {r.doc.doc_id: r.cleaned for r in line_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    seen = set()
    for i, text in docs:
        rows, covered = wrapped_lines(text), set()
        for at in range(len(rows) - 2):
            if (window := tuple(rows[at : at + 3])) in seen:
                covered.update(range(at, at + 3))
            seen.add(window)
        assert got[i].n_removed == len(covered)
        assert WORD.findall(got[i].text) == [w for at, row in enumerate(rows) if at not in covered for w in row]
    before = {row for _, text in docs for row in wrapped_lines(text)}
    left = " | ".join(" ".join(WORD.findall(x.text)) for x in got.values())
    assert all(" ".join(row) in left for row in before)


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    rows = line_dedup.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and rows[0].doc.asDict().keys() == set(odd_docs.columns)
    text = {r.doc.doc_id: r.cleaned.text for r in rows if r.doc.doc_id}
    assert text[4] is None and text[5] == "" and text[6] == " \n\t " and text[8] == "one two three"
    assert text[2] == ""  # the row without id comes first, so both copies with one go
    assert line_dedup.remove_repeats(no_docs).count() == 0


def test_a_filter_on_cleaned_texts_does_not_clean_them_again(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nsame\nlines\nhere") for i in range(3)], "doc_id long, text string")
    kept = line_dedup.remove_repeats(docs).where("cleaned.n_removed = 0 OR cleaned.text != ''").select("doc.doc_id", "cleaned.text")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "own 0\nsame\nlines\nhere", 1: "own 1", 2: "own 2"}


def test_long_passage_on_one_line_is_found(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"start {i}\n{passage}\nend {i}") for i in range(3)], "doc_id long, text string")
    assert {r.doc.doc_id: r.cleaned.text for r in line_dedup.remove_repeats(docs).collect()} == {
        0: f"start 0\n{passage}\nend 0", 1: "start 1\nend 1", 2: "start 2\nend 2"}


def test_passages_in_the_middle_of_lines_are_found_at_any_offset(spark):
    rng = random.Random(6)
    docs, passages = [], []
    for n in range(40):
        passage = [f"p{n}x{i}" for i in range(50 + n % 13)]
        passages.append(passage)
        for copy in range(2):
            before, after = ([f"{side}{n}y{copy}z{i}" for i in range(rng.randint(1, 40))] for side in "ba")
            feed = rng.randint(1, 49) if n % 4 == 0 else None  # some passages go over the end of a line
            docs.append((2 * n + copy, " ".join([*before, *passage[:feed]]) + ("\n" + " ".join(passage[feed:]) if feed else "") + " " + " ".join(after)))
    got = {r.doc.doc_id: r.cleaned for r in line_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for n, passage in enumerate(passages):
        assert got[2 * n].text == docs[2 * n][1] and got[2 * n].n_removed == 0
        own = [w for w in WORD.findall(docs[2 * n + 1][1]) if w not in passage]
        left = WORD.findall(got[2 * n + 1].text)
        assert [w for w in left if w not in passage] == own and got[2 * n + 1].n_removed > 0
        assert len(left) - len(own) <= len(passage) - (line_dedup.RUN_WORDS - 2 * (line_dedup.LINE_WORDS - 1))
        if n % 4:
            assert len(left) - len(own) <= len(passage) - line_dedup.RUN_WORDS


def test_short_phrases_inside_lines_stay(spark):
    phrase = " ".join(f"p{i}" for i in range(line_dedup.RUN_WORDS - 1))
    docs = [(i, " ".join(f"a{i}b{j}" for j in range(30)) + f" {phrase} " + " ".join(f"c{i}d{j}" for j in range(30))) for i in range(5)]
    assert all(r.cleaned.n_removed == 0 for r in line_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect())


def test_word_hashes_do_not_depend_on_other_words():
    def hashes(text):
        data, at = words.text_bytes(pa.array([text]))
        starts, ends, _ = words.word_spans(data, at)
        return words.word_hashes(data, starts, ends).tolist()

    long = "x" * 65
    assert hashes(f"some text {long}")[:2] == hashes("some text")
    assert len({*hashes(f"{long} {long}x {'x' * 64} {'x' * 63}y{'x' * 64} {'x' * 127}y")}) == 5


def test_copies_are_found_beside_very_long_words(spark):
    text = " ".join(f"w{i}" for i in range(60))
    # Each text fills a piece of its own; only the second piece has a very long word.
    filler = [" ".join(f"{side}{i}" for i in range(words.PIECE_BYTES // 6)) for side in "fg"]
    docs = spark.createDataFrame([(1, text), (2, filler[0]), (3, text), (4, "x" * 65), (5, filler[1])], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_components(docs).collect()}[3] == 1
    assert {r.doc.doc_id: r.cleaned.text for r in line_dedup.remove_repeats(docs).collect()}[3] == ""


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizer_library(odd_docs, no_docs, spark, tokenizer_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    library.no_truncation()
    library.no_padding()
    texts = ["a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ ΣΑΣ İstanbul ﬁ", "it's I'LL don't 12345 ½", "a" * 3000, "🙂🙂 \x00\x1c\x85x", "<|ENDOFTEXT|> !!!", "ẞ é"]
    docs = odd_docs.union(spark.createDataFrame([(100 + i, t, "a", "x", 7, 1, "y") for i, t in enumerate(texts)], odd_docs.schema))
    want = Counter()
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        want[row.doc_id, len(ids), digest, library.decode(ids, skip_special_tokens=False)] += 1
    for result in (bpe.encode_and_decode(docs, tokenizer_path), bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path)):
        assert Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.text) for r in result.collect()) == want
    assert bpe.encode_and_decode(no_docs, tokenizer_path).count() == 0


def test_counts_of_whole_texts(odd_docs, no_docs, spark):
    more = [(50, "a b c d e f a b c d e\nx # $\nx # $\n \n", "a", "x", 7, 1, "y"), (51, "z " * 40, "a", "x", 7, 1, "y")]
    docs = odd_docs.union(spark.createDataFrame(more, odd_docs.schema))
    want = Counter()
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        want[row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(inside)] += 1
    got = line_rules.clean_lines(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    # The very long text has no punctuation at all, and the other one repeats lines of symbols.
    assert {r.doc_id for r in got if not r.accepted} <= {9, 50} and line_rules.clean_lines(no_docs).count() == 0


def test_line_rules():
    assert line_rules.line_fault("Home | About | Contact | Shop | Help") == "menu"
    assert line_rules.line_fault("BUY!! NOW!! CHEAP!! DEALS!! HERE!!") == "punctuation"
    assert line_rules.line_fault("We use cookies. See our privacy policy.") == "boilerplate"
    assert line_rules.line_fault("An ordinary sentence, with a | in it.") is None


def test_targets_share_what_full_sources_leave():
    targets = source_mix.source_targets({"b": 100, "a": 10, None: 50, "c": 0}, (5, 2, 1), 3)
    assert targets["a"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(160)
    assert targets["b"] / targets[None] == pytest.approx(2 / 5)
    assert source_mix.source_targets({}, (1,), 3) == {}


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)], "doc_id long, text string, source string")
    rows = source_mix.mix(docs).collect()
    assert len(rows) == 1500 and sorted(rows) == sorted(source_mix.mix(docs).collect())
    taken = Counter()
    for row in rows:
        taken[row.doc.source, row.target] += row.taken
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3 and row.size == len(row.doc.text.split())
    assert all(abs(words - target) <= 5 for (_, target), words in taken.items())
    assert source_mix.mix(odd_docs).count() == odd_docs.count() and source_mix.mix(no_docs).count() == 0


@pytest.mark.parametrize("job", [jobs.main_texts, jobs.archived_pages, jobs.token_digests, jobs.texts_without_repeats, jobs.similar_documents,
                                 jobs.toxicity_scores, jobs.mixed_sources, jobs.quality_scores, jobs.quality_verdicts])
def test_jobs_return_a_row_for_each_row(spark, odd_dir, job):
    table = "pages" if job in (jobs.main_texts, jobs.archived_pages) else "documents"
    assert job(spark, odd_dir).count() == jobs.read(spark, odd_dir, table).count()


def test_windows_are_counted_by_the_hash_they_are_compared_by():
    texts = [" ".join(f"w{i % 90}" for i in range(n)) + "\nend" for n in (0, 20, 70, 400)]
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4], "text_hash": [5, 6, 7, 8], "text": texts})
    counted = [a for part in line_dedup._hashes([batch]) for a in part.column("a").to_pylist()]
    assert counted and counted == [a for part in line_dedup._windows([batch]) for a in part.column("a").to_pylist()]
