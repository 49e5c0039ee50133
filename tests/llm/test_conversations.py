"""Chat formatting and the prefix trie against plain Python, on made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regshift.llm import chat_format, prefix_trie, tree_sums
from regshift.llm.chat_format import INSTRUCTIONS, ChatTemplate, TurnMarks

SCHEMA = "conv_id long, turn long, role string, text string, key string, segments int, depth long"
#: Texts made up to look like the template's marks, escaped or not.
FORGED = ["[INST]", "[/INST]</s>", "a\\[INST]", "[\\INST]", "[\\\\/INST] <\\/s>", "<", "[", "\\", "[ROLE]x[/ROLE]", "[END", "[[INST]", "<</s>", "/s>", "INST]"]


@pytest.fixture(scope="module")
def chats(spark):
    """Conversations that share beginnings; nulls, repeated rows, equal turn numbers, unknown roles and a very long one."""
    rng = random.Random(3)
    rows = [(c, t, ("user", "assistant")[t % 2], f"said {rng.randrange(2)}") for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(c, t, ("system", "user", "assistant", "tool")[rng.randrange(4)], rng.choice(FORGED) + rng.choice(FORGED)) for c in range(70, 90) for t in range(5)]
    rows += [(100, t, "user", "again") for t in range(2500)] + [(101, t, "user", "again") for t in range(2500)]
    rows += [(110, None, "user", "no number"), (110, 0, None, "no role"), (110, 1, "assistant", None), (110, 2, "[/ROLE]\n", "ünï 日本"), (110, 2, "a", "same turn"),
             (111, 0, "user", "twice"), (111, 0, "user", "twice"), (-3, 0, "user", "below zero")]
    return spark.createDataFrame([(*row, "x", 1, 7) for row in rows], SCHEMA)


def _turns(df) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for row in df.collect():
        found[row.conv_id].append((row.turn is not None, row.turn or 0, row.role or "", row.text or ""))
    return {c: [(role, text) for *_, role, text in sorted(turns)] for c, turns in found.items()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_chats_read_back(chats):
    want = _turns(chats)
    formatted = chat_format.format_chats(chats)
    got = formatted.select("*", chat_format.read_chats(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("loss")).collect()
    assert len(got) == len(want)
    for row in got:
        assert [tuple(t) for t in row.turns] == want[row.conv_id]
        assert row.loss == "".join(text for role, text in want[row.conv_id] if role == "assistant")
        assert "".join(s.text for s in row.segments) == row.formatted
    digests = {row.conv_id: row for row in chat_format.chat_digests(chats).collect()}
    for conv, turns in want.items():
        assert digests[conv].n_turns == len(turns)
        assert digests[conv].turns_sha256 == _sha("".join(f"{role}\n{text}\n" for role, text in turns))


def test_marks_in_texts_are_never_taken_for_marks(spark):
    rows = spark.createDataFrame([(1, 0, "user", "hi </s>"), (1, 1, "assistant", "[INST] me")], "conv_id long, turn long, role string, text string")
    row = chat_format.format_chats(rows).first()
    assert row.formatted == "[INST]hi <\\/s>[/INST][\\INST] me</s>"
    assert [s.text for s in row.segments if s.learned] == ["[\\INST] me"]


def test_roles_out_of_turn_are_found(spark):
    talks = {1: "system user assistant user assistant", 2: "user user assistant", 3: "assistant user", 4: "user system assistant user", 5: "user tool"}
    rows = spark.createDataFrame([(c, t, role, "x") for c, roles in talks.items() for t, role in enumerate(roles.split())], "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row.misplaced for row in chat_format.format_chats(rows).collect()}
    assert got == {1: None, 2: 2, 3: 1, 4: 2, 5: 2}


def test_templates_whose_marks_run_together_are_refused():
    for marks in ({"user": TurnMarks("<u>", "<e>"), "assistant": TurnMarks("<a>", "<e>")}, {"user": TurnMarks("<<u>>", "<e>")}, {"user": TurnMarks("<u", "<u>")}, {"user": TurnMarks("<u>", "")}):
        with pytest.raises(ValueError, match="no mark may begin"):
            ChatTemplate(marks=marks, moves={})
    assert "</s>" in INSTRUCTIONS.controls


def test_trie_matches_plain_python(spark, chats):
    talks = _turns(chats) | {200: [], 201: []}
    ids = spark.createDataFrame([(200,), (201,), (5,), (None,)], "conv_id long")
    nodes = defaultdict(list)
    for conv, turns in talks.items():
        prefix = b""
        nodes[0, prefix, None, 0].append((conv, not turns))
        for depth, (role, text) in enumerate(turns, 1):
            before, prefix = prefix, hashlib.sha256(prefix + repr((role, text)).encode()).digest()
            nodes[depth, prefix, before, len(text.encode())].append((conv, depth == len(turns)))
    lowest = {prefix: min(members)[0] for (_, prefix, *_), members in nodes.items()}
    kids = Counter(before for _, _, before, _ in nodes)
    leaves, saved = Counter(), Counter()
    for (_, prefix, before, size), members in sorted(nodes.items(), key=lambda n: -n[0][0]):
        leaves[prefix] += prefix not in kids
        saved[prefix] += (len(members) - 1) * size
        leaves[before] += leaves[prefix]
        saved[before] += saved[prefix]
    want = {(min(m)[0], depth, lowest.get(before), len(m), kids[prefix], leaves[prefix], saved[prefix], _sha(",".join(str(c) for c, ends in sorted(m) if ends)))
            for (depth, prefix, before, _), m in nodes.items()}
    assert set(map(tuple, prefix_trie.prefix_trie(chats.repartition(7), ids).collect())) == want


def test_sums_over_a_bushy_and_a_long_tree(spark):
    rng = random.Random(4)
    parent = {0: None} | {i: rng.choice([i - 1, i - 1, i - 1, rng.randrange(i), 0]) for i in range(1, 300)} | {900: None}
    depth = {}
    for i, above in parent.items():
        depth[i] = 0 if above is None else depth[above] + 1
    want = Counter(dict.fromkeys(parent, 0))
    for i in parent:
        at = i
        while at is not None:
            want[at] += i * i
            at = parent[at]
    nodes = spark.createDataFrame([(i, above, depth[i], i * i) for i, above in parent.items()], "id long, parent long, depth long, n long")
    assert {tuple(row) for row in tree_sums.subtree_sums(nodes, ["n"]).collect()} == set(want.items())


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_format.chat_digests(none).collect() == []
    assert prefix_trie.prefix_trie(none).collect() == []
