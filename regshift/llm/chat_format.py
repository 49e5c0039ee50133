"""Chat formatting: conversations as training text, with the parts to learn marked.

A ``ChatTemplate`` declares how the turns of each role are marked, which of them a model learns,
and which role may speak when: a finite-state machine that reads the roles in order. Its control
strings can't be forged: where a text holds one, a backslash goes into it, and comes out on reading
back. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TurnMarks:
    """What stands before and after a role's texts, and whether a model learns them."""

    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``moves`` maps (state, role) to the next state, from state ``start``; roles without marks of their own are named between ``named``."""

    marks: dict[str, TurnMarks]
    moves: dict[tuple[str, str], str]
    named: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    unnamed_end: str = "[END]"
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        """Refuse marks that could run into each other or into the texts around them."""
        ends = [m.after for m in self.marks.values()] + [self.unnamed_end]
        controls = sorted({*self.named, *ends, *(m.before for m in self.marks.values())} - {""})
        heads = "".join({c[0] for c in controls}) + "\\"
        if len(set(ends)) < len(ends) or "" in ends or any(len(c) < 2 or set(c[1:]) & set(heads) for c in controls) \
                or any(a != b and b.startswith(a) for a in controls for b in controls):
            raise ValueError("each role needs an end of its own, and no mark may begin inside or with another")
        object.__setattr__(self, "controls", tuple(controls))


#: Instructions in brackets, answers up to an end mark.
INSTRUCTIONS = ChatTemplate(
    marks={
        "system": TurnMarks("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": TurnMarks("[INST]", "[/INST]"),
        "assistant": TurnMarks("", "</s>", learned=True),
    },
    moves={("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
           ("asked", "assistant"): "answered", ("answered", "user"): "asked"},
)


def _any_of(texts: Iterable[str]) -> str:
    return "|".join(re.sub(r"([^\w/ ])", r"\\\1", text) for text in texts)


def _tails(template: ChatTemplate) -> dict[str, str]:
    """For each first character of a control string: backslashes, then the rest of one that begins so."""
    return {head: rf"\\*(?:{_any_of(c[1:] for c in template.controls if c[0] == head)})" for head in sorted({c[0] for c in template.controls})}


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` with one more backslash after the first character of everything that is, or once was, a control string."""
    return F.regexp_replace(text, "|".join(f"(?<={_any_of(head)})(?={tail})" for head, tail in _tails(template).items()), r"\\")


def unescaped(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, "|".join(rf"(?<={_any_of(head)})\\(?={tail})" for head, tail in _tails(template).items()), "")


def _lookup(pairs: dict, key: Column) -> Column:
    return F.try_element_at(F.create_map(*(F.lit(x) for x in chain.from_iterable(pairs.items()))), key)


def _first_misplaced(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine; the number of the first turn it has no move for, which leaves its state as it is."""
    moves = {f"{state} {role}": then for (state, role), then in template.moves.items()}

    def read(seen: Column, turn: Column) -> Column:
        then = _lookup(moves, F.concat(seen["state"], F.lit(" "), turn["role"]))
        return F.struct(F.coalesce(then, seen["state"]).alias("state"), (seen["n"] + 1).alias("n"),
                        F.coalesce(seen["misplaced"], F.when(then.isNull(), seen["n"] + 1)).alias("misplaced"))

    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("misplaced"))
    return F.aggregate(turns, start, read)["misplaced"]


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """The pieces of text that one turn becomes."""
    def segment(text: Column | str, learned: Column | bool = False) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(learned).alias("learned"))

    before, after, learned = ({role: getattr(m, part) for role, m in template.marks.items()} for part in ("before", "after", "learned"))
    name = F.concat(F.lit(template.named[0]), escaped(turn["role"], template), F.lit(template.named[1]))
    return F.array(segment(F.coalesce(_lookup(before, turn["role"]), name)),
                   segment(escaped(turn["text"], template), F.coalesce(_lookup(learned, turn["role"]), F.lit(False))),
                   segment(F.coalesce(_lookup(after, turn["role"]), F.lit(template.unnamed_end))))


def format_chats(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """(conv_id, segments, formatted, misplaced): one row for each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns. ``segments`` are the pieces of the
    formatted text in order, as (text, learned), empty ones left out; ``formatted`` is all of them in one.
    ``misplaced`` is the number, from 1, of the first turn whose role was not due, else null; such conversations
    are formatted like any other.

    Turns are ordered by number, nulls first; equal numbers by role, then text. A null role or text counts as
    empty, repeated rows are turns of their own, and rows without ``conv_id`` are one conversation. A
    conversation becomes one text, so its turns must fit into a task's memory.
    """
    turn = F.struct(F.col("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.filter(F.flatten(F.transform("turns", lambda t: _segments(t, template))), lambda s: s["text"] != "")
    return turns.select("conv_id", segments.alias("segments"), _first_misplaced(F.col("turns"), template).alias("misplaced")) \
        .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "misplaced")


def read_chats(formatted: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The turns of a formatted text, as an array of (role, text): the inverse of ``format_chats``."""
    name = f"{_any_of(template.named[:1])}(.*?){_any_of(template.named[1:])}"
    starts = _any_of(m.before for m in template.marks.values() if m.before)
    ends = {m.after: role for role, m in template.marks.items()}
    one_turn = f"(?s)(?:{name}|{starts}|)(.*?)({_any_of([*ends, template.unnamed_end])})"
    names, texts, closed = (F.regexp_extract_all(formatted, F.lit(one_turn), F.lit(i)) for i in (1, 2, 3))
    return F.transform(F.arrays_zip(names.alias("name"), texts.alias("text"), closed.alias("end")), lambda t: F.struct(
        F.coalesce(_lookup(ends, t["end"]), unescaped(t["name"], template)).alias("role"), unescaped(t["text"], template).alias("text")))


def learned_text(segments: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """All text that a model learns, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"], template)), "")


def chat_digests(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Digests of each conversation's turns and of what is learned, both read back from the formatted text."""
    chats = format_chats(conversations, template).select(
        "conv_id", "formatted", "misplaced", read_chats(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments"), template).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "misplaced")
