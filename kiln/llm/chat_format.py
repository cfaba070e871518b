r"""Render conversations with a chat template that is a black box, and find each turn in the output.

A template is any function from a list of turns ``(role, text)`` to a string.  Every
prefix of a conversation is rendered: first turn, first two turns, and so on.  What
an output adds to the one before is the new turn's span.  When a template changes earlier
output instead of adding to it, the conversation is marked as rewritten, and its spans
start where the two outputs first differ.

The built-in template puts ``<|im_start|>role\n`` before and ``<|im_end|>\n`` after each
text.  A backslash before the bar of a control string inside a text (and one more where
backslashes are already there) keeps texts from ending a turn; :func:`unescape` takes it away again.

Any turn may change what a template makes of all others, so prefixes are whole: the work grows with the
square of a conversation's length, and one conversation at a time is held in memory.  The built-in template
looks at each turn alone; its prefixes start at most ``CONTEXT_TURNS`` turns back, and its turns stream through.

Null texts count as empty and null roles as the empty role.  Turns are ordered by ``turn``, nulls
first, then by role and text; repeated rows are turns of their own.  Rows with a null
``conv_id`` form one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln import session

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")
CONTEXT_TURNS = 64
SCHEMA = (
    "conv_id {id}, turn_number long, role string, piece string, start long,"
    " text_start int, text_end int, in_loss boolean, rewritten boolean"
)


def escape(text: str) -> str:
    """``text`` without control strings; reversible."""
    return _CONTROL.sub(r"<\\\1|\2|>", text) if "|>" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The built-in template."""
    return "".join(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def _first_difference(a: str, b: str) -> int:
    """Where the texts part.  Long pieces are compared first, as single characters take far more time."""
    at, end = 0, min(len(a), len(b))
    for size in (4096, 256, 16, 1):
        while at < end and a[at : at + size] == b[at : at + size]:
            at += size
    return min(at, end)


def render_turn(before: Sequence[Turn], turn: Turn, template: Template) -> tuple[str, int, int, bool]:
    """What ``turn`` adds to the output, its text's span in that, and whether earlier output changed.

    Where the text starts shows by rendering the turn with two other texts.
    """
    old, new = template(before), template([*before, turn])
    rewritten = not new.startswith(old)
    start = _first_difference(old, new) if rewritten else len(old)
    one, other = (template([*before, (turn[0], probe)]) for probe in "xy")
    text_start = _first_difference(one, other)
    text_end = len(new) - (len(one) - text_start - 1)
    return new[start:], text_start - start, text_end - start, rewritten


def _rendered(template: Template, loss_role: str, context_turns: int | None):
    """Renders each turn after the last ``context_turns`` before it, or after all of them."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, context, number, at = object(), [], 0, 0
        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame["conv_id"].astype(object), frame["role"], frame["text"]):
                conv_id = None if pd.isna(conv_id) else conv_id
                if conv_id != current:
                    current, context, number, at = conv_id, [], 0, len(template([]))
                turn = (role or "", text or "")
                piece, text_start, text_end, rewritten = render_turn(context, turn, template)
                rows.append((conv_id, number, turn[0], piece, at, text_start, text_end, turn[0] == loss_role, rewritten))
                context.append(turn)
                if context_turns is not None:
                    del context[:-context_turns]
                number += 1
                at += len(piece)
            names = "conv_id turn_number role piece start text_start text_end in_loss rewritten".split()
            yield pd.DataFrame(rows, columns=names)

    return run


def format_conversations(conversations: DataFrame, template: Template = marked_turns, loss_role: str = "assistant") -> DataFrame:
    """A row per turn, in order within each conversation.

    ``piece`` is what the turn adds to the output from character ``start`` on; its text lies between
    ``text_start`` and ``text_end`` of the piece, and counts for the loss where ``in_loss``.
    """
    session.ship_library(conversations.sparkSession)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    context_turns = CONTEXT_TURNS if template is marked_turns else None
    return ordered.mapInPandas(_rendered(template, loss_role, context_turns), SCHEMA.format(id=id_type))


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads marked turns back and sums up each conversation; turns arrive in order."""
    names = "conv_id n_turns turns_sha256 loss_chars loss_sha256 formatted_chars".split()
    current = None
    for frame in frames:
        rows = []
        for r in frame.itertuples(index=False):
            if r.turn_number == 0:
                if current:
                    rows.append(_closed(current))
                current = [r.conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role = unescape(r.piece[len("<|im_start|>") : r.text_start - 1])
            text = unescape(r.piece[r.text_start : r.text_end])
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            if r.in_loss:
                current[3] += len(text)
                current[4].update(text.encode())
            current[5] += len(r.piece)
        yield pd.DataFrame(rows, columns=names)
    if current:
        yield pd.DataFrame([_closed(current)], columns=names)


def _closed(c: list) -> tuple:
    return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation: turns and loss text read back from the formatted output, as sizes and digests."""
    turns = format_conversations(conversations)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return turns.mapInPandas(_digests, schema)
