"""Conversations as training text: turns in a template, with loss flags for each segment.

Everything is DataFrame expressions. A finite-state machine over the roles says whether
the turns come in a valid order. Marks of the template inside texts are escaped, so the
turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before``, the role's label, ``between``, the text, ``after``.

    ``labels`` name the roles; any other role stands for itself behind a backslash.
    ``learned`` roles have their texts under the loss. ``order`` has the states that may
    follow each state; a state is the role of the turn before, ``""`` at the start.
    ``final`` are the roles that may come last.
    """

    before: str = "### "
    between: str = ": "
    after: str = "</turn>\n"
    labels: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = [self.before, self.between, self.after]
        if any(not m.strip() or "\\" in m for m in marks):
            raise ValueError("marks are not blank and have no backslash")

    def escape(self, text: Column, *more: str) -> Column:
        """A backslash after each backslash and after the first character of each mark."""
        marks = [f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in (self.before.strip(), self.after.strip(), *more)]
        return F.regexp_replace(text, "|".join(["\\\\", *marks]), "$0\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _lookup(pairs: dict[str, str], key: Column) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in pairs.items() for x in pair)), key)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss), formatted, valid.

    ``formatted`` is the segments' texts joined. ``valid`` tells whether the template
    allows the order of roles; other conversations are formatted all the same. Turns are
    ordered by ``turn``, equal ones by role and text, and repeated rows are turns of
    their own. Null roles and texts count as empty, null turns come first, and rows
    without a conversation id make up one conversation. An empty table stays empty.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def segments(t: Column) -> Column:
        label = F.coalesce(_lookup(template.labels, t["role"]), F.concat(F.lit("\\"), template.escape(t["role"], template.between)))
        part = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.before), label, F.lit(template.between)), F.lit(False)),
            part(template.escape(t["text"]), t["role"].isin(*template.learned)),
            part(F.lit(template.after), F.lit(False)))

    steps = {f"{state}\n{following}": following for state, after in template.order.items() for following in after}
    last = F.aggregate("turns", F.lit(""), lambda state, t: F.coalesce(_lookup(steps, F.concat(state, F.lit("\n"), t["role"])), F.lit("\n")))
    return (chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), last.isin(*template.final).alias("valid"))
            .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "valid"))


def read_chats(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    roles = {label: role for role, label in template.labels.items()}
    body = F.split(formatted, re.escape(template.after))

    def turn(piece: Column) -> Column:
        piece = F.substring(piece, len(template.before) + 1, 2**31 - 1)
        at = F.instr(piece, template.between)
        label = F.substring(piece, F.lit(1), at - 1)
        role = F.coalesce(_lookup(roles, label), unescape(F.substring(label, 2, 2**31 - 1)))
        return F.struct(role.alias("role"), unescape(F.substring(piece, at + len(template.between), F.lit(2**31 - 1))).alias("text"))

    return F.transform(F.slice(body, 1, F.size(body) - 1), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
