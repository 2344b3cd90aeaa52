"""Chat transcripts as training text, with a loss flag on every segment.

A template states, as data, the markers around a turn, the roles that are
trained on and which role may follow which. The order rules form a
finite-state machine whose state is the last role seen, so a turn is checked
against its predecessor only and a long conversation needs no single task's
memory for it. Control strings inside texts are escaped reversibly: a
backslash goes between the ``<`` and ``|`` that begin every marker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers begin with ``<|``; no other part of the output contains it."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: Roles that may follow a role; "" is the state before the first turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Roles a conversation may end with.
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Add a backslash to each ``<``, backslashes, ``|``, so that no marker remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for raw, coded in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(raw), F.lit(coded))
    return role


def _unescape_role(role: Column) -> Column:
    for raw, coded in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(coded), F.lit(raw))
    return role


def format_turns(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per turn: conv_id, turn, role, text, in_order, segments (array of text and loss).

    Takes conv_id, turn, role and text. Null texts and roles count as empty;
    an empty or unknown role is never in order, and the rules go on from the
    next turn. Turns with the same number are ordered by role and text.
    """
    template = template or ChatTemplate()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    before = F.coalesce(F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")), F.lit(""))
    rules = [(before == state) & F.col("role").isin(*roles) for state, roles in template.follows.items()]
    in_order = F.lit(False)
    for rule in rules:
        in_order = in_order | rule
    loss = F.col("role").isin(*template.trained)
    part = lambda text, flag: F.struct(text.alias("text"), flag.alias("loss"))
    return rows.select("*", in_order.alias("in_order"), F.array(
        part(F.concat(F.lit(template.opening), _escape_role(F.col("role")), F.lit("\n")), F.lit(False)),
        part(escape(F.col("text")), loss),
        part(F.lit(template.closing), F.lit(False))).alias("segments"))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, segments, formatted (the joined text), valid.

    ``valid`` says that every turn is in order and the last role may end a
    conversation; others are formatted all the same, for the caller to judge.
    An empty table gives an empty result.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", "role", "text", "in_order", "segments")
    return (
        format_turns(turns, template).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.flatten("turns.segments").alias("segments"),
                (F.forall("turns", lambda t: t["in_order"])
                 & F.element_at("turns", -1)["role"].isin(*template.final)).alias("valid"))
        .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid")
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (array of role and text) that a formatted conversation was made from."""
    template = template or ChatTemplate()
    pieces = F.split(formatted, r"\Q" + template.closing + r"\E", -1)
    bodies = F.transform(F.slice(pieces, 1, F.size(pieces) - 1),
                         lambda p: F.substr(p, F.lit(len(template.opening) + 1)))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        return F.struct(_unescape_role(role).alias("role"),
                        unescape(F.substr(body, F.length(role) + 2)).alias("text"))

    return F.transform(bodies, turn)


def read_loss_texts(segments: Column) -> Column:
    """The texts under the loss flag, unescaped, in order."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))
