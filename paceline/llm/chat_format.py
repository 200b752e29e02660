"""Chat conversations as training text with a loss mask.

A declarative template names the markers around a turn, the roles whose text is
learned, and which role may follow which.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, learned roles and turn order of a chat format.

    Every marker starts with ``<|``.  ``follows`` maps each state, the last role
    seen or ``start``, to the roles that may come next; a conversation may end
    after any role in ``final``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Keep markers out of a text: one backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def in_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over an array of roles: does it accept the conversation?"""
    moves = F.create_map(*[x for state, after in template.follows.items() for x in (F.lit(state), F.array(*map(F.lit, after)))])
    broken = F.lit("")  # no role leads out of this state
    last = F.aggregate(
        roles, F.lit("start"),
        lambda state, role: F.when(F.coalesce(F.array_contains(F.element_at(moves, state), role), F.lit(False)), role).otherwise(broken),
    )
    return last.isin(*template.final)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are ordered
    by turn, then role and text, nulls first.  ``segments`` is an array of
    (``text``, ``loss``) whose texts, joined, are the training text; loss is set
    on the texts of learned roles alone, not on markers.  Null roles and texts
    count as empty.  A conversation whose turns break the template's order is
    formatted all the same and has ``in_order`` false.  Rows without ``conv_id``
    form one conversation.  Other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn_segments(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), escape(t["role"]), F.lit(template.role_end))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    return ordered.select(
        "conv_id",
        in_order(F.transform("turns", lambda t: t["role"]), template).alias("in_order"),
        F.flatten(F.transform("turns", turn_segments)).alias("segments"),
    )


def read_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``formatted``, ``turns`` (role, text) and ``learned``.

    ``turns`` is parsed from the joined training text alone; ``learned`` is the
    text under the loss mask, without escapes.
    """
    joined = chats.select(
        "conv_id", "in_order",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )

    def parsed(piece: Column) -> Column:
        # Escaped texts hold no marker, so the first role_end closes the role.
        opened = F.split(piece, _literal(template.role_end), 2)
        role = F.substring(opened[0], len(template.turn_start) + 1, 2**31 - 1)
        return F.struct(unescape(role).alias("role"), unescape(opened[1]).alias("text"))

    pieces = F.split("formatted", _literal(template.turn_end))
    return joined.withColumn("turns", F.transform(F.slice(pieces, 1, F.size(pieces) - 1), parsed))


def _literal(marker: str) -> str:
    """A pattern that matches the marker as it is written."""
    return "".join(f"\\{c}" if not c.isalnum() else c for c in marker)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back, and sum each up in lengths and digests.

    Two copies of a conversation, or its state before and after storage, can be
    compared by ``turns_sha256`` (role and text of every turn) and
    ``loss_sha256`` (the learned text) without keeping the text.  Lengths count
    code points.
    """
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(turns, template), template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
