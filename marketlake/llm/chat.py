"""Chat formatting: from conversation turns to marked-up text with loss flags.

A template names the control strings, the roles whose text is learned, and the
allowed order of roles. A finite-state machine walks the roles of each
conversation; every turn becomes three text segments, of which only the text of
a learned role carries the loss flag.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings and rules of a chat format.

    Both marks start with ``<|``. A text that holds ``<|`` itself gets a
    backslash between the two characters, and one that already has backslashes
    there gets one more, so marks are unmistakable and texts can be restored.
    """

    opening: str = "<|turn|>"
    closing: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    after: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, restored by :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def in_order(roles: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Whether the state machine accepts the array ``roles``; state "-" is the trap."""
    steps = F.array(*[F.lit(f"{a}>{b}") for a, following in template.after.items() for b in following])
    walk = F.aggregate(
        roles,
        F.lit(""),
        lambda state, role: F.when(F.array_contains(steps, F.concat(state, F.lit(">"), role)), role).otherwise("-"),
    )
    return walk.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``in_order`` (the verdict on the order of roles),
    ``segments`` (array of ``text`` and ``loss``) and ``formatted``, the
    segments joined. Turns are sorted by ``turn``, ties by role and text; null
    roles and texts count as empty, repeated rows as turns of their own.
    Conversations out of order are formatted all the same. A null ``conv_id``
    is a conversation too, other columns are ignored, and an empty table gives
    no rows. A conversation becomes one text, so it must fit into one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.opening), escape(_escape_role(t.role)), F.lit("\n")), F.lit(False)),
                segment(escape(t.text), t.role.isin(*template.learned)),
                segment(F.lit(template.closing + "\n"), F.lit(False)),
            ),
        )
    )
    return grouped.select("conv_id", in_order(F.col("turns.role"), template).alias("in_order"), segments.alias("segments")).select(
        "*", F.array_join("segments.text", "").alias("formatted")
    )


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Turns (``role``, ``text``) read back from a formatted conversation."""
    parts = F.split(formatted, rf"\Q{template.opening}\E")
    return F.transform(
        F.slice(parts, F.lit(2), F.size(parts)),
        lambda part: F.struct(
            _unescape_role(unescape(F.substring_index(part, "\n", 1))).alias("role"),
            unescape(
                F.substring(part, F.instr(part, "\n") + 1, F.length(part) - F.instr(part, "\n") - len(template.closing) - 1)
            ).alias("text"),
        ),
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Digests of what :func:`format_conversations` wrote, read back from its output.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_chars`` and ``loss_sha256`` cover all text under the loss
    flag, joined without separators.
    """
    texts = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    read = formatted.select("conv_id", "in_order", read_turns(F.col("formatted"), template).alias("turns"), F.array_join(texts, "").alias("loss"), F.length("formatted").alias("chars"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
        "in_order",
    )
