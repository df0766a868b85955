"""Format conversations as training text with a loss mask.

A template declares which role may follow which and where the loss applies. The roles form a
finite-state machine: its state is the role of the last turn. Each turn becomes text segments, each
with a flag that says whether the model learns from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""  # the state before the first turn


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written ``<|role|>``, a newline, the text, ``<|end|>`` and a newline.

    ``follows`` lists, for each state, the roles that may come next; ``final`` are the roles a
    conversation may end with; the loss applies to the texts of the roles in ``learned``.
    """
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("user", "assistant")
    learned: tuple[str, ...] = ("assistant",)


def escape(text: Column | str) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|``..., so no text holds a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate(), block: int = 1_000) -> DataFrame:
    """One row per row of ``turns`` (conv_id, turn, role, text): ``conv_id``, ``position`` (sorts the
    turns of a conversation), ``allowed`` (may this role come here?) and ``segments``, an array of
    (text, loss).

    Turns are ordered by ``turn`` (nulls last), then role and text, so ties and repeated rows have
    a fixed order. A null text is empty, a null role is the role ``""``; role names are
    URL-encoded in markers. The turn before is looked up within blocks of ``block`` turn numbers,
    and across their borders from one row per block, so a very long conversation is not one task's work.
    """
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / block), F.lit(1 << 62)).alias("block"), role.alias("role"),
        F.struct(F.col("turn").isNull().alias("last"), "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("position"))
    ends = (rows.groupBy("conv_id", "block").agg(F.max("position").alias("position")))
    before = F.lag("position.role").over(Window.partitionBy("conv_id").orderBy("block"))
    borders = ends.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), before.alias("earlier"))
    previous = F.coalesce(F.lag("role").over(Window.partitionBy("conv_id", "block").orderBy("position")), "earlier", F.lit(START))
    steps = [F.struct(F.lit(state).alias("state"), F.lit(then).alias("role"))
             for state, following in template.follows.items() for then in following]
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return (rows.join(borders, F.expr("conv_id <=> c AND block = b"))
            .select("conv_id", "position",
                    F.array_contains(F.array(*steps), F.struct(previous.alias("state"), F.col("role").alias("role"))).alias("allowed"),
                    F.array(part(F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n")), F.lit(False)),
                            part(escape("position.text"), F.col("role").isin(*template.learned)),
                            part(F.lit("<|end|>\n"), F.lit(False))).alias("segments")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid`` (every turn allowed, and a final role last)
    and ``segments``, those of ``format_turns`` in order. Invalid conversations are formatted too.

    This is the form a trainer reads one example from; a row holds a whole conversation.
    """
    parts = format_turns(turns, template).groupBy("conv_id").agg(
        F.bool_and("allowed").alias("allowed"), F.max("position").alias("end"),
        F.array_sort(F.collect_list(F.struct("position", "segments"))).alias("turns"))
    return parts.select("conv_id", (F.col("allowed") & F.col("end.role").isin(*template.final)).alias("valid"),
                        F.flatten(F.col("turns.segments")).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The text a model is trained on."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column | str) -> Column:
    """Read formatted text back: an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<\|([^|]*)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|[^|]*\|>\n", "")).alias("text")))
