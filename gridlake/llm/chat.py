"""Format conversations for training from a declarative template.

Every turn becomes three segments: an opening marker that names the role, the text, and a
closing marker. Only the texts of the template's learned roles carry the loss flag. Texts and
roles are escaped, so no text can imitate a marker and the formatted string can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Which roles may follow which ("" is the start), and whose texts are learned."""

    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)


OPEN, NAMED, CLOSE = "<|", " |>", "<|end|>"
BROKEN = "?"


def escape(text: Column) -> Column:
    """Put a backslash into whatever could be read as part of a marker."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id``: ``valid_order``, ``segments`` (text, loss) and ``formatted``.

    Turns stand in the order of ``turn``, then role and text; nulls first. A null role or text
    counts as the empty one. ``valid_order`` says whether the roles follow the template's
    transitions; a conversation that breaks them is formatted all the same. Repeated rows are
    turns like any other, and a null ``conv_id`` is a conversation of its own. Only the four
    columns of a conversation are read.
    """
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    moves = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    state = F.aggregate("turns", F.lit(""), lambda at, turn: F.when(
        F.array_contains(moves, F.concat(at, F.lit(">"), turn["role"])), turn["role"]).otherwise(F.lit(BROKEN)))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(NAMED)), F.lit(False)),
        segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
        segment(F.lit(CLOSE), F.lit(False)))))
    formatted = turns.select("conv_id", (state != BROKEN).alias("valid_order"), segments.alias("segments"))
    return formatted.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    pieces = F.filter(F.split(formatted, r"<\|"), lambda piece: F.contains(piece, F.lit(NAMED)))
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, NAMED, 1)).alias("role"),
        unescape(F.substr(piece, F.instr(piece, NAMED) + F.lit(len(NAMED)))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, joined in order."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: unescape(s["text"])), "")
