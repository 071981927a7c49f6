"""Chat formatting: turns become text segments with loss flags, by a declarative template.

A finite-state machine over the roles says whether a conversation's turns come
in a valid order. Every conversation is formatted, valid or not, so that the
caller decides what to do with the others.

Inside a text, any control string of this or another common template gets a
backslash after its first character (``</s>`` becomes ``<\\/s>``, and what
already has backslashes there one more). So a marker in the output is always
the template's own, other text is left as it is, and the escape can be undone.

Turns are ordered by ``turn``; equal turns by role and text. A null role or text
counts as empty; an unknown role is formatted and makes the order invalid. A
conversation must fit a row: its turns are gathered into one array.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.columns import computed


@dataclass(frozen=True)
class Template:
    """Markers, the roles whose text is trained on, and the moves of the role machine."""

    header: str = "<|turn|>"  # then the role and a line break
    footer: str = "<|end|>"  # then a line break
    trained: tuple[str, ...] = ("assistant",)
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )
    final: tuple[str, ...] = ("assistant",)


#: What follows the first character of a control string: this template's markers, then those of other templates.
CONTROL = r"(?:\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
_PLAIN, _ESCAPED = rf"([<\[])(\\*{CONTROL})", rf"([<\[])\\(\\*{CONTROL})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def formatted(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id, valid_order, segments``.

    ``segments`` is an array of ``(text, loss)``; joined, the texts are the
    training text, and ``loss`` marks those to be learnt.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    convs = computed(conversations.groupBy("conv_id").agg(F.collect_list(turn).alias("t")), turns=F.sort_array("t"))
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state} {role}", to)])
    step = lambda state, t: F.coalesce(F.try_element_at(moves, F.concat_ws(" ", state, t["role"])), F.lit("invalid"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return convs.select(
        "conv_id",
        F.aggregate("turns", F.lit("start"), step).isin(*template.final).alias("valid_order"),
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    segment(F.concat(F.lit(template.header), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
                    segment(escape(t["text"]), t["role"].isin(*template.trained)),
                    segment(F.lit(template.footer + "\n"), F.lit(False)),
                ),
            )
        ).alias("segments"),
    )


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed(text: Column, template: Template = Template()) -> Column:
    """The turns, as ``(role, text)``, of a training text made by :func:`formatted`."""
    end = template.footer + "\n"
    blocks = F.split(text, rf"\Q{end}\E")
    body = lambda b: F.substring(b, F.lit(len(template.header) + 1), F.length(b))
    return F.transform(
        F.slice(blocks, F.lit(1), F.size(blocks) - 1),
        lambda b: F.struct(
            F.url_decode(F.substring_index(body(b), "\n", 1)).alias("role"),
            unescape(F.substring(b, F.locate("\n", b) + 1, F.length(b))).alias("text"),
        ),
    )


def round_trip_report(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests per conversation, read back from the formatted text and its loss flags."""
    out = computed(formatted(conversations, template), text=training_text(F.col("segments")))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    out = computed(out, turns=parsed(F.col("text"), template), learnt=F.array_join(learnt, ""))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid_order",
    )
