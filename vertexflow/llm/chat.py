"""Chat conversations as training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of turns. Every turn becomes
three segments: its header, its text and its end mark, each with a flag that says
whether a model is trained on it. Control strings inside texts are escaped, so the
formatted text can always be taken apart again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which are learned, and which role may follow which.

    ``escapes`` maps each control string to a code; the backslash that begins every
    code comes first and has a code of its own.
    """

    header_start: str = "### "
    header_end: str = ": "
    turn_end: str = "</turn>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    escapes: dict[str, str] = field(
        default_factory=lambda: {"\\": "\\b", "### ": "\\h", "</turn>": "\\e", ": ": "\\c"}
    )
    #: state -> role -> next state; a conversation is complete in a state of ``final``
    transitions: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: tuple[str, ...] = ("answered",)


TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = TEMPLATE, header: bool = False) -> Column:
    """``text`` without control strings. The header's end mark only matters in a ``header``."""
    for mark, code in template.escapes.items():
        if header or mark != template.header_end:
            text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The inverse of ``escape``."""
    for mark, code in reversed(template.escapes.items()):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """The state in which the roles leave the machine; null once a role is out of turn."""
    edges = {f"{state}>{role}": after for state, moves in template.transitions.items() for role, after in moves.items()}
    table = F.create_map(*[F.lit(x) for edge in edges.items() for x in edge])
    return F.aggregate(roles, F.lit("start"), lambda state, role: F.try_element_at(table, F.concat(state, F.lit(">"), role)))


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``valid`` (the roles follow the template's order and end in a
    final state), ``segments`` (an array of ``text`` and ``loss``) and ``formatted`` (the
    segments joined). Turns are ordered by ``turn``, ties by role and text; repeated rows
    are repeated turns. A null text is empty, a null role is an empty role and never in turn.
    Conversations out of order are formatted all the same. A conversation is one training
    text and is put together in one task.
    """
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(t: Column) -> Column:
        header = F.concat(F.lit(template.header_start), escape(t["role"], template, header=True), F.lit(template.header_end))
        return F.array(
            segment(header, F.lit(False)),
            segment(escape(t["text"], template), t["role"].isin(*template.learned_roles)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    state = _final_state(F.col("turns.role"), template)
    return ordered.select(
        "conv_id",
        F.coalesce(state.isin(*template.final), F.lit(False)).alias("valid"),
        F.flatten(F.transform("turns", parts)).alias("segments"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    written = F.split(formatted, _literal(template.turn_end))
    turns = F.slice(written, 1, F.size(written) - 1)  # nothing follows the last end mark

    def turn(t: Column) -> Column:
        role = F.substring_index(t, template.header_end, 1)
        text = F.substr(t, F.length(role) + F.lit(len(template.header_end) + 1))
        return F.struct(
            unescape(F.substr(role, F.lit(len(template.header_start) + 1)), template).alias("role"),
            unescape(text, template).alias("text"),
        )

    return F.transform(turns, turn)


def _literal(text: str) -> str:
    """A regular expression that matches just ``text``."""
    return r"\Q" + text + r"\E"


def conversation_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Format ``turns`` and sum up what can be read back from the formatted text.

    Equal digests before and after a template change show that no turn, and no text
    under the loss mask, was lost or altered.
    """
    done = format_conversations(turns, template)
    learned = unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""), template)
    return (
        done.withColumn("turns", read_turns(F.col("formatted"), template))
        .withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
            ).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
