"""Render conversations as training text with a loss mask, in built-in expressions only.

Adjacent turns of one role become one message, inside which a separator keeps them apart::

    <|start|>user<|message|>Hello<|next|>Anyone there?<|end|><|start|>assistant<|message|>Yes.<|end|>

Control strings inside a role or text are broken by a backslash, so nobody can forge a turn, and
:func:`read_turns` gets back exactly what went in.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tieout.llm.expressions import bind_once, null_to_empty
from tieout.operators.groups import GroupStrategy, apply_per_group

MAX_PART_CHARS = 4_000_000
MAX_PART_TURNS = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """The four markers, and further ``reserved`` strings that a tokenizer would take for control tokens."""

    start: str = "<|start|>"
    body: str = "<|message|>"
    separator: str = "<|next|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        initials = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or initials & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no inner one that begins any"
            )
        if any(
            longer.startswith(shorter)
            for longer, shorter in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        markers = (self.start, self.body, self.separator, self.end)
        return (
            *markers,
            *(control for control in self.reserved if control not in markers),
        )

    def escape(self, text: Column) -> Column:
        """Put a backslash after every backslash, and after the first character of every control string."""
        openings = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation and ``part``.

    It has the formatted ``text``, its ``n_messages`` and the ``loss_spans``: where the trained role's
    texts lie, in code points from 0, end exclusive. A conversation has one part unless it exceeds about
    ``part_chars`` characters or ``PART_TURNS`` turns. Then it goes on in further parts, cut between
    turns, so that no task gathers an unbounded conversation and nothing is lost.

    A null role or text is empty, and a text of any length stays whole. A null turn comes first. Rows
    with the same turn are all kept, ordered by role and then by the start and the hash of the text. Rows
    with a null ``conv_id`` are one conversation. An empty table gives no rows; other columns are ignored.
    """

    def gather(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        order = ["turn", "role", "left(text, 100)", "xxhash64(text)"]
        placed = groups.running(rows, ["conv_id"], order, "reach", "room")
        turn = struct(
            "reach",
            *(template.escape(col(name)).alias(name) for name in ("role", "text")),
        )
        parts = placed.groupBy(
            "conv_id", expr(f"(reach - room) DIV {part_chars}").alias("part")
        )
        return parts.agg(sort_array(collect_list(turn)).alias("turns"))

    filled = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    room = f"least(greatest(length(role) + length(text), {max(1, part_chars // MAX_PART_TURNS)}), {part_chars})"
    gathered = apply_per_group(
        filled.withColumn("room", expr(room)), ["conv_id"], gather
    )
    return gathered.withColumn(
        "messages", _merge_consecutive_turns(col("turns"))
    ).select(
        "conv_id",
        "part",
        _render_messages(col("messages"), template).alias("text"),
        size("messages").alias("n_messages"),
        _compute_loss_spans(col("turns"), template).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of every turn that went into a formatted text, in order."""

    def turns_of(fields: Column) -> Column:
        role = template.unescape(substr(fields[0], lit(len(template.start) + 1))).alias(
            "role"
        )
        texts = split(fields[1], re.escape(template.separator))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    messages = array_remove(split(formatted, re.escape(template.end)), "")
    return flatten(
        transform(
            messages,
            lambda message: bind_once(
                split(message, re.escape(template.body)), turns_of
            ),
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All that lies under the loss mask, unescaped and joined."""
    pieces = transform(
        loss_spans,
        lambda span: substr(formatted, span["start"] + 1, span["end"] - span["start"]),
    )
    return template.unescape(array_join(pieces, ""))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Fold turns into messages, each a ``role`` with the ``texts`` it said in a row."""

    def add(messages: Column, turn: Column) -> Column:
        last = get(messages, size(messages) - 1)
        goes_on = last["role"].eqNullSafe(turn["role"])
        finished = when(goes_on, F.slice(messages, 1, size(messages) - 1)).otherwise(
            messages
        )
        texts = when(goes_on, concat(last["texts"], array(turn["text"]))).otherwise(
            array(turn["text"])
        )
        return concat(
            finished, array(struct(turn["role"].alias("role"), texts.alias("texts")))
        )

    return aggregate(
        turns, array().cast("array<struct<role: string, texts: array<string>>>"), add
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def marked(message: Column) -> Column:
        body = array_join(message["texts"], template.separator)
        return concat(
            lit(template.start),
            message["role"],
            lit(template.body),
            body,
            lit(template.end),
        )

    return array_join(transform(messages, marked), "")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Walk the turns, keeping the last ``role`` and the ``end`` of its text in the rendering."""
    between_messages = len(template.end + template.start + template.body)

    def advance(walk: Column, turn: Column) -> Column:
        goes_on = walk["role"].eqNullSafe(turn["role"])
        gap = when(goes_on, len(template.separator)).otherwise(
            between_messages + length(turn["role"])
        )
        start = walk["end"] + gap
        end = (start + length(turn["text"])).alias("end")
        is_trained = turn["role"] == template.escape(lit(template.trained_role))
        extended = concat(walk["spans"], array(struct(start.alias("start"), end)))
        spans = when(is_trained, extended).otherwise(walk["spans"])
        return struct(turn["role"].alias("role"), end, spans.alias("spans"))

    kind = "struct<role: string, end: int, spans: array<struct<start: int, end: int>>>"
    return aggregate(
        turns, struct(lit(None), lit(-len(template.end)), array()).cast(kind), advance
    )["spans"]
