"""Chat tables of any known layout, formatted for training with a loss mask."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import chain, combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Control strings of common chat templates.  Formatted texts never contain one
# that a message itself held: a backslash goes behind its first character.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _text(column: str | Column) -> Column:
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def _turn(role: str | Column, text: str | Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else _text(role)).alias("role"), _text(text).alias("text"))


def _system(present: set[str]) -> list[Column]:
    return [_turn("system", "system")] if "system" in present else []


def _messages(field: str, role: str, text: str) -> Callable[[set[str]], Column]:
    return lambda present: F.transform(F.coalesce(field, F.array()), lambda m: _turn(m[role], m[text]))


def _instruction(present: set[str]) -> Column:
    ask = _text("instruction")
    if "input" in present:
        ask = F.when(_text("input") == "", ask).otherwise(F.concat(ask, F.lit("\n\n"), _text("input")))
    return F.array(*_system(present), _turn("user", ask), _turn("assistant", "output"))


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout must and may have, and its turns in terms of them.

    ``by`` names the columns that order the rows of one conversation, where each
    row holds a single turn.
    """

    name: str
    must: tuple[str, ...]
    turns: Callable[[set[str]], Column]
    may: tuple[str, ...] = ()
    by: tuple[str, ...] = ()


LAYOUTS = (
    Layout("messages", ("messages.role", "messages.content"), _messages("messages", "role", "content")),
    Layout("conversations", ("conversations.from", "conversations.value"), _messages("conversations", "from", "value")),
    Layout("turn rows", ("turn", "role", "text"), lambda present: F.array(_turn(F.col("role"), "text")), by=("turn",)),
    Layout("instruction", ("instruction", "output"), _instruction, may=("input", "system")),
    Layout(
        "prompt and completion",
        ("prompt", "completion"),
        lambda present: F.array(*_system(present), _turn("user", "prompt"), _turn("assistant", "completion")),
        may=("system",),
    ),
    Layout(
        "prompt and response",
        ("prompt", "response"),
        lambda present: F.array(*_system(present), _turn("user", "prompt"), _turn("assistant", "response")),
        may=("system",),
    ),
)


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all fields without fields of their own; arrays add no step."""
    while isinstance(schema, T.ArrayType):
        schema = schema.elementType
    if not isinstance(schema, T.StructType):
        return {prefix}
    return set().union(*(field_paths(f.dataType, f"{prefix}.{f.name}".lstrip(".")) for f in schema.fields))


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _fingerprints() -> dict[str, Layout]:
    found = {}
    for layout in LAYOUTS:
        options = chain.from_iterable(combinations(layout.may, n) for n in range(len(layout.may) + 1))
        found |= {fingerprint(layout.must + option): layout for option in options}
    return found


LAYOUT_BY_FINGERPRINT = _fingerprints()


def _filled(field: str, schema: T.StructType) -> Column:
    column = field.partition(".")[0]
    full = F.size(column) > 0 if isinstance(schema[column].dataType, T.ArrayType) else F.col(column).cast("string") != ""
    return F.coalesce(full, F.lit(False))


def _layout_number(layouts: list[Layout], schema: T.StructType) -> Column:
    """Which layout a row has: the first with all its fields filled, else the first with any."""
    filled = [[_filled(field, schema) for field in layout.must] for layout in layouts]
    whole = [F.when(reduce(and_, fields), number) for number, fields in enumerate(filled)]
    part = [F.when(reduce(or_, fields), number) for number, fields in enumerate(filled)]
    return F.coalesce(*whole, *part, F.lit(0))


def canonical_turns(chats: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Conversations of any known layout as ``conv_id`` and ``turns``, an array of
    (``role``, ``text``).

    The fields that a layout knows are hashed, and the hash selects the layout;
    other columns are ignored.  Where a table has the fields of several layouts,
    each row takes the one whose fields it fills; of several, the first, as
    layouts with more specific fields come first.  Null roles and texts count as
    empty, and a null ``conv_id`` is a conversation of its own.  Turns with one
    number are ordered by role and text.  An unknown layout raises ``ValueError``.
    """
    paths = field_paths(chats.schema)
    present = {layout.name: paths & {*layout.must, *layout.may} for layout in LAYOUTS}
    layouts = [layout for layout in LAYOUTS if LAYOUT_BY_FINGERPRINT.get(fingerprint(present[layout.name])) is layout]
    if not layouts:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    turns = [layout.turns(present[layout.name]) for layout in layouts]
    number = _layout_number(layouts, chats.schema) if len(layouts) > 1 else F.lit(0)
    parts = []
    single = [i for i, layout in enumerate(layouts) if not layout.by]
    if single:
        rows = chats.where(number.isin(single)) if len(single) < len(layouts) else chats
        chosen = F.coalesce(*(F.when(number == i, turns[i]) for i in single)) if len(layouts) > 1 else turns[0]
        parts.append(rows.select(conv_id, chosen.alias("turns")))
    for i, layout in enumerate(layouts):
        if layout.by:
            rows = chats.where(number == i) if len(layouts) > 1 else chats
            rows = rows.select(conv_id, F.struct(*layout.by, turns[i][0].alias("turn_text")).alias("row"))
            ordered = rows.groupBy(conv_id).agg(F.sort_array(F.collect_list("row")).alias("rows"))
            parts.append(ordered.select(conv_id, F.col("rows.turn_text").alias("turns")))
    return reduce(DataFrame.unionByName, parts)


def escape(text: Column) -> Column:
    """Double each backslash and break up control strings with one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(chats: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Render canonical turns: ``formatted`` and ``loss_spans``.

    A turn reads ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
    ``loss_spans`` lists the (``start``, ``length``) in code points of each
    assistant text, the parts that a model is trained to write.  No turns give
    an empty text without spans.
    """
    parts = F.transform(
        "turns",
        lambda turn: F.struct(
            F.concat(F.lit(TURN_START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n")).alias("head"),
            escape(turn["text"]).alias("body"),
            (turn["role"] == "assistant").alias("learn"),
        ),
    )
    rendered = chats.select(conv_id, parts.alias("parts"))
    span_type = "struct<next:bigint,spans:array<struct<start:bigint,length:bigint>>>"
    start = F.struct(F.lit(0).cast("long").alias("next"), F.array().alias("spans")).cast(span_type)

    def add(state: Column, part: Column) -> Column:
        begin = state["next"] + F.length(part["head"])
        span = F.struct(begin.alias("start"), F.length(part["body"]).cast("long").alias("length"))
        return F.struct(
            (begin + F.length(part["body"]) + len(TURN_END)).alias("next"),
            F.when(part["learn"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        ).cast(span_type)

    return rendered.select(
        conv_id,
        F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.aggregate("parts", start, add)["spans"].alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    turns = F.split(formatted, TURN_END.replace("|", r"\|"))
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    # The possessive repeats take a role of any length without recursion.
    head = r"(?s)^<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n(.*)$"
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape(F.regexp_extract(turn, head, 1)).alias("role"), unescape(F.regexp_extract(turn, head, 2)).alias("text")
        ),
    )


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    pieces = F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(pieces, "")


def formatted_chats(chats: DataFrame) -> DataFrame:
    """Format conversations and read them back: the text, its mask and digests.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    ``loss_sha256`` and ``loss_chars`` the text under the mask.
    """
    rows = format_turns(canonical_turns(chats)).select(
        "conv_id", "formatted", "loss_spans", parse_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )
