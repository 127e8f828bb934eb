"""Bring chat records of many layouts into one training format.

Records are JSON text.  The paths of a record's fields, down to those of all
elements of each list, are sorted and hashed; this fingerprint selects the
layout, a declaration of where roles and texts are.  So a mixed feed needs no
column that names its layouts, and a record of an unknown one is reported
rather than misread.

The format marks each turn as

    <|im_start|>role
    text<|im_end|>

Control strings of this and other common templates that occur inside a text get
a backslash after their first character, and one more if they already have
some; so a text can never open or close a turn, and reading back is exact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """Where a record's turns are: in a list of messages, or in fields with fixed roles."""

    name: str
    fields: dict[str, str]  # path of a text: its role, or the path of its role
    roles: dict[str, str] = {}  # names of roles that differ from the usual ones


LAYOUTS = (
    Layout("messages", {"messages[].content": "messages[].role"}),
    Layout("dialogue", {"conversations[].value": "conversations[].from"}, {"human": "user", "gpt": "assistant"}),
    Layout("completion", {"prompt": "user", "completion": "assistant"}),
    Layout("completion with system", {"system": "system", "prompt": "user", "completion": "assistant"}),
    Layout("response", {"prompt": "user", "response": "assistant"}),
    Layout("instruction", {"instruction": "user", "output": "assistant"}),
    Layout("instruction with input", {"instruction": "user", "input": "user", "output": "assistant"}),
)

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows < or [ in control strings: <|name|>, <s>, </s>, <<SYS>>, [INST], [/INST].
_CONTROL = r"(?=\|[a-z_]+\|>|/?s>|/?SYS>>|/?INST\])"


def field_paths(record: Column) -> Column:
    """Sorted paths of a JSON record's fields, ``[]`` standing for any element of a list."""

    def nested(key: Column) -> Column:
        at = F.concat(F.lit("$['"), key, F.lit("']"))
        inside = F.json_object_keys(_json_at(record, at))
        # Only a list has a first element; a string may merely look like a list.
        is_list = _json_at(record, F.concat(at, F.lit("[0]"))).isNotNull()
        items = F.filter(F.from_json(F.when(is_list, _json_at(record, at)), "array<string>"), lambda x: x.isNotNull())
        found = F.array_distinct(F.flatten(F.transform(items, lambda x: F.coalesce(F.json_object_keys(x), F.array(F.lit(""))))))
        listed = F.when(F.exists(found, lambda k: k != ""), found)
        return F.coalesce(
            F.transform(inside, lambda k: F.concat(key, F.lit("."), k)),
            F.transform(listed, lambda k: F.concat(key, F.lit("[]."), k)),
            F.array(key),
        )

    return F.array_sort(F.flatten(F.transform(F.json_object_keys(record), nested)))


def _json_at(record: Column, path: Column) -> Column:
    return F.call_function("get_json_object", record, path)


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, ","))


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a record of a given layout."""
    usual = lambda role: F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for pair in layout.roles.items() for x in pair]), role), role
    ) if layout.roles else role
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    (text, role), *_ = layout.fields.items()
    if "[]." in text:
        name, text = text.split("[].")
        role = role.split("[].")[1]
        rows = F.from_json(record, f"struct<`{name}`: array<struct<`{role}`: string, `{text}`: string>>>")[name]
        return F.transform(rows, lambda m: turn(usual(m[role]), m[text]))
    row = F.from_json(record, "struct<" + ", ".join(f"`{k}`: string" for k in layout.fields) + ">")
    return F.array(*[turn(F.lit(role), row[field]) for field, role in layout.fields.items()])


def canonical_turns(records: DataFrame, record_column: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role and text, in order) to every row.

    Both are null for records whose fields fit no layout, for text that is not
    a JSON object, and for null.  Null texts and roles are empty.  Repeated rows
    and other columns pass through; columns named like the new ones are replaced.
    """
    record = F.col(record_column)
    found = fingerprint(field_paths(record))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in layouts:
        paths = {x for pair in layout.fields.items() for x in pair if "[]" in x} or set(layout.fields)
        fits = F.col("layout") == layout.name
        name = F.when(found == fingerprint(F.array(*[F.lit(p) for p in sorted(paths)])), layout.name).otherwise(name)
        turns = F.when(fits, _turns(record, layout)).otherwise(turns)
    return records.withColumn("layout", name).withColumn("turns", turns)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL, "$1$2")


def format_turns(turns: Column, learned: str = "assistant") -> Column:
    """``text``, and ``loss``: start and length, in code points, of each text with the role to be learned."""
    parts = F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("text"),
            (t["role"] == learned).alias("learned"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        size = F.length(part["text"])
        span = F.struct(begin.alias("start"), size.alias("length"))
        loss = F.when(part["learned"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"])
        return F.struct((begin + size + len(END)).alias("at"), loss.alias("loss"))

    whole = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return F.struct(whole.alias("text"), F.aggregate(parts, start, step, lambda s: s["loss"]).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were before it was formatted."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(END)
        return F.struct(
            F.url_decode(role).alias("role"), unescape(F.substring(part, F.length(role) + 2, size)).alias("text")
        )

    return F.transform(parts, turn)


def read_learned(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"]))), "")
