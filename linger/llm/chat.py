"""Brings chat data of different layouts into one form and formats it for training.

Instruction data comes as prompt and completion, as instruction with input, as lists
of messages, or as one row per turn. The nested field paths of a record, hashed, are
its fingerprint; it selects the declared mapping to turns of a role and a text that
uses most of these fields, and the others are ignored. Turns
are then written with marks, and texts that hold the marks themselves are escaped so
that they can be read back exactly. Only Spark's own functions run.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_START, ROLE_END, TURN_END = "<s>[INST]", "[/INST]", "</s>"
# Everything a template or a tokenizer may take for a mark. A backslash behind the
# first character breaks it; marks that already hold backslashes get one more.
ESCAPE = (r"([<\[])(\\*)(/?(?:s>|INST\]))", r"$1\\$2$3")
UNESCAPE = (r"([<\[])\\(\\*)(/?(?:s>|INST\]))", "$1$2$3")
TRAINED_ROLE = "assistant"
# Columns that formatting adds; columns of the same names are replaced.
NEW_COLUMNS = ("place", "formatted", "loss_start", "loss_end")
# Names that other layouts use for the same roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else F.coalesce(role, F.lit(""))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _listed(field: str, role: str, text: str) -> Column:
    names = F.create_map(*(F.lit(x) for x in chain(*ROLE_NAMES.items())))
    return F.transform(field, lambda m: _turn(F.coalesce(F.try_element_at(names, m[role]), m[role]), m[text]))


@dataclass(frozen=True)
class Layout:
    """Field paths a record must and may have, and its turns as an array."""

    needed: tuple[str, ...]
    optional: tuple[str, ...]
    turns: object


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), (), lambda has: _listed("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), (), lambda has: _listed("conversations", "from", "value")),
    Layout(("prompt",), ("completion",), lambda has: F.array(
        _turn("user", F.col("prompt")), *([_turn("assistant", F.col("completion"))] if "completion" in has else []))),
    Layout(("instruction",), ("input", "output"), lambda has: F.array(
        _turn("user", F.concat_ws("\n\n", "instruction", *(["input"] if "input" in has else []))),
        *([_turn("assistant", F.col("output"))] if "output" in has else []))),
    Layout(("role", "text"), (), lambda has: F.array(_turn(F.col("role"), F.col("text")))),
)


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """All leaves of a schema, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, path + "[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [path]


def _column(path: str) -> str:
    return path.split("[")[0]


def fingerprint(paths) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def _fitting(paths) -> list[tuple[Layout, tuple[str, ...]]]:
    """The layouts whose needed fields are all present, each with its optional fields that are."""
    return [(layout, tuple(p for p in layout.optional if p in paths)) for layout in LAYOUTS if set(layout.needed) <= set(paths)]


def _mappings(paths: list[str]) -> list[tuple[Layout, tuple[str, ...], list[str]]]:
    """Layouts and their optional fields, with the fingerprints of all records of these fields that they are chosen for."""
    columns, chosen = sorted({_column(p) for p in paths}), {}
    for some in chain.from_iterable(combinations(columns, n) for n in range(len(columns) + 1)):
        present = [p for p in paths if _column(p) in some]
        if fitting := _fitting(present):
            layout, optional = max(fitting, key=lambda m: len(m[0].needed + m[1]))
            chosen.setdefault((LAYOUTS.index(layout), optional), []).append(fingerprint(present))
    return [(LAYOUTS[number], optional, prints) for (number, optional), prints in chosen.items()]


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with an array column ``turns`` of (role, text); all columns are kept.

    A layout fits if all fields that it needs are present; all other fields are
    ignored. If one layout fits the table, the schema's fingerprint selects the mapping
    for all rows, and null texts are empty. A table that mixes layouts, as read from
    mixed JSON lines, fits several; there each row is fingerprinted by its fields that are not null. Of the layouts
    that fit a row, the one with most fields present is taken, and of equals the first
    in ``LAYOUTS``. A row that fits no layout has null turns.
    """
    fitting = _fitting(field_paths(records.schema))
    paths = sorted({p for layout, some in fitting for p in layout.needed + some})
    present = F.array_compact(F.array(*(F.when(F.col(_column(p)).isNotNull(), F.lit(p)) for p in paths)))
    by_row = F.md5(F.array_join(present, "\n").cast("binary"))
    print_, turns = by_row if len(fitting) > 1 else F.lit(fingerprint(paths)), F.lit(None)
    for layout, some, prints in _mappings(paths):
        turns = F.when(print_.isin(prints), layout.turns(some)).otherwise(turns)
    return records.withColumn("turns", turns)


def format_turns(records: DataFrame) -> DataFrame:
    """One row per turn of ``records``: its columns, ``place``, ``formatted``, ``loss_start`` and ``loss_end``.

    ``place`` numbers the turns of a record. A conversation's training text is the
    turns' ``formatted`` strings one after the other. The characters from loss_start
    to loss_end of each string are under the loss mask: all of an assistant's text
    and nothing else. Records without turns give no rows.
    """
    # The record travels as one value, under a name longer than any of its columns'.
    record = "record".ljust(1 + max(map(len, records.columns)), "_")
    whole = records.select(F.struct("*").alias(record), "*")
    rows = canonical_turns(whole).select(F.col(record).alias("record"), F.posexplode("turns").alias("place", "turn"))
    opening = F.concat(F.lit(TURN_START), F.regexp_replace(F.col("turn.role"), *map(F.lit, ESCAPE)), F.lit(ROLE_END))
    text = F.regexp_replace(F.col("turn.text"), *map(F.lit, ESCAPE))
    start = F.length(opening)
    trained = F.col("turn.role") == TRAINED_ROLE
    return rows.select(
        *(F.col("record")[c].alias(c) for c in records.columns if c not in NEW_COLUMNS), "place",
        F.concat(opening, text, F.lit(TURN_END)).alias("formatted"),
        F.when(trained, start).alias("loss_start"), F.when(trained, start + F.length(text)).alias("loss_end"),
    )


def read_turn(formatted: Column) -> tuple[Column, Column]:
    """Role and text of a formatted turn, as they were before."""
    parts = F.split(formatted, r"\[/INST\]", 2)
    role = F.substring(parts[0], F.lit(len(TURN_START) + 1), F.length(parts[0]))
    text = F.substring(parts[1], F.lit(1), F.length(parts[1]) - len(TURN_END))
    return tuple(F.regexp_replace(part, *map(F.lit, UNESCAPE)) for part in (role, text))


def masked_text(formatted: Column, start: Column, end: Column) -> Column:
    """What the loss mask of a formatted turn covers, unescaped; null without a mask."""
    return F.regexp_replace(F.substring(formatted, start + 1, end - start), *map(F.lit, UNESCAPE))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats a table of one row per turn and sums up each conversation from the result.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of all text under the loss mask) and formatted_chars. Turns with
    equal numbers are ordered by role and text, null numbers come first, and a null
    role or text is empty.
    """
    role, text = read_turn(F.col("formatted"))
    loss = F.coalesce(masked_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")), F.lit(""))
    read = format_turns(turns.select("conv_id", "turn", "role", "text"))
    rows = read.select("conv_id", F.length("formatted").alias("chars"), F.struct(
        "turn", role.alias("role"), text.alias("text"), loss.alias("loss")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"), F.sum("chars").alias("formatted_chars"))
    said = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("t", lambda t: t["loss"]), "")
    return whole.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )
