"""Chat formatting of heterogeneous conversation tables.

A table's layout is recognised by a fingerprint: the hash of its nested field
paths.  The fingerprint selects a declared mapping into canonical turns (role
and text), and a template turns these into training text with a loss mask.
Everything is a Spark column expression.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, and the SQL expression that gives its turns.

    With ``key``, the rows are single turns: they are gathered by that column,
    and ``turns`` is what one row adds, beginning with what orders it.
    """

    paths: tuple[str, ...]
    turns: str
    key: str | None = None


def _fixed(**fields: str) -> Layout:
    """One column per turn; the keys are columns, the values roles.  Null columns give no turn."""
    turns = ", ".join(f"if({name} is null, null, struct('{role}' as role, {name} as text))" for name, role in fields.items())
    return Layout(tuple(fields), f"filter(array({turns}), turn -> turn is not null)")


#: Ordered: of several layouts that a table contains, the first counts.
LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), "struct(turn, role, text)", "conv_id"),
    Layout(
        ("messages[].role", "messages[].content"),
        "transform(messages, m -> struct(m.role as role, m.content as text))",
    ),
    Layout(
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' "
        "else m.from end as role, m.value as text))",
    ),
    Layout(
        ("instruction", "input", "output"),
        "array(struct('user' as role, concat_ws('\\n', instruction, nullif(input, '')) as text), "
        "struct('assistant' as role, output as text))",
    ),
    _fixed(system="system", prompt="user", response="assistant"),
    _fixed(instruction="user", output="assistant"),
    _fixed(prompt="user", response="assistant"),
    _fixed(prompt="user", completion="assistant"),
    _fixed(question="user", answer="assistant"),
)


def field_paths(kind: DataType, before: str = "") -> set[str]:
    """The paths of all leaves of a schema, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{before}[]")
    if isinstance(kind, StructType):
        dot = before and f"{before}."
        return set().union(*(field_paths(field.dataType, dot + field.name) for field in kind.fields))
    return {before}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def recognise(schema: StructType) -> Layout:
    """The first layout whose fields the schema has; other columns are passed over."""
    paths = field_paths(schema)
    for layout in LAYOUTS:
        if fingerprint(paths & set(layout.paths)) == fingerprint(set(layout.paths)):
            return layout
    raise ValueError(f"no layout is declared for the fields {', '.join(sorted(paths))}")


def canonical_turns(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key`` and ``turns``, an array of role and text.

    Null roles and texts become empty.  Turns that come as rows are put in the
    order of their number; equal numbers are ordered by role and text, null
    ones come first, and repeated rows are repeated turns.
    """
    layout = recognise(table.schema)
    turns = F.expr(layout.turns)
    if layout.key:
        found = table.groupBy(F.col(layout.key).alias(key)).agg(F.sort_array(F.collect_list(turns)).alias("turns"))
    else:
        found = table.select(F.col(key), F.coalesce(turns, F.expr("array()")).alias("turns"))
    clean = "transform(turns, t -> struct(coalesce(t.role, '') as role, coalesce(t.text, '') as text))"
    return found.select(key, F.expr(clean).alias("turns"))


@dataclass(frozen=True)
class Template:
    """``open`` role line-end text ``close`` per turn; no text can contain any of ``controls``.

    A control string in a text gets a backslash after its first character, one
    more than stand there already, so that it is read back unchanged.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    controls: tuple[str, ...] = (
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learn: tuple[str, ...] = ("assistant",)

    def _parts(self) -> tuple[str, str]:
        heads = "".join(sorted({re.escape(control[0]) for control in self.controls}))
        return f"[{heads}]", "|".join(re.escape(control[1:]) for control in self.controls)

    def escape(self, text: Column) -> Column:
        head, rest = self._parts()
        return F.regexp_replace(text, rf"({head}\\*)(?={rest})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        head, rest = self._parts()
        return F.regexp_replace(text, rf"({head}\\*)\\(?={rest})", "$1")


def format_conversations(table: DataFrame, template: Template = Template(), key: str = "conv_id") -> DataFrame:
    """``key``, ``formatted`` and ``loss`` for every conversation of ``table``.

    ``loss`` has one entry per turn: ``start`` and ``chars`` mark the text that
    is learnt, in code points from the turn's beginning; ``chars`` is 0 for
    turns of other roles.  An empty table gives no rows.
    """

    def segment(turn: Column) -> Column:
        head = F.concat(F.lit(template.open), F.url_encode(turn.role), F.lit("\n"))
        text = template.escape(turn.text)
        learnt = F.when(turn.role.isin(*template.learn), F.char_length(text)).otherwise(0)
        return F.struct(
            F.concat(head, text, F.lit(template.close)).alias("segment"),
            F.struct(F.char_length(head).alias("start"), learnt.alias("chars")).alias("loss"),
        )

    segments = canonical_turns(table, key).select(key, F.transform("turns", segment).alias("parts"))
    return segments.select(key, F.array_join("parts.segment", "").alias("formatted"), F.col("parts.loss").alias("loss"))


def read_formatted(formatted: DataFrame, template: Template = Template(), key: str = "conv_id") -> DataFrame:
    """``key``, ``turns``, ``learnt`` (the texts under the loss mask) and ``formatted_chars`` of formatted conversations."""
    segments = F.split("formatted", re.escape(template.close))
    segments = F.slice(segments, 1, F.size(segments) - 1)

    def turn(segment: Column) -> Column:
        end = F.instr(segment, F.lit("\n"))
        role = F.substring(segment, F.lit(len(template.open) + 1), end - len(template.open) - 1)
        text = F.substring(segment, end + 1, F.char_length(segment))
        return F.struct(F.url_decode(role).alias("role"), template.unescape(text).alias("text"))

    def masked(segment: Column, loss: Column) -> Column:
        return template.unescape(F.substring(segment, loss.start + 1, loss.chars))

    size = F.char_length("formatted").cast("long").alias("formatted_chars")
    return formatted.select(key, segments.alias("segments"), "loss", size).select(
        key,
        F.transform("segments", turn).alias("turns"),
        F.zip_with("segments", "loss", masked).alias("learnt"),
        "formatted_chars",
    )


def conversation_digests(table: DataFrame, template: Template = Template(), key: str = "conv_id") -> DataFrame:
    """Format ``table`` and describe each conversation as its formatted text gives it back.

    ``n_turns``, ``turns_sha256`` over role and text of every turn, each
    followed by a line end, ``loss_chars`` and ``loss_sha256`` over the learnt
    texts, and ``formatted_chars``.
    """
    formatted = format_conversations(table, template, key)
    read = read_formatted(formatted, template, key)
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )
