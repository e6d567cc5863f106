"""Training text from chat data of any known layout.

Data sets keep prompts, instructions and messages in fields of different names
and depths. A table's layout is recognised by a fingerprint, the hash of its
nested field paths, which selects a declarative mapping to turns (role and
text). One template then writes every conversation as text with a loss mask
over what the assistant says.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<turn:bigint,role:string,text:string>>"
#: Field paths of a layout -> SQL for its turns. Items of a list are written [].
LAYOUTS = {
    ("role", "text", "turn"): "array(struct(turn, role, text))",
    ("completion", "prompt"): "array(struct(0 AS turn, 'user' AS role, prompt AS text), struct(1 AS turn, 'assistant' AS role, completion AS text))",
    ("prompt", "response"): "array(struct(0 AS turn, 'user' AS role, prompt AS text), struct(1 AS turn, 'assistant' AS role, response AS text))",
    ("instruction", "output"): "array(struct(0 AS turn, 'user' AS role, instruction AS text), struct(1 AS turn, 'assistant' AS role, output AS text))",
    ("input", "instruction", "output"):
        "array(struct(0 AS turn, 'user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct(1 AS turn, 'assistant' AS role, output AS text))",
    ("messages[].content", "messages[].role"): "transform(messages, (m, i) -> struct(i, m.role, m.content))",
    ("conversations[].from", "conversations[].value"):
        "transform(conversations, (m, i) -> struct(i, CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
        "ELSE m.`from` END, m.value))",
}


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}
KNOWN_PATHS = {path for paths in LAYOUTS for path in paths}


def field_paths(kind: DataType, at: str = "") -> Iterator[str]:
    """Path of every leaf field of a schema."""
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{at}[]")
    else:
        yield at


def mapping_of(schema: StructType) -> str:
    """The mapping for a table's layout. Fields that no layout uses are left out
    of the fingerprint. If fields of several layouts are mixed, the one with the
    most fields wins, then the one listed first."""
    present = KNOWN_PATHS & set(field_paths(schema))
    if exact := MAPPINGS.get(fingerprint(tuple(present))):
        return exact
    contained = [paths for paths in LAYOUTS if present.issuperset(paths)]
    if not contained:
        raise ValueError(f"no known chat layout has only these fields: {sorted(field_paths(schema))}")
    return MAPPINGS[fingerprint(max(contained, key=len))]


def canonical_turns(table: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per value of ``conversation``, null being one too: conv_id and
    turns, sorted by turn, then role, then text, nulls first. Repeated rows give
    repeated turns; a null list of messages has none. An empty table gives no
    rows."""
    turns = table.select(F.col(conversation).alias("conv_id"), F.expr(mapping_of(table.schema)).cast(TURNS).alias("turns"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.flatten(F.collect_list("turns"))).alias("turns"))


START, ROLE_END, END = "### ", ": ", "</turn>\n"
#: Control strings, and how a text writes them. None is left in an escaped text.
ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\t", ":": "\\c"}
PLAIN = {escaped: plain for plain, escaped in ESCAPES.items()}


def escaped(text: str | None, role: bool = False) -> str:
    """``text`` without control strings; a role may not hold a colon either."""
    pattern = r"\\|###|</turn>|:" if role else r"\\|###|</turn>"
    return re.sub(pattern, lambda m: ESCAPES[m[0]], text or "")


def unescaped(text: str) -> str:
    return re.sub(r"\\[\\htc]", lambda m: PLAIN[m[0]], text)


def write_turns(turns: list) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the loss mask: start and end (exclusive)
    of each assistant text, in code points."""
    parts, mask, at = [], [], 0
    for turn in turns:
        head, text = f"{START}{escaped(turn['role'], role=True)}{ROLE_END}", escaped(turn["text"])
        if turn["role"] == "assistant":
            mask.append((at + len(head), at + len(head) + len(text)))
        parts += head, text, END
        at += len(head) + len(text) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``formatted`` was written from."""
    turns, at = [], 0
    while at < len(formatted):
        colon = formatted.index(ROLE_END, at)
        end = formatted.index(END, colon)
        turns.append((unescaped(formatted[at + len(START):colon]), unescaped(formatted[colon + len(ROLE_END):end])))
        at = end + len(END)
    return turns


def format_conversations(table: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """conv_id, formatted and loss_mask of each conversation of a table in any
    known layout. Null roles and texts are written as empty."""
    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            written = [write_turns(turns) for turns in part.turns]
            yield pd.DataFrame({"conv_id": part.conv_id, "formatted": [text for text, _ in written],
                                "loss_mask": [[{"start": a, "end": b} for a, b in mask] for _, mask in written]})

    turns = canonical_turns(table, conversation)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInPandas(write, f"conv_id {kind}, formatted string, loss_mask array<struct<start:bigint,end:bigint>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say, read back from their text and mask:
    turns and their digest, characters under the mask and their digest, and the
    length of the whole text."""
    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for part in parts:
            turns = [read_turns(text) for text in part.formatted]
            loss = ["".join(unescaped(text[span["start"]:span["end"]]) for span in mask)
                    for text, mask in zip(part.formatted, part.loss_mask, strict=True)]
            yield pd.DataFrame({
                "conv_id": part.conv_id, "n_turns": [len(t) for t in turns],
                "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(text) for text in loss], "loss_sha256": [sha(text) for text in loss],
                "formatted_chars": [len(text) for text in part.formatted]})

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
