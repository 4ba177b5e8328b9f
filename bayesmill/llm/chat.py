"""Turn chat records of different layouts into one training format.

Every record is a JSON object.  The sorted paths of its nested fields, without those that
no mapping uses, are hashed to a fingerprint, and the fingerprint selects a declarative
mapping to canonical turns of role and text.  The turns are then written in one template, in which control strings
inside texts are escaped reversibly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers before and after a text, by role.  A turn of another role starts with its name between ROLE markers.
MARKERS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
ROLE = ("[ROLE]", "[/ROLE]")
CONTROL = re.compile(r"([\[<])(\\*)(/?(?:SYS|INST|ROLE)\]|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:SYS|INST|ROLE)\]|/?s>)")
TURN = re.compile(r"\[ROLE\](?P<other>.*?)\[/ROLE\](?P<text0>.*?)</s>|\[SYS\](?P<system>.*?)\[/SYS\]"
                  r"|\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>", re.DOTALL)


@dataclass(frozen=True)
class Turns:
    """Turns in a list of objects: the list's field, the fields of role and text in it, and other names of roles."""
    items: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class Single:
    """A turn of a fixed role whose text is in one field, or in several that are joined by blank lines."""
    role: str
    fields: tuple[str, ...]


# Field paths of a layout, and the parts that its turns come from in order.
LAYOUTS = {
    ("messages[].content", "messages[].role"): (Turns("messages", "role", "content"),),
    ("conversations[].from", "conversations[].value"): (Turns("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),),
    ("turns[].speaker", "turns[].text"): (Turns("turns", "speaker", "text"),),
    ("instruction", "output"): (Single("user", ("instruction",)), Single("assistant", ("output",))),
    ("input", "instruction", "output"): (Single("user", ("instruction", "input")), Single("assistant", ("output",))),
    ("completion", "prompt"): (Single("user", ("prompt",)), Single("assistant", ("completion",))),
    ("prompt", "response"): (Single("user", ("prompt",)), Single("assistant", ("response",))),
}
# Each of them may come with a system prompt in a field of its own.
LAYOUTS |= {(*paths, "system"): (Single("system", ("system",)), *parts) for paths, parts in LAYOUTS.items()}
Layouts = Mapping[tuple[str, ...], tuple[Turns | Single, ...]]


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all values in a JSON value; list items share one path, and empty containers have none."""
    if isinstance(value, dict):
        return {p for name, x in value.items() for p in field_paths(x, f"{path}.{name}" if path else name)}
    if isinstance(value, list):
        return {p for x in value for p in field_paths(x, f"{path}[]")}
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


class Reader:
    """Reads records of the given layouts.

    Fields that no layout uses are metadata and don't matter.  A record with the fields of
    several layouts is one of neither, so that no text is left out unseen.
    """

    def __init__(self, layouts: Layouts = LAYOUTS) -> None:
        self.mappings = {fingerprint(paths): parts for paths, parts in layouts.items()}
        self.used = {path for paths in layouts for path in paths}
        self.above = {path[:i] for path in self.used for i, c in enumerate(path) if c in ".["}
        self.lists = {part.items for parts in layouts.values() for part in parts if isinstance(part, Turns)}

    def matters(self, path: str) -> bool:
        """Whether a layout uses the field, or one above or below it."""
        return path in self.used or path in self.above or any(path[:i] in self.used for i, c in enumerate(path) if c in ".[")

    def read(self, record: str | None) -> tuple[str | None, list[tuple[str, str]] | None]:
        """The fingerprint, and role and text of each turn; no turns for a record without any, None for an unknown layout.

        A record that isn't JSON has neither.
        """
        try:
            value = json.loads(record) if record else {}
        except (ValueError, RecursionError):
            return None, None
        paths = field_paths(value)
        known = {path for path in paths if self.matters(path)}
        if (parts := self.mappings.get(fingerprint(known))) is not None:
            return fingerprint(known), canonical_turns(value, parts)
        empty = not paths or not known and any(value.get(name) == [] for name in self.lists if isinstance(value, dict))
        return fingerprint(paths), [] if empty else None


def canonical_turns(value: dict, parts: tuple[Turns | Single, ...]) -> list[tuple[str, str]]:
    """Role and text of each turn of a record, by the parts of its layout."""
    turns = []
    for part in parts:
        if isinstance(part, Turns):
            names = dict(part.names)
            turns += [(names.get(t.get(part.role), str(t.get(part.role) or "")), str(t.get(part.text) or "")) for t in value[part.items]]
        else:
            turns.append((part.role, "\n\n".join(str(value[f]) for f in part.fields if value[f])))
    return turns


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more where there are some already."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of it that a loss is taken on: the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        before, after = MARKERS.get(role, (f"{ROLE[0]}{escape(role)}{ROLE[1]}", "</s>"))
        written = escape(text)
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(written)))
        parts += [before, written, after]
        at += len(before) + len(written) + len(after)
    return "".join(parts), spans


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The turns of a formatted conversation."""
    for match in TURN.finditer(formatted):
        if match["other"] is not None:
            yield unescape(match["other"]), unescape(match["text0"])
        else:
            yield match.lastgroup, unescape(match[match.lastgroup])


def format_chat(record: Column, layouts: Layouts | None = None) -> Column:
    """A struct of layout (the fingerprint), formatted text and loss spans for a column of JSON records.

    formatted and loss are null for a layout without a mapping, so that such records can
    be counted by fingerprint and a mapping be added.  All three are null for a record that
    isn't JSON.  Null texts and roles are empty.
    ``layouts`` are further ones, written like LAYOUTS, and replace those of equal fields.
    """
    reader = Reader({tuple(sorted(paths)): parts for known in (LAYOUTS, layouts or {}) for paths, parts in known.items()})

    def convert(records: pd.Series) -> pd.DataFrame:
        rows = []
        for layout, turns in map(reader.read, records):
            rows.append((layout, *(format_turns(turns) if turns is not None else (None, None))))
        return pd.DataFrame(rows, columns=["layout", "formatted", "loss"])

    return F.pandas_udf(convert, "layout string, formatted string, loss array<array<int>>")(record)


def _digest(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss):
        turns = list(read_turns(text or ""))
        learned = "".join(unescape(text[a:b]) for a, b in (spans if spans is not None else []))
        rows.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                     len(learned), sha256(learned.encode()).hexdigest(), len(text or "")))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def chat_digests(formatted: Column, loss: Column) -> Column:
    """Read a formatted conversation back: number and hash of its turns, size and hash of the text under the loss."""
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return F.pandas_udf(_digest, columns)(formatted, loss)
