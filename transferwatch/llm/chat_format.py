"""Chat formatting: records of many layouts become turns, and turns become training text.

A record's layout is recognised by its fingerprint, a hash of those nested field paths that the layout
can use, which selects a declarative mapping to canonical turns.  Each turn is then written with control
strings around it, and control strings inside texts are escaped so that they can be read back.

The output has one row per turn, so a conversation of any length needs no task of its own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
#: Roles whose texts are learned.
LEARNED = frozenset(["assistant"])


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns: either a list of messages, or single fields that each are a turn.

    ``messages`` is the path of the list ("" if the record itself is one message), ``role`` and ``text`` are
    fields of its items.  ``fields`` gives role and path of each turn in order; those in ``optional`` may be missing.
    """

    name: str
    messages: str | None = None
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[list[str]]:
        for n in range(len(self.optional) + 1):
            for extra in combinations(self.optional, n):
                if self.messages is None:
                    yield [path for _, path in self.fields if path not in self.optional or path in extra]
                else:
                    within = f"{self.messages}[]." if self.messages else ""
                    yield [within + self.role, within + self.text, *extra]


LAYOUTS = (
    Layout("message", messages="", role="role", text="text"),
    Layout("message_content", messages="", role="role", text="content"),
    Layout("messages", messages="messages", role="role", text="content", optional=("system",)),
    Layout("conversations", messages="conversations", role="from", text="value", optional=("system",)),
    Layout("instruction", fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
    Layout("prompt", fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout("prompt_response", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("response", fields=(("system", "system"), ("user", "instruction"), ("user", "context"), ("assistant", "response")), optional=("system", "context")),
    Layout("question", fields=(("user", "context"), ("user", "question"), ("assistant", "answer")), optional=("context",)),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields that hold a value: ``a.b`` for nested records, ``a[].b`` for records in lists."""
    if isinstance(value, dict) and value:
        return {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")} or {f"{at}[]"}
    return {at}


def fingerprint(paths: Iterable[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


BY_FINGERPRINT = {fingerprint(paths): layout for layout in LAYOUTS for paths in layout.path_sets()}


@lru_cache(maxsize=4096)
def find_layout(paths: frozenset[str]) -> Layout | None:
    """The layout that uses most of a record's field paths; fields that it has no use for, such as ids, don't matter."""
    best, most = None, 0
    for layout in LAYOUTS:
        usable = {path for some in layout.path_sets() for path in some}
        used = paths & usable
        # A used field that holds a record or list, and a message that is no record, can't become turns.
        inside = tuple(path + sign for path in usable for sign in ".[")
        odd = {path.partition("[]")[0] + "[]" for path in usable if "[]" in path}
        if len(used) > most and BY_FINGERPRINT.get(fingerprint(used)) is layout and not any(p in odd or p.startswith(inside) for p in paths):
            best, most = layout, len(used)
    return best


def _one_text(message: object) -> object:
    """A message whose text is a single string: parts of a list are joined, and calls of tools follow as JSON.

    Parts without text, such as images, stay as JSON, too, so nothing that was said is lost.
    """
    if not isinstance(message, dict):
        return message
    name = next((n for n in ("content", "value", "text") if n in message), "content")
    calls = {k: message[k] for k in ("tool_calls", "function_call") if message.get(k)}
    if not calls and not isinstance(message.get(name), list):
        return message
    parts = message.get(name)
    parts = parts if isinstance(parts, list) else [parts or ""]
    inner = lambda p: p["text"] if isinstance(p, dict) and isinstance(p.get("text"), str) else p
    texts = [p if isinstance(p := inner(part), str) else json.dumps(p, ensure_ascii=False) for part in parts]
    texts += [json.dumps(calls, ensure_ascii=False)] if calls else []
    return {k: v for k, v in message.items() if k not in calls} | {name: "\n".join(t for t in texts if t)}


def _earlier_turns(record: object) -> list[tuple[str, str]]:
    """Turns of a ``history`` field: a list of pairs of what user and assistant said before."""
    history = record.get("history") if isinstance(record, dict) else None
    if not isinstance(history, list) or not all(isinstance(pair, list) and len(pair) == 2 and all(isinstance(t, str) for t in pair) for pair in history):
        return []
    return [turn for asked, answered in history for turn in (("user", asked), ("assistant", answered))]


def canonical_turns(record: object) -> tuple[str | None, list[tuple[str, str]]]:
    """The layout's name and the (role, text) turns of a record; None and no turns for an unknown layout."""
    if isinstance(record, dict):
        lists = {k: list(map(_one_text, record[k])) for k in ("messages", "conversations") if isinstance(record.get(k), list)}
        record = record | lists if lists else _one_text(record) if "role" in record else record
    layout = find_layout(frozenset(field_paths(record)))
    if layout is None:
        return None, []
    text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    if layout.messages is None:
        turns = [(role, text(record[path])) for role, path in layout.fields if path in record]
        after = int(turns[0][0] == "system")
        return layout.name, turns[:after] + _earlier_turns(record) + turns[after:]
    items = record[layout.messages] if layout.messages else [record]
    turns = [(ROLES.get(role := text(m.get(layout.role)), role), text(m.get(layout.text))) for m in items]
    return layout.name, [("system", text(record[p])) for p in layout.optional if p in record] + turns


#: Strings that this or another common template gives a meaning, with any backslashes of an earlier escape.
_CONTROL = re.compile(r"(<)(\\*)(\||/?s>)|(\[)(\\*)(/?INST\])")
_ESCAPED = re.compile(r"(<)\\(\\*)(\||/?s>)|(\[)\\(\\*)(/?INST\])")


def escape(text: str) -> str:
    """``text`` with one more backslash inside each control string."""
    return _CONTROL.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"{m[1] or m[4]}{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and start and end of the part to learn (equal if there is none)."""
    head = f"{TURN}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body) * (role in LEARNED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a turn that `format_turn` wrote."""
    role, _, text = formatted.removeprefix(TURN).removesuffix(END).partition("\n")
    return unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)


def format_chats(records: DataFrame) -> DataFrame:
    """Training text of ``records``: ``conv_id``, ``turn`` (the record's place in the conversation) and ``record`` (JSON).

    Returns a row for each turn: ``conv_id``, ``turn``, ``part`` (its place in the record), ``layout``, ``formatted``,
    ``learn_from`` and ``learn_to`` (positions in ``formatted``; equal where nothing is learned).  Read in the order
    of ``turn`` and ``part``, the rows are the conversation.  A null role or text is empty.  A record of unknown
    layout, null or not valid JSON gives one row with null ``layout`` and ``formatted``.  A table without rows gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int64()), ("layout", pa.string()),
                            ("formatted", pa.string()), ("learn_from", pa.int64()), ("learn_to", pa.int64())])
        for batch in batches:
            rows = []
            for conv_id, turn, record in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "record"))):
                try:
                    layout, turns = canonical_turns(json.loads(record or "null"))
                except ValueError:
                    layout, turns = None, []
                rows += [(conv_id, turn, i, layout, *format_turn(*t)) for i, t in enumerate(turns)] or [(conv_id, turn, 0, layout, None, 0, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

    slim = records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("record").cast("string"))
    return slim.mapInArrow(scan, "conv_id long, turn long, part long, layout string, formatted string, learn_from long, learn_to long")


def conversation_records(conversations: DataFrame) -> DataFrame:
    """Rows of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as records for `format_chats`."""
    record = F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return conversations.select("conv_id", "turn", record.alias("record"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from the output of `format_chats`, per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_chars`` and ``loss_sha256`` all
    learned text, unescaped; ``formatted_chars`` the whole training text.  Turns stream through in order, so a long
    conversation needs no more memory than a short one.  Turns of equal place are ordered by their text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def row() -> tuple:
            return current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i in (2, 4) else pa.int64()) for i, c in enumerate(columns)],
                                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        open_one = False
        for batch in batches:
            for conv_id, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "learn_from", "learn_to"))):
                if not open_one or conv_id != current:
                    if open_one:
                        done.append(row())
                    open_one, current, n, loss_chars, chars = True, conv_id, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                role, body = read_turn(text)
                learned = unescape(text[start:end])
                turns.update(f"{role}\n{body}\n".encode("utf-8", "replace"))
                loss.update(learned.encode("utf-8", "replace"))
                n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(text)
            if len(done) > 10_000:
                yield flush()
        if open_one:
            done.append(row())
            yield flush()

    ordered = formatted.filter("formatted is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted")
    return ordered.select("conv_id", "formatted", "learn_from", "learn_to").mapInArrow(
        scan, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
