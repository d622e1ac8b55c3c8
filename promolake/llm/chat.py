"""Rebuild conversations from a log of events and format them for training.

A log holds one event for each thing that happened to a message.  Events are sorted by
conversation and sequence and folded into final messages:

* ``message`` starts a message with its whole text,
* ``delta`` adds text to it, or starts it, as a streamed answer does,
* ``edit`` replaces its text,
* ``regenerate`` empties it and drops everything said after it.

A formatted turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.  Inside roles and texts
every ``<|`` is written ``<\\|``, with one backslash more for each that already stands
there, so no text can open or close a turn, and reading it back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
EVENTS = ("conv_id", "seq", "event", "message", "role", "text")
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Text in which no control string can stand."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """The role that ``escape_role`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold_events(events: Iterable[tuple[str, object, str, str]]) -> list[tuple[str, str]]:
    """The final (role, text) messages that a conversation's events, in order, add up to."""
    messages: dict[object, tuple[str, list[str]]] = {}
    for event, message, role, text in events:
        if event == "delta" and message in messages:
            messages[message][1].append(text)
        elif event == "edit" and message in messages:
            messages[message] = (messages[message][0], [text])
        elif event == "regenerate" and message in messages:
            for later in list(messages)[list(messages).index(message) + 1 :]:
                del messages[later]
            messages[message] = (messages[message][0], [text])
        else:
            messages[message] = (role, [text])
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The formatted conversation and the [start, end) ranges of its text that a model should learn."""
    out, learned, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            learned.append([at + len(head), at + len(head) + len(body)])
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), learned


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) messages of a formatted conversation."""
    return ((unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted))


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, list]]:
    """Each conversation's events from sorted batches of EVENTS."""
    last, events = None, []
    for batch in batches:
        for conv_id, _, *event in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if events and conv_id != last:
                yield last, events
                events = []
            last = conv_id
            events.append(event)
    if events:
        yield last, events


def format_conversations(events: DataFrame) -> DataFrame:
    """Format each conversation of an event log with the columns EVENTS.

    Events with equal ``seq`` are taken in the order of role and text; null roles and
    texts are empty, and a null ``seq`` comes first.  Returns
    ``conv_id``, ``formatted`` and ``learned``, the ranges of code points under the loss
    mask.  A conversation is one training text, so one task holds it whole.
    """

    def run(batches):
        for conv_id, own in conversations(batches):
            text, learned = render(fold_events(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([text]), pa.array([learned], pa.list_(pa.list_(pa.int64())))],
                names=["conv_id", "formatted", "learned"])

    events = events.select(*EVENTS).fillna("", ["role", "text"])
    events = events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text", "event", "message")
    return events.mapInArrow(run, "conv_id long, formatted string, learned array<array<long>>")


def messages_as_events(messages: DataFrame) -> DataFrame:
    """An event log from finished messages: ``conv_id``, ``turn``, ``role``, ``text``.

    Repeated rows stay messages of their own.
    """
    return messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("seq"), F.lit("message").alias("event"),
        F.monotonically_increasing_id().alias("message"), "role", "text")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    ``turns_sha256`` covers role and text of each turn, a line feed after each;
    ``loss_sha256`` the unescaped text under the loss mask, ``loss_chars`` its length.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches):
        for batch in batches:
            rows = []
            for conv_id, text, learned in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = [f"{role}\n{said}\n" for role, said in read_back(text)]
                loss = "".join(unescape(text[a:b]) for a, b in learned)
                rows.append((conv_id, len(turns), digest("".join(turns)), len(loss), digest(loss), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
