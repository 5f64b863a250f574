"""Chat transcripts rebuilt from event logs and rendered for training."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The template: <|turn:ROLE|>TEXT<|end|> for each message.
TURN = re.compile(r"<\|turn:(.*?)\|>(.*?)<\|end\|>", re.DOTALL)
ESCAPE = re.compile(r"(?<=<)\\*(?=\|)|(?<=\|)\\*(?=>)")
UNESCAPE = re.compile(r"(?<=<)\\(?=\\*\|)|(?<=\|)\\(?=\\*>)")


def escaped(text: str) -> str:
    r"""Put a backslash into every ``<|`` and ``|>``, and one more where some are there already."""
    return ESCAPE.sub(lambda found: found[0] + "\\", text)


def unescaped(text: str) -> str:
    return UNESCAPE.sub("", text)


def fold(events: Iterable[tuple[str, object, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) of each message from its events (kind, message, role, text) in order.

    ``message`` starts a message, ``delta`` adds to its text, ``edit`` replaces the text, and
    ``regenerate`` empties it for the deltas to come. An event for a message that hasn't
    started starts it. Other kinds are ignored.
    """
    messages: list[tuple[str, list[str]]] = []
    places: dict[object, int] = {}
    for kind, message, role, text in events:
        if kind not in ("message", "delta", "edit", "regenerate"):
            continue
        if kind == "message" or message not in places:
            places[message] = len(messages)
            messages.append((role, []))
        parts = messages[places[message]][1]
        if kind in ("edit", "regenerate"):
            parts.clear()
        if kind != "regenerate":
            parts.append(text)
    return [(role, "".join(parts)) for role, parts in messages]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of its assistant texts, which carry the loss."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"<|turn:{escaped(role)}|>", escaped(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, "<|end|>"
        at += len(head) + len(body) + 7
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``render`` was given."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def turns_as_events(turns: DataFrame) -> DataFrame:
    """The event log of a table with one finished message per row (conv_id, turn, role, text)."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                        F.col("turn").alias("message"), "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuild each conversation from its events and render it: conv_id, formatted, loss_spans.

    ``events`` has conv_id, seq, kind, message, role and text, as ``fold`` describes; further
    columns are ignored. Events with equal seq come in the order of message, kind, role and
    text, nulls first, and repeated rows count each time. Null roles and texts are empty. Null
    conversation ids form one conversation. The log streams through each task in order, so a
    task holds one conversation at a time.
    """
    columns = ["conv_id", "seq", "message", "kind", "role", "text"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, pending, done = None, [], []

        def finished() -> tuple:
            formatted, spans = render(fold(pending))
            return current[0], formatted, [{"start": a, "end": b} for a, b in spans]

        for frame in frames:
            for conv_id, missing, message, kind, role, text in frame.itertuples(index=False):
                key = (None if missing else conv_id,)
                if key != current:
                    if pending:
                        done.append(finished())
                    current, pending = key, []
                pending.append((kind, message, role, text))
            yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"])
            done = []
        if pending:
            yield pd.DataFrame([finished()], columns=["conv_id", "formatted", "loss_spans"])

    ordered = events.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    return ordered.select(
        F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.col("conv_id").isNull().alias("missing"),
        F.coalesce(F.col("message").cast("string"), F.lit("")).alias("message"), "kind",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInPandas(run, "conv_id bigint, formatted string, loss_spans array<struct<start: int, end: int>>")
