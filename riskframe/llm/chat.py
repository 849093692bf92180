"""Chats rebuilt from event logs and written in a training template.

A log holds what happened to each message, in order of its sequence numbers: streamed
pieces (``delta``), a new text for the whole message (``edit``), and the start of another
answer in place of the one before (``regenerate``). A message stands where its first event
put it. The final messages are rendered with control strings around every turn; the same
strings inside a text are escaped, so that ``parse`` gets every text back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import add_columns

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

MESSAGES = "array<struct<role: string, text: string>>"
SPANS = "array<struct<start: int, length: int>>"


def fold_events(
    events: DataFrame, conversation: str = "conv_id", message: str = "message", sequence: str = "seq"
) -> DataFrame:
    """``conversation`` and its final ``messages`` (role and text, in order).

    ``events`` also has ``kind``, ``role`` and ``text``. An event that was delivered twice
    counts once. Null texts and roles count as empty. Messages are put together first, so
    that the pieces of a long chat are spread over tasks; only whole texts meet in its row.
    """
    event = F.struct(
        F.col(sequence).alias("seq"),
        F.col("kind").alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    logs = events.groupBy(conversation, message).agg(F.sort_array(F.collect_set(event)).alias("log"))

    def from_last_start(log: Column) -> Column:
        starts = F.filter(log, lambda e: e["kind"] != "delta")
        return F.filter(log, lambda e: F.coalesce(e["seq"] >= F.array_max(starts)["seq"], F.lit(True)))

    text = F.array_join(F.transform(from_last_start(F.col("log")), lambda e: e["text"]), "")
    first = F.col("log")[0]
    final = logs.select(
        conversation,
        F.struct(first["seq"].alias("seq"), first["role"].alias("role"), text.alias("text")).alias("own"),
    )
    chats = final.groupBy(conversation).agg(F.sort_array(F.collect_list("own")).alias("own"))
    parts = F.transform("own", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    return chats.select(conversation, parts.alias("messages"))


def escape(text: str) -> str:
    """``text`` with a backslash put into whatever could begin a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(messages: list[dict], learned: str = "assistant") -> tuple[str, list[dict]]:
    """The chat in the template, and where the texts of role ``learned`` stand in it."""
    parts, spans, place = [], [], 0
    for message in messages:
        role = escape(message["role"]).replace("\\", "\\\\").replace("\n", "\\n")
        head, text = f"{START}{role}\n", escape(message["text"])
        if message["role"] == learned:
            spans.append({"start": place + len(head), "length": len(text)})
        parts += [head, text, END, "\n"]
        place += len(head) + len(text) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[dict]:
    """The messages that ``render`` wrote."""
    out = []
    for role, text in TURN.findall(formatted):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        out.append({"role": unescape(role), "text": unescape(text)})
    return out


def format_chats(chats: DataFrame, learned: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted`` and ``loss_spans`` in place of ``messages``.

    ``loss_spans`` gives the start and length (in characters) of what a model should learn
    to write: the texts of role ``learned``. A chat without messages is an empty text.
    """
    fields = f"formatted string, loss_spans {SPANS}"
    return add_columns(chats, ["messages"], lambda messages: render(messages or [], learned), fields).drop("messages")


def read_back(formatted: str, spans: list[dict]) -> tuple[list[dict], list[str]]:
    """The messages of a formatted chat, and the texts under its loss mask."""
    under = [unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans]
    return parse(formatted), under


def read_chats(formatted: DataFrame) -> DataFrame:
    """What ``format_chats`` wrote, read back: ``messages`` and the texts ``learned``."""
    fields = f"messages {MESSAGES}, learned array<string>"
    return add_columns(formatted, ["formatted", "loss_spans"], read_back, fields)
