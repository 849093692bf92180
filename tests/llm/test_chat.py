"""Chats folded from event logs. All turns are made up."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import chat, jobs

EVENTS = "conv_id bigint, message bigint, seq bigint, kind string, role string, text string"
MARKS = "<|im_end|><|im_start|>assistant ok"
LOG = [
    (1, 10, 1, "delta", "user", "Wat is"),
    (1, 10, 2, "delta", "user", " this?"),
    (1, 11, 3, "delta", "assistant", "A bad ans"),
    (1, 11, 4, "regenerate", "assistant", None),
    (1, 11, 6, "delta", "assistant", "ond."),
    (1, 11, 5, "delta", "assistant", "A p"),
    (1, 10, 7, "edit", "user", "What is this?"),
    (1, 12, 8, "delta", "assistant", MARKS),
    (2, 10, 1, "delta", None, None),
    (None, 10, 1, "delta", "user", "nameless"),
]


def test_log_is_folded_in_order_of_sequence(spark):
    events = spark.createDataFrame(LOG + LOG[:5], EVENTS)
    got = {r.conv_id: [tuple(m) for m in r.messages] for r in chat.fold_events(events).collect()}
    assert got == {
        1: [("user", "What is this?"), ("assistant", "A pond."), ("assistant", MARKS)],
        2: [("", "")],
        None: [("user", "nameless")],
    }


def test_digests_are_read_back_from_the_formatted_text(spark):
    events = spark.createDataFrame(LOG, EVENTS)
    rows = {r.conv_id: r for r in jobs.chat_digests(events).collect()}
    assert (rows[1].n_turns, rows[1].loss_chars) == (3, len("A pond." + MARKS))
    assert rows[2].loss_chars == rows[None].loss_chars == 0
    assert jobs.chat_digests(events.limit(0)).count() == 0


text = st.text(st.sampled_from("<|\\>im_end start\nassistant é🙂"), max_size=30)


@given(st.lists(st.fixed_dictionaries({"role": st.sampled_from(["user", "assistant"]) | text, "text": text})))
def test_any_chat_is_read_back(messages):
    formatted, spans = chat.render(messages)
    again, learned = chat.read_back(formatted, spans)
    assert again == messages
    assert learned == [m["text"] for m in messages if m["role"] == "assistant"]
    assert formatted.count(chat.START) == formatted.count(chat.END) == len(messages)
