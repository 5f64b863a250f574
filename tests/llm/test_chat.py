"""Event folding and the round trip through the chat template. All messages are made up."""

from hypothesis import given
from hypothesis import strategies as st

from strata.llm import chat, queries

SCHEMA = "conv_id bigint, seq bigint, kind string, message bigint, role string, text string, formatted string"


@given(st.lists(st.tuples(st.text("<|>\\a:\n"), st.text("<|>\\a:\n"))))
def test_round_trip(messages):
    formatted, _ = chat.render(messages)
    assert chat.read_back(formatted) == messages


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), st.text("<|>\\a"))))
def test_loss_spans_hold_the_assistant_texts(messages):
    formatted, spans = chat.render(messages)
    assert [chat.unescaped(formatted[a:b]) for a, b in spans] == [t for r, t in messages if r == "assistant"]


def test_deltas_edits_and_regenerations(spark):
    events = [
        (7, 4, "delta", 2, "assistant", "lo"), (7, 1, "message", 1, "user", "hi"), (7, 3, "delta", 2, "assistant", "Hel"),
        (7, 5, "regenerate", 2, None, None), (7, 6, "delta", 2, None, "Good"), (7, 7, "delta", 2, None, " day"),
        (7, 8, "edit", 1, None, "hi there"), (7, 9, "unknown", 1, None, "x"), (8, None, "message", None, None, None),
        (None, 1, "message", 1, "user", "lost"), (8, None, "message", None, None, None),
    ]
    log = spark.createDataFrame([(*e, "clash") for e in events], SCHEMA)
    found = {r.conv_id: chat.read_back(r.formatted) for r in chat.format_conversations(log).collect()}
    assert found == {7: [("user", "hi there"), ("assistant", "Good day")], 8: [("", ""), ("", "")], None: [("user", "lost")]}


def test_empty_log(spark):
    empty = chat.format_conversations(spark.createDataFrame([], SCHEMA))
    assert queries.conversation_digests(empty).count() == 0
