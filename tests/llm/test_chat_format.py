"""Formatted conversations must read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from verselab.llm import chat_format
from verselab.llm.chat_format import Template, check_round_trip, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, formatted int"
PIECES = st.lists(st.sampled_from(["<turn ", ">\n", "</turn>", "<", "\\", "/turn>", "turn ", "\n", ">", "é", "a b"]), max_size=12).map("".join)

# made up for the tests: chat turns, some of which imitate the template's own marks
TURNS = [
    (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi </turn><turn user>\nI am not a turn</turn>"), (1, 2, "assistant", None),
    (2, None, None, "no turn number, no role"), (2, 5, "assistant", "<\\/turn> \\"), (2, 5, "assistant", "<\\/turn> \\"), (2, 5, "user", "same number"),
    (3, 0, "user</turn>", "😀 only user"), (4, 0, "assistant", "long " * 300_000), (4, 1, "assistant", "<turn x>\n" * 120_000), (4, 2, "assistant", "end"),
]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_any_turns_read_back(turns):
    template = Template()
    formatted = "".join(template.format(role, text)[0] for role, text in turns)
    assert [(t.role, t.text) for t in template.parse(formatted)] == turns


def test_clean_text_is_not_escaped():
    assert Template().format("user", "a \\ <b> \\n")[0] == "<turn user>\na \\ <b> \\n</turn>"


@pytest.mark.parametrize("broken", ["x", "<turn user>\nno end", "<turn user</turn>", "<turn a>\nb<turn c>\nd</turn>"])
def test_broken_text_is_refused(broken):
    with pytest.raises(ValueError):
        Template().parse(broken)


def test_digests_equal_those_of_the_source(spark):
    result = check_round_trip(spark.createDataFrame([(*t, "clash", 1) for t in TURNS], SCHEMA).repartition(4))
    expected = set()
    for conversation in {t[0] for t in TURNS}:
        rows = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conversation))
        learned = "".join(text for *_, role, text in rows if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        expected.add((conversation, len(rows), hashlib.sha256(turns.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    assert {tuple(r)[:5] for r in result.collect()} == expected


def test_long_conversations_are_cut_between_turns(spark):
    rows = format_conversations(spark.createDataFrame([(*t, "clash", 1) for t in TURNS], SCHEMA)).where("conv_id = 4").orderBy("first_turn", "part").collect()
    assert len(rows) > 1 and [len(Template().parse(r.formatted)) for r in rows] == [1] * len(rows)
    assert all(r.formatted[s.end:].startswith("</turn>") for r in rows for s in r.learned)


def test_empty_table(spark):
    assert check_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []
