"""Formatted conversations read back as they were. All turns here are made up for the tests."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from stratum.llm.chat import ChatTemplate, format_conversations, read_conversations

MARKS = st.lists(st.sampled_from(["\\", "### ", "###", ":\n", "</turn>", "</turn>\n", "</turn", "#", "<", "\n", " ", "é", "assistant"]), max_size=8)
SCHEMA = "conv_id long, turn long, role string, text string, place string"


@given(st.lists(st.tuples(MARKS.map("".join), MARKS.map("".join)), max_size=5))
def test_any_text_survives(turns):
    template = ChatTemplate()
    assert template.read("".join(t for turn in turns for t, _ in template.segments(*turn))) == turns


def summary(turns):
    learned = "".join(text for role, text in turns if role == "assistant")
    return (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            len(learned), sha256(learned.encode()).hexdigest())


def test_conversations_of_any_order(spark):
    said = {1: [("system", "s"), ("user", "### "), ("assistant", "a\\</turn>")], 2: [("user", "u"), ("user", "u")],
            3: [("assistant", "x"), ("user", "y")], 4: [("", ""), ("user", "é" * 70_000)], None: [("user", "?"), ("assistant", "!")],
            5: [("user", "one"), ("assistant", "two")]}
    rows = [(c, i, r or None, t or None, "clash") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rows[-1] = (5, None, "assistant", "two", "clash")  # a turn without a number comes last
    formatted = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA))
    found = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert {c: tuple(r)[1:5] for c, r in found.items()} == {c: summary(t) for c, t in said.items()}
    assert {c for c, r in found.items() if r.in_order} == {1, None, 5}
    texts = {c: "".join(s.text for r in sorted(formatted.collect(), key=lambda r: r.place) if r.conv_id == c for s in r.segments) for c in said}
    assert {c: len(t) for c, t in texts.items()} == {c: r.formatted_chars for c, r in found.items()}
    assert ChatTemplate().read(texts[1]) == said[1]


def test_order_of_roles(spark):
    roles = ["system", "user", "assistant", "assistant", "tool", "user"]
    turns = spark.createDataFrame([(1, i, r, "t", "") for i, r in enumerate(roles)], SCHEMA)
    rows = sorted(format_conversations(turns).collect(), key=lambda r: r.place)
    assert [r.in_order for r in rows] == [True, True, True, False, False, False]
    assert [[s.loss for s in r.segments] for r in rows] == [[False, r == "assistant", False] for r in roles]
    assert format_conversations(turns.limit(0)).collect() == read_conversations(format_conversations(turns.limit(0))).collect() == []
