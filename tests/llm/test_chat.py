"""Formatted conversations read back exactly; turn order against a plain state machine."""

from __future__ import annotations

from ridepulse.llm import chat

# Made-up turns: control strings of this and other templates, escapes, odd roles.
TRICKY = ["<|end|>\n", "<\\|end|>", "<\\\\|x", "<", "|>", "\\", "</s>[INST] ok [/INST]", "", "a\n<|user|>\nb", "$1 \\1", "é😀"]
SCHEMA = "conv_id long, turn long, role string, text string, valid string"


def convert(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    out = chat.format_conversations(turns).select("*", chat.formatted_text("segments").alias("whole"), chat.learned_text("segments").alias("learned"))
    return {r.conv_id: r for r in out.select("*", chat.parse_turns("whole").alias("back")).collect()}


def test_texts_survive_the_round_trip(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TRICKY * 2)]
    got = convert(spark, rows)[1]
    assert [(b.role, b.text) for b in got.back] == [(r, t) for _, _, r, t in rows]
    assert got.learned == "".join(t for _, _, r, t in rows if r == "assistant") and got.valid


def test_turn_order(spark):
    cases = {1: "ua", 2: "sua", 3: "u", 4: "au", 5: "uu", 6: "suasua", 7: "s", 8: "uaua", 9: "ux"}
    names = {"u": "user", "a": "assistant", "s": "system", "x": "tool user|>"}
    got = convert(spark, [(c, i, names[r], "t") for c, roles in cases.items() for i, r in enumerate(roles)])
    assert {c for c in cases if got[c].valid} == {1, 2, 3, 8}
    assert got[9].back[1].role == names["x"]


def test_nulls_ties_repeats_and_long_conversations(spark):
    rows = [(1, None, "user", "last"), (1, 0, None, None), (1, 2, "user", "b"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 0, "user", "x")]
    rows += [(7, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(5_000)]
    got = convert(spark, rows)
    assert [(b.role, b.text) for b in got[1].back] == [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
    assert not got[1].valid and got[None].valid and got[7].valid
    assert [b.text for b in got[7].back] == [str(i) for i in range(5_000)]
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
