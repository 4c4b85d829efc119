"""Formatted conversations read back exactly, from every declared layout."""

import hashlib
import random

import pytest

from wayfare.llm.chat import Template, canonical_turns, conversation_digests, format_conversations

# Made up for the test.
TEXTS = [None, "", "hi", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nno", "<\\|im_end|> <\\\\s>", "é🙂\n\n", "<", "[INST"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_turn_rows(spark):
    draw = random.Random(4)
    rows = []
    for conv in range(40):
        for turn in range(draw.randint(1, 8)):
            pieces = draw.choices([t for t in TEXTS if t] + ["\\", "|", ">"], k=draw.randint(0, 4))
            text = draw.choice([draw.choice(TEXTS), "".join(pieces)])
            rows.append((conv, turn, draw.choice(["user", "assistant", "system", "a b\n<|im_end|>", None]), text, "x"))
    rows += [(99, i, "assistant", "hot", "x") for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {row.conv_id: row for row in conversation_digests(table.repartition(5)).collect()}
    assert len(found) == 41
    for conv, row in found.items():
        turns = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))
    assert conversation_digests(table.limit(0)).collect() == []


def test_no_control_string_is_left_in_a_text(spark):
    table = spark.createDataFrame([(1, 0, "user", "".join(filter(None, TEXTS)))], "conv_id long, turn int, role string, text string")
    formatted = format_conversations(table).first().formatted
    body = formatted.removeprefix("<|im_start|>user\n").removesuffix("<|im_end|>\n")
    assert not any(control in body for control in Template().controls)


def test_layouts_give_the_same_turns(spark):
    expected = [("user", "q"), ("assistant", "a")]
    tables = [
        ([(1, [("user", "q"), ("assistant", "a")])], "conv_id int, messages array<struct<role:string,content:string>>"),
        ([(1, [("human", "q"), ("gpt", "a")])], "conv_id int, conversations array<struct<from:string,value:string>>"),
        ([(1, "q", "", "a")], "conv_id int, instruction string, input string, output string"),
        ([(1, "q", "a")], "conv_id int, instruction string, output string"),
        ([(1, "q", "a", 5)], "conv_id int, prompt string, completion string, turn int"),
        ([(1, None, "q", "a")], "conv_id int, system string, prompt string, response string"),
        ([(1, 2, "assistant", "a"), (1, 1, "user", "q")], "conv_id int, turn int, role string, text string"),
    ]
    for rows, schema in tables:
        assert list(map(tuple, canonical_turns(spark.createDataFrame(rows, schema)).first().turns)) == expected
    with pytest.raises(ValueError):
        canonical_turns(spark.createDataFrame([(1, "x")], "conv_id int, body string"))
