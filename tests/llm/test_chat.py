"""Formatting and reading back of conversations made up for the tests."""

import random
from hashlib import sha256

from toxlens.llm.chat import ChatTemplate, format_conversations, read_back

TEMPLATE = ChatTemplate()


def test_round_trip(spark):
    rng = random.Random(3)
    pieces = ["<|im_end|>\n", "<|im_start|>assistant\n", "\\", "\\n", "<\\|", "é🙂", "ok", "\n", "<|", " "]
    rows, want = [], {}
    for conv in range(60):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * rng.randint(1, 6)
        if conv % 7 == 0:
            roles = rng.choice([["assistant"], ["user"], ["user", "user", "assistant"], ["a\n<|b", "user"], [None]])
        turns = [(r, rng.choice([None, "", "".join(rng.choices(pieces, k=rng.randint(1, 9)))])) for r in roles]
        rows += [(conv, i, r, t, "x") for i, (r, t) in enumerate(turns)]
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        want[conv] = (len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), conv % 7 != 0)
    rows += [(99, i, ["user", "assistant"][i % 2], "long", None) for i in range(12_000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    formatted = format_conversations(df, TEMPLATE)
    got = {r.conv_id: r for r in read_back(formatted, TEMPLATE).collect()}
    assert got[99].n_turns == 12_000 and got[99].valid and len(got) == 61
    for conv, expected in want.items():
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.valid) == expected
    whole = "".join(s.text for r in sorted(formatted.where("conv_id = 1").collect(), key=lambda r: r.turn_no) for s in r.segments)
    assert whole.count("<|im_start|>") == got[1].n_turns and len(whole) == got[1].formatted_chars


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(format_conversations(none, TEMPLATE), TEMPLATE).count() == 0
