"""All conversations here are made up for the test."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from jobgrid.llm.chat import INSTRUCTION_TEMPLATE, format_conversations, read_back

PARTS = st.sampled_from([*INSTRUCTION_TEMPLATE.controls, "\\", "<", "[", "INST]", "|", "s>", " ", "\n", "é", "word"])
TURN = "conv_id long, turn long, role string, text string, segments string"


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(["system", "user", "assistant", "tool", ""]), st.lists(PARTS, max_size=12).map("".join))
def test_every_turn_reads_back(role, text):
    pieces = INSTRUCTION_TEMPLATE.segments(role, text)
    assert INSTRUCTION_TEMPLATE.read("".join(t for t, _ in pieces)) == (role, text)
    assert not any(c in pieces[1][0] for c in INSTRUCTION_TEMPLATE.controls)


def test_conversations_keep_turns_and_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]", ""),
        (1, 0, "user", "hi\\", ""),
        (1, 2, "user", None, ""),
        (1, 3, "assistant", "é" * 5000, ""),
        (2, 0, "assistant", "first", ""),
        (2, 0, "assistant", "first", ""),
        (3, None, None, "lost", ""),
    ]
    found = {r["conv_id"]: r for r in read_back(format_conversations(spark.createDataFrame(rows, TURN))).collect()}
    for conv_id, turns in {1: [rows[1], rows[0], rows[2], rows[3]], 2: rows[4:6], 3: rows[6:]}.items():
        written = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learned = "".join(r[3] for r in turns if r[2] == "assistant")
        row = found[conv_id]
        assert row["n_turns"] == len(turns) and row["turns_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert row["loss_chars"] == len(learned) and row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert [found[i]["in_order"] for i in (1, 2, 3)] == [True, False, False]
    assert read_back(format_conversations(spark.createDataFrame([], TURN))).count() == 0
