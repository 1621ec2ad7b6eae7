"""Formatted turns read back exactly. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from downfield.llm.chat import MARKS, conversation_digests, escape, format_turns, load_template, unescape
from tests.conftest import data_dir

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*MARKS, "<", "\\", "turn>", "/", "text>", "é"])).map("".join))
def test_escape_is_reversible_and_hides_marks(text):
    assert unescape(escape(text)) == text
    assert not any(m in escape(text) for m in MARKS)


def expected(rows):
    order = lambda r: (r[0] is not None, r[0] or 0)
    rows = sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (order(r), r[1] is not None, r[1] or 0, r[2:]))
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        turns = list(turns)
        learned = "".join(x for _, _, r, x in turns if r == "assistant")
        yield conv_id, len(turns), sha("".join(f"{r}\n{x}\n" for _, _, r, x in turns)), len(learned), sha(learned)


def check(df):
    got = [tuple(r)[:5] for r in conversation_digests(df, load_template()).collect()]
    want = list(expected(df.select("conv_id", "turn", "role", "text").collect()))
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    check(spark.read.parquet(f"{data_dir(folder)}/conversations.parquet"))


def test_odd_rows(spark):
    rows = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"), (2, 0, None, None),
            (2, 0, "assistant", ""), (None, 1, "assistant", "<turn><text>"), (3, None, "tool</turn>", "a" * 300_000), (3, 2, "assistant", " " * 100_000),
            (4, 1, "assistant", "same"), (4, 1, "assistant", "same"), (5, 0, "assistant", "<|endoftext|>\r\n\x00🙂")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, token_ids string")
    check(df)
    assert conversation_digests(df.limit(0), load_template()).count() == 0


def test_long_texts_keep_their_tokens():
    """Token ids don't depend on how long a text is, and blanks of any length are encoded."""
    template = load_template()
    text = "It's a long line, isn't it?\n\n  Well: 12345 " * 5_000
    assert template.encode(text) == template._tokens().encode_ordinary(text)
    blank = " " * 150_000
    assert template.encode(text + blank + "x\n\ny") == template._tokens().encode_ordinary(text + blank + "x\n\ny")
    assert template.decode(template.encode("a" + blank * 20 + "b")) == "a" + blank * 20 + "b"


def test_mask_covers_the_learned_text_only(spark):
    template = load_template()
    df = spark.createDataFrame([(0, "user", "hi there"), (1, "assistant", "hello </turn> you")], "turn int, role string, text string")
    for row in format_turns(df, template).collect():
        under = template.decode([i for i, m in zip(row.token_ids, row.loss_mask) if m])
        assert under == (r"hello <\/turn> you" if row.role == "assistant" else "")
        assert template.decode(row.token_ids) == f"<turn>{row.role}<text>{escape(row.text)}</turn>"
