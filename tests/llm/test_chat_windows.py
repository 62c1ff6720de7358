"""Chats cut into training windows and read back, on made-up chats."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import chat_windows
from tallyfold.llm.tokens import encoder, tokenizer_path

SCHEMA = "conv_id long, turn long, role string, text string, section string, tokens int"
PARTS = st.lists(st.sampled_from([*chat_windows.CONTROL, "\\", "\\\\", "<", "[", "\n", "%0A", "%", "|im_start|>", "/s>", "é", "a"]), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(PARTS, PARTS)
def test_texts_that_look_like_control_strings_come_back(role, text):
    formatted, start, end = chat_windows.format_turn(role, text)
    assert chat_windows.read_turns(formatted * 2) == [(role, text)] * 2
    assert chat_windows.unescape(formatted[start:end]) == text
    assert not any(c in chat_windows.escape(text) for c in chat_windows.CONTROL)


def made_up_chats() -> list[tuple]:
    """Short, long, empty and repeated turns, some without number, role or text, and a chat of many turns."""
    rng = random.Random(6)
    words = ["tea", "cup</s>", "[INST]", "été", "rain\n"]
    rows = []
    for chat in range(12):
        if chat % 3 == 0:
            rows.append((chat, 0, "system", f"be kind {chat}", "x", 0))
        for turn in range(1, rng.choice([1, 6, 30])):
            rows.append((chat, turn, "assistant" if turn % 2 else "user", " ".join(rng.choices(words, k=rng.choice([0, 3, 30, 90]))), "x", 0))
    rows += [(20, t, "user" if t % 2 else "system", None, None, None) for t in range(3)]
    rows += [(21, 5, "assistant", "same", None, 1)] * 3 + [(21, None, None, "no number", None, 1), (None, 1, "assistant", "no chat", None, 1)]
    return rows


def in_order(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    chats: dict = {}
    for conv_id, _, role, text, *_ in sorted(rows, key=lambda r: (r[0] or 0, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv_id, []).append((role or "", text or ""))
    return chats


@pytest.mark.parametrize("section", [4096, 8])
def test_windows_hold_every_turn_once_within_the_budget(spark, monkeypatch, section):
    monkeypatch.setattr(chat_windows, "SECTION_TURNS", section)
    monkeypatch.setattr(chat_windows, "SHARED_TURNS", 3)
    rows, budget, history = made_up_chats(), 200, 60
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    windows = chat_windows.chat_windows(table, tokenizer_path(), budget, history)
    words = encoder(tokenizer_path())
    size = lambda turns: sum(len(ids) // words.dtype.itemsize - 1 for ids in words.encode(chat_windows.format_turn(*t)[0] for t in turns))
    chats, said, learned = in_order(rows), {}, {}
    for w in windows.orderBy("conv_id", "section", "number").collect():
        turns, before = chat_windows.read_turns(w.text), said.setdefault(w.conv_id, [])
        old, new = turns[: w.repeated], turns[w.repeated :]
        assert new and w.turns == len(turns) and w.tokens == size(turns)
        system = chats[w.conv_id][:1] if chats[w.conv_id][0][0] == "system" else []
        assert w.tokens <= budget or len(new) <= 1 + len(system) and old in ([], system)
        if before:
            assert old[: len(system)] == system
            past = old[len(system) :]
            assert size(past) <= history and past == before[len(before) - len(past) :]
        before += new
        learned.setdefault(w.conv_id, []).extend(chat_windows.unescape(w.text[t.start : t.start + t.length]) for t in w.targets)
    assert said == chats
    assert learned == {k: [text for role, text in turns if role == "assistant"] for k, turns in chats.items()}

    for row in chat_windows.chat_digests(windows).collect():
        turns, loss = chats[row.conv_id], "".join(learned[row.conv_id])
        assert row.n_turns == len(turns) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_windows.chat_digests(windows).count() == len(chats)


def test_no_chats(spark):
    windows = chat_windows.chat_windows(spark.createDataFrame([], SCHEMA), tokenizer_path())
    assert windows.count() == 0 and chat_windows.chat_digests(windows).count() == 0
