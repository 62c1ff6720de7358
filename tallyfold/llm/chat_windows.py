"""Chats as training windows of a token budget, cut between turns.

Every turn is written between control strings, and control strings inside a
text are escaped, so that the windows can be read back. Running sums of the
turns' tokens decide where a window ends and how much of the last one it
repeats: each new window starts with the system turn and a limited history, and
only answers that no earlier window held are marked as targets.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.io import bounded_broadcast
from tallyfold.llm.base import slices
from tallyfold.llm.tokens import encoder

START, END = "<|im_start|>", "<|im_end|>\n"

#: Strings that chat models read as commands; only their first sign is one of ``<`` and ``[``.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<SYS>", "</SYS>", "[INST]", "[/INST]"]
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(?=\\*(?:{_REST}))"), re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")

#: Turn numbers that one task formats together; a longer chat is dealt to several tasks.
SECTION_TURNS = 4096
#: Last turn numbers of a section that the next one can repeat.
SHARED_TURNS = 32

WINDOWS = "conv_id long, section long, divided boolean, number int, text string, tokens long, turns int, repeated int, targets array<struct<start:int,length:int>>"


def escape(text: str) -> str:
    """Put a backslash behind the first sign of every control string, also of those that have some already."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn between its control strings, and where its text starts and ends; a missing role or text is empty."""
    name = escape(role or "").replace("%", "%25").replace("\n", "%0A")
    head, body = f"{START}{name}\n", escape(text or "")
    return head + body + END, len(head), len(head) + len(body)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window."""
    out = []
    for turn in window.split(START)[1:]:
        name, body = turn.removesuffix(END).split("\n", 1)
        out.append((unescape(name.replace("%0A", "\n").replace("%25", "%")), unescape(body)))
    return out


@dataclass
class Turn:
    """A formatted turn; its text lies between ``start`` and ``end``."""

    text: str
    start: int
    end: int
    tokens: int
    answer: bool


class Section:
    """The windows of one chat, or of one section of a long one, made while its turns arrive in order."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: list[Turn] = []
        self.system_seen = False  # whether an earlier window had the system turn
        self.turns: list[Turn] = []
        self.sums = [0]  # running sums: tokens before each turn of the window, and at its end
        self.repeated = 0  # turns at its start that an earlier window had

    def tokens(self) -> int:
        """Tokens of the open window."""
        return sum(t.tokens for t in self.system) + self.sums[-1] - self.sums[0]

    def add(self, turn: Turn) -> dict | None:
        """Take a new turn; returns the window before it if the turn no longer fits there."""
        done = None
        if self.turns and self.tokens() + turn.tokens > self.budget:
            done = self.close()
            left = self.budget - turn.tokens - sum(t.tokens for t in self.system)
            self.keep(min(self.history, left))
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn.tokens)
        return done

    def remember(self, turn: Turn) -> None:
        """Take a turn that a window of the section before had."""
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn.tokens)
        self.keep(self.history)

    def keep(self, most: int) -> None:
        """Keep the last turns that have at most ``most`` tokens together, as history of the next window."""
        cut = min(bisect_left(self.sums, self.sums[-1] - max(most, 0)), len(self.turns))
        self.turns, self.sums = self.turns[cut:], self.sums[cut:]
        self.repeated = len(self.turns)

    def close(self) -> dict | None:
        """The open window, or None if it holds nothing new."""
        if len(self.turns) == self.repeated and (self.system_seen or not self.system):
            return None
        turns, targets, at = self.system + self.turns, [], 0
        repeated = self.repeated + len(self.system) * self.system_seen
        for k, turn in enumerate(turns):
            if turn.answer and k >= repeated:
                targets.append({"start": at + turn.start, "length": turn.end - turn.start})
            at += len(turn.text)
        self.system_seen = True
        return {"text": "".join(t.text for t in turns), "tokens": self.tokens(), "turns": len(turns), "repeated": repeated, "targets": targets}


def _sections(turns: DataFrame) -> DataFrame:
    """Turns with their section; in long chats each section also gets the system turn and the last turns before it.

    ``kind`` is 0 for a repeated system turn, 1 for history and 2 for a section's own turns.
    """
    turn, section = F.coalesce("turn", F.lit(0)), F.floor(F.col("turn") / SECTION_TURNS)
    turns = turns.select(F.col("conv_id").cast("long"), turn.cast("long").alias("turn"), "role", "text").withColumn("section", section)
    spans = turns.groupBy("conv_id", "section").agg(F.min("turn").alias("least"))
    spans = spans.groupBy(F.col("conv_id").alias("long_id")).agg(F.collect_list("section").alias("sections"), F.min("least").alias("least"))
    spans = bounded_broadcast(spans.where(F.size("sections") > 1))
    joined = turns.join(spans, F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.size("sections") > 1), "left")

    starts, recent = (F.col("role") == "system") & (F.col("turn") == F.col("least")), F.pmod("turn", F.lit(SECTION_TURNS)) >= SECTION_TURNS - SHARED_TURNS
    kind = lambda s: F.when(s == F.col("section"), 2).when((s > F.col("section")) & starts, 0).when((s == F.col("section") + 1) & recent, 1)
    places = F.transform(F.coalesce("sections", F.array("section")), lambda s: F.struct(s.alias("section"), kind(s).alias("kind")))
    place = F.explode(F.filter(places, lambda p: p["kind"].isNotNull())).alias("place")
    found = joined.select("conv_id", "turn", "role", "text", F.col("sections").isNotNull().alias("divided"), F.array_min("sections").alias("first"), place)
    return found.select("conv_id", "turn", "role", "text", "divided", "place.*", F.coalesce(F.col("place.section") == F.col("first"), F.lit(True)).alias("opens"))


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = 4096, history: int = 1024) -> DataFrame:
    """Windows of at most ``budget`` tokens over chats of ``conv_id, turn, role, text``.

    Returns ``conv_id, section, divided, number, text, tokens, turns, repeated, targets``. In order of ``section``
    and ``number``, the turns of a chat's windows after the first ``repeated`` of each are its turns, each once.
    ``targets`` are the places of new texts of the role ``assistant`` in ``text``, in characters.

    Turns are never cut: a turn that is longer than the budget with the system turn gets a window of its own beyond
    it. A window repeats the last turns before it, up to ``history`` tokens in all. The system turn is what a chat
    starts with under the role ``system``. Tokens are counted turn by turn with the tokenizer file.

    Turns of equal number are ordered by role and text, a missing number is 0, and repeated rows stay. Rows without a
    ``conv_id`` are one chat. Chats with turn numbers beyond ``SECTION_TURNS`` are ``divided`` over tasks.
    """
    schema = to_arrow_schema(StructType.fromDDL(WINDOWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        key, section, number, done, size = None, None, 0, [], 0

        def take(window: dict | None) -> None:
            nonlocal number, size
            if window:
                number += 1
                size += len(window["text"])
                done.append({"conv_id": key[0], "section": key[1], "divided": key[2], "number": number, **window})

        for batch in slices(batches, "text", 8 << 20):
            rows = batch.to_pylist()
            formatted = [format_turn(r["role"], r["text"]) for r in rows]
            tokens = [len(ids) // words.dtype.itemsize - 1 for ids in words.encode(f[0] for f in formatted)]
            for row, (text, start, end), count in zip(rows, formatted, tokens, strict=True):
                turn = Turn(text, start, end, count, row["role"] == "assistant")
                if (own := (row["conv_id"], row["section"], row["divided"])) != key:
                    if section:
                        take(section.close())
                    key, section, number, opening = own, Section(budget, history), 0, row["opens"] and (row["turn"],)
                if row["kind"] == 0:
                    section.system.append(turn)
                    section.system_seen = True
                elif row["kind"] == 1:
                    section.remember(turn)
                elif opening == (row["turn"],) and row["role"] == "system" and not section.turns:
                    section.system.append(turn)
                else:
                    take(section.add(turn))
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done, size = [], 0
        if section:
            take(section.close())
        yield pa.RecordBatch.from_pylist(done, schema)

    order = ["conv_id", "section", "kind", "turn", "role", "text"]
    return _sections(turns).repartition("conv_id", "section").sortWithinPartitions(*order).mapInArrow(run, WINDOWS)


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class _Chat:
    """Counts and hashes of one chat, taken window by window."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, window: dict) -> None:
        text = window["text"]
        self.formatted_chars += len(text)
        for role, words in read_turns(text)[window["repeated"] :]:
            self.n_turns += 1
            self.said.update(f"{role}\n{words}\n".encode("utf-8", "surrogatepass"))
        for target in window["targets"]:
            words = unescape(text[target["start"] : target["start"] + target["length"]])
            self.loss_chars += len(words)
            self.loss.update(words.encode("utf-8", "surrogatepass"))

    def row(self) -> dict:
        names = ("conv_id", "n_turns", "loss_chars", "formatted_chars")
        return {n: getattr(self, n) for n in names} | {"turns_sha256": self.said.hexdigest(), "loss_sha256": self.loss.hexdigest()}


def chat_digests(windows: DataFrame) -> DataFrame:
    """Read chats back from the rows that ``chat_windows`` returns: one row per chat with digests of what it said.

    ``turns_sha256`` is over role, line break, text and line break of every turn, ``loss_sha256`` over all targets.
    The windows of a chat follow each other as ``chat_windows`` makes them, so only those of divided chats are
    shuffled, and a chat is hashed window by window, never held as a whole.
    """
    schema = to_arrow_schema(StructType.fromDDL(f"{WINDOWS}, {DIGESTS}"))

    def read(batches: Iterator[pa.RecordBatch], gathered: bool = False) -> Iterator[pa.RecordBatch]:
        chat = None
        for batch in batches:
            done = []
            for window in batch.to_pylist():
                if window.get("n_turns") is not None or window["divided"] and not gathered:
                    done.append(window)  # already read, or not yet together with the rest of its chat
                    continue
                if chat is None or chat.conv_id != window["conv_id"]:
                    done += [chat.row()] if chat else []
                    chat = _Chat(window["conv_id"])
                chat.add(window)
            yield pa.RecordBatch.from_pylist(done, schema)
        if chat:
            yield pa.RecordBatch.from_pylist([chat.row()], schema)

    found = windows.mapInArrow(read, f"{WINDOWS}, {DIGESTS}")
    together = found.repartition("conv_id").sortWithinPartitions("conv_id", "section", "number")
    return together.mapInArrow(partial(read, gathered=True), f"{WINDOWS}, {DIGESTS}").select("conv_id", *StructType.fromDDL(DIGESTS).names)
