"""Formatting conversations as training windows.

A turn is written as ``### role``, a line break, its text and ``</turn>``.
Control strings inside roles and texts are escaped with a backslash, so every
output can be read back exactly.

A conversation that exceeds the token budget becomes several windows.  Prefix
sums of the turns' tokens choose how many whole turns a window takes.  Each
window opens with the conversation's system turn and repeats a little history,
so that its first answer has context.  Loss applies to assistant texts that are
new in the window: a repeated answer is masked, so each is learned once.

Tokens are counted before conversations are gathered.  A conversation then
streams through one task turn by turn; memory holds one window."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.packing import load_tokenizer
from stowline.llm.tables import columns_as

START, END = "### ", "</turn>\n"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def escape(text: str) -> str:
    """A backslash after every character that could begin a control string."""
    return re.sub(r"\\|#(?=##)|<(?=/turn>)", r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text, flags=re.S)


def format_turn(role: str | None, text: str | None) -> str:
    return f"{START}{escape(role or '').replace('\n', '\\n')}\n{escape(text or '')}{END}"


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in formatted text."""
    turns = (turn.removeprefix(START).split("\n", 1) for turn in text.split(END)[:-1])
    return [(unescape(role), unescape(said)) for role, said in turns]


class Turn(NamedTuple):
    role: str | None
    text: str  # formatted
    total: int  # tokens of the conversation up to and with this turn
    tokens: int


class Window(NamedTuple):
    """``text`` repeats known turns up to ``fresh_from``; ``loss`` has the spans to learn."""

    text: str
    fresh_from: int
    loss: list[tuple[int, int]]
    tokens: int


def _window(repeated: list[Turn], fresh: list[Turn]) -> Window:
    at = fresh_from = sum(len(turn.text) for turn in repeated)
    loss = []
    for turn in fresh:
        if turn.role == "assistant":
            loss.append((at + turn.text.index("\n") + 1, at + len(turn.text) - len(END)))
        at += len(turn.text)
    text = "".join(turn.text for turn in chain(repeated, fresh))
    return Window(text, fresh_from, loss, sum(turn.tokens for turn in chain(repeated, fresh)))


def cut_windows(turns: Iterator[tuple[str | None, str, int]], budget: int, history: int) -> Iterator[Window]:
    """Windows over a conversation's turns (role, formatted text, tokens).

    Whole turns are taken while their prefix sum stays within the budget, less
    the system turn and at most ``history`` tokens of repeated turns.  Repeated
    turns give way to a long new one, oldest first.  A turn that exceeds the
    budget with the system turn alone gets a window of its own, uncut."""
    system: Turn | None = None
    repeated: list[Turn] = []
    fresh: list[Turn] = []
    total = taken = 0  # tokens so far; tokens before this window's new turns
    for role, text, tokens in turns:
        total += tokens
        turn = Turn(role, text, total, tokens)
        if fresh and total - taken > budget - sum(old.tokens for old in repeated):
            yield _window(repeated, fresh)
            recent = [old for old in chain(repeated, fresh) if old is not system]
            end = recent[-1].total if recent else 0
            room = min(history, budget - tokens - (system.tokens if system else 0))
            repeated = [old for old in recent if end - old.total + old.tokens <= room]
            if system:
                repeated.insert(0, system)
            fresh, taken = [], total - tokens
        if role == "system" and system is None:
            system = turn
        fresh.append(turn)
    if fresh:
        yield _window(repeated, fresh)


def format_conversations(
    conversations: DataFrame,
    budget: int = 1024,
    history: int = 256,
    ranks_path: str | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The windows of every conversation: ``conv_id``, ``window`` (from 0),
    ``text``, ``fresh_from``, ``loss`` (spans of ``text``) and ``tokens``.

    Turns follow ``turn``, then role and text, nulls first.  Null roles and
    texts count as empty; repeated rows are turns of their own; rows without a
    conversation form one.  A conversation's windows come in order and in one
    partition.  An empty table gives no rows."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("formatted string, tokens int")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        encode = load_tokenizer(path)
        turns = [format_turn(role, text) for role, text in zip(roles, texts)]
        return pd.DataFrame({"formatted": turns, "tokens": [len(encode(turn)) for turn in turns]})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for conv_id, turns in groupby(rows(), key=lambda row: row[0]):
            for number, made in enumerate(cut_windows((turn[1:] for turn in turns), budget, history)):
                loss = [{"start": start, "end": end} for start, end in made.loss]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([conv_id], kind),
                        pa.array([number], pa.int32()),
                        pa.array([made.text]),
                        pa.array([made.fresh_from], pa.int32()),
                        pa.array([loss], SPANS),
                        pa.array([made.tokens], pa.int64()),
                    ],
                    ["conv_id", "window", "text", "fresh_from", "loss", "tokens"],
                )

    turns = columns_as(conversations, conv_id=id_col, turn=turn_col, role=role_col, text=text_col)
    kind = conversations.schema[id_col].dataType.simpleString()
    return (
        turns.withColumn("made", formatted("role", "text"))
        .select("conv_id", "turn", "role", "made.formatted", "made.tokens")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "formatted")
        .select("conv_id", "role", "formatted", "tokens")
        .mapInArrow(
            windows,
            f"conv_id {kind}, window int, text string, fresh_from int, "
            "loss array<struct<start:int,end:int>>, tokens bigint",
        )
    )


def digest_windows(windows: DataFrame) -> DataFrame:
    """What each conversation's windows hold, read back from their text:
    ``n_turns``, ``turns_sha256`` (role, line break, text, line break per new
    turn), ``loss_chars``, ``loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``.  ``windows`` must come from ``format_conversations``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for conv_id, made in groupby(rows(), key=lambda row: row[0]):
            turns, loss = sha256(), sha256()
            count = learned = length = 0
            for _, text, fresh_from, spans in made:
                length += len(text)
                for role, said in read_turns(text[fresh_from:]):
                    turns.update(f"{role}\n{said}\n".encode())
                    count += 1
                for span in spans:
                    said = unescape(text[span["start"] : span["end"]])
                    loss.update(said.encode())
                    learned += len(said)
            columns = [count, turns.hexdigest(), learned, loss.hexdigest(), length]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], kind), *(pa.array([value]) for value in columns)], ["conv_id", *names]
            )

    kind = windows.schema["conv_id"].dataType.simpleString()
    return windows.select("conv_id", "text", "fresh_from", "loss").mapInArrow(
        digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
