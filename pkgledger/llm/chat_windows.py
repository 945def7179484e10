"""Chat transcripts as training windows within a token budget.

Running sums of the turns' tokens choose how many whole turns a window takes.
Every window starts with the conversation's system turn, then repeats a little
history, then brings new turns. Only the new assistant turns are trained on:
the loss mask leaves out what an earlier window has taught.

A turn is written ``<|im_start|>role``, a new line, the text and ``<|im_end|>``.
Control strings inside texts and roles get a backslash behind their first
character, one more than they have; reading takes it away again.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.tokens import encoded, tokenizer_json
from pkgledger.operators.ordering import positions

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_WINDOW = pa.schema([("conv_id", pa.int64()), ("chapter", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                     ("n_tokens", pa.int64()), ("n_repeated", pa.int32()), ("loss", pa.list_(_SPAN))])
_WINDOW_SQL = "conv_id long, chapter long, window long, text string, n_tokens long, n_repeated int, loss array<struct<start:int,end:int>>"


def escaped(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_written(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_read(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window."""
    return [(_role_read(r), unescaped(t)) for r, t in _TURN.findall(text)]


def _turn_written(role: str, text: str) -> tuple[str, str]:
    return f"{START}{_role_written(role)}\n", escaped(text)


def written(turns: list[tuple[str, str]], n_repeated: int) -> tuple[str, list[dict]]:
    """A window's text, and the spans of its new assistant texts."""
    out, spans, at = [], [], 0
    for k, (role, text) in enumerate(turns):
        head, body = _turn_written(role, text)
        if role == "assistant" and k >= n_repeated:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


#: What a turn is to a chapter: one of its own, context from before it, or the conversation's system turn.
NEW, HISTORY, SYSTEM = 0, 1, 2


def windows(turns: Iterator[tuple[int, str, str, int]], budget: int, history: int) -> Iterator[tuple[list[tuple[str, str]], int, int]]:
    """Cut ``(part, role, text, tokens)`` into windows: their turns, how many of those are repeated, and their tokens.

    A window keeps to the budget unless its only new turn, behind the system
    turn, exceeds it.
    """
    system, past, waiting, total = [], [], [], 0

    def cut() -> tuple[list[tuple[str, str]], int, int]:
        nonlocal system, past, waiting, total
        room = budget - sum(t[2] for t in system)
        back = np.cumsum([t[2] for t in reversed(past)])
        kept = bisect_right(back, min(history, room - waiting[0][2]))
        again = system + past[len(past) - kept:]
        room -= int(back[kept - 1]) if kept else 0
        n = max(1, bisect_right(np.cumsum([t[2] for t in waiting]), room))
        new, waiting = waiting[:n], waiting[n:]
        total -= sum(t[2] for t in new)
        if not system and not past and new[0][0] == "system":
            system, past = new[:1], new[1:]
        else:
            past = past + new
        past = past[len(past) - bisect_right(np.cumsum([t[2] for t in reversed(past)]), history):]
        return [t[:2] for t in again + new], len(again), sum(t[2] for t in again + new)

    for part, *turn in turns:
        if part == SYSTEM:
            system = [tuple(turn)]
        elif part == HISTORY:
            past.append(tuple(turn))
        else:
            waiting.append(tuple(turn))
            total += turn[2]
            while total > budget and waiting:
                yield cut()
    while waiting:
        yield cut()


def _rows(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple]:
    for b in batches:
        head = [b.column(n).to_pylist() for n in ("conv_id", "chapter", "part", "role", "text")]
        # Turns end at a new line, which no token crosses, so a window has as many tokens as its turns together.
        whole = pa.array(["".join([*_turn_written(role, text), END, "\n"]) for role, text in zip(*head[3:])], pa.large_string())
        sizes = np.concatenate([s for _, _, s in encoded(whole, vocabulary)] or [np.empty(0, np.int64)])
        yield from zip(*head, sizes.tolist())


def _format(vocabulary, budget: int, history: int):
    def format_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for (conv, chapter), rows in groupby(_rows(batches, vocabulary.value), key=lambda r: r[:2]):
            for k, (turns, n_repeated, tokens) in enumerate(windows((r[2:] for r in rows), budget, history)):
                text, loss = written(turns, n_repeated)
                held.append((conv, chapter, k, text, tokens, n_repeated, loss))
                size += len(text)
                if size > 4 << 20:
                    yield _batch(held)
                    held, size = [], 0
        if held:
            yield _batch(held)
    return format_


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _WINDOW)], schema=_WINDOW)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, chapter_turns: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Training windows of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, chapter, window, text, n_tokens, n_repeated, loss``:
    ``loss`` holds the spans to train on (code points, end exclusive), and the
    first ``n_repeated`` turns of a text are context. Null roles and texts count
    as empty, a null turn as 0; rows of the same turn are ordered by role and text and all kept.

    A conversation of any length is spread over tasks: each ``chapter_turns``
    turns form a chapter. It gets the conversation's system turn and as many
    turns from before it as can fit the history, since a turn has a token at least.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    sizes = plain.groupBy("conv_id").agg(F.count("*").alias("n_turns")).filter(F.col("n_turns") > chapter_turns)
    first = [F.lit(0).cast("long").alias("chapter"), F.lit(NEW).alias("part")]
    if sizes.isEmpty():
        rows = plain.select("*", *first)
    else:
        at = F.col("nth") - 1
        own, last = F.floor(at / chapter_turns), F.floor((F.col("n_turns") - 1) / chapter_turns)
        opening = (at == 0) & (F.col("role") == "system")
        until = F.when(opening, last).otherwise(F.least(last, F.floor((at + history) / chapter_turns)))
        part = F.when(F.col("chapter") == own, NEW).when(opening, SYSTEM).otherwise(HISTORY)
        long = positions(plain.join(sizes, "conv_id"), ["conv_id"], order, "nth").withColumn("chapter", F.explode(F.sequence(own, until)))
        rows = plain.join(sizes, "conv_id", "left_anti").select("*", *first).unionByName(long.select(*plain.columns, "chapter", part.alias("part")))
    dealt = rows.repartition("conv_id", "chapter").sortWithinPartitions("conv_id", "chapter", F.desc("part"), *order)
    return dealt.mapInArrow(_format(vocabulary, budget, history), _WINDOW_SQL)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for b in batches for r in zip(*(b.column(n).to_pylist() for n in ("conv_id", "text", "n_repeated", "loss"))))
    out = []
    for conv, own in groupby(rows, key=lambda r: r[0]):
        turns, loss, n, n_loss, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, text, n_repeated, spans in own:
            size += len(text)
            for role, said in turns_of(text)[n_repeated:]:
                turns.update(f"{role}\n{said}\n".encode())
                n += 1
            for span in spans:
                taught = unescaped(text[span["start"]:span["end"]])
                loss.update(taught.encode())
                n_loss += len(taught)
        out.append((conv, n, turns.hexdigest(), n_loss, loss.hexdigest(), size))
        if len(out) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _DIGEST)], schema=_DIGEST)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _DIGEST)], schema=_DIGEST)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read windows back: per conversation its turns, what is trained on and the formatted size, each turn once and in order.

    A digest runs over a conversation from start to end, so one task streams
    through each conversation; it holds one window at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "chapter", "window")
    return ordered.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
