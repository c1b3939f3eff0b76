"""Conversations as training windows within a token budget.

Running sums of turn tokens decide which turns a window takes, always whole.
Every window opens with the conversation's system turn and repeats a limited
history; what is repeated is masked, so each assistant text is a target once.

The template marks every turn with control strings.  The same strings inside a
text are broken by a backslash after their first character, and backslashes are
doubled, so ``read_turns`` gets back exactly what went in.

Conversations stream through a task sorted by turn: a window and its history are
all that is held, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
# What stands before and after a text of each role; any other role is named between its own marks.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
ROLE_MARKS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL = re.compile("|".join(re.escape(m) for m in [*sum(MARKS.values(), ()), *ROLE_MARKS]))
ROLES = {start: role for role, (start, _) in MARKS.items()}
SCHEMA = "window long, repeated int, tokens long, text string, targets array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def marked(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text begins."""
    if role in MARKS:
        start, end = MARKS[role]
    else:
        start, end = ROLE_MARKS[0] + escape(role) + ROLE_MARKS[1], ROLE_MARKS[2]
    return start + escape(text) + end, len(start)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted window."""
    marks, out = list(CONTROL.finditer(text)), []
    k = 0
    while k < len(marks):
        role = ROLES.get(marks[k][0])
        if role is None:
            role = unescape(text[marks[k].end():marks[k + 1].start()])
            k += 1
        out.append((role, unescape(text[marks[k].end():marks[k + 1].start()])))
        k += 2
    return out


def count_tokens(text: str) -> int:
    """Words, and a token for each of the two marks."""
    return len(text.split()) + 2


def windows(turns: Iterable[tuple[str, str]], budget: int, history: int) -> Iterator[tuple]:
    """Windows of one conversation: number, repeated turns, tokens, text, target spans.

    A window ends before the turn that would exceed ``budget``; a single turn
    larger than that has a window of its own.  The turns repeated before the
    next one are the latest that fit into ``history`` tokens and leave it room.
    """
    system, recent, held, window = None, deque(), 0, []
    number = total = repeated = fresh = 0

    def formatted():
        parts, targets, at = [], [], 0
        for k, (role, text, _) in enumerate(window):
            part, begin = marked(role, text)
            if role == "assistant" and k >= repeated:
                targets.append({"start": at + begin, "end": at + len(part) - len(MARKS[role][1])})
            parts.append(part)
            at += len(part)
        return number, repeated, total, "".join(parts), targets

    for role, text in turns:
        tokens = count_tokens(text)
        if fresh and total + tokens > budget:
            yield formatted()
            number += 1
            room = min(history, budget - tokens - (system[2] if system else 0))
            again = []
            for turn in reversed(recent):
                room -= turn[2]
                if room < 0:
                    break
                again.append(turn)
            window = ([system] if system else []) + again[::-1]
            total, repeated, fresh = sum(t[2] for t in window), len(window), 0
        turn = (role, text, tokens)
        window.append(turn)
        total, fresh = total + tokens, fresh + 1
        if role == "system" and system is None and number == 0 and len(window) == 1:
            system = turn
        else:
            recent.append(turn)
            held += tokens
            while len(recent) > 1 and held - recent[0][2] >= history:
                held -= recent.popleft()[2]
    if fresh:
        yield formatted()


def _in_windows(budget: int, history: int):
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i, (role, text)) for b in batches for part in (b.slice(k, 256) for k in range(0, len(b), 256))
                for i, role, text in zip(*(part.column(c).to_pylist() for c in range(3))))
        out, size = [], 0

        def batch():
            columns = list(zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        names = ["id", "window", "repeated", "tokens", "text", "targets"]
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), spans]
        waiting = next(rows, None)
        while waiting:
            own = waiting[0]

            def turns():
                nonlocal waiting
                while waiting and waiting[0] == own:
                    yield waiting[1]
                    waiting = next(rows, None)

            for window in windows(turns(), budget, history):
                out.append((own, *window))
                size += len(window[3])
                if size > 1 << 20:
                    yield batch()
                    out, size = [], 0
        if out:
            yield batch()
    return emit


def conversation_windows(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text", *, budget: int = BUDGET, history: int = HISTORY
                         ) -> DataFrame:
    """Formatted windows of every conversation.

    Columns: the conversation's id (an integer), window (from 0), repeated
    (turns at its start that an earlier window had), tokens, text and
    targets, the spans of ``text`` that carry loss (code points, end
    exclusive).  Null roles and texts are empty.  Turns with one number go by role
    and text, repeated rows are turns like any others, a null turn comes first,
    and rows with a null id form one conversation.
    """
    turns = conversations.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.col(turn_column).alias("turn"))
    return (turns.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
            .mapInArrow(_in_windows(budget, history), f"id long, {SCHEMA}").withColumnRenamed("id", id_column))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, out = None, []

    def close():
        if own:
            out.append((own["id"], own["n"], own["turns"].hexdigest(), own["chars"], own["loss"].hexdigest(), own["formatted"]))

    def batch():
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[
            "id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for whole in batches:
        for part in (whole.slice(k, 64) for k in range(0, len(whole), 64)):
            for i, repeated, text, targets in zip(*(part.column(c).to_pylist() for c in range(4))):
                if own is None or own["id"] != i:
                    close()
                    own = {"id": i, "n": 0, "turns": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "formatted": 0}
                for role, said in read_turns(text)[repeated:]:
                    own["n"] += 1
                    own["turns"].update(f"{role}\n{said}\n".encode())
                for span in targets:
                    learned = unescape(text[span["start"]:span["end"]])
                    own["chars"] += len(learned)
                    own["loss"].update(learned.encode())
                own["formatted"] += len(text)
        if len(out) > 10_000:
            yield batch()
            out = []
    close()
    if out:
        yield batch()


def window_digests(windows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What a reader of the windows gets back, per conversation, for checking a formatted corpus against its source.

    Columns: the id, n_turns, turns_sha256 (of role, newline, text, newline
    per turn), loss_chars and loss_sha256 (of the unescaped text under the targets) and
    formatted_chars (of all windows).
    """
    return (windows.select(F.col(id_column).alias("id"), "repeated", "text", "targets", "window").repartition("id")
            .sortWithinPartitions("id", "window").drop("window")
            .mapInArrow(_digests, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("id", id_column))
