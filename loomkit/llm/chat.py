"""Chat formatting with a grammar that is checked by reading the text back.

Every turn is rendered as an opening mark, the text and a closing mark.  A
deterministic parser then reads the rendered turn; if what it recovers is not
the source, the control strings inside the text are escaped and the turn is
rendered again.  Turns whose text holds no control string stay untouched."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import ship_package

#: Opening and closing mark of the roles that have their own.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
#: Marks of any other role; its name is part of the opening mark.
OTHER = ("<|role ", "|>", "<|end|>")
LOSS_ROLE = "assistant"
#: A control string, perhaps with escape signs after its first character.
CONTROL = re.compile(r"([<\[])(~*)(?=<SYS>>|</SYS>>|/?INST\]|/?s>|\|role |\|end\|>)")
ROLE_END = re.compile(r"\|(~*)(?=>)")


def escaped(text: str) -> str:
    """``text`` with one more ``~`` inside every control string."""
    return CONTROL.sub(r"\1\2~", text)


def unescaped(text: str) -> str:
    """The inverse of :func:`escaped`; other text stays as it is."""
    return CONTROL.sub(lambda m: m[1] + m[2][:-1], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as formatted text, with the range that holds the text itself."""
    opening, closing = MARKS.get(role) or (OTHER[0] + ROLE_END.sub(r"|\1~", role) + OTHER[1], OTHER[2])
    turn = opening + text + closing
    if read_turn(turn) != (role, text, len(turn)):
        text = escaped(text)
        turn = opening + text + closing
    return turn, len(opening), len(opening) + len(text)


def read_turn(formatted: str, at: int = 0) -> tuple[str, str, int] | None:
    """Role and text of the turn that starts at ``at`` and where it ends; None if
    no turn starts there.  A turn ends at the first closing mark of its role, and
    no other control string may stand before it."""
    for role, (opening, closing) in MARKS.items():
        if formatted.startswith(opening, at):
            start = at + len(opening)
            break
    else:
        if not formatted.startswith(OTHER[0], at):
            return None
        stop = formatted.find(OTHER[1], at)
        if stop < 0:
            return None
        role = ROLE_END.sub(lambda m: "|" + m[1][:-1], formatted[at + len(OTHER[0]):stop])
        start, closing = stop + len(OTHER[1]), OTHER[2]
    end = formatted.find(closing, start)
    if end < 0:
        return None
    text = formatted[start:end]
    if any(not m[2] for m in CONTROL.finditer(formatted, start, end)):
        return None
    return role, unescaped(text), end + len(closing)


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id``, ``turn``, ``formatted``, ``loss_from`` and ``loss_to`` for every
    row of ``turns``.  A conversation's training text is its rows' ``formatted``
    in order of turn, nothing between; the loss range (code points of the row)
    covers an assistant's text and is empty for other roles.  A null role or
    text counts as empty."""
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = dict(rows.dtypes)

    def form(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [render(r, t) for r, t in zip(frame["role"], frame["text"])]
            loss = frame["role"] == LOSS_ROLE
            yield pd.DataFrame({
                "conv_id": frame["conv_id"], "turn": frame["turn"].astype("Int64"),
                "formatted": [m[0] for m in made],
                "loss_from": [m[1] if own else 0 for m, own in zip(made, loss)],
                "loss_to": [m[2] if own else 0 for m, own in zip(made, loss)]})

    return rows.withColumn("turn", F.col("turn").cast("long")).mapInPandas(
        form, f"conv_id {kinds['conv_id']}, turn long, formatted string, loss_from long, loss_to long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation what its formatted text gives back: ``n_turns``,
    ``turns_sha256`` (role, newline, text, newline per turn), ``loss_chars`` and
    ``loss_sha256`` (the text under the loss ranges), ``formatted_chars``.

    Rows stream through in order of turn (null first, then by formatted text
    where turns tie), so a conversation of any length needs constant memory."""
    ship_package(formatted.sparkSession)
    kind = dict(formatted.dtypes)["conv_id"]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInPandas(_digest, f"conv_id {kind}, n_turns long, turns_sha256 string, "
                               "loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, open_ = None, False
    for frame in frames:
        done = []
        for row in frame.itertuples(index=False):
            if not open_ or not (row.conv_id == conv or pd.isna(row.conv_id) and pd.isna(conv)):
                if open_:
                    done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size))
                conv, open_ = row.conv_id, True
                n = chars = size = 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            role, text, _ = read_turn(row.formatted)
            turns.update(f"{role}\n{text}\n".encode())
            masked = unescaped(row.formatted[row.loss_from:row.loss_to])
            loss.update(masked.encode())
            n, chars, size = n + 1, chars + len(masked), size + len(row.formatted)
        yield pd.DataFrame(done, columns=columns)
    if open_:
        yield pd.DataFrame([(conv, n, turns.hexdigest(), chars, loss.hexdigest(), size)], columns=columns)
