"""Chat turns as training text that can be parsed back exactly.

Each turn is rendered between control strings, parsed again, and compared with
its source.  Where they differ, because the text itself holds a control
string, its control strings are escaped and the turn is rendered again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")
_TURN = re.compile(re.escape(START) + r"((?:(?!<\|im_(?:start|end)\|>)[^\n])*)\n"
                   r"((?:[^<]|<(?!\|im_(?:start|end)\|>))*+)" + re.escape(END) + "\n")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """Turns of a rendered conversation: (role, text, start and end of the text as rendered).

    Raises ValueError where the text is not a row of whole turns.
    """
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(turn[1]))
        turns.append((role, _unescape(turn[2]), *turn.span(2)))
        at = turn.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped as far as it takes to parse back to the same role and text."""
    head, body = role, text
    while True:
        out = f"{START}{head}\n{body}{END}\n"
        try:
            if [t[:2] for t in parse(out)] == [(role, text)]:
                return out
        except ValueError:
            pass
        if (head, body) != (role, text):
            raise ValueError("the turn cannot be rendered")
        # One more backslash in every control string; a role's line breaks and backslashes are escaped as well.
        head = _CONTROL.sub(r"<\\\1|\2|>", role.replace("\\", "\\\\").replace("\n", "\\n"))
        body = _CONTROL.sub(r"<\\\1|\2|>", text)


def format_turn(role: Column | str, text: Column | str) -> Column:
    """A struct (rendered, loss_start, loss_end); nulls are empty, and only assistant texts lie under the loss."""
    kind = pa.struct([("rendered", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())])

    @F.arrow_udf("struct<rendered string, loss_start int, loss_end int>")
    def turn(roles: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for r, t in zip(roles, texts):
            rendered = render(r.as_py() or "", t.as_py() or "")
            role, _, start, end = parse(rendered)[0]
            out.append({"rendered": rendered, "loss_start": start, "loss_end": end if role == TRAINED_ROLE else start})
        return pa.array(out, kind)

    return turn(role, text)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row (conversation, turn, rendered, loss_start, loss_end) per turn.

    A conversation's training text is its turns' ``rendered`` in order; the
    loss covers the characters from ``loss_start`` to ``loss_end`` of each.
    Null roles and texts are empty; repeated turns stay.
    """
    return turns.select(F.col(conv_col), F.col(turn_col), format_turn(role_col, text_col).alias("_f")).select(
        conv_col, turn_col, "_f.*")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of rows ordered by conversation; a conversation of any length takes the memory of one batch."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, out, state = object(), [], None

    def flush():
        columns = list(zip(*out)) or [()] * len(names)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def close():
        if state:
            out.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

    for batch in batches:
        for conv, rendered, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv != current:
                close()
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(rendered):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            trained = _unescape(rendered[start:end])
            state[2] += len(trained)
            state[3].update(trained.encode())
            state[4] += len(rendered)
        yield flush()
    close()
    yield flush()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trained texts as read back from the formatted text.

    Turns are ordered by number; those with the same number by their rendered
    text.  Rows without a conversation id form one conversation.
    """
    formatted = format_conversations(turns.withColumn("conv_id", F.col("conv_id").cast("long")))
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return rows.select("conv_id", "rendered", "loss_start", "loss_end").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
