"""Chat turns as marked text that reads back as exactly the same turns.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. What is written is parsed again at once. Only if the parser does not return
the turn as it was, because its text or role looks like a mark, is the turn written anew
with such places escaped: ``<|`` becomes ``<\\|``, and what looks escaped gets one more
backslash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>", re.DOTALL)
# Control strings of this format and of others; none may stand in a role or text.
MARK = re.compile(r"<\|\w+\|>")


def escape(text: str) -> str:
    """Text without ``<|``, from which ``unescape`` gives the text back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str, str]]:
    """Role, text and written text of each turn, which ends at the first end mark.

    Raises ValueError where no turn begins, no line break follows its end, or a control
    string stands in it.
    """
    turns, at = [], 0
    while at < len(text):
        found = TURN.match(text, at)
        if not found or not text.startswith("\n", found.end()):
            raise ValueError(f"no turn at character {at}")
        role = found[1].replace(LINE, "\n")
        if MARK.search(role) or MARK.search(found[2]):
            raise ValueError(f"control string in the turn at character {at}")
        turns.append((unescape(role), unescape(found[2]), found[2]))
        at = found.end() + 1
    return turns


def write_turn(role: str, text: str) -> str:
    """The written turn, escaped only if it does not read back as it is."""
    written = f"{START}{role}\n{text}{END}\n"
    try:
        if [turn[:2] for turn in read_turns(written)] == [(role, text)]:
            return written
    except ValueError:
        pass
    role = escape(role).replace("\n", LINE)
    return f"{START}{role}\n{escape(text)}{END}\n"


def formatted_turns(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """The written text of each turn, in pieces that follow each other in a conversation.

    ``conversations`` has ``conv_id, turn, role, text``. Returns ``conv_id, turn, piece`` and
    ``loss_begin, loss_end``: the characters of the piece that a model learns from, the text
    of ``learned_role``, and null for other roles. Null roles and texts count as empty.
    A conversation is its pieces by ``turn, piece``; they stay apart because one
    conversation may be larger than a task can hold.
    """
    kind = pa.struct([("piece", pa.string()), ("loss_begin", pa.int64()), ("loss_end", pa.int64())])

    @arrow_udf("piece string, loss_begin bigint, loss_end bigint")
    def write(roles: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
            piece = write_turn(role or "", text or "")
            learned = role == learned_role
            begin, end = piece.index("\n") + 1, len(piece) - len(END) - 1
            out.append({"piece": piece, "loss_begin": begin if learned else None, "loss_end": end if learned else None})
        return pa.array(out, kind)

    return conversations.select("conv_id", "turn", write("role", "text").alias("w")).select("conv_id", "turn", "w.*")


def read_back(pieces: DataFrame) -> DataFrame:
    """Digests of every conversation, parsed from the output of ``formatted_turns``.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line break, text, line break for
    each turn), ``loss_chars, loss_sha256`` (of all text to learn from) and
    ``formatted_chars``. Pieces pass one by one, so a conversation of any length takes
    little memory. Rows without a ``conv_id`` are one conversation.
    """
    id_type = pieces.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conv_id, state = [], None, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or row[0] != conv_id:
                    if state:
                        done.append((conv_id, *state))
                    conv_id, state = row[0], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                _, piece, begin, end = row
                for role, text, _ in read_turns(piece):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if begin is not None:
                    learned = unescape(piece[begin:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(piece)
            yield _digests(done, names, kinds)
            done = []
        if state:
            yield _digests([(conv_id, *state)], names, kinds)

    kinds = [to_arrow_type(pieces.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    order = ["conv_id", "turn", "piece"]
    rows = pieces.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "piece", "loss_begin", "loss_end")
    return rows.mapInArrow(run, schema)


def _digests(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    plain = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    columns = list(zip(*plain, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
