"""Chat turns formatted for training, with a loss mask over what the assistant says.

A conversation is the run of its formatted turns. Control strings inside texts
are escaped by a backslash after their first character, which can be undone
exactly, so that no text can end its turn or begin another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dimvault.llm import textscan

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Rest of each control string after its first character, < or [.
_CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"
ESCAPE, ESCAPED = rf"([<\[])(\\*)({_CONTROL})", r"\1\\\2\3"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_CONTROL})")

TURNS = "conv_id long, turn long, formatted string, loss_start long, loss_end long"


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _assemble(parts: list[pa.Array]) -> pa.Array:
    """Join the columns row by row, in one buffer of the final size."""
    columns = [textscan.text_bytes(part) for part in parts]
    lengths = np.array([np.diff(offsets) for _, offsets in columns])
    ends = np.cumsum(lengths.T.ravel())
    starts = np.concatenate([[0], ends[:-1]]).reshape(-1, len(parts)).T
    buffer = np.empty(int(ends[-1]), np.uint8)
    for (data, offsets), length, start in zip(columns, lengths, starts):
        buffer[np.arange(len(data)) + np.repeat(start - offsets[:-1], length)] = data
    offsets = np.concatenate([[0], ends[len(parts) - 1 :: len(parts)]]).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in textscan.slices(whole)):
        role, text = (
            pc.replace_substring_regex(pc.fill_null(batch[name], ""), pattern=ESCAPE, replacement=ESCAPED)
            for name in ("role", "text")
        )
        same = lambda value: pa.array([value] * batch.num_rows, pa.string())
        formatted = _assemble([same(TURN_START), role, same("\n"), text, same(TURN_END)])
        start = pc.add(pc.cast(pc.utf8_length(role), pa.int64()), len(TURN_START) + 1)
        speaks = pc.fill_null(pc.equal(batch["role"], "assistant"), False)
        length = pc.if_else(speaks, pc.cast(pc.utf8_length(text), pa.int64()), 0)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["turn"], formatted, start, pc.add(start, length)],
            ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
        )


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for every turn.

    The loss mask counts code points of ``formatted``, end exclusive, and is
    empty unless the role is ``assistant``. A null role or text is empty.
    Repeated rows stay; further columns are ignored.
    """
    columns = conversations.selectExpr("bigint(conv_id) conv_id", "bigint(turn) turn", "string(role) role", "string(text) text")
    return columns.mapInArrow(_format, TURNS)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose turns come one after another; holds no more than one batch."""
    rows, now = [], None

    def close() -> None:
        if now:
            conv_id, turns, said, n_turns, loss, length = now
            rows.append((conv_id, n_turns, turns.hexdigest(), loss, said.hexdigest(), length))

    def out() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for conv_id, formatted, start, end in zip(*(batch[k].to_pylist() for k in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if now is None or now[0] != conv_id:
                close()
                now = [conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
            said = unescape(formatted[start:end])
            now[1].update(unescape(formatted[len(TURN_START) : -len(TURN_END)]).encode() + b"\n")
            now[2].update(said.encode())
            now[3:] = now[3] + 1, now[4] + len(said), now[5] + len(formatted)
        yield out()
        rows.clear()
    close()
    yield out()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back: number of turns, digest of all roles and texts, and digest of what the loss mask covers.

    Turns with the same number are taken in the order of their formatted text.
    """
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
