"""Conversations as training text, with the segments that count for the loss."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_ROWS = 5_000


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles whose text is trained on, and the order of roles.

    ``follows`` maps a role to those that may come next; the empty role is the
    start. ``last`` lists roles that may end a conversation.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    last: frozenset[str] = frozenset({"assistant"})

    def escape(self, text: str) -> str:
        """Break up the start of any mark with a backslash, and double backslashes."""
        return text.replace("\\", "\\\\").replace("<|", "<\\|")

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """(text, whether it counts for the loss) of one turn; the role takes a line of its own."""
        name = self.escape(role).replace("\n", "\\n")
        return [(f"{self.opening}{name}\n", False), (self.escape(text), role in self.trained), (self.closing, False)]

    def parse(self, turn: str) -> tuple[str, str]:
        """The role and text that a formatted turn holds."""
        if not (turn.startswith(self.opening) and turn.endswith(self.closing)):
            raise ValueError("not a formatted turn")
        role, _, text = turn[len(self.opening):len(turn) - len(self.closing)].partition("\n")
        return self.unescape(role), self.unescape(text)


SEGMENTS = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType())]))


def format_conversations(turns: DataFrame, template: ChatTemplate, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Each turn as text segments with loss flags, in order within each conversation.

    Returns the conversation id, ``turn_no`` (from 0), ``segments``, ``allowed``
    (whether the role may follow the one before) and ``ended`` (for a
    conversation's last turn, whether it may end there; else null). Turns out of
    order are formatted and flagged, not dropped. Turns with the same number are
    ordered by role and text, null turn numbers come first, and a null role or
    text counts as empty.

    The turns of a conversation reach one task in order and are streamed
    through it; the task holds the latest turn only, however long the
    conversation.
    """
    order = [F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
             F.coalesce(text, F.lit("")).alias("text")]
    rows = turns.select(order).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    id_type = turns.schema[conv_id].dataType
    schema = T.StructType([
        T.StructField("conv", id_type), T.StructField("turn_no", T.LongType()), T.StructField("segments", SEGMENTS),
        T.StructField("allowed", T.BooleanType()), T.StructField("ended", T.BooleanType())])

    def run(batches):
        held, names = None, schema.fieldNames()
        for batch in batches:
            for start in range(0, len(batch), MAX_ROWS):
                out = []
                for conv, _, role, text in zip(*(c.to_pylist() for c in batch.slice(start, MAX_ROWS).columns)):
                    same = held is not None and held[0] == conv
                    if held is not None:
                        out.append(held[:4] + (None if same else held[5] in template.last,))
                    before, number = (held[5], held[1] + 1) if same else ("", 0)
                    parts = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                    held = (conv, number, parts, role in template.follows.get(before, ()), None, role)
                if out:
                    yield to_batch(out, names, batch.schema.field(0).type)
        if held is not None:
            yield to_batch([held[:4] + (held[5] in template.last,)], names, pa.array([held[0]]).type)

    return rows.mapInArrow(run, schema).withColumnRenamed("conv", conv_id)


def to_batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
    kinds = [id_type, pa.int64(), segment, pa.bool_(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_back(formatted: DataFrame, template: ChatTemplate, conv_id: str = "conv_id") -> DataFrame:
    """What the formatted text of each conversation says, as counts and digests.

    Takes the rows of ``format_conversations`` as they come. Returns the id,
    ``n_turns``, ``turns_sha256`` (role, newline, text, newline of each turn),
    ``loss_chars`` and ``loss_sha256`` (all text that counts for the loss),
    ``formatted_chars`` and ``valid`` (all roles in order, and a proper end).
    """
    schema = T.StructType([
        formatted.schema[conv_id], T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType()), T.StructField("valid", T.BooleanType())])

    def run(batches):
        state = None
        for batch in batches:
            out = []
            for conv, number, segments, allowed, ended in zip(*(c.to_pylist() for c in batch.columns)):
                if not number:
                    state = [sha256(), sha256(), 0, 0, True]
                whole = "".join(s["text"] for s in segments)
                role, text = template.parse(whole)
                state[0].update(f"{role}\n{text}\n".encode())
                loss = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                state[1].update(loss.encode())
                state[2] += len(loss)
                state[3] += len(whole)
                state[4] &= allowed and ended is not False
                if ended is not None:
                    out.append((conv, number + 1, state[0].hexdigest(), state[2], state[1].hexdigest(), state[3], state[4]))
            if out:
                kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], schema.fieldNames())

    return formatted.select(conv_id, "turn_no", "segments", "allowed", "ended").mapInArrow(run, schema)
