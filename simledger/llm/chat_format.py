"""Chat formatting: turns become text segments with loss flags, by a declarative template.

A finite-state machine over the roles checks the order of the turns. It streams over
partitions sorted by conversation and turn and keeps one state, so a conversation of any
length passes through a task without being gathered. Control strings inside roles and
texts are escaped, and the formatted text reads back to the same turns.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn's role and text, which roles are trained on, and the allowed order.

    ``order`` maps a state to the roles that may follow and the state each leads to; a
    role without an entry is out of order and leaves the state as it was. ``control``
    are further strings that a text must not contain unescaped.
    """

    role_mark: str = "<|turn|>"
    text_mark: str = "<|text|>"
    end_mark: str = "<|end|>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained: frozenset[str] = frozenset({"assistant"})
    start: str = "start"
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "told", "user": "asked"},
        "told": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })

    @property
    def marks(self) -> list[str]:
        return sorted({self.role_mark, self.text_mark, self.end_mark, *self.control})

    def escaper(self):
        """Put a backslash after the first character of each control string, and of each that has some already."""
        found = re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in self.marks))
        return lambda text: found.sub(lambda m: m[0] + "\\", text)

    def unescaper(self):
        """Take one backslash out again where ``escaper`` put one."""
        found = re.compile("|".join(rf"({re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in self.marks))
        return lambda text: found.sub(lambda m: m[0][:-1], text)

    def reader(self):
        """From a formatted turn to its role and text."""
        turn = re.compile("(.*?)".join(map(re.escape, (self.role_mark, self.text_mark, self.end_mark))) + r"\n", re.S)
        plain = self.unescaper()

        def read(formatted: str) -> tuple[str, str]:
            found = turn.fullmatch(formatted)
            if not found:
                raise ValueError("not a turn of this template")
            return plain(found[1]), plain(found[2])
        return read


_SEGMENTS = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType())]))


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each turn: conv_id, turn, in_order and segments (text, loss), sorted in partitions.

    Turns follow ``turn``, then role and text where it repeats; repeated rows are turns of
    their own. A null role or text counts as empty, and rows without a conv_id form one
    conversation. Turns out of order are formatted too and marked. Other columns are dropped.
    """
    schema = T.StructType([turns.schema["conv_id"], turns.schema["turn"], T.StructField("in_order", T.BooleanType()),
                           T.StructField("segments", _SEGMENTS)])
    segments_type = to_arrow_type(_SEGMENTS)
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches):
        escape, last, state = template.escaper(), object(), template.start
        for batch in batches:
            valid, segments = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != last:
                    last, state = conv, template.start
                following = template.order.get(state, {}).get(role)
                valid.append(following is not None)
                state = following or state
                segments.append([
                    {"text": f"{template.role_mark}{escape(role)}{template.text_mark}", "loss": False},
                    {"text": escape(text), "loss": role in template.trained},
                    {"text": f"{template.end_mark}\n", "loss": False}])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(valid, pa.bool_()),
                                              pa.array(segments, segments_type)], schema.names)

    return ordered.mapInArrow(run, schema)


def digest_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted turns back and give counts and digests for each conversation.

    ``formatted`` comes from ``format_turns``: its partitions hold whole conversations in
    order, so digests are updated turn by turn.
    """
    schema = T.StructType([formatted.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")])
    types = [to_arrow_type(f.dataType) for f in schema]

    def run(batches):
        read, plain = template.reader(), template.unescaper()
        done, last, now = [], object(), None

        def close(row):
            return [row[0], row[1], row[2].hexdigest(), row[3], row[4].hexdigest(), row[5], row[6]]

        for batch in batches:
            for conv, fine, segments in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "in_order", "segments"))):
                if now is None or conv != last:
                    done += [close(now)] if now else []
                    last, now = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                role, text = read(whole)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                for loss in (plain(s["text"]) for s in segments if s["loss"]):
                    now[3] += len(loss)
                    now[4].update(loss.encode())
                now[5] += len(whole)
                now[6] &= fine
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], schema.names)
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(close(now), types)], schema.names)

    return formatted.mapInArrow(run, schema)
