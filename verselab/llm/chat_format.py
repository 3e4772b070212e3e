"""Format conversations so that their turns can be read back exactly.

A turn is ``<turn role>``, a line break, the text and ``</turn>``. Text that holds such a mark would
be read as markup, so each formatted turn is parsed again and compared with its source; what comes
back changed has its marks escaped by a backslash inside them (``<\\/turn>``) until both are equal.
Turns without marks stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verselab.llm.stored import stored

SEGMENT_CHARS = 1 << 20


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    start: int  # where the escaped text lies
    end: int


@dataclass(frozen=True)
class Template:
    """The marks around a turn, and the roles whose text a model learns to write.

    No mark may end as it starts, as text before it could then shift it.
    """

    opening: str = "<turn "
    named: str = ">\n"
    closing: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)

    @cached_property
    def marks(self) -> str:
        # any number of backslashes may stand after a mark's first character
        return "|".join(f"(?<={re.escape(m[0])}){{}}(?=\\\\*{re.escape(m[1:])})" for m in (self.opening, self.named, self.closing))

    def escape(self, content: str) -> str:
        return re.sub(self.marks.replace("{}", ""), r"\\", content)

    def restore(self, content: str) -> str:
        return re.sub(self.marks.replace("{}", r"\\"), "", content) if "\\" in content else content

    def parse(self, formatted: str) -> list[Turn]:
        """The turns of a formatted text; raises ``ValueError`` where it breaks the grammar."""
        turns, at = [], 0
        while at < len(formatted):
            named = formatted.find(self.named, at)
            start = named + len(self.named)
            end = formatted.find(self.closing, start)
            if not formatted.startswith(self.opening, at) or named < 0 or end < 0 or formatted.find(self.opening, at + 1, end) >= 0:
                raise ValueError(f"no turn at character {at}")
            turns.append(Turn(self.restore(formatted[at + len(self.opening):named]), self.restore(formatted[start:end]), start, end))
            at = end + len(self.closing)
        return turns

    def format(self, role: str, text: str) -> tuple[str, Turn]:
        """One formatted turn and what the parser reads from it, which equals the source."""
        for own_role, own_text in ((role, text), (role, self.escape(text)), (self.escape(role), self.escape(text))):
            formatted = f"{self.opening}{own_role}{self.named}{own_text}{self.closing}"
            try:
                turns = self.parse(formatted)
            except ValueError:
                continue
            if [(t.role, t.text) for t in turns] == [(role, text)]:
                return formatted, turns[0]
        raise ValueError("the template's marks can't be told from text")


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id``, ``first_turn``, ``part``, ``formatted`` and ``learned`` of each conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns follow ``turn``, nulls first, then role and text; repeated rows are turns of their own, and
    a null role or text counts as empty. ``learned`` lists the spans, in characters, that a
    model learns to write. A conversation is one row, or several where it is longer than
    ``SEGMENT_CHARS`` or spans two partitions: in the order of ``first_turn`` (nulls first) and
    ``part`` they make up the whole. So no task has to hold a conversation, however long.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, spans, size, first, part = [], [], 0, None, 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": first[0], "first_turn": first[1], "part": part, "formatted": "".join(held), "learned": spans}], fields)

        for batch in batches:
            for conversation, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (conversation != first[0] or size > SEGMENT_CHARS):
                    yield segment()
                    held, spans, size, part = [], [], 0, part + 1
                if not held:
                    first = conversation, turn
                formatted, read = template.format(role, text)
                if role in template.learned:
                    spans.append({"start": size + read.start, "end": size + read.end})
                held.append(formatted)
                size += len(formatted)
        if held:
            yield segment()

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    fields = pa.schema([("conv_id", pa.int64()), ("first_turn", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(span))])
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, first_turn long, part long, formatted string, learned array<struct<start:long,end:long>>")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations and digest their turns and what a model learns from them.

    Gives ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break for
    each turn), ``loss_chars``, ``loss_sha256`` (of the learned spans, unescaped) and
    ``formatted_chars``. A conversation passes through one task, as a digest needs its turns in
    order, but one row at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now = [], None
        for batch in batches:
            for conversation, text, learned in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned"))):
                if now is None or conversation != now["conv_id"]:
                    if now:
                        done.append(finished(now))
                    now = {"conv_id": conversation, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for turn in template.parse(text):
                    now["turns_sha256"].update(f"{turn.role}\n{turn.text}\n".encode())
                    now["n_turns"] += 1
                for span in learned:
                    own = template.restore(text[span["start"]:span["end"]])
                    now["loss_sha256"].update(own.encode())
                    now["loss_chars"] += len(own)
                now["formatted_chars"] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if now:
            yield pa.RecordBatch.from_pylist([finished(now)])

    def finished(row: dict) -> dict:
        return row | {c: row[c].hexdigest() for c in ("turns_sha256", "loss_sha256")}

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn", "part")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def check_round_trip(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Write all conversations formatted, read the files back and digest what they hold."""
    return read_back(stored(format_conversations(conversations, template)), template)
