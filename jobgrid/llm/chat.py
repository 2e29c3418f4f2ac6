"""Chat formatting: conversations become training text with a loss mask.

A template declares, for every role, the marks around a turn and whether
its text counts for the loss.  A state machine over the roles checks the
order of turns.  Control strings that occur inside a text are broken up
by an escape character, so the formatted text can be read back exactly.

Conversations are partitioned by ID and streamed turn by turn in order;
no conversation is held in memory as a whole, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class TurnForm:
    """The marks before and after a turn's text, and whether the text counts for the loss."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and which role may follow which.

    ``other`` writes roles that ``turns`` does not name; its ``{role}``
    stands for the role.  ``follows`` maps a role, or "" for the start, to the
    roles allowed next.  ``controls`` are the strings that must not occur in
    a text unescaped; each has two characters at least.
    """

    turns: dict[str, TurnForm]
    other: TurnForm
    follows: dict[str, tuple[str, ...]]
    controls: tuple[str, ...] = field(default=())

    @cached_property
    def _control(self) -> re.Pattern:
        """The first character of every control string, overlapping ones too, and every escape."""
        return re.compile(f"(?={'|'.join(map(re.escape, self.controls))})(.)|({re.escape(ESCAPE)})", re.S)

    @cached_property
    def _forms(self) -> list[tuple[str | None, TurnForm, re.Pattern]]:
        def pattern(form: TurnForm) -> re.Pattern:
            before = re.escape(form.before).replace(re.escape("{role}"), "(?P<role>.*?)")
            return re.compile(f"{before}(?P<text>.*){re.escape(form.after)}", re.S)

        named: list[tuple[str | None, TurnForm]] = [*self.turns.items(), (None, self.other)]
        return [(role, form, pattern(form)) for role, form in named]

    def escape(self, text: str) -> str:
        return self._control.sub(lambda m: (m[1] or m[2]) + ESCAPE, text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(f"(.){re.escape(ESCAPE)}", r"\1", text, flags=re.S)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as ``(text, loss)`` pieces: mark, text, mark."""
        form = self.turns.get(role, self.other)
        before = form.before if role in self.turns else form.before.replace("{role}", self.escape(role))
        return [(before, False), (self.escape(text), form.loss), (form.after, False)]

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for role, _, pattern in self._forms:
            if found := pattern.fullmatch(formatted):
                return self.unescape(found["role"]) if role is None else role, self.unescape(found["text"])
        raise ValueError(f"not a formatted turn: {formatted[:80]!r}")


#: Marks in the style of instruction-tuned models; only assistant texts count for the loss.
INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={
        "system": TurnForm("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": TurnForm("[INST] ", " [/INST]"),
        "assistant": TurnForm("<s> ", " </s>", loss=True),
    },
    other=TurnForm("<|{role}|>", "<|end|>"),
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    controls=("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>", "<|", "|>"),
)

_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
_TURNS = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("in_order", pa.bool_()), ("segments", _SEGMENTS)])


def format_conversations(conversations: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Every turn as text segments with loss flags: conv_id, turn_no, in_order, segments.

    Turns are numbered from 0 by ``turn``, ties by role and text; repeated
    rows are turns of their own.  ``in_order`` is false where the role may not
    follow the one before.  NULL text and role count as empty.  Other columns
    are ignored.  Each partition holds whole conversations in order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, last = object(), 0, ""
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                role, text = role or "", text or ""
                if conv_id != current:
                    current, number, last = conv_id, 0, ""
                pieces = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                allowed = role in template.follows.get(last, ())
                rows.append({"conv_id": conv_id, "turn_no": number, "in_order": allowed, "segments": pieces})
                number, last = number + 1, role
            yield pa.RecordBatch.from_pylist(rows, schema=_TURNS)

    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(write, "conv_id long, turn_no long, in_order boolean, segments array<struct<text string, loss boolean>>")
    )


_SUMMARY = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
    + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())]
)


class _Summary:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars, self.in_order = conv_id, 0, 0, 0, True
        self.turn_digest, self.loss_digest = hashlib.sha256(), hashlib.sha256()

    def add(self, segments: list[dict], in_order: bool, read: Callable[[str], tuple[str, str]]) -> None:
        formatted = "".join(s["text"] for s in segments)
        role, text = read(formatted)
        self.turn_digest.update(f"{role}\n{text}\n".encode())
        learned = "".join(ChatTemplate.unescape(s["text"]) for s in segments if s["loss"])
        self.loss_digest.update(learned.encode())
        self.turns, self.chars = self.turns + 1, self.chars + len(formatted)
        self.loss_chars += len(learned)
        self.in_order &= in_order

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.turns,
            "turns_sha256": self.turn_digest.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss_digest.hexdigest(),
            "formatted_chars": self.chars,
            "in_order": self.in_order,
        }


def read_back(formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per conversation, from what ``format_conversations`` returned, without a further shuffle.

    n_turns and turns_sha256 (of role, newline, text, newline per turn)
    cover the turns as read from the formatted text; loss_chars and
    loss_sha256 cover the unescaped text under the loss mask.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["turn_no"] == 0:
                    done += [current.row()] if current else []
                    current = _Summary(row["conv_id"])
                current.add(row["segments"], row["in_order"], template.read)
            yield pa.RecordBatch.from_pylist(done, schema=_SUMMARY)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=_SUMMARY)

    return formatted.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )
