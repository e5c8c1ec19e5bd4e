"""Conversations as training texts: turn-aligned windows within a token budget.

A conversation longer than the budget becomes several windows.  Running sums of the
turns' tokens decide how many whole turns fit.  Each window repeats the system turn
and the last few turns before it, so that replies keep their context, and marks the
parts a model learns from: every assistant text once, in the window where it is new.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Texts and roles that hold such control strings are escaped, and read back unchanged.

Turns are taken by number; equal numbers go by role and text, and repeated rows stay.
A null role or text counts as empty.  An empty table gives an empty result, other
columns are not read.  A turn longer than the budget gets a window of its own, uncut.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefline.llm.pieces import byte_level_encoder

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Tokens of the control strings around a turn, counted generously.
_MARKUP_TOKENS = 16
_WINDOWS = ("conv_id long, window long, text string, repeated_turns long, "
            "loss array<struct<start: long, end: long>>, n_tokens long")


def escape(text: str) -> str:
    r"""Puts one more ``\`` into every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Reverses ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@dataclass
class _Turn:
    role: str
    text: str  # both escaped
    tokens: int


@dataclass
class _Conversation:
    """What the next window needs of the turns read so far."""

    conv_id: int | None
    budget: int
    history_turns: int
    system: _Turn | None = None
    recent: list[_Turn] = field(default_factory=list)  # the last turns of the windows before
    shown: list[_Turn] = field(default_factory=list)  # repeated in the open window
    new: list[_Turn] = field(default_factory=list)
    tokens: int = 0  # of the open window
    windows: int = 0
    turns: int = 0

    def context(self, room: int) -> list[_Turn]:
        """The system turn and the latest earlier turns that leave ``room``."""
        left = self.budget - room - (self.system.tokens if self.system else 0)
        history: list[_Turn] = []
        for turn in reversed(self.recent):
            left -= turn.tokens
            if left < 0:
                break
            history.insert(0, turn)
        return ([self.system] if self.system else []) + history

    def add(self, turn: _Turn) -> Iterator[dict]:
        if self.new and self.tokens + turn.tokens > self.budget:
            yield self.close()
        if not self.new:
            self.shown = self.context(turn.tokens) if self.windows else []
            self.tokens = sum(t.tokens for t in self.shown)
        self.new.append(turn)
        self.tokens += turn.tokens
        if not self.turns and turn.role == "system":
            self.system = turn
        self.turns += 1

    def close(self) -> dict:
        """The open window as a row."""
        parts, loss, length = [], [], 0
        for place, turn in enumerate(self.shown + self.new):
            head = f"<|im_start|>{turn.role}\n"
            parts.append(f"{head}{turn.text}<|im_end|>\n")
            if turn.role == "assistant" and place >= len(self.shown):
                start = length + len(head)
                loss.append({"start": start, "end": start + len(turn.text)})
            length += len(parts[-1])
        row = {"conv_id": self.conv_id, "window": self.windows, "text": "".join(parts),
               "repeated_turns": len(self.shown), "loss": loss, "n_tokens": self.tokens}
        kept = [t for t in self.recent + self.new if t is not self.system]
        self.recent = kept[-self.history_turns:] if self.history_turns else []
        self.new = []
        self.windows += 1
        return row


def format_windows(turns: DataFrame, tokenizer: str, budget: int = 2048, history_turns: int = 2) -> DataFrame:
    """The windows of every conversation, with the spans that carry the loss.

    Escaping and token counts run on the rows as they are read.  A conversation's
    rows then stream through one task in order, which holds one window at a time.
    Its windows come out in order.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers, roles, texts = batch.columns
            escaped = pa.array([escape(t or "") for t in texts.to_pylist()], pa.string())
            tokens = [len(ids) + _MARKUP_TOKENS for ids in byte_level_encoder(tokenizer).encode(escaped)]
            yield pa.RecordBatch.from_arrays(
                [keys, numbers, pa.array([escape_role(r or "") for r in roles.to_pylist()], pa.string()),
                 escaped, pa.array(tokens, pa.int64())], ["conv_id", "turn", "role", "text", "tokens"])

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                            ("repeated_turns", pa.int64()),
                            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                            ("n_tokens", pa.int64())])
        open_: _Conversation | None = None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if open_ is None or open_.conv_id != r["conv_id"]:
                    if open_:
                        rows.append(open_.close())
                    open_ = _Conversation(r["conv_id"], budget, history_turns)
                rows += open_.add(_Turn(r["role"], r["text"], r["tokens"]))
            yield pa.RecordBatch.from_pylist(rows, schema)
        if open_:
            yield pa.RecordBatch.from_pylist([open_.close()], schema)

    selected = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    counted = selected.mapInArrow(prepare, "conv_id long, turn long, role string, text string, tokens long")
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "tokens").mapInArrow(window, _WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the turns and of the loss text of each conversation, from its windows.

    ``windows`` must hold a conversation's windows in order and in one partition,
    as ``format_windows`` returns them.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        totals: list | None = None

        def done(rows: list[list]) -> pa.RecordBatch:
            rows = [[k, n, t.hexdigest(), c, x.hexdigest(), f] for k, n, t, c, x, f in rows]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            ended = []
            for r in batch.to_pylist():
                if totals is None or r["window"] == 0:
                    if totals:
                        ended.append(totals)
                    totals = [r["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in _TURN.findall(r["text"])[r["repeated_turns"]:]:
                    totals[1] += 1
                    totals[2].update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                for span in r["loss"]:
                    text = unescape(r["text"][span["start"]:span["end"]])
                    totals[3] += len(text)
                    totals[4].update(text.encode())
                totals[5] += len(r["text"])
            yield done(ended)
        if totals:
            yield done([totals])

    return windows.mapInArrow(read, schema)


def conversation_digests(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Formats conversations and proves from the output that nothing was lost."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_back(format_windows(turns, tokenizer))
