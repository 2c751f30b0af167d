"""Turn conversations into token sequences with a loss mask, and read them back.

Every role and every text is encoded on its own, and reserved ids that no text can produce are
put between them. Control strings inside texts are escaped, so a text cannot end its turn. The
loss mask comes from prefix sums over the places where learned texts begin and end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.token_counts import TokenSpans


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around a turn: ``opening`` role ``divider`` text ``closing``.

    Each has a reserved id behind the vocabulary. They begin with a character that none of
    them holds elsewhere, so two of them never overlap in a text.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        first = self.opening[:1]
        if not first or first == "\\" or any(c[:1] != first or first in c[1:] or len(c) < 2 for c in self.controls):
            raise ValueError("control strings must begin with one character that they hold nowhere else")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, text: str) -> str:
        """Put a backslash behind the first character of every control string, escaped ones included."""
        return re.sub(self._pattern(r"\\*"), lambda found: f"{found[0][0]}\\{found[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(self._pattern(r"\\+"), lambda found: found[0][0] + found[0][2:], text)

    def _pattern(self, backslashes: str) -> str:
        rests = "|".join(re.escape(control[1:]) for control in self.controls)
        return f"{re.escape(self.opening[0])}{backslashes}(?:{rests})"


class ChatEncoder:
    """Encodes turns with reserved ids behind the vocabulary, and decodes them."""

    def __init__(self, vocabulary: bytes, template: ChatTemplate):
        self.template = template
        self.spans = TokenSpans(vocabulary)
        first = len(self.spans.lengths)
        self.opening, self.divider, self.closing = first, first + 1, first + 2

    def turn(self, role: str, text: str) -> list[int]:
        """The tokens of one turn."""
        role, text = (self.spans.ids(self.template.escape(part)) for part in (role, text))
        return [self.opening, *role, self.divider, *text, self.closing]

    def mask(self, ids: np.ndarray, learned: np.ndarray) -> np.ndarray:
        """1 for the tokens of learned texts; ``ids`` are whole turns and ``learned`` has one flag for each."""
        steps = np.zeros(len(ids) + 1, np.int8)
        steps[np.flatnonzero(ids == self.divider)[learned] + 1] += 1
        steps[np.flatnonzero(ids == self.closing)[learned]] -= 1
        return np.cumsum(steps[:-1], dtype=np.int8)

    def turns(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the whole turns in ``ids`` open, divide and close."""
        closings = np.flatnonzero(ids == self.closing)
        return tuple(np.flatnonzero(ids == mark)[: len(closings)] for mark in (self.opening, self.divider)) + (closings,)

    def plain(self, ids: np.ndarray) -> str:
        """The text of tokens between two reserved ids, still escaped."""
        return self.spans.encoding.decode_bytes(ids.tolist()).decode()


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, template: ChatTemplate) -> ChatEncoder:
    return ChatEncoder(vocabulary, template)


def _together(df: DataFrame, *order: str) -> DataFrame:
    """The rows of each conversation behind each other in one partition; Spark sorts on disk."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _conversations(batch: pa.RecordBatch) -> Iterator[tuple[object, int, int]]:
    """Each conversation of a sorted batch with its first row and the row behind its last."""
    ids = batch.column("conv_id").to_pylist()
    first = 0
    for row in range(1, len(ids) + 1):
        if row == len(ids) or ids[row] != ids[first]:
            yield ids[first], first, row
            first = row


def _lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of arrays in one piece, and where each array starts and ends."""
    arrays = batch.column(column)
    offsets = arrays.offsets.to_numpy()
    return arrays.flatten().to_numpy(), offsets - offsets[0]


def format_conversations(
    turns: DataFrame, vocabulary: bytes, template: ChatTemplate = ChatTemplate(), max_tokens: int = 8192
) -> DataFrame:
    """Token sequences of all conversations: ``conv_id``, ``part``, ``token_ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns
    come in ascending order, NULL first; of equal ones, the role and then a hash of the text
    decide, and repeated rows are turns of their own. A NULL role or text is empty; rows with a
    NULL ``conv_id`` form one conversation. A conversation of more than ``max_tokens`` tokens
    continues in its next part, so a row stays small however long the conversation is. Turns are
    encoded where they are read, and only their tokens are brought together.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, template)
        for batch in batches:
            texts = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
            ids = pa.array([encoder.turn(role, text) for role, text in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], ids], names=["conv_id", "turn", "hash", "role", "ids"]
            )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, template)
        conv, part, rest, rows = None, 0, None, []

        def written() -> pa.RecordBatch:
            types = [pa.list_(pa.int32()), pa.list_(pa.int8())]
            convs, parts, *arrays = zip(*rows)
            rows.clear()
            columns = [pa.array(convs, key_type), pa.array(parts, pa.int64()), *map(pa.array, arrays, types)]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "token_ids", "loss_mask"])

        for batch in batches:
            key_type = batch.column("conv_id").type
            ids, at = _lists(batch, "ids")
            learned = np.array([role == template.learned_role for role in batch.column("role").to_pylist()], bool)
            mask = encoder.mask(ids, learned)
            for current, first, last in _conversations(batch):
                tokens = [values[at[first] : at[last]] for values in (ids, mask)]
                if rest is not None and current == conv:
                    rest = [np.concatenate(pair) for pair in zip(rest, tokens)]
                else:
                    if rest is not None:
                        rows.append((conv, part, *rest))
                    conv, part, rest = current, 0, tokens
                while len(rest[0]) > max_tokens:
                    rows.append((conv, part, *[values[:max_tokens] for values in rest]))
                    part, rest = part + 1, [values[max_tokens:] for values in rest]
            rest = [values.copy() for values in rest] if rest is not None else None
            if rows:
                yield written()
        if rest is not None:
            rows.append((conv, part, *rest))
            yield written()

    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    read = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(text).alias("hash"),
        role.alias("role"),
        text.alias("text"),
    )
    encoded = read.mapInArrow(encode, f"conv_id {kind}, turn long, hash long, role string, ids array<int>")
    return _together(encoded, "turn", "role", "hash").mapInArrow(
        assemble, f"conv_id {kind}, part long, token_ids array<int>, loss_mask array<tinyint>"
    )


def read_conversations(
    sequences: DataFrame, vocabulary: bytes, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """The turns held by the token sequences of ``format_conversations``.

    One row per turn: ``conv_id``, ``turn`` (from 0), ``role``, ``text``, ``learned`` (the text under
    the loss mask) and ``formatted_chars`` (the length of the turn with control strings and escapes).
    The turns of a conversation lie behind each other in one partition.
    """
    kind = sequences.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "turn", "role", "text", "learned", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, template)
        marks = sum(map(len, template.controls))
        conv, turn, rest = None, 0, None
        for batch in batches:
            (ids, at), (mask, _) = (_lists(batch, column) for column in ("token_ids", "loss_mask"))
            rows = []
            for current, first, last in _conversations(batch):
                tokens = [values[at[first] : at[last]] for values in (ids, mask)]
                if rest is not None and current == conv:
                    tokens = [np.concatenate(pair) for pair in zip(rest, tokens)]
                else:
                    conv, turn = current, 0
                end = 0
                for opens, divides, closes in zip(*encoder.turns(tokens[0])):
                    role, text = (encoder.plain(tokens[0][a + 1 : b]) for a, b in ((opens, divides), (divides, closes)))
                    end = closes + 1
                    learned = encoder.plain(tokens[0][opens:end][tokens[1][opens:end] == 1])
                    plain = map(template.unescape, (role, text, learned))
                    rows.append((conv, turn, *plain, len(role) + len(text) + marks))
                    turn += 1
                rest = [values[end:] for values in tokens]
            rest = [values.copy() for values in rest] if rest is not None else None
            if rows:
                types = [batch.column("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names=names)

    schema = f"conv_id {kind}, turn long, role string, text string, learned string, formatted_chars long"
    return _together(sequences, "part").mapInArrow(read, schema)


def formatted_digests(turns: DataFrame, vocabulary: bytes, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations, read them back and return a digest of each.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` all text
    under the loss mask. Digests are built turn by turn, so no conversation is held in memory.
    """
    read = read_conversations(format_conversations(turns, vocabulary, template), vocabulary, template)
    kind = read.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []

        def closed() -> tuple:
            turns, whole, chars, loss, formatted = state
            return conv, turns, whole.hexdigest(), chars, loss.hexdigest(), formatted

        def written() -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [*map(pa.array, zip(*done), types)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            key_type = batch.column("conv_id").type
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state is not None:
                        done.append(closed())
                    conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{row['role']}\n{row['text']}\n".encode())
                state[2] += len(row["learned"])
                state[3].update(row["learned"].encode())
                state[4] += row["formatted_chars"]
            if done:
                yield written()
        if state is not None:
            done.append(closed())
            yield written()

    return read.mapInArrow(
        digest,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
