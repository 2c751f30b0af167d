"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model sees, because tokens may
span a border. Here each text is encoded once; the byte spans of its tokens are joined to
the sections they fall in, and a token across a border goes to exactly one section.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How a byte-level BPE vocabulary with space-led words splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the split pattern sees it. It tries runs of it again and again, so long ones are taken out first.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{5000,}")

OUTSIDE = -1


class TokenSpans:
    """Encodes texts with a vocabulary of ranked byte strings and tells how long each token is."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("ranked", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def ids(self, text: str) -> list[int]:
        """The tokens of a text.

        A run of white space before a word is one piece without its last character, which may
        belong to the word; at the end of a text it is one piece. Long runs are encoded that way
        directly, so the tokens are those of the split pattern.
        """
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.encoding.encode_ordinary(text[done : run.start()])
            ids += self._unsplit.encode_ordinary(text[run.start() : end])
            done = end
        return ids + self.encoding.encode_ordinary(text[done:] if done else text)

    def ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in bytes."""
        return np.cumsum(self.lengths[np.array(self.ids(text), np.int64)])


@lru_cache(maxsize=2)
def _spans(vocabulary: bytes) -> TokenSpans:
    return TokenSpans(vocabulary)


def allocate(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The section of every token, or OUTSIDE for tokens that touch none.

    Sections are ascending and do not overlap. A token that touches several goes to the one
    that holds most of its bytes, the earliest of them on a tie.
    """
    token_starts = np.concatenate([token_ends[:0], [0], token_ends[:-1]])[: len(token_ends)]
    first = np.searchsorted(ends, token_starts, "right")
    last = np.searchsorted(starts, token_ends, "left") - 1
    home = np.where(first <= last, first, OUTSIDE)
    for i in np.flatnonzero(first < last):
        touched = slice(first[i], last[i] + 1)
        held = np.minimum(ends[touched], token_ends[i]) - np.maximum(starts[touched], token_starts[i])
        home[i] = first[i] + int(held.argmax())
    return home


def _line_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the lines of a text; a line keeps its line feed."""
    ends = np.flatnonzero(raw == 10) + 1
    if len(raw) and (not len(ends) or ends[-1] < len(raw)):
        ends = np.append(ends, len(raw))
    return np.concatenate([ends[:0], [0], ends[:-1]])[: len(ends)].astype(np.int64), ends.astype(np.int64)


def count_section_tokens(
    docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", sections: str | None = None
) -> DataFrame:
    """Tokens of every section: ``key``, ``section``, ``start``, ``end`` (characters) and ``n_tokens``.

    ``sections`` names a column of structs with ``start`` and ``end`` in characters, end
    exclusive, ascending and apart from each other; without it every line is a section.
    Tokens outside all sections are counted as section -1, so the counts of a text always
    add up to its tokens. NULL and empty texts give no row; repeated rows are counted each.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans = _spans(vocabulary)
        for batch in batches:
            parts = []
            for row, whole in enumerate(batch["text"]):
                if not whole:
                    continue
                raw = np.frombuffer(whole.encode(), np.uint8)
                # Byte position of every character, and of the end of the text.
                at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
                if sections is None:
                    starts, ends = _line_spans(raw)
                else:
                    limits = [batch[side].iloc[row] for side in ("starts", "ends")]
                    starts, ends = (
                        at[np.clip(np.array([] if side is None else side, np.int64), 0, len(at) - 1)] for side in limits
                    )
                home = allocate(spans.ends(whole), starts, ends)
                tokens = np.bincount(home + 1, minlength=len(starts) + 1)
                shown = np.arange(0 if tokens[0] else 1, len(tokens))
                chars = np.searchsorted(at, np.stack([np.append(0, starts), np.append(len(raw), ends)]))
                parts.append((np.full(len(shown), row), shown - 1, chars[0][shown], chars[1][shown], tokens[shown]))
            if parts:
                rows, section, start, end, n = map(np.concatenate, zip(*parts))
                yield pd.DataFrame(
                    {"key": batch["key"].to_numpy()[rows], "section": section, "start": start, "end": end, "n_tokens": n}
                )

    chosen = [F.col(key).alias("key"), F.col(text).alias("text")]
    if sections is not None:
        chosen += [F.col(f"{sections}.start").alias("starts"), F.col(f"{sections}.end").alias("ends")]
    read = docs.select(*chosen)
    kind = read.schema["key"].dataType.simpleString()
    counted = read.mapInPandas(count, f"key {kind}, section int, start long, end long, n_tokens long")
    return counted.withColumnRenamed("key", key)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The ranked vocabulary file ``name``; its folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_section_tokens(docs, read_vocabulary())
