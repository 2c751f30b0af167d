"""Align the tokens of two tokenizers over the same texts and count which ones end together.

The tokens of both sides are sorted by their first byte. A running maximum of their last bytes
tells where a group ends: where the next token starts at or behind it, no token of either side
reaches across. The last tokens of both sides in a group end together and form a link. How often
two ids are linked in the whole corpus then rates every link.

Texts are aligned in blocks. Each block keeps a list of its own distinct id pairs, and only these
lists are added up and joined to the corpus-wide counts, never the links of single texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.storage import brief_shuffles
from shelfstat.llm.token_counts import TokenSpans, read_vocabulary
from shelfstat.workspace import new_work_dir

# Characters of text that are split into words at once, and that share one list of pairs.
STRETCH, BLOCK = 1 << 19, 1 << 24
# Distinct words that a worker remembers.
HELD_WORDS = 500_000
# Both tokenizers begin a token at a space between two words.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
# An id pair is one number: the first id above this many bits, the second id below.
ID_BITS = 31


class PieceTokens:
    """Encodes texts with a model of pieces in which U+2581 stands for a space."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, self.processor.id_to_piece(i)) for i in range(self.processor.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for _, piece in pieces):
            raise ValueError("the model has pieces that reach across a space")
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in pieces
        ]
        self.lengths = np.array([len(piece) for piece in self.bytes], np.int64)

    def ids(self, text: str) -> list[int]:
        """The tokens of a text; the model puts a space before it."""
        return self.processor.encode(text)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, from the bytes where they end."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([a_ends[:0], [0], a_ends[:-1], b_ends[:0], [0], b_ends[:-1]]).astype(np.int64)
    order = np.lexsort((np.arange(len(ends)) >= len(a_ends), starts))
    reached = np.maximum.accumulate(ends[order])
    fresh = np.append(False, starts[order][1:] >= reached[:-1])
    groups = np.empty(len(ends), np.int64)
    groups[order] = np.cumsum(fresh)
    return groups[: len(a_ends)], groups[len(a_ends) :]


# A word with the space before it, aligned: number of tokens of both sides, linked id pairs, groups.
Word = tuple[int, int, bytes, bytes]


class Aligner:
    """Encodes texts with both tokenizers and puts their tokens side by side.

    Both sides begin a token at a space between two words, so a word has the same tokens and
    groups wherever it stands. Each distinct word is encoded and aligned once, then looked up.
    """

    def __init__(self, vocabulary: bytes, model: bytes):
        self.a, self.b = TokenSpans(vocabulary), PieceTokens(model)
        # Every id as text, with a comma within a group and another sign at the end of its side.
        count_a, count_b = len(self.a.lengths), len(self.b.lengths)
        self.signs = [f"{i}{sign}".encode() for n, signs in ((count_a, ",|"), (count_b, ",;")) for sign in signs for i in range(n)]
        self.words: dict[str, Word | None] = {}

    def align(self, text: str | None) -> list[Word]:
        """The aligned words of a text; none if a side loses or changes a byte."""
        words, start = [], 0
        while text and start < len(text):
            cut = WORD_BREAK.search(text, start + STRETCH)
            end = cut.start() if cut else len(text)
            stretch = WORD_BREAK.split(text[start:end])
            if len(self.words) > HELD_WORDS:
                self.words.clear()
            self._learn([word for word in dict.fromkeys(stretch) if word not in self.words])
            words += map(self.words.__getitem__, stretch)
            start = end + 1
        return [] if None in words else words

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and align the tokens of all of them at once."""
        if not words:
            return
        text = " ".join(words)
        raw, a, b = f" {text}".encode(), self.a.ids(f" {text}"), self.b.ids(text)
        if b"".join(map(self.b.bytes.__getitem__, b)) != raw or self.a.encoding.decode_bytes(a) != raw:
            # Halve the words until those that lose a byte are alone.
            half = len(words) // 2
            if half:
                self._learn(words[:half])
                self._learn(words[half:])
            else:
                self.words[text] = None
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        in_a, in_b = token_groups(a_ends, b_ends)
        last_a, last_b = (np.append(groups[1:] != groups[:-1], True) for groups in (in_a, in_b))
        pairs = (a[last_a] << ID_BITS) | b[last_b]
        shown = np.concatenate([a + last_a * len(self.a.lengths), b + (2 * len(self.a.lengths) + last_b * len(self.b.lengths))])
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        signs = list(map(self.signs.__getitem__, shown[order].tolist()))
        # Where each word ends, in bytes, then in tokens of both sides and in groups.
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        in_tokens = [np.searchsorted(side, ends, "right") for side in (a_ends, b_ends)]
        n_a, n_b = (np.diff(side, prepend=0).tolist() for side in in_tokens)
        group, token = 0, 0
        for word, of_a, of_b, group_end in zip(words, n_a, n_b, (in_a[in_tokens[0] - 1] + 1).tolist()):
            token_end = token + of_a + of_b
            self.words[word] = (of_a, of_b, pairs[group:group_end].tobytes(), b"".join(signs[token:token_end]))
            group, token = group_end, token_end


@lru_cache(maxsize=1)
def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


_TEXT_COLUMNS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}
# The pairs of all texts of a block behind each other, as places in the block's own list of pairs.
_LINKS = {"n_pairs": pa.int32(), "pair_at": pa.int32(), "pair_links": pa.int32()}


def align_texts(docs: DataFrame, vocabulary: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of aligned texts: one row holds the figures of many texts and their distinct id pairs.

    Columns: ``block``; arrays with one value per text (``key``, ``n_a``, ``n_b``, ``n_groups``,
    ``groups_sha256``, ``n_pairs``), with one value per text and pair (``pair_at``, ``pair_links``), and
    with one value per distinct pair of the block (``pair``, ``links``).
    """
    kind = docs.schema[key].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model)
        number, held, rows, pairs, counts = TaskContext.get().partitionId() << 32, 0, [], [], []

        def block(key_type: pa.DataType) -> pa.RecordBatch:
            keys, *columns, sizes = zip(*rows)
            distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
            links = np.concatenate(counts)
            values = [
                (keys, key_type),
                *zip(columns, _TEXT_COLUMNS.values()),
                *zip((sizes, at, links), _LINKS.values()),
                (distinct, pa.int64()),
                (np.bincount(at, links, len(distinct)).astype(np.int64), pa.int64()),
            ]
            lists = [pa.array([pa.array(value, kind)], pa.list_(kind)) for value, kind in values]
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), *lists],
                names=["block", "key", *_TEXT_COLUMNS, *_LINKS, "pair", "links"],
            )

        for batch in batches:
            for key, whole in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                n_a, n_b, linked, groups = list(zip(*aligner.align(whole))) or [()] * 4
                linked = np.frombuffer(b"".join(linked), np.int64)
                distinct, links = np.unique(linked, return_counts=True)
                digest = hashlib.sha256(b"".join(groups)[:-1]).hexdigest() if groups else ""
                rows.append((key, sum(n_a), sum(n_b), len(linked), digest, len(distinct)))
                pairs.append(distinct)
                counts.append(links)
                held += len(whole or "") + 100
                if held >= BLOCK:
                    yield block(batch.column("key").type)
                    number, held, rows, pairs, counts = number + 1, 0, [], [], []
        if rows:
            yield block(batch.column("key").type)

    lists = {"key": kind, "n_a": "long", "n_b": "long", "n_groups": "long", "groups_sha256": "string"}
    lists |= {"n_pairs": "int", "pair_at": "int", "pair_links": "int", "pair": "long", "links": "long"}
    schema = ", ".join(f"{name} array<{kind}>" for name, kind in lists.items())
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(blocks, f"block long, {schema}")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many links of the corpus join each id pair: ``pair``, ``count`` and ``best``.

    ``best`` tells if no other pair with the same second id has more links.
    """
    pairs = blocks.select(F.inline(F.arrays_zip("pair", "links")))
    counts = pairs.groupBy("pair").agg(F.sum("links").alias("count"))
    second = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    return counts.withColumn("second", second).join(highest, "second").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )


def rate_links(blocks: DataFrame) -> DataFrame:
    """One row per text with its tokens, groups and links, and how common its links are.

    Columns: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most frequent of its second id), ``count_sum`` (the counts of all links added up) and
    ``groups_sha256``. The lists of the blocks meet the counts; single links are not shuffled.
    """
    kind = blocks.schema["key"].dataType.elementType.simpleString()
    listed = blocks.select("block", F.posexplode("pair").alias("at", "pair"))
    rated = (
        listed.join(pair_counts(blocks), "pair")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("rated"))
        .select("block", F.col("rated.count").alias("counts"), F.col("rated.best").alias("best"))
    )

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                column = {name: batch.column(name)[row].values for name in batch.schema.names if name != "block"}
                number = lambda name: column[name].to_numpy(zero_copy_only=False)
                at, links = number("pair_at"), number("pair_links").astype(np.int64)
                ends = np.append(0, np.cumsum(number("n_pairs")))
                # Running sums give the share of every text, also of those without links.
                totals = []
                for values in (number("best"), number("counts")):
                    sums = np.append(0, np.cumsum(links * values[at].astype(np.int64)))
                    totals.append(pa.array(sums[ends[1:]] - sums[ends[:-1]]))
                groups = column["n_groups"]
                yield pa.RecordBatch.from_arrays(
                    [column["key"], column["n_a"], column["n_b"], groups, groups, *totals, column["groups_sha256"]],
                    names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    known = blocks.drop("pair", "links").join(rated, "block", "left")
    empty = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    known = known.withColumns({"counts": empty("counts", "long"), "best": empty("best", "boolean")})
    return known.mapInArrow(
        rate,
        f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def aligned_texts(docs: DataFrame, vocabulary: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align all texts and rate their links; see ``rate_links`` for the columns, with ``key`` named as given.

    The first tokenizer encodes a space and the text; the second adds that space itself. NULL and
    empty texts, and texts of which a tokenizer does not give every byte back, have no tokens: zeros
    and an empty ``groups_sha256``. Repeated rows are aligned and counted each. The aligned blocks are
    written to the shared work folder, so a lost executor never repeats them.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "aligned-tokens")
    with brief_shuffles(spark):
        align_texts(docs, vocabulary, model, key, text).write.parquet(folder)
    return rate_links(spark.read.parquet(folder)).withColumnRenamed("key", key)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The piece model ``name``; its folder defaults to the variable TOKENIZER_DIR."""
    return read_vocabulary(folder, name)


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens under a byte-level and a piece tokenizer, aligned."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return aligned_texts(docs, read_vocabulary(), read_model())
