"""Find passages of benchmark items in documents, also when words were changed.

Edit distance between word sequences is turned into Hamming distance by random walks: a walk
reads a sequence and at every step a random function of step and word decides whether to
move on. Two similar sequences are read in step most of the time, so the words seen at a few
sampled steps agree in some of many walks. Windows of a document that start like an item are
looked up by such samples, and every candidate is confirmed by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.text_hashing import mix, slices, word_hashes

# Bytes of benchmark text that one scan of the documents looks for.
BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Search:
    """What counts as a passage, and how hard to look for it.

    A passage has at least ``similarity`` percent of an item's words in place: its edit
    distance is at most the rest. Items shorter than ``least_words`` are only found word for
    word. Every one of ``walks`` gives ``samples`` keys of ``steps`` words each.
    """

    similarity: int = 80
    least_words: int = 8
    walks: int = 12
    samples: int = 4
    steps: int = 2
    seed: int = 7

    def edits(self, words: int) -> int:
        return words * (100 - self.similarity) // 100


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _stretch_keys(words: np.ndarray, length: int) -> np.ndarray:
    """One key for every stretch of ``length`` words."""
    keys = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        keys = mix(keys * np.uint64(5) + words[i : i + len(keys)])
    return keys


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, search: Search) -> Iterator[np.ndarray]:
    """For every sample, one key per window: the words its walk sees at the sampled steps.

    A walk takes twice ``length`` steps, so on average it reads ``length`` words. Past the
    end of its window it sees nothing.
    """
    random = np.random.default_rng([search.seed, length])
    for _ in range(search.walks):
        turns = random.integers(1, 2**63, 2 * length, np.uint64) | np.uint64(1)
        sampled = [set(random.choice(2 * length, search.steps, replace=False)) for _ in range(search.samples)]
        keys = [np.full(len(starts), i, np.uint64) for i in range(search.samples)]
        at = starts.copy()
        for step, turn in enumerate(turns):
            seen = np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            for i, steps in enumerate(sampled):
                if step in steps:
                    keys[i] = mix(keys[i] * np.uint64(5) + seen)
            at += ((seen * turn) >> np.uint64(63)).astype(np.int64)
        yield from keys


def edit_distance(item: np.ndarray, words: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``words``."""
    column = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for word in item:
        changed = row + 1
        changed[1:] = np.minimum(changed[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(changed - column) + column
    return int(row.min())


@dataclass
class Band:
    """Items of about the same length, with their keys in ascending order for every sample."""

    numbers: list[int]
    least: int
    most: int
    shared_pairs: int
    keys: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)


class Items:
    """Benchmark items laid out for searching many texts."""

    def __init__(self, texts: list[str | None], search: Search):
        self.search = search
        words, first = word_hashes(pa.array(texts, pa.string()))
        self.words = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        self.known_pairs = np.zeros(1 << 24, bool)
        by_length = sorted((len(w), i) for i, w in enumerate(self.words) if len(w) >= search.least_words)
        self.short: dict[int, list[int]] = {}
        for number, item in enumerate(self.words):
            if 0 < len(item) < search.least_words:
                self.short.setdefault(len(item), []).append(number)
        self.bands: list[Band] = []
        for length, number in by_length:
            self.known_pairs[_pairs(self.words[number]) >> np.uint64(40)] = True
            # Each edit destroys at most two of the word pairs that a passage shares with its item.
            shared = length - 1 - 2 * search.edits(length)
            if not self.bands or 4 * length > 5 * self.bands[-1].least:
                self.bands.append(Band([], length, length, shared))
            band = self.bands[-1]
            band.numbers.append(number)
            band.most, band.shared_pairs = length, min(band.shared_pairs, shared)
        for band in self.bands:
            starts, ends = first[:-1][band.numbers], first[1:][band.numbers]
            for keys in walk_keys(words, starts, ends, band.least, search):
                order = np.argsort(keys)
                band.keys.append((keys[order], np.array(band.numbers)[order]))

    def find(self, texts: pa.Array) -> pd.DataFrame:
        """Every text row and item number with a passage, and its edit distance."""
        words, first = word_hashes(texts)
        found = [np.zeros((0, 2), np.int64)]
        if len(words) > 1 and self.bands:
            known = np.zeros(len(words) + 1, np.int64)
            np.cumsum(self.known_pairs[_pairs(words) >> np.uint64(40)], out=known[1:-1])
            known[-1] = known[-2]
            found += [self._candidates(words, first, known, band) for band in self.bands]
        return pd.concat([self._confirm(words, first, np.concatenate(found)), *self._verbatim(words, first)])

    def _verbatim(self, words: np.ndarray, first: np.ndarray) -> Iterator[pd.DataFrame]:
        """Short items that stand word for word in a text, each at its first place there."""
        for length, numbers in self.short.items():
            items = pd.DataFrame({"key": [_stretch_keys(self.words[i], length)[0] for i in numbers], "item": numbers})
            keys = _stretch_keys(words, length)
            at = np.flatnonzero(np.isin(keys, items["key"].to_numpy(np.uint64)))
            row = np.searchsorted(first, at, "right") - 1
            inside = at + length <= first[row + 1]
            at, row = at[inside], row[inside]
            met = pd.DataFrame({"key": keys[at], "row": row, "distance": 0, "near_word": at - first[row]})
            met = met.drop_duplicates(["key", "row"]).merge(items, on="key")
            yield met[["row", "item", "distance", "near_word"]].astype("int64")

    def _candidates(self, words: np.ndarray, first: np.ndarray, known: np.ndarray, band: Band) -> np.ndarray:
        """Distinct pairs of a place in the texts and an item whose walks meet.

        Only windows with enough word pairs known from items are walked, which loses none.
        """
        reach = band.most + self.search.edits(band.most)
        starts = np.arange(len(words))
        enough = known[np.minimum(starts + reach, len(words))] - known[:-1] >= max(1, band.shared_pairs)
        starts = np.flatnonzero(enough)
        if not len(starts):
            return np.zeros((0, 2), np.int64)
        ends = first[np.searchsorted(first, starts, "right")]
        met = []
        for keys, (sorted_keys, numbers) in zip(walk_keys(words, starts, ends, band.least, self.search), band.keys):
            low, high = (np.searchsorted(sorted_keys, keys, side) for side in ("left", "right"))
            hit = np.flatnonzero(high > low)
            times = (high - low)[hit]
            offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            met.append(np.stack([np.repeat(starts[hit], times), numbers[np.repeat(low[hit], times) + offset]], axis=1))
        places = np.concatenate(met)
        # Starts within half an item of each other are confirmed together.
        places[:, 0] //= max(1, band.least // 2)
        places = np.unique(places, axis=0)
        places[:, 0] *= max(1, band.least // 2)
        return places

    def _confirm(self, words: np.ndarray, first: np.ndarray, found: np.ndarray) -> pd.DataFrame:
        confirmed = []
        for place, number in found.tolist():
            item = self.words[number]
            edits = self.search.edits(len(item))
            # A place stands for all starts up to half an item later, maybe across a text's border.
            last = min(place + len(item), len(words) - 1)
            for row in range(np.searchsorted(first, place, "right") - 1, np.searchsorted(first, last, "right")):
                begin = max(place - edits, first[row])
                end = min(place + len(item) // 2 + len(item) + edits, first[row + 1])
                if end - begin < len(item) - edits:
                    continue
                # Every word of the item that is nowhere in the stretch costs an edit.
                missing = len(item) - np.count_nonzero((item[:, None] == words[begin:end]).any(axis=1))
                if missing > edits:
                    continue
                distance = edit_distance(item, words[begin:end])
                if distance <= edits:
                    confirmed.append((row, number, distance, begin - first[row]))
        result = pd.DataFrame(confirmed, columns=["row", "item", "distance", "near_word"], dtype="int64")
        return result.sort_values(["row", "item", "distance", "near_word"]).drop_duplicates(["row", "item"])


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list[str | None]]]:
    """The benchmark's items in blocks of about BLOCK_BYTES, so that none outgrows a task."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        if rows:
            yield [r["item"] for r in rows], [r["text"] for r in rows]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: Search = Search(),
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``key``, ``item``, ``distance`` and ``near_word``.

    ``distance`` counts changed, missing and added words; ``near_word`` is where in the
    document the passage begins, give or take half an item. NULL and empty texts hold no
    item and NULL or empty items are in no text. Repeated rows are each searched, repeated
    items each found. Other columns are not read.
    """
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = read.schema["key"].dataType.simpleString()
    item_type = benchmark.schema[item].dataType.simpleString()
    schema = f"key {key_type}, item {item_type}, distance long, near_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for names, texts in _blocks(benchmark, item, item_text):

        def search_rows(batches: Iterator[pa.RecordBatch], names=pa.array(names), texts=texts) -> Iterator[pa.RecordBatch]:
            items = Items(texts, search)
            for batch in batches:
                start = 0
                for part in slices(batch["text"]):
                    hits = items.find(part)
                    columns = {
                        "key": batch["key"].take(pa.array(hits["row"].to_numpy() + start)),
                        "item": names.take(pa.array(hits["item"].to_numpy())),
                        "distance": pa.array(hits["distance"].to_numpy()),
                        "near_word": pa.array(hits["near_word"].to_numpy()),
                    }
                    start += len(part)
                    yield pa.RecordBatch.from_pydict(columns)

        found = found.union(read.mapInArrow(search_rows, schema))
    return found.withColumnsRenamed({"key": key, "item": item})


def drop_leaking_documents(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search(), text: str = "text", item_text: str = "text"
) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that hold no passage of a benchmark item, however short."""
    position = docs.columns.index(text)
    for _, texts in _blocks(benchmark, item_text, item_text):

        def keep(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            items = Items(texts, search)
            for batch in batches:
                start = 0
                for part in slices(batch.column(position)):
                    clean = np.ones(len(part), bool)
                    clean[items.find(part)["row"].to_numpy()] = False
                    yield batch.slice(start, len(part)).filter(pa.array(clean))
                    start += len(part)

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return find_leaks(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
