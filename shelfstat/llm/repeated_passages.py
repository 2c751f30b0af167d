"""Remove every passage of 200 bytes or more that occurs more than once in a corpus.

Each 200-byte window has an anchor, the stretch inside it with the smallest hash, so equal
windows have equal anchors at equal places. Windows that follow each other and share an
anchor form a run. Runs whose anchor is unique repeat nothing, and runs that are equal as a
whole repeat entirely; only what remains is compared byte by byte.

That comparison lines runs up at their anchors and builds a Burrows-Wheeler transform of all
of them column by column: each round takes in one byte of every run, sorts the runs by what
they have in common up to there, and updates the common length of neighbours. A window
repeats where a neighbour has at least its length in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.llm.text_hashing import mix, powers, prefix_hashes, slices, span_hashes, text_bytes
from shelfstat.workspace import checkpoint_root, new_work_dir

WINDOW = 200
_ANCHOR = 64
_REACH = WINDOW - _ANCHOR + 1
_COLUMNS = _REACH - 1 + WINDOW

# Runs with one anchor that are compared together; beyond it their windows are counted instead.
_MOST_RUNS = 20_000

_VALUES = np.random.default_rng(77).integers(1, 2**64, 256, np.uint64)
_PLACE_BITS = np.uint64(28)

_RUN = "anchor long, content long, doc long, start long, before int, starts int"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], onward[width - 1 : width - 1 + count])


def window_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All runs of windows in some texts: text row, place, anchor and a hash of the whole run."""
    if len(data) < WINDOW:
        return {name: np.zeros(0, np.int64) for name in ("row", "start", "before", "starts", "anchor", "content")}
    prefix = prefix_hashes(_VALUES[data])
    inverse = powers(pow(0x9E3779B97F4A7C15, -1, 2**64), len(prefix))
    stretches = mix((prefix[_ANCHOR:] - prefix[:-_ANCHOR]) * inverse[: len(prefix) - _ANCHOR])
    # High bits order the stretches and low bits hold their places, so the first of equals wins.
    ranked = (stretches >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(stretches), dtype=np.uint64)
    at = (_sliding_minimum(ranked, _REACH) & np.uint64((1 << 28) - 1)).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(at)), "right") - 1
    inside = np.arange(len(at)) + WINDOW <= offsets[row + 1]
    first = inside.copy()
    first[1:] &= (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    ends = np.flatnonzero(last) + 1
    before, count = at[starts] - starts, ends - starts
    whole = span_hashes(prefix, starts, ends + WINDOW - 1)
    content = mix(whole ^ mix((before * 1024 + count).astype(np.uint64)))
    return {
        "row": row[starts],
        "start": starts - offsets[row[starts]],
        "before": before,
        "starts": count,
        "anchor": stretches[at[starts]].view(np.int64),
        "content": content.view(np.int64),
    }


def _all_runs(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                runs = window_runs(*text_bytes(part))
                columns = {
                    "anchor": pa.array(runs["anchor"], pa.int64()),
                    "content": pa.array(runs["content"], pa.int64()),
                    "doc": batch["doc"].take(pa.array(runs["row"] + done)),
                    "start": pa.array(runs["start"], pa.int64()),
                    "before": pa.array(runs["before"], pa.int32()),
                    "starts": pa.array(runs["starts"], pa.int32()),
                }
                done += len(part)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(find, _RUN)


def repeated_windows(groups: np.ndarray, before: np.ndarray, runs: list[bytes]) -> np.ndarray:
    """For every run and start in it, whether another run of its group has the same window there.

    Groups are numbers in ascending order. Column ``_REACH - 1`` holds the first byte of all anchors.
    """
    table = np.full((_COLUMNS, len(runs)), 256, np.int64)
    for i, run in enumerate(runs):
        begin = _REACH - 1 - before[i]
        table[begin : begin + len(run), i] = np.frombuffer(run, np.uint8)
    repeats = np.zeros((len(runs), _COLUMNS), bool)
    order, common = np.arange(len(runs)), np.zeros(len(runs) + 1, np.int64)
    for column in range(_COLUMNS):
        symbols = table[column, order]
        keys = groups[order] * 512 + symbols
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        # What neighbours have in common is the least common length of all that were between them.
        least = common[moved[1:]]
        apart = np.flatnonzero((moved[1:] != moved[:-1] + 1) & (keys[1:] == keys[:-1]))
        if len(apart):
            spans = np.stack([moved[apart] + 1, moved[apart + 1] + 1], axis=1).ravel()
            least[apart] = np.minimum.reduceat(common, spans)[::2]
        alike = (keys[1:] == keys[:-1]) & (symbols[moved[1:]] != 256)
        order = order[moved]
        common = np.zeros(len(runs) + 1, np.int64)
        common[1:-1] = np.where(alike, least + 1, 0)
        long = np.flatnonzero(common >= WINDOW)
        repeats[order[long], column] = repeats[order[long - 1], column] = True
    # A window is found at its last byte; turn that into its start within the run.
    starts = (_REACH - 1 - before)[:, None] + np.arange(_REACH) + WINDOW - 1
    return np.where(starts < _COLUMNS, np.take_along_axis(repeats, np.minimum(starts, _COLUMNS - 1), axis=1), False)


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every stretch of true values."""
    edges = np.diff(np.pad(marked, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    return rows, first, np.nonzero(edges == -1)[1] - 1


def _compare(runs: DataFrame) -> DataFrame:
    """Byte ranges that repeat, from runs with their bytes, sorted by anchor within partitions."""

    def spans_of(rows: pa.Table) -> pa.RecordBatch:
        groups = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
        marked = repeated_windows(groups, rows["before"].to_numpy(), rows["bytes"].to_pylist())
        row, first, last = _stretches(marked)
        start = rows["start"].to_numpy()[row]
        return pa.RecordBatch.from_arrays(
            [rows["doc"].combine_chunks().take(pa.array(row)), pa.array(start + first), pa.array(start + last + WINDOW)],
            ["doc", "begin", "end"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                anchors = part["anchor"].to_numpy()
                # The last anchor may go on in the next part.
                complete = int(np.searchsorted(anchors, anchors[-1]))
                if complete or (waiting and waiting[-1]["anchor"][-1].as_py() != anchors[0]):
                    waiting.append(part.slice(0, complete))
                    yield spans_of(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(part.slice(complete))
        if waiting:
            yield spans_of(pa.Table.from_batches(waiting))

    return runs.mapInArrow(compare, "doc long, begin long, end long")


def _count_windows(runs: DataFrame) -> DataFrame:
    """Byte ranges that repeat, for anchors with too many runs: equal windows are counted."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 4096) for start in range(0, len(batch), 4096)):
                data = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8)
                starts = part["starts"].to_numpy().astype(np.int64)
                begin = np.cumsum(starts + WINDOW - 1) - (starts + WINDOW - 1)
                row = np.repeat(np.arange(len(starts)), starts)
                within = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
                hashed = span_hashes(prefix_hashes(_VALUES[data]), begin[row] + within, begin[row] + within + WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed.view(np.int64)), part["doc"].take(pa.array(row)), pa.array(part["start"].to_numpy()[row] + within)],
                    ["window", "doc", "begin"],
                )

    found = runs.mapInArrow(windows, "window long, doc long, begin long")
    often = found.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return found.join(often, "window").select("doc", "begin", (F.col("begin") + WINDOW).alias("end"))


def _with_bytes(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs with their text, which is cut from every document once."""
    columns = ["anchor", "start", "before", "starts", "of_anchor"]
    wanted = runs.groupBy("doc").agg(*[F.collect_list(c).alias(c) for c in columns])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (doc, text) in enumerate(zip(batch["doc"].to_pylist(), batch["text"])):
                lists = {c: batch[c][i].values for c in columns}
                raw = text.as_buffer().to_pybytes()
                places = zip(lists["start"].to_pylist(), lists["starts"].to_pylist())
                lists["bytes"] = pa.array([raw[a : a + n + WINDOW - 1] for a, n in places], pa.binary())
                lists["doc"] = pa.array([doc] * len(lists["start"]), pa.int64())
                yield pa.RecordBatch.from_pydict(lists)

    schema = "anchor long, start long, before int, starts int, of_anchor long, bytes binary, doc long"
    return docs.join(wanted, "doc").mapInArrow(cut, schema)


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges to remove: ``doc``, ``begin`` and ``end`` (exclusive); ranges may overlap.

    A range is one or more windows that also start elsewhere, in another text or the same.
    Matches are judged on the UTF-8 bytes of the given texts and never cross texts. Texts
    shorter than a window, also empty and NULL ones, have none. Keys are whole numbers that
    identify a text; other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    folder = new_work_dir(spark, "shared-runs")
    every = F.count("*")
    _all_runs(docs).select(
        "*",
        every.over(Window.partitionBy("anchor")).alias("of_anchor"),
        every.over(Window.partitionBy("anchor", "content")).alias("of_content"),
    ).where("of_anchor > 1").write.parquet(folder)
    runs = spark.read.parquet(folder)

    whole = runs.where("of_content > 1").select(
        "doc", F.col("start").alias("begin"), (F.col("start") + F.col("starts") + WINDOW - 1).alias("end")
    )
    # Runs that stand alone are compared with each other and with one of each kind of equal runs.
    alone = runs.where("of_content = 1")
    open_anchors = alone.select("anchor").distinct()
    kinds = (
        runs.where("of_content > 1")
        .join(open_anchors, "anchor", "left_semi")
        .groupBy("anchor", "content")
        .agg(F.min(F.struct("doc", "start", "before", "starts")).alias("one"))
        .select("anchor", "one.*")
    )
    compared = alone.select("anchor", "doc", "start", "before", "starts").union(kinds)
    sizes = compared.groupBy("anchor").agg(F.count("*").alias("of_anchor")).where("of_anchor > 1")
    parts_folder = new_work_dir(spark, "open-runs")
    _with_bytes(docs, compared.join(sizes, "anchor")).write.parquet(parts_folder)
    parts = spark.read.parquet(parts_folder)
    few = parts.where(F.col("of_anchor") <= _MOST_RUNS).repartition("anchor").sortWithinPartitions("anchor")
    return whole.union(_compare(few)).union(_count_windows(parts.where(F.col("of_anchor") > _MOST_RUNS)))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without its repeated passages: ``key``, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are the removed byte ranges, merged and ascending; ``kept`` holds the bytes
    around them, as a cut may fall inside a character. NULL counts as empty.
    """
    ranges = repeated_ranges(docs, key, text).groupBy("doc").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")
    )
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for i, text in enumerate(batch["text"]):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                merged: list[list[int]] = []
                if batch["begins"][i].is_valid:
                    begins, ends = (np.asarray(batch[c][i].values) for c in ("begins", "ends"))
                    for j in np.argsort(begins, kind="stable"):
                        if merged and begins[j] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], int(ends[j]))
                        else:
                            merged.append([int(begins[j]), int(ends[j])])
                edges = [0, *(edge for span in merged for edge in span), len(raw)]
                sizes.append(len(raw))
                spans.append([{"begin": a, "end": b} for a, b in merged])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(sizes, pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "spans", "kept"],
            )

    schema = "doc long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary"
    return texts.join(ranges, "doc", "left").mapInArrow(cut, schema).withColumnRenamed("doc", key)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of what is kept."""
    cleaned = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
