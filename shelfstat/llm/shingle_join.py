"""Link documents whose sets of word shingles are similar, and find the groups they form.

Two sets that are similar enough differ in few elements. If hashing deals all shingles into
more parts than that, two such sets agree on a whole part, and the content of a part can
serve as an equality key. The number of parts follows from the size of the sets, so sets are
treated in bands of about equal size, and a set near the top of its band joins the next one.

Keys only nominate pairs. A pair must then pass a comparison of short sketches, which never
turns a similar pair away, and is confirmed on the whole sets. Equal sets are one node from
the start. Within a key, all nodes are compared with one of them first; nodes that this puts
into one group need no further links between them, so only what is still apart is compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.llm.components import connected_components
from shelfstat.llm.storage import brief_shuffles
from shelfstat.llm.text_hashing import mix, shingle_sets
from shelfstat.workspace import checkpoint_root, new_work_dir, remove_work_dir, stored

# Small sets can have all common shingles in parts that also hold a difference. Dealing them
# several times, each time anew, makes that negligible; larger sets need it once.
_REPEATS = ((64, 4), (160, 2))


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high - 1`` shingles, dealt into ``parts`` parts."""

    number: int
    low: int
    high: int
    parts: int

    @property
    def repeats(self) -> int:
        return next((times for limit, times in _REPEATS if self.high <= limit), 1)


def size_bands(largest: int, similarity: int) -> list[Band]:
    """Bands that cover sets of up to ``largest`` shingles and one band more.

    Two sets of at most ``n`` shingles whose Jaccard similarity is ``similarity`` percent or
    more differ in at most ``2 * n * (100 - similarity) / (100 + similarity)`` elements; with
    one part more than that, a part without difference is left.
    """
    bands, low = [], 1
    while not bands or bands[-1].low <= largest:
        high = low * 10_000 // similarity**2 + 1
        bands.append(Band(len(bands), low, high, 2 * (high - 1) * (100 - similarity) // (100 + similarity) + 1))
        low = high
    return bands


def part_keys(shingles: np.ndarray, band: Band) -> np.ndarray:
    """One key for every part that holds shingles: a hash of the part's whole content."""
    keys = []
    for repeat in range(band.repeats):
        seed = np.uint64(0x9E3779B97F4A7C15 * (1 + band.number * 8 + repeat) % 2**64)
        dealt = mix(shingles ^ seed)
        part = (dealt >> np.uint64(33)) % np.uint64(band.parts)
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        content = np.add.reduceat(mix(dealt[order]), starts)
        keys.append(mix(content ^ mix(part[starts] + seed)))
    return np.concatenate(keys)


def signatures(shingles: np.ndarray, bands: list[Band], similarity: int) -> np.ndarray:
    """Keys of a set in its own band and, if a larger set there can be similar, in the next."""
    own = next(band for band in bands if len(shingles) < band.high)
    keys = [part_keys(shingles, own)]
    if 100 * len(shingles) >= similarity * own.high:
        keys.append(part_keys(shingles, bands[own.number + 1]))
    return np.concatenate(keys)


# Words of 64 bits in a sketch. Bit i tells if an odd number of shingles hash to i, so two
# sketches differ in no more bits than their sets differ in shingles.
_SKETCH = [f"bits{i}" for i in range(8)]
_DIGEST = ["n_shingles", "high", "low"]


def _parities(numbers: np.ndarray, bits: int) -> np.ndarray:
    odd = np.bincount(numbers.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _digest(shingles: np.ndarray) -> tuple[int, int, np.ndarray]:
    """128 bits that tell a set from others, and its sketch."""
    scattered = mix(shingles)
    high, low = (x.sum(dtype=np.uint64).view(np.int64) for x in (scattered, mix(~shingles)))
    return int(high), int(low), _parities(scattered >> np.uint64(55), 512)


def _long_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch with about a bit per shingle for large sets, which fill the short one; else empty."""
    if len(shingles) <= 512:
        return np.zeros(0, np.int64)
    bits = 1 << len(shingles).bit_length()
    return _parities(mix(shingles) & np.uint64(bits - 1), bits)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(x) for x in arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Size, digest and sketches of every text's set."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            digests = [_digest(x) for x in sets]
            sketches = np.array([d[2] for d in digests], np.int64).reshape(-1, len(_SKETCH))
            numbers = [[len(x) for x in sets], [d[0] for d in digests], [d[1] for d in digests], *sketches.T]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], *(pa.array(x, pa.int64()) for x in numbers), _lists([_long_sketch(x) for x in sets])],
                ["doc", *_DIGEST, *_SKETCH, "long_sketch"],
            )

    columns = ", ".join(f"{name} long" for name in ("doc", *_DIGEST, *_SKETCH))
    return docs.mapInArrow(digest, f"{columns}, long_sketch array<long>")


def _keyed(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """A row for every document and key. A task gives keys only for the first of equal sets it meets."""

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, bands = set(), size_bands(1, similarity)
        for batch in batches:
            ids, keys = [], []
            for doc, shingles in zip(batch["doc"].to_pylist(), shingle_sets(batch["text"], width)):
                if not len(shingles):
                    continue
                content = (len(shingles), int(mix(shingles).sum(dtype=np.uint64)))
                if content in met:
                    continue
                met.add(content)
                if len(shingles) >= bands[-1].low:
                    bands = size_bands(len(shingles), similarity)
                found = signatures(shingles, bands, similarity)
                ids.append(np.full(len(found), doc))
                keys.append(found)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "doc"]
                )

    return docs.mapInArrow(key_rows, "key long, doc long")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """The shingle hashes of every ``node``; texts whose digest is not ``high`` are passed over."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = zip(batch["doc"].to_pylist(), batch["high"].to_pylist(), shingle_sets(batch["text"], width))
            found = [(doc, x.view(np.int64)) for doc, high, x in wanted if _digest(x)[0] == high]
            nodes = pa.array([doc for doc, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([nodes, _lists([x for _, x in found])], ["node", "shingles"])

    return docs.mapInArrow(hashes, "node long, shingles array<long>")


def _may_link(similarity: int) -> Column:
    """Whether the sketches of nodes ``a`` and ``b`` leave room for the similarity."""
    differ = sum(F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}"))) for word in _SKETCH)
    return (100 + similarity) * differ <= (100 - similarity) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def _folded(bits: Column) -> Column:
    """The sketch that the same set has at half the length."""
    half = (F.size(bits) / 2).cast("int")
    return F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _near(pairs: DataFrame, long_sketches: DataFrame, similarity: int) -> DataFrame:
    """Nodes ``a`` and ``b`` whose sketches leave room for the similarity, each with the digest of its set.

    Long sketches are compared where both have the same length or one has twice the other's.
    """
    names = [F.col(f"{side}.{name}").alias(alias) for side in "ab" for name, alias in (("node", side), ("high", f"high_{side}"))]
    near = pairs.where(_may_link(similarity)).select(*names).distinct()
    for side in "ab":
        of_side = long_sketches.select(
            F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("long_sketch").alias(f"bits_{side}")
        )
        near = near.join(of_side, side)
    a, b = F.col("bits_a"), F.col("bits_b")
    short_a = F.when(F.size(a) > F.size(b), _folded(a)).otherwise(a)
    short_b = F.when(F.size(b) > F.size(a), _folded(b)).otherwise(b)
    # NULL if the lengths still differ; such pairs stay.
    differ = F.aggregate(
        F.zip_with(short_a, short_b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    room = (100 + similarity) * differ <= (100 - similarity) * (F.col("n_a") + F.col("n_b"))
    return near.where(F.coalesce(room, F.lit(True))).select("a", "high_a", "b", "high_b")


def _confirmed(near: DataFrame, read: DataFrame, width: int, similarity: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough.

    ``near`` is a stored table, so that Spark knows its size: if few documents are in it, no
    other text is moved. Only the sets of those documents are written.
    """
    spark = read.sparkSession
    folder = new_work_dir(spark, "shingle-sets")
    sides = F.array(*(F.struct(F.col(side).alias("node"), F.col(f"high_{side}").alias("high")) for side in "ab"))
    wanted = near.select(F.inline(sides)).distinct()
    _sets(read.join(wanted, F.col("doc") == F.col("node")), width).write.parquet(folder)
    sets = spark.read.parquet(folder)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = near.select("a", "b").join(left, "a").join(right, "b").select(
        "a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes")
    )
    similar = 100 * F.col("common") >= similarity * (F.col("sizes") - F.col("common"))
    links = both.where(similar).select("a", "b").distinct().checkpoint()
    remove_work_dir(spark, folder)
    return links


def _still_apart(keyed: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes with their ``group``, for the keys whose nodes are in more than one group."""
    placed = keyed.join(components, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    split = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return placed.join(split.select("key"), "key", "left_semi")


def link_similar(
    docs: DataFrame, width: int = 5, similarity: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents by similar shingle sets: ``key``, ``n_shingles`` and ``component_id``.

    Documents link if their sets of ``width``-word shingles have a Jaccard similarity of
    ``similarity`` percent or more; the component is the smallest key reachable by links.
    NULL, empty and blank texts have no shingles and stay alone. Rows that repeat a key are
    one document, judged by the text with the largest set. Keys are whole numbers; rows with
    a NULL key are left out, and other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    read = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    with brief_shuffles(docs.sparkSession):
        return _grouped(read, width, similarity).withColumnRenamed("doc", key)


def _grouped(read: DataFrame, width: int, similarity: int) -> DataFrame:
    spark = read.sparkSession
    digests = (
        _set_digests(read, width)
        .groupBy("doc")
        .agg(F.max(F.struct(*_DIGEST, *_SKETCH, "long_sketch")).alias("set"))
        .select("doc", "set.*")
        .checkpoint()
    )
    first = digests.where("n_shingles > 0").groupBy(*_DIGEST).agg(F.min("doc").alias("node"))
    nodes = digests.join(first, _DIGEST).select("doc", "node")
    sketches = digests.join(nodes.where("doc = node").select("node"), F.col("doc") == F.col("node")).drop("doc", "low")
    long_sketches = sketches.select("node", "n_shingles", "long_sketch")
    sketches = sketches.drop("long_sketch")

    # Keys that only one document has link nothing; what remains is a small part.
    of_key = Window.partitionBy("key")
    ends = F.min("doc").over(of_key).alias("least"), F.max("doc").over(of_key).alias("greatest")
    keyed = (
        _keyed(read, width, similarity)
        .select("key", "doc", *ends)
        .where("least < greatest")
        .join(nodes, "doc")
        .select("key", "node")
        .distinct()
        .checkpoint()
    )
    star = keyed.join(keyed.groupBy("key").agg(F.min("node").alias("least")), "key").where("node != least")
    pairs = star.select(F.col("node").alias("first"), F.col("least").alias("second")).distinct()
    met = pairs.join(sketches.alias("a"), F.col("first") == F.col("a.node")).join(
        sketches.alias("b"), F.col("second") == F.col("b.node")
    )
    folders = [new_work_dir(spark, "near-pairs") for _ in range(2)]
    near = stored(_near(met, long_sketches, similarity), "near-pairs", folders[0])
    links = _confirmed(near, read, width, similarity)
    components = connected_components(links).checkpoint()

    apart = _still_apart(keyed, components).join(sketches, "node").checkpoint()
    others = apart.alias("a").join(
        apart.alias("b"),
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.group") != F.col("b.group"))
        & (F.col("a.node") > F.col("b.node"))
        & _may_link(similarity),
    )
    # Pairs that were compared before and found too different need no second look.
    fresh = _near(others, long_sketches, similarity).join(near, ["a", "b"], "left_anti")
    links = links.union(_confirmed(stored(fresh, "near-pairs", folders[1]), read, width, similarity))
    components = connected_components(links).checkpoint()
    for folder in folders:
        remove_work_dir(spark, folder)

    return (
        digests.select("doc", "n_shingles")
        .join(nodes, "doc", "left")
        .join(components, "node", "left")
        .select("doc", "n_shingles", F.coalesce("component", "node", "doc").alias("component_id"))
    )


def keep_one_of_similar(
    docs: DataFrame, width: int = 5, similarity: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of every group of similar documents, the one with the smallest key; columns stay.

    Of rows that repeat a key one stays. Rows with a NULL key belong to no group and all stay.
    """
    grouped = link_similar(docs, width, similarity, key, text)
    gone = grouped.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("gone"))
    known = docs.where(docs[key].isNotNull())
    return known.join(gone, known[key] == gone["gone"], "left_anti").dropDuplicates([key]).union(
        docs.where(docs[key].isNull())
    )


def document_similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return link_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, similarity=85)
