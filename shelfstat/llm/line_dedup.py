"""Remove lines that repeat an earlier line, word for word or nearly so.

An exact set-similarity join over the tokens of lines, which are their distinct words. With
tokens ordered from rare to frequent, two similar lines share one of their first few, so only
those are joined. Lines of too different length, tokens at places that leave too little
to share, and lines whose parity bits differ too much are passed over; the rest is confirmed
on the whole sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.llm.expressions import WORD_GAP, let, words_of
from shelfstat.llm.storage import brief_shuffles
from shelfstat.workspace import checkpoint_root, new_work_dir, remove_work_dir

# Tokens are counted in this many buckets, so the table of frequencies is of fixed size.
_BUCKETS = 1 << 18


def _tokens(line: Column) -> Column:
    """Hashes of the words of a line."""
    return F.transform(words_of(line), lambda word: F.xxhash64(word))


def _bucket(token: Column) -> Column:
    return token.bitwiseAND(_BUCKETS - 1).cast("int")


def _frequency_classes(docs: DataFrame) -> Column:
    """For every bucket of tokens, the binary logarithm of how often its tokens occur."""
    # The outer form splits the text once; the plain one would also test beforehand if there are any words.
    words = docs.select(F.explode_outer(F.split("text", WORD_GAP)).alias("word")).where("word != ''")
    tokens = words.select(F.xxhash64("word").alias("token"))
    classes = ["0"] * _BUCKETS
    for row in tokens.groupBy(_bucket(F.col("token")).alias("bucket")).count().collect():
        classes[row["bucket"]] = str(row["count"].bit_length())
    return F.split(F.lit(",".join(classes)), ",").cast("array<bigint>")


def _rare_first(tokens: Column, classes: Column) -> Column:
    """Distinct tokens, the rare ones first: the class leads, 58 bits of the hash follow."""
    return F.sort_array(
        F.transform(
            F.array_distinct(tokens),
            lambda t: F.call_function("shiftleft", F.get(classes, _bucket(t)), F.lit(58)).bitwiseOR(
                F.shiftrightunsigned(t, 6)
            ),
        )
    )


def _parity(tokens: Column, half: int) -> Column:
    """One half of 128 bits, each telling if an odd number of tokens hash to it."""
    in_half = lambda t: F.shiftright(t, 6).bitwiseXOR(1 - half).bitwiseAND(1)
    flip = lambda bits, t: bits.bitwiseXOR(F.call_function("shiftleft", in_half(t), t.bitwiseAND(63).cast("int")))
    return F.aggregate(tokens, F.lit(0).cast("bigint"), flip)


def _may_match(a: str, b: str, similarity: int) -> Column:
    """Whether lengths, parity bits and the places of a common token leave room for the similarity.

    ``a`` and ``b`` are what the column names of the two lines begin with. Similar lines differ in few
    tokens, and parity bits differ in no more places than tokens do. Besides the common token, the
    lines can only share tokens that both have before it, or both behind it.
    """
    n, m, i, j = F.col(f"{a}n"), F.col(f"{b}n"), F.col(f"{a}at"), F.col(f"{b}at")
    bits = [F.bit_count(F.col(f"{a}{half}").bitwiseXOR(F.col(f"{b}{half}"))) for half in ("parity0", "parity1")]
    differ = F.greatest(F.abs(n - m), bits[0] + bits[1])
    shared = F.least(i, j) + F.least(n - i, m - j)
    return ((100 + similarity) * differ <= (100 - similarity) * (n + m)) & (
        (100 + similarity) * shared >= similarity * (n + m)
    )


def _token_sets(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The tokens of the lines at the given ``place``s; every text is read and split once."""
    wanted = places.select("place.*").groupBy("doc").agg(F.collect_set("line").alias("wanted"))
    taken = let(
        F.split("text", "\n"),
        lambda lines: F.transform("wanted", lambda i: F.struct(i.alias("line"), F.get(lines, i).alias("value"))),
    )
    lines = docs.join(wanted, "doc").select("doc", F.inline(taken))
    return lines.select(F.struct("doc", "line").alias("place"), F.array_distinct(_tokens(F.col("value"))).alias("tokens"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs of places ``later`` and ``earlier`` whose lines are similar enough."""
    both = pairs.join(sets.select(F.col("place").alias("later"), F.col("tokens").alias("a")), "later").join(
        sets.select(F.col("place").alias("earlier"), F.col("tokens").alias("b")), "earlier"
    )
    common = F.size(F.array_intersect("a", "b"))
    counted = both.select("later", "earlier", common.alias("common"), (F.size("a") + F.size("b")).alias("sizes"))
    return counted.where(100 * F.col("common") >= similarity * (F.col("sizes") - F.col("common"))).select(
        "later", "earlier"
    )


def repeated_lines(docs: DataFrame, similarity: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that resembles an earlier one: structs ``later`` and ``earlier`` of ``doc`` and ``line``.

    Lines resemble each other if the Jaccard similarity of their distinct words is at least
    ``similarity`` percent, so lines with the same words always do, however short. Earlier means
    in a document with a smaller key, or further up in the same one; lines count from 0. Lines
    without a word are left alone, and NULL and empty texts have no others. Each repeated line
    comes once, with one of the lines it resembles. Keys are unique and not NULL; other columns
    are not read.
    """
    checkpoint_root(docs.sparkSession)
    with brief_shuffles(docs.sparkSession):
        return _repeated_lines(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), similarity)


def _repeated_lines(docs: DataFrame, similarity: int) -> DataFrame:
    spark = docs.sparkSession
    classes = _frequency_classes(docs)
    ordered = F.transform(F.split("text", "\n"), lambda line: _rare_first(_tokens(line), classes))
    tokens = docs.select("doc", F.posexplode_outer(ordered).alias("line", "tokens")).select(
        F.struct("doc", "line").alias("place"), "tokens"
    )
    size = F.size("tokens")
    folders = [new_work_dir(spark, name) for name in ("line-prefixes", "distinct-lines")]
    tokens.where(size > 0).select(
        "place",
        F.xxhash64("tokens").alias("content"),
        size.alias("n"),
        _parity(F.col("tokens"), 0).alias("parity0"),
        _parity(F.col("tokens"), 1).alias("parity1"),
        # Similar lines have one of these in common, wherever they differ.
        F.transform(
            F.slice("tokens", F.lit(1), size - F.ceil(size * similarity / F.lit(100)).cast("int") + 1),
            lambda t: t.bitwiseAND(0x7FFFFFFF).cast("int"),
        ).alias("prefix"),
    ).write.parquet(folders[0])
    lines = spark.read.parquet(folders[0])

    # Equal lines are one from here on, at their first place.
    firsts = lines.groupBy("content").agg(F.min("place").alias("earlier"))
    equal = lines.join(firsts, "content").where("place != earlier").select(F.col("place").alias("later"), "earlier").checkpoint()
    # A line can only resemble one with other words if a single word more leaves them similar.
    varied = lines.where(100 * F.col("n") >= similarity * (F.col("n") + 1))
    varied.join(firsts.select(F.col("earlier").alias("place")), "place", "left_semi").select(
        "place", "n", "parity0", "parity1", "prefix"
    ).write.parquet(folders[1])
    remove_work_dir(spark, folders.pop(0))
    traits = ["doc", "line", "n", "parity0", "parity1", "at"]
    holders = spark.read.parquet(folders[0]).select("place.*", "*", F.posexplode("prefix").alias("at", "token"))
    holders = holders.select("token", *traits)
    place = lambda side: F.struct(f"{side}.doc", f"{side}.line")
    candidates = lambda rows: rows.select(place("a").alias("later"), place("b").alias("earlier"))
    # Told by plain columns, since this is asked for every two lines with a common token.
    is_later = (F.col("a.doc") > F.col("b.doc")) | (
        (F.col("a.doc") == F.col("b.doc")) & (F.col("a.line") > F.col("b.line"))
    )
    meets = (F.col("a.token") == F.col("b.token")) & _may_match("a.", "b.", similarity) & is_later

    def confirmed(pairs: DataFrame) -> DataFrame:
        folder = new_work_dir(spark, "line-tokens")
        places = pairs.select(F.col("later").alias("place")).union(pairs.select("earlier"))
        _token_sets(docs, places.distinct()).write.parquet(folder)
        found = _confirmed(pairs, spark.read.parquet(folder), similarity).checkpoint()
        remove_work_dir(spark, folder)
        return found

    # Most repeats resemble the first line that has a token, so a line that may do so meets no other one
    # there. All variants of a line thus give one pair each and not all pairs. Both sides of the join and
    # the search for the first line use the same shuffle.
    in_order = Window.partitionBy("token").orderBy("doc", "line")
    ranked = holders.withColumns({f"first_{c}": F.first(c).over(in_order) for c in traits})
    is_first = (F.col("doc") == F.col("first_doc")) & (F.col("line") == F.col("first_line"))
    ranked = ranked.select(
        *holders.columns,
        is_first.alias("is_first"),
        (~is_first & _may_match("", "first_", similarity)).alias("near_first"),
    )
    met = ranked.alias("a").join(ranked.alias("b"), meets & (~F.col("a.near_first") | F.col("b.is_first")))
    # One earlier line is enough for most lines; it is confirmed before any others are tried.
    pairs = candidates(met).groupBy("later").agg(F.min("earlier").alias("earlier")).checkpoint()
    found = confirmed(pairs)

    # Lines for which that one proved too different meet all other earlier ones.
    unsettled = pairs.join(found, "later", "left_anti")
    again = holders.join(unsettled.select("later.*"), ["doc", "line"], "left_semi")
    others = candidates(again.alias("a").join(holders.alias("b"), meets)).distinct().join(pairs, ["later", "earlier"], "left_anti")
    found = found.union(confirmed(others.checkpoint())).union(equal)
    result = found.groupBy("later").agg(F.min("earlier").alias("earlier")).checkpoint()
    for folder in folders:
        remove_work_dir(spark, folder)
    return result


def drop_repeated_lines(docs: DataFrame, similarity: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; columns stay as they are.

    A document goes as a whole only if this leaves it no line with a word.
    """
    return _without(docs, repeated_lines(docs, similarity, key, text), key, text)


def _without(docs: DataFrame, repeated: DataFrame, key: str, text: str) -> DataFrame:
    gone = repeated.groupBy(F.col("later.doc").alias("doc")).agg(F.collect_set("later.line").alias("gone"))
    rows = docs.select(F.col(key).alias("doc"), F.struct("*").alias("row")).join(gone, "doc", "left")
    whole = F.col("row")[text]
    kept = let(
        F.split(whole, "\n"),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i)
        ),
    )
    cut = rows.select("row", "gone", F.when(F.col("gone").isNull(), whole).otherwise(F.array_join(kept, "\n")).alias("left"))
    return cut.where(F.col("gone").isNull() | (F.size(words_of(F.col("left"))) > 0)).select(
        *[F.col("left").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    )


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with a digest of its text without repeated lines, and the places of those.

    ``repeats`` holds each repeated ``line`` with the earlier one it resembles. The digest is
    NULL if no line with a word is left, or if there was no text.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    repeated = repeated_lines(docs)
    place = F.struct("later.line", F.col("earlier.doc").alias("earlier_doc_id"), F.col("earlier.line").alias("earlier_line"))
    repeats = repeated.groupBy(F.col("later.doc").alias("doc_id")).agg(F.collect_list(place).alias("repeats"))
    cleaned = _without(docs, repeated, "doc_id", "text").select("doc_id", F.md5("text").alias("text_digest"))
    return cleaned.join(repeats, "doc_id", "full")
