"""Quality rules: a threshold table compiled into one projection.

Every measure is a built-in expression over the text, so scoring a corpus is a single
scan without a shuffle or user function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.expressions import let, words_of

# Frequent function words by language. Other languages are not judged by such words.
STOP_WORDS = {
    "en": "the of and to in is that for it with as was on be by",
    "de": "der die das und in zu den mit von für ist nicht ein eine",
    "fr": "le la les de des et en un une est que pour dans",
    "es": "el los las y con por para del una es",
    "it": "il lo gli di che è per con non una del della nel sono",
    "pt": "o os as do da em um uma para com não que se na",
    "nl": "de het een en van ik te dat niet op met voor zijn",
    "ru": "и в не на я что он с как это по но из у за",
}


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``measure`` lies within ``low`` and ``high``, both included."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_phrases", "repeat_word_ratio", high=0.5),
)

RULES = (
    *BASE_RULES,
    Rule("word_length", "mean_word_length", low=2, high=12),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("shouting", "exclamation_ratio", high=0.1),
    Rule("few_stop_words", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "duplicate_line_ratio", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice."""

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_positions(windows: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["window"] == b["window"], F.lit(False))

        placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at")))
        return let(
            F.array_sort(placed),
            lambda s: F.transform(
                F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))),
                lambda x: x["at"],
            ),
        )

    def count(windows: Column) -> Column:
        distinct = F.size(F.array_distinct(windows))
        return F.when(distinct == F.size(windows), F.lit(0)).otherwise(
            let(F.sort_array(repeated_positions(windows)), covered)
        )

    windows = let(
        words,
        lambda w: F.slice(
            F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
            F.lit(1),
            F.greatest(F.size(w) - 2, F.lit(0)),
        ),
    )
    return let(windows, count)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _verdict(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a row of measures breaks, in table order."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def score_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", lang: str = "lang") -> DataFrame:
    """Measure every text and list the rules it breaks.

    Returns the input row as the struct ``row``, the measures, and ``broken_rules``, so
    input columns of any name stay apart from the measures. NULL and empty texts have no
    words: all their measures are 0, which breaks the rules with a lower limit. Repeated
    rows are scored alike, each for itself. If there is a column ``lang``, texts in a language without
    a list of stop words have no ``stop_word_ratio`` and break no rule on it.
    """
    words = {word for listed in STOP_WORDS.values() for word in listed.split()}
    stops = sorted({form for w in words for form in (w, w.capitalize(), w.upper())})
    listed = F.coalesce(F.col(f"row.{lang}").isin(list(STOP_WORDS)), F.lit(True)) if lang in docs.columns else F.lit(True)
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.struct("*").alias("row"),
        whole.alias("whole"),
        words_of(whole).alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("whole", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("whole", F.lit("!!+")).cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: w.isin(stops))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    return counted.select(
        "*",
        _ratio("word_chars", "n_words").alias("mean_word_length"),
        _ratio("n_symbols", "n_words").alias("symbol_ratio"),
        _ratio("n_exclamations", "n_words").alias("exclamation_ratio"),
        F.when(listed, _ratio("n_stop_words", "n_words")).alias("stop_word_ratio"),
        _ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        _ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"),
    ).withColumn("broken_rules", _verdict(rules))


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose texts break no rule."""
    # A filter would be moved below the measures and compute them several times over; rows that
    # come out of an array, which is empty for rejected ones, leave the measures in place.
    passed = F.when(F.size("broken_rules") == 0, F.array("row"))
    return score_quality(docs, rules, text).select(F.inline(passed))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    base = [rule.name for rule in BASE_RULES]
    return score_quality(docs).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", F.array(*map(F.lit, base))).alias("base_failed"),
        (F.size("broken_rules") == 0).alias("kept"),
        "broken_rules",
    )
