"""Find credentials in texts: fixed patterns, and stretches of high entropy.

Long unbroken strings are candidates. A window slides over each of them while running
counts give its Shannon entropy: a step changes the count of one character that leaves
and one that enters. Hexadecimal strings and mixed strings have their own window and
threshold, and an allow-list suppresses candidates known to be harmless. All of it is
built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.expressions import let


@dataclass(frozen=True)
class Pattern:
    """Matches of ``regex`` are taken from the left; those that fail ``confirm`` are dropped."""

    kind: str
    regex: str
    confirm: str | None = None


# Fixed patterns in the order used to sort findings that start together. A run that is too
# short is dropped after matching, so a shorter match never begins inside it.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}\z""",
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """Candidates made only of ``members``: window length and entropy, in bits, that mark a secret."""

    kind: str
    members: str
    window: int
    bits: float


# The first class whose members cover a candidate decides.
CLASSES = (
    CharacterClass("entropy_hex", r"[0-9A-Fa-f]", 20, 3.0),
    CharacterClass("entropy_mixed", r"[A-Za-z0-9+/_=-]", 20, 3.7),
)

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Harmless long strings: words without digits, plain numbers, UUIDs and paths of words.
ALLOWED = (
    r"^[A-Za-z+/_=-]+\z",
    r"^[0-9_/=+-]+\z",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\z",
    r"^/?(?:[A-Za-z]+|[0-9]{1,4})(?:[/_=-]+(?:[A-Za-z]+|[0-9]{1,4}))*+/?\z",
)


def _running_sums(numbers: Column) -> Column:
    """The sum of all numbers up to each one.

    Arrays can only grow by copying them. So sums are kept for whole stretches, and the rest is
    added up within a stretch.
    """
    stretch = 128
    add = lambda total, number: total + number

    def stretches(values: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            before = F.slice(values, (i - 1) * stretch + 1, F.lit(stretch))
            return F.concat(done, F.array(F.element_at(done, -1) + F.aggregate(before, F.lit(0), add)))

        later = F.slice(F.sequence(F.lit(0), F.floor(F.size(values) / stretch).cast("int")), 2, F.size(values))
        return F.aggregate(later, F.array(F.lit(0)), step)

    def sums(values: Column, before: Column) -> Column:
        def total(_: Column, i: Column) -> Column:
            within = F.slice(values, i - i % stretch + 1, i % stretch + 1)
            return F.get(before, F.floor(i / stretch).cast("int")) + F.aggregate(within, F.lit(0), add)

        return F.transform(values, total)

    return let(numbers, lambda values: let(stretches(values), lambda before: sums(values, before)))


def _placed_matches(text: Column, regex: str, kind: str) -> Column:
    """All matches of ``regex`` as structs of start, end (exclusive), kind and value."""
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")

    def place(values: Column, gaps: Column) -> Column:
        # The gap before a match and the match itself lead to its end.
        lengths = F.transform(values, lambda value, i: F.char_length(F.get(gaps, i)) + F.char_length(value))
        found = lambda value, end: F.struct(
            (end - F.char_length(value)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value")
        )
        return let(_running_sums(lengths), lambda ends: F.transform(values, lambda value, i: found(value, F.get(ends, i))))

    return let(
        F.regexp_extract_all(text, F.lit(regex), F.lit(0)),
        lambda values: F.when(F.size(values) == 0, empty).otherwise(
            let(F.split(text, regex), lambda gaps: place(values, gaps))
        ),
    )


def _peak_entropy(value: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters in a row.

    The state holds one count per distinct character and the sum of ``c * log2(c)``.
    A step corrects that sum for the two counts it changes.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def scan(chars: Column, alphabet: Column) -> Column:
        start = F.struct(
            F.transform(alphabet, lambda _: F.lit(0)).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(float(window) * math.log2(window)).alias("least"),
        )

        def step(state: Column, i: Column) -> Column:
            entering = F.array_position(alphabet, F.get(chars, i)).cast("int") - 1
            leaving = F.coalesce(F.array_position(alphabet, F.get(chars, i - window)).cast("int") - 1, F.lit(-1))

            def moved(places: Column) -> Column:
                enters, leaves = places["enters"], places["leaves"]
                up = F.get(state["counts"], enters)
                down = F.get(state["counts"], leaves)
                total = F.when(enters == leaves, state["total"]).otherwise(
                    state["total"]
                    + F.get(terms, up + 1)
                    - F.get(terms, up)
                    + F.coalesce(F.get(terms, down - 1) - F.get(terms, down), F.lit(0.0))
                )
                counts = F.transform(
                    state["counts"],
                    lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"),
                )
                return let(
                    total,
                    lambda t: F.struct(
                        counts.alias("counts"),
                        t.alias("total"),
                        F.when(i >= window - 1, F.least(state["least"], t)).otherwise(state["least"]).alias("least"),
                    ),
                )

            return let(F.struct(entering.alias("enters"), leaving.alias("leaves")), moved)

        return F.aggregate(
            F.sequence(F.lit(0), F.size(chars) - 1),
            start,
            step,
            lambda state: F.lit(math.log2(window)) - state["least"] / window,
        )

    return let(F.split(value, ""), lambda chars: let(F.array_distinct(chars), lambda a: scan(chars, a)))


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """Scan every text; return the input row as struct ``row`` with ``fixed`` and ``entropy`` findings.

    Findings are structs of start, end (exclusive, in characters), kind and value, in text
    order. Entropy findings that overlap a fixed one are left out, as they would report the
    same secret twice. NULL and empty texts have no findings; repeated rows are scanned alike.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def confirmed(pattern: Pattern) -> Column:
        found = _placed_matches(F.col("whole"), pattern.regex, pattern.kind)
        return F.filter(found, lambda f: f["value"].rlike(pattern.confirm)) if pattern.confirm else found

    order = F.array(*[F.lit(p.kind) for p in patterns])

    def earlier(a: Column, b: Column) -> Column:
        key = lambda f: F.struct(f["start"], F.array_position(order, f["kind"]))
        return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)

    def classified(found: Column) -> Column:
        value = found["value"]
        kind = F.lit(None).cast("string")
        for group in reversed(classes):
            is_secret = F.when(_peak_entropy(value, group.window) >= group.bits, F.lit(group.kind))
            kind = F.when(value.rlike(f"^{group.members}+\\z"), is_secret).otherwise(kind)
        return F.struct(found["start"], found["end"], kind.alias("kind"), value)

    def is_candidate(found: Column, fixed: Column) -> Column:
        harmless = F.lit(False)
        for regex in allowed:
            harmless = harmless | found["value"].rlike(regex)
        return ~harmless & ~F.exists(
            fixed, lambda f: (f["start"] < found["end"]) & (found["start"] < f["end"])
        )

    by_pattern = docs.select(F.struct("*").alias("row"), whole.alias("whole")).select(
        "row",
        F.array_sort(F.concat(*map(confirmed, patterns)), earlier).alias("fixed"),
        _placed_matches(F.col("whole"), CANDIDATE, "candidate").alias("candidates"),
    )
    return by_pattern.select(
        "row",
        "fixed",
        F.filter(
            F.transform(
                let(F.col("fixed"), lambda fixed: F.filter("candidates", lambda c: is_candidate(c, fixed))),
                classified,
            ),
            lambda f: f["kind"].isNotNull(),
        ).alias("entropy"),
    )


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the fixed findings, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("fixed", lambda f: f["kind"] == kind)).cast("long")
    every = F.array_sort(
        F.concat("fixed", "entropy"),
        lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0),
    )
    return found.select(
        "row.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        F.size("entropy").cast("long").alias("n_entropy"),
    )
