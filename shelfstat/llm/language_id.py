"""Language identification by ranked n-gram profiles.

A profile lists the most frequent letter n-grams of a language, most frequent first. A
text is compared with a profile by how far each of its own frequent n-grams is out of
place there; n-grams that the profile lacks count as the whole length of the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
UNDETERMINED = "und"

# Code points take 21 bits each, so up to three fit into one signed 64-bit n-gram number.
_BITS = 21
_SPACE = 32
# Characters counted at a time, which bounds a task's memory however long a text is.
_CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three characters inside words, each word padded with spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    codes = np.where(letter, codes, _SPACE)
    pairs = (codes[:-1] << _BITS) | codes[1:]
    triples = (pairs[:-1] << _BITS) | codes[2:]
    return np.concatenate([codes[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]])


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, ascending, and how often each occurs."""
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(text), _CHUNK):
        part, n = np.unique(_ngrams(text[start : start + _CHUNK]), return_counts=True)
        if not len(found):
            found, counts = part, n
            continue
        both = np.concatenate([found, part])
        found, place = np.unique(both, return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
    return found, counts


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", length: int = PROFILE_LENGTH
) -> dict[str, list[int]]:
    """The ``length`` most frequent n-grams of each language, over all labelled texts.

    Rows with a NULL text or language teach nothing. Ties go to the smaller n-gram number.
    The result holds ``length`` numbers per language, whatever the size of the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                ngram, n = count_ngrams(" ".join(texts))
                yield pd.DataFrame({"lang": language, "ngram": ngram, "n": n})

    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = known.mapInPandas(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    ).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


class RankedProfiles:
    """Language profiles laid out for comparing many texts."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.length = max((len(p) for p in profiles.values()), default=0)
        self.ngrams = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.array(p, np.int64) for p in profiles.values())]))
        self.ranks = np.full((len(self.languages), len(self.ngrams)), -1)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.ngrams, profiles[language])] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing shared) to 1 (same ranks)."""
        ngram, n = count_ngrams(text or "")
        if not len(ngram) or not self.languages:
            return UNDETERMINED, 0.0
        own = ngram[np.lexsort((ngram, -n))[: self.length]]
        place = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        ranks = self.ranks[:, place]
        known = (self.ngrams[place] == own) & (ranks >= 0)
        distance = np.where(known, np.abs(ranks - np.arange(len(own))), self.length).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.length * len(own)))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every text; returns ``key``, ``lang_pred`` and ``score``.

    NULL texts and texts without a letter are undetermined ("und", score 0), and so is
    everything if no profile was learned. Equal distances go to the first language in
    alphabetical order. Other columns are not read; repeated rows are each predicted.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranked = RankedProfiles(profiles)
        for batch in batches:
            found = [ranked.predict(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"key": batch["key"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
            )

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInPandas(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labels outside a held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    predicted = identify_language(docs, profiles)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
