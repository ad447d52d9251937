"""Quality rules: counts that betray junk, and distance from normal language.

Beside plain counts (words, symbols, repeated lines and passages), a text is
compared with its language: how its characters divide into classes, and how
often it uses the language's most common words. The references are fixed, so a
text gets the same verdict in every corpus. A text in a language without a
reference is judged by the plain counts alone.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 10
REPEAT_WINDOW = 5
MOST_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"

# Texts with fewer characters or words than these are too short to compare.
LEAST_CLASS_CHARS = 100
LEAST_COMMON_WORDS = 100
# A text of unknown language is taken for one whose common words make up this share.
LEAST_COMMON_SHARE = 0.1
# Jensen-Shannon distances (0 to 1) above which a text is rejected. A text without
# any common word is at a word distance of 0.347 or more.
MOST_CLASS_DISTANCE = 0.16
MOST_WORD_DISTANCE = 0.31

# Digits count as lower case: a phone number in a short text is no sign of junk.
CLASSES = ("space", "symbol", "lower", "upper", "other")

# Rough shares of the classes in prose, near enough to texts without capitals or punctuation.
CLASS_SHARES = {
    "en": (0.17, 0.0, 0.79, 0.015, 0.025),
    "de": (0.15, 0.0, 0.81, 0.02, 0.02),
    "fr": (0.165, 0.0, 0.795, 0.015, 0.025),
    "es": (0.17, 0.0, 0.79, 0.015, 0.025),
}

# The most common words, the first ones first. By Zipf's law, the share of a word
# is that of the first one divided by its rank.
FIRST_WORD_SHARE = 0.06
COMMON_WORDS = {
    "en": "the of and to in is that on for with as are be this it a was by an at from or have not",
    "de": "der die und den in von zu das mit sich auf für ist im dem nicht ein eine als auch es an",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ce il",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "classes array<double>, common array<double>, language string")


def _class_table() -> np.ndarray:
    """The class of every character below 0x250; the rest counts as lower case."""
    table = np.full(0x251, CLASSES.index("other"), np.uint8)
    for point in range(0x250):
        char = chr(point)
        for name, holds in (("upper", char.isupper()), ("lower", char.isalnum() and not char.isupper()),
                            ("symbol", char in SYMBOLS), ("space", char in " \t\n\v\f\r")):
            if holds:
                table[point] = CLASSES.index(name)
    table[0x250] = CLASSES.index("lower")
    return table


CLASS_TABLE = _class_table()


def repeated_words(ids: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more.

    ``ids`` are numbers below ``len(ids)``, one per word, equal for equal words.
    """
    n = len(ids) - window + 1
    if n < 2:
        return 0
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ ids[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    ordered = np.sort(mixed)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    # Number the windows exactly, a word at a time.
    numbers = ids[:n].astype(np.int64)
    for i in range(1, window):
        numbers = np.unique(numbers * len(ids) + ids[i:i + n], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
    edges = np.bincount(again, minlength=len(ids) + 1) - np.bincount(again + window, minlength=len(ids) + 1)
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str | None, common_words: tuple[str, ...] = ()) -> tuple:
    """The values of MEASURES but for the language; null is the empty text.

    ``classes`` are the shares of the character classes, ``common`` those of the
    common words, also with capitals, and of all other words.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.bincount(CLASS_TABLE[np.minimum(points, 0x250)], minlength=len(CLASSES))
    words = raw.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, itertools.count()), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    common = []
    if common_words and words:
        counts = np.bincount(ids)
        spelled = [{form.encode() for form in (name, name.capitalize(), name.upper())} for name in common_words]
        common = [sum(counts[numbers[form]] for form in forms if form in numbers) for forms in spelled]
        common = [count / len(words) for count in (*common, len(words) - sum(common))]
    return (len(words), len(points) - int(classes[0]), int(classes[1]), len(lines) - len(set(lines)),
            repeated_words(ids), (classes / max(len(points), 1)).tolist(), common)


def likely_language(text: str | None) -> str | None:
    """The language whose common words a text uses most, if it uses them enough."""
    words = Counter((text or "").lower().split())
    found = {lang: sum(words[word] for word in common.split()) for lang, common in COMMON_WORDS.items()}
    best = max(found, key=found.get)
    return best if found[best] > LEAST_COMMON_SHARE * words.total() else None


def measures(text: Column, lang: Column) -> Column:
    """A struct of MEASURES."""
    common = {lang: tuple(words.split()) for lang, words in COMMON_WORDS.items()}
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        languages = [likely_language(text) if lang is None else lang for text, lang in zip(texts, langs)]
        return pd.DataFrame([(*measure_text(text, common.get(lang, ())), lang) for text, lang in zip(texts, languages)], columns=names)

    return measure(text, lang)


def base_failed(measured: Column) -> Column:
    return ((measured["n_words"] < LEAST_WORDS)
            | (100 * measured["n_repeat_words"] > MOST_REPEATED_PERCENT * measured["n_words"]))


@dataclass(frozen=True)
class Reference:
    """What is usual in a language: the shares of the character classes, and those
    of its common words and of all other words."""

    classes: Sequence[float]
    common: Sequence[float]


def rough_references() -> dict[str, Reference]:
    """References from general knowledge of the languages, by CLASS_SHARES and
    Zipf's law. ``measure_references`` gives closer ones from trusted texts."""
    shares = {lang: [FIRST_WORD_SHARE / rank for rank in range(1, len(words.split()) + 1)] for lang, words in COMMON_WORDS.items()}
    return {lang: Reference(CLASS_SHARES[lang], [*common, 1 - sum(common)]) for lang, common in shares.items()}


def measure_references(trusted: DataFrame) -> dict[str, Reference]:
    """References measured over all texts of a table that holds good prose alone,
    for the languages of COMMON_WORDS that it has. Every character and word counts once."""
    measured = trusted.select(measures(F.col("text"), F.col("lang")).alias("measured")).select("measured.*")
    weights = {"classes": F.col("word_chars") / (1 - F.col("classes")[0]), "common": F.col("n_words")}
    found: dict[str, dict[str, list[float]]] = {}
    for name, weight in weights.items():
        shares = measured.filter(F.col("language").isin(list(COMMON_WORDS)) & (F.col("word_chars") > 0)).select(
            "language", weight.alias("weight"), F.posexplode(name).alias("place", "share"))
        means = shares.groupBy("language", "place").agg((F.sum(F.col("weight") * F.col("share")) / F.sum("weight")).alias("mean"))
        for row in means.orderBy("language", "place").collect():  # a row for each of a language's shares
            found.setdefault(row["language"], {}).setdefault(name, []).append(row["mean"])
    return {lang: Reference(**shares) for lang, shares in found.items()}


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms: 0 if equal, 1 if they share nothing."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    # Rounding can leave a sum just below 0.
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term, lambda total: F.sqrt(F.when(total > 0, total / 2).otherwise(0.0)))


def judge(documents: DataFrame, references: dict[str, Reference] | None = None) -> DataFrame:
    """Add ``base_failed``, ``class_distance``, ``word_distance`` and ``kept`` to
    rows with ``measured``. A distance that can't be told is null, and no reason
    to reject."""
    usual = rough_references() if references is None else references

    def distance(measure: str) -> Column:
        own = [F.when(F.col("measured.language") == lang, F.array(*map(F.lit, getattr(reference, measure)))) for lang, reference in usual.items()]
        return jensen_shannon(F.col(f"measured.{measure}"), F.coalesce(*own, F.lit(None).cast("array<double>")))

    classes = F.when(F.col("measured.word_chars") >= LEAST_CLASS_CHARS, distance("classes"))
    common = F.when(F.col("measured.n_words") >= LEAST_COMMON_WORDS, distance("common"))
    judged = documents.withColumn("base_failed", base_failed(F.col("measured"))).withColumn("class_distance", classes).withColumn("word_distance", common)
    far = (F.coalesce("class_distance", F.lit(0.0)) > MOST_CLASS_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MOST_WORD_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)


def quality_report(documents: DataFrame, references: dict[str, Reference] | None = None) -> DataFrame:
    """``doc_id, lang, measured`` and the verdict for every row of ``doc_id, text,
    lang``. Null texts are empty and fail; so do texts without words."""
    return judge(documents.select("doc_id", "lang", measures(F.col("text"), F.col("lang")).alias("measured")), references)


def keep_good_documents(documents: DataFrame, references: dict[str, Reference] | None = None) -> DataFrame:
    """The documents that pass all rules, with their columns as they were."""
    packed = documents.select(F.struct("*").alias("document"), measures(F.col("text"), F.col("lang")).alias("measured"))
    return judge(packed, references).filter("kept").select("document.*")
