"""Counts that describe a text, as built-in Spark functions over the whole text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidrored.llm.common import SPACE_CLASS, SPACES, row_key, stored

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def characters(text: Column, wanted: str) -> Column:
    """How many characters of ``text`` are in ``wanted``."""
    return F.length(text) - F.length(F.translate(text, wanted, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found at least twice."""
    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, first, lambda seen, at: F.struct(
            at.alias("last"), (seen["n"] + F.least(F.lit(window), at - seen["last"])).alias("n")),
            lambda seen: seen["n"])

    def twice(ordered: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(ordered, i)["run"] == run["run"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(ordered, lambda run, i: same(run, i - 1) | same(run, i + 1)),
            lambda run: run["at"]))

    def counted(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            covered(let(F.array_sort(placed), twice)))

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, window)))

    return F.when(F.size(words) <= window, 0).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), runs), counted))


def _counts(text: Column) -> Column:
    has_word = lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0

    def of_words(words: Column) -> list[Column]:
        return [F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"),
                F.size(F.array_distinct(words)).alias("n_distinct_words")]

    def of_lines(lines: Column) -> list[Column]:
        return [F.size(lines).alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")]

    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"{SPACE_CLASS}+"))
    return F.struct(
        (F.length(text) - characters(text, SPACES)).alias("word_chars"),
        characters(text, SYMBOLS).alias("n_symbols"), characters(text, UPPER).alias("n_upper"),
        let(words, lambda w: F.struct(*of_words(w))).alias("words"),
        let(F.filter(F.split(text, "\n"), has_word),
            lambda lines: F.struct(*of_lines(lines))).alias("lines"))


def text_counts(documents: DataFrame, whole: bool = False) -> DataFrame:
    """Counts of every whole text, stored: doc_id, row (key of id and text) and, as long,

    n_words (runs without white space), word_chars (their characters), n_symbols, n_upper
    (A-Z), n_repeat_words (words in eight-word windows found twice), n_distinct_words,
    n_lines (lines with a word) and n_dup_lines (those equal to an earlier line). Null and
    empty texts have zeros. ``whole`` adds the row itself as ``document``, so that a decision on
    the counts needs no join with the texts.
    """
    # The generator keeps later filters from computing the counts a second time.
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [F.struct("*").alias("document")] if whole else []
    counts = documents.select(*kept, F.col("doc_id"), row_key().alias("row"),
                              F.inline_outer(F.array(_counts(text))))
    names = ["word_chars", "n_symbols", "n_upper", "words.n_words", "words.n_repeat_words",
             "words.n_distinct_words", "lines.n_lines", "lines.n_dup_lines"]
    return stored(counts.select(*counts.columns[:len(kept) + 2], *(F.col(n).cast("long").alias(n.split(".")[-1])
                                                   for n in names)), "text-counts")
