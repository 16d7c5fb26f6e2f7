"""Quality rules whose cutoffs carry a guarantee against false rejection.

Each rule rejects texts in which a share (of symbols, capitals, repeated words or repeated
lines) exceeds a cutoff. Cutoffs are chosen on labelled documents, for each stratum of text
length: from the loosest to the strictest, a cutoff is certified while an exact binomial test
shows that it rejects less than the allowed share of good documents. The allowed share is
split over the rules, and the error of the tests over rules and strata (Bonferroni; within a
rule the fixed order of tests needs no correction), so with the stated confidence no stratum
loses more than ``max_rejected`` of its good documents. Of the certified cutoffs the one that
separates the labelled documents best is used; a stratum with too few labels has none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidrored.llm.text_stats import text_counts

MAX_REJECTED = 0.05
CONFIDENCE = 0.95
#: From loosest to strictest.
CUTOFFS = [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05]
#: Strata: texts of up to so many words, and longer ones.
LENGTHS = [150, 600]

MIN_WORDS = 20
MAX_REPEATED = 30  # per cent


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _shares() -> Column:
    """The share that each rule looks at, by rule."""
    return F.create_map(
        F.lit("symbols"), _share("n_symbols", "word_chars"),
        F.lit("capitals"), _share("n_upper", "word_chars"),
        F.lit("repeated_words"), _share("n_repeat_words", "n_words"),
        F.lit("repeated_lines"), _share("n_dup_lines", "n_lines"))


RULES = 4


def _stratum() -> Column:
    return sum((F.col("n_words") > n).cast("int") for n in LENGTHS)


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 9, where it is exact to ten digits."""
    z = n + F.lit(9.0)
    series = 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5))
    skipped = sum((F.log(n + F.lit(float(i))) for i in range(1, 9)), F.lit(0.0))
    return (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series - skipped


def at_most(k: Column, n: Column, p: float) -> Column:
    """Probability that at most ``k`` of ``n`` independent trials of chance ``p`` succeed.

    Sums the terms from k down, leaving out those more than twelve standard deviations and
    forty from the mean, which are too small to matter.
    """
    n = n.cast("double")
    width = 12 * F.sqrt(n * p) + 40
    k = F.floor(F.least(k.cast("double"), n * p + width)).cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * math.log(p) + (n - k) * math.log1p(-p))
    reach = F.least(k, F.greatest(k - n * p, F.lit(0.0)) + width).cast("long")
    terms = F.when(reach < 1, F.array().cast("array<bigint>")).otherwise(
        F.sequence(F.lit(0).cast("long"), reach - 1))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(sums: Column, i: Column) -> Column:
        term = sums["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    return F.least(F.aggregate(terms, start, add, lambda sums: sums["total"]), F.lit(1.0))


def certified_cutoffs(counts: DataFrame, labels: DataFrame, max_rejected: float = MAX_REJECTED,
                      confidence: float = CONFIDENCE) -> DataFrame:
    """Cutoffs by stratum: columns stratum and cutoffs (map from rule to cutoff).

    ``labels`` has doc_id and quality (1 good, 0 bad; null is left out). A bad label under an
    id that is repeated counts once for each of its texts.
    """
    risk = max_rejected / RULES
    error = (1 - confidence) / (RULES * (len(LENGTHS) + 1))
    levels = F.array(*map(F.lit, CUTOFFS))
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    # How many cutoffs a document's share exceeds; the counts then add up from the loosest.
    passed = (counts.join(marked, "doc_id")
              .select(_stratum().alias("stratum"), "quality", F.explode(_shares())
                      .alias("rule", "share"))
              .groupBy("stratum", "rule", F.size(F.filter(levels, lambda c: F.col("share") > c))
                       .alias("exceeded"))
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    tested = (passed.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("exceeded", "good", "bad")).alias("seen"))
        .select("stratum", "rule", "n", "seen", F.posexplode(levels).alias("order", "cutoff")))

    # A cutoff at place i rejects the documents that exceed ``len - i`` cutoffs or more.
    def rejected(kind: str) -> Column:
        strict = F.filter("seen", lambda s: s["exceeded"] >= len(CUTOFFS) - F.col("order"))
        return F.aggregate(strict, F.lit(0).cast("long"), lambda total, s: total + s[kind])

    looser = Window.partitionBy("stratum", "rule").orderBy("order")
    best = F.max_by("cutoff", F.struct(F.col("bad") - F.col("good"), "cutoff"))
    return (tested.select("stratum", "rule", "n", "order", "cutoff", rejected("good").alias("good"),
                          rejected("bad").alias("bad"))
            .withColumn("safe", F.every(at_most(F.col("good"), F.col("n"), risk) <= error)
                        .over(looser))
            .where("safe").groupBy("stratum", "rule").agg(best.alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
                                    .alias("cutoffs")))


def verdicts(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Counts of every row of ``documents`` (doc_id, text) with base_failed, broken and kept.

    A text fails the base rule with fewer than 20 words, or more than 30 % of its words in
    repeated windows; ``broken`` lists the certified rules it breaks. It is kept if neither
    applies. Null and empty texts fail; without labels only the base rule holds.
    """
    return judged(text_counts(documents), labels, **options)


def judged(counts: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``counts`` of texts with the verdict on each, see ``verdicts``."""
    cutoffs = certified_cutoffs(counts, labels, **options)  # one row for each stratum
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    rows = (counts.withColumn("stratum", _stratum())
            .join(F.broadcast(cutoffs), "stratum", "left").withColumn("shares", _shares()))
    broken = F.filter(F.map_keys("shares"), lambda rule: F.coalesce(
        F.col("shares")[rule] > F.col("cutoffs")[rule], F.lit(False)))
    return (rows.select(*counts.columns, failed.alias("base_failed"), broken.alias("broken"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)))


def kept_documents(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that pass the rules, columns unchanged."""
    counts = text_counts(documents, whole=True)
    return judged(counts, labels, **options).where("kept").select("document.*")
