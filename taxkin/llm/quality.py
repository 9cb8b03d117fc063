"""Quality rules whose thresholds are certified on labelled documents.

A rule drops documents in which a measure exceeds a cutoff.  Cutoffs are not guessed: on
labelled documents, an exact binomial bound has to show that a rule drops no more than its
share of the allowed part of *good* documents, separately in every stratum (language).
Cutoffs of one rule are tested from loose to strict and testing stops at the first that
fails, so they need no correction among each other; strata and rules are corrected for by
Bonferroni's method.  A rule that can't be certified for lack of labels drops nothing.

Everything here is made of DataFrame functions.  The words of a text stay in its row, as
an array, so measuring documents moves no data between tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxkin.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Documents below these limits fail without any labels.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Measures (higher is worse) and the cutoffs to test, from loose to strict.
SHARES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05]
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols_per_word": ("n_symbols / n_words", SHARES),
    "repeated_words": ("n_repeat_words / n_words", SHARES),
    "repeated_lines": ("n_dup_lines / n_lines", SHARES),
    "capitals": ("n_capitals / word_chars", SHARES),
}


@dataclass(frozen=True)
class RiskLimits:
    """At most ``false_rejection`` of a stratum's good documents dropped, with ``confidence``."""

    false_rejection: float = 0.01
    confidence: float = 0.95
    strata: tuple[str, ...] = ("en", "de", "fr", "es")  # all other values form one more


def measure_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of its column ``text`` added; see ``quality_verdicts``."""
    keep = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    without = lambda chars: F.length(F.translate(F.col("_text"), chars, ""))
    words = docs.select(
        *keep, text.alias("_text"),
        F.expr(r"transform(filter(split(coalesce(cast(text as string), ''), '[\\x20\\x09-\\x0D]+'), x -> x != ''),"
               " x -> xxhash64(x))").alias("_words"),
        F.expr(r"filter(split(coalesce(cast(text as string), ''), '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')").alias("_lines"),
    )
    # Windows of three words as (hash, position), in hash order: equal ones are neighbours.
    windows = words.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        without(" \t\n\x0b\f\r").cast("long").alias("word_chars"),
        (F.length("_text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("_text") - without(CAPITALS)).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),"
            " (x, i) -> struct(xxhash64(x, _words[i + 1], _words[i + 2]) as h, i as i)))"
        ).alias("_windows"),
    )
    rest = [c for c in windows.columns if c != "_windows"]
    repeated = windows.select(
        *[F.col(f"`{c}`") for c in rest],
        F.expr(
            "sort_array(filter(transform(_windows, (x, j) ->"
            " if(x.h <=> get(_windows, j - 1).h or x.h <=> get(_windows, j + 1).h, x.i, null)), i -> i is not null))"
        ).alias("_starts"),
    )
    # Each start covers three words, or as many as lie before the next start.
    covered = F.expr(
        "aggregate(transform(_starts, (x, j) -> least(3, coalesce(get(_starts, j + 1) - x, 3))), 0L, (a, b) -> a + b)"
    )
    return repeated.select(*[F.col(f"`{c}`") for c in rest], covered.alias("n_repeat_words"))


def _log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1: Stirling's series, ten steps further up where it is exact."""
    y = x + 10
    steps = sum((F.ln(x + i) for i in range(1, 10)), F.ln(x))
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.ln(y) - y + 0.9189385332046727 + series - steps


def binomial_tail(n: Column, k: Column, p: float, terms: int = 1000) -> Column:
    """P(X <= k) for X ~ Binomial(n, p): its largest ``terms`` terms and a bound on the rest.

    Exact up to k = ``terms``, never too small above.  From k = n*p on, where no test can
    pass, the result is 1.
    """
    n, k = n.cast("double"), k.cast("double")
    log_top = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
        + k * F.ln(F.lit(p)) + (n - k) * F.ln(F.lit(1 - p))
    )
    ratio = lambda j: F.greatest(k - j, F.lit(0.0)) / (n - k + j + 1) * ((1 - p) / p)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    summed = F.aggregate(
        F.sequence(F.lit(0), F.lit(terms - 1)), start,
        lambda s, j: F.struct(
            (s["term"] * ratio(j)).alias("term"), (s["total"] + s["term"] * ratio(j)).alias("total")
        ),
        lambda s: s["total"] + s["term"] * ratio(F.lit(terms)) / (1 - ratio(F.lit(terms))),
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.exp(log_top) * summed))


def _stratum(column: str, limits: RiskLimits) -> Column:
    return F.when(F.col(column).isin(*limits.strata), F.col(column)).otherwise(F.lit(""))


def certified_cutoffs(good: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """One row per stratum: ``_stratum`` and for each rule its strictest certified cutoff or null.

    ``good`` holds the measures of documents labelled good, and their ``_stratum``.  The
    result has one row per known stratum at most, and one more.
    """
    tests = [(rule, step, cutoff) for rule, (_, cutoffs) in RULES.items() for step, cutoff in enumerate(cutoffs)]
    dropped = good.groupBy("_stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[
            F.struct(
                F.lit(rule).alias("rule"), F.lit(step).alias("step"), F.lit(cutoff).alias("cutoff"),
                F.count_if(F.expr(RULES[rule][0]) > cutoff).alias("k"),
            )
            for rule, step, cutoff in tests
        ]).alias("tests"),
    )
    error = (1 - limits.confidence) / (len(RULES) * (len(limits.strata) + 1))
    tail = binomial_tail(F.col("n"), F.col("t.k"), limits.false_rejection / len(RULES))
    so_far = Window.partitionBy("_stratum", "t.rule").orderBy("t.step")
    passed = (
        dropped.select("_stratum", "n", F.explode("tests").alias("t"))
        .withColumn("ok", tail <= error)
        .where("n > 0").withColumn("ok", F.min("ok").over(so_far)).where("ok")
    )
    return passed.groupBy("_stratum").agg(
        *[F.min(F.when(F.col("t.rule") == rule, F.col("t.cutoff"))).alias(f"_max_{rule}") for rule in RULES]
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """One row per document: its id, measures, ``base_failed``, ``failed_rules`` and ``kept``.

    ``docs`` has doc_id, text and lang (the stratum); ``labels`` has doc_id and quality (1 is
    good).  Measures: n_words; word_chars, characters in words; n_symbols; n_capitals;
    n_lines, lines with a word; n_dup_lines, those equal to an earlier one; n_repeat_words,
    words in three-word windows that the text holds more than once.

    Null and empty texts have no words and fail.  Other columns are ignored; repeated rows
    are judged each for itself; null ids are kept and never labelled.  Without labels only
    the base limits count.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure_documents(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _stratum("lang", limits).alias("_stratum"))
    ).checkpoint()  # a few numbers per document, read twice below
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    holdout = measured.join(good, "doc_id", "left_semi").where(~base_failed())
    cutoffs = F.broadcast(certified_cutoffs(holdout, limits))  # at most len(strata) + 1 rows
    failed = F.array_compact(F.array(*[
        F.when(F.expr(formula) > F.col(f"_max_{rule}"), F.lit(rule)) for rule, (formula, _) in RULES.items()
    ]))
    return (
        measured.join(cutoffs, "_stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("failed_rules", F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_stratum", *[f"_max_{rule}" for rule in RULES])
    )
