"""Weakly supervised quality rules over whole texts.

Each rule looks at one measure of a text and votes good (1), poor (-1) or
abstains (0).  Expectation-maximisation over the counts of vote patterns
estimates each rule's accuracy, and the
posterior probability of "good" decides instead of demanding that every rule
passes.  Everything runs as DataFrame expressions: the texts are read once, and
the estimation works on the pattern counts, at most 3 ** (number of rules) rows.

Defined results for odd input: a null text counts as empty; an empty text has
zeros everywhere, fails the base rules and is not kept; repeated rows each get
their own row; an empty table gives an empty result.  Only the named id and text
columns are read, so further columns cannot clash.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _joined(step: int):
    return lambda g, i: F.xxhash64(g, F.get("h", i + step))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated word windows per whole text.

    Word windows are compared by 64-bit hash; two different windows of one text share
    a hash with a probability of about (words in the text) ** 2 / 2 ** 65.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), text.alias("t")).select(
        "doc_id", "t",
        F.array_remove(F.split("t", SPACE + "+"), "").alias("words"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("t", F.lit("[!?]")).cast("long").alias("n_shouts"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    ).withColumn("n_distinct_words", F.size(F.array_distinct("h")).cast("long"))
    # Hashes of 2, then 4, then 8 words in a row; the last 7 places hold no whole window.
    windows = counted
    for step in (1, 2, 4):
        windows = windows.withColumn("h", F.transform("h", _joined(step)))
    windows = windows.withColumn("windows", F.slice("h", 1, F.greatest(F.size("h") - WINDOW + 1, F.lit(0))))
    # Only texts in which some window occurs twice need the sort that finds the places.
    ordered = windows.withColumn("places", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))
    same = lambda j, k: F.coalesce(F.get("places", j)["g"] == F.get("places", k)["g"], F.lit(False))
    repeated = ordered.withColumn("at", F.when(F.col("places").isNotNull(), F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("places") - 1),
                 lambda j: same(j, j + 1) | ((j > 0) & same(j, F.greatest(j - 1, F.lit(0))))),
        lambda j: F.get("places", j)["i"]))))
    covered = F.aggregate(
        F.transform("at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return repeated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_lines", "n_upper", "n_shouts", "n_distinct_words")


def rule_votes() -> dict[str, Column]:
    """The rules over the columns of ``text_measures``: name to vote.

    A rule about one fault votes poor where it finds the fault and abstains elsewhere, as
    the absence of one fault says little.  Two rules vote good for signs of plain prose.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, upper, shouts = F.col("n_symbols") / words, F.col("n_upper") / chars, F.col("n_shouts") / words
    length = F.col("word_chars") / words
    repeated_lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    poor = {
        "symbols": symbols > 0.1,
        "capitals": upper > 0.3,
        "shouting": shouts > 0.1,
        "word_length": (length < 2.5) | (length > 14),
        "repeated_lines": repeated_lines > 0.5,
        "repeated_windows": F.col("n_repeat_words") / words > 0.2,
        "variety": F.col("n_distinct_words") < 1.5 * F.sqrt(words),
    }
    good = {
        "plain_prose": (symbols < 0.02) & (upper < 0.1) & (shouts < 0.03) & ~poor["variety"],
        "fresh_wording": (F.col("n_repeat_words") == 0) & length.between(3, 12) & (symbols < 0.05) & (upper < 0.2),
    }
    return {r: F.when(c, -1).otherwise(0) for r, c in poor.items()} | \
        {r: F.when(c, 1).otherwise(0) for r, c in good.items()}


def estimate_accuracies(votes: DataFrame, rules: list[str], rounds: int = 15,
                        tolerance: float = 0.002) -> dict[str, float]:
    """Expectation-maximisation over vote patterns.

    Returns each rule's accuracy: how often it is right when it does not abstain, held
    between 0.6 and 0.99 so that every rule keeps its meaning.  Good and poor texts count
    as equally likely beforehand, so that the votes alone decide.  One small aggregate runs per round over the stored pattern counts.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    found = dict.fromkeys(rules, 0.9)
    for _ in range(rounds):
        good = F.col("n") * posterior(found)
        row = patterns.withColumn("good", good).agg(
            *[F.sum(F.when(F.col(r) == 1, F.col("good")).when(F.col(r) == -1, F.col("n") - F.col("good"))
                    ).alias(f"{r} right") for r in rules],
            *[F.sum(F.when(F.col(r) != 0, F.col("n"))).alias(f"{r} votes") for r in rules]).first()
        before = found
        # The counts start from ten votes of accuracy 0.9, so that a rule with hardly any votes stays near it.
        found = {r: min(max(((row[f"{r} right"] or 0) + 9) / ((row[f"{r} votes"] or 0) + 10), 0.6), 0.99)
                 for r in rules}
        if max(abs(found[r] - before[r]) for r in rules) < tolerance:
            break
    return found


def posterior(found: dict) -> Column:
    """Probability of "good" from the vote columns under the estimated accuracies."""
    total = reduce(lambda a, b: a + b,
                   [F.col(r) * F.lit(log(a / (1 - a))) for r, a in found.items()])
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per text: measures, the base verdict, each rule's vote, the posterior and ``kept``."""
    rules = rule_votes()
    measured = stored(text_measures(docs, id_col, text_col).withColumns(rules))
    found = estimate_accuracies(measured, list(rules))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("quality", posterior(found)) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
