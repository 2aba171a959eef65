"""Business keyword sets of free-text questions, as one column expression.

The text is lower-cased, the punctuation ``? ! ' . , : ;`` becomes blanks, and
it is split on white space.  A word is kept when it is one of the vocabulary
words below or starts with a metric or dimension word ("regions" starts with
"region").  There is no stemming.  The result is the distinct kept words in
ascending order, an empty array when none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vocabulary of the question matcher: metric, dimension and operation words.
METRIC_WORDS = ("sales", "profit", "revenue", "quantity", "discount", "shipping", "cost", "price",
                "margin", "rate", "return")
DIMENSION_WORDS = ("region", "category", "product", "customer", "date", "country", "state", "city",
                   "month", "year", "day", "subcategory", "segment")
OPERATION_WORDS = ("total", "sum", "average", "avg", "count", "top", "highest", "lowest", "trend",
                   "analysis", "compare", "performance", "distribution", "breakdown")

PUNCTUATION = "?!'.,:;"


def keyword_set(text: Column) -> Column:
    """Sorted distinct keywords of ``text`` (array<string>)."""
    cleaned = F.translate(F.lower(text), PUNCTUATION, " " * len(PUNCTUATION))
    words = F.filter(F.split(F.trim(cleaned, ), r"(?U)\s+"), lambda w: w != "")
    vocabulary = F.array(*[F.lit(w) for w in METRIC_WORDS + DIMENSION_WORDS + OPERATION_WORDS])
    prefixes = F.array(*[F.lit(w) for w in METRIC_WORDS + DIMENSION_WORDS])
    kept = F.filter(words, lambda w: F.array_contains(vocabulary, w)
                    | F.exists(prefixes, lambda p: w.startswith(p)))
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<string>"))


def keyword_vocabulary() -> tuple[str, ...]:
    return METRIC_WORDS + DIMENSION_WORDS + OPERATION_WORDS


def keyword_prefixes() -> tuple[str, ...]:
    return METRIC_WORDS + DIMENSION_WORDS
