"""Column expressions for cleaning and tokenising text.

All of them are built-in Spark SQL functions and higher-order functions, so
they run inside the JVM on every executor, row by row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return,
# form feed and vertical tab (Java's ``\s``).
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f\\u000B]+"

# White space that is trimmed from labels and that makes a value blank.
_EDGE_SPACE = "(?U)^\\s+|\\s+$"
_BLANK = "(?U)^\\s*$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for non-null values made only of white space (or empty)."""
    return col.isNotNull() & col.rlike(_BLANK)


def normalise_label(col: Column) -> Column:
    """Trim and upper-case a product group; null when nothing is left."""
    cleaned = F.upper(strip_space(col))
    return F.when(cleaned != "", cleaned)


def fold_name(col: Column) -> Column:
    """Trim and lower-case a name; null when nothing is left."""
    cleaned = F.lower(strip_space(col))
    return F.when(cleaned != "", cleaned)


def tokenize(col: Column) -> Column:
    """Lower-case, split at runs of white space, drop empty pieces."""
    pieces = F.split(F.lower(col), TOKEN_SEPARATORS)
    return F.filter(pieces, lambda t: F.length(t) > 0)


def remove_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Drop every token that equals a stop word, ignoring case (one hash lookup per token)."""
    words = sorted({w.lower() for w in stop_words})
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words)) if words else tokens


def with_term_counts(df: DataFrame, terms: str, out: str) -> DataFrame:
    """Add ``out``: the repeats of list column ``terms`` as ``array<struct<term, tf>>``.

    Sorts the list and reads the length of each run of equal terms, so a row
    with n terms costs n log n and no shuffle is needed to count them.  The
    sorted list and the run starts are separate columns so that the lambda
    functions read them once per row instead of recomputing them per element.
    """
    s, n, starts = f"_{out}_sorted", f"_{out}_n", f"_{out}_starts"
    staged = df.withColumn(s, F.sort_array(F.col(terms))).withColumn(n, F.size(F.col(s)))
    staged = staged.withColumn(
        starts,
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.col(n), F.lit(1))),
            lambda i: (i <= F.col(n)) & ((i == 1) | (F.get(F.col(s), i - 1) != F.get(F.col(s), i - 2))),
        ),
    )
    counted = staged.withColumn(
        out,
        F.transform(
            F.col(starts),
            lambda st, j: F.struct(
                F.get(F.col(s), st - 1).alias("term"),
                (F.coalesce(F.get(F.col(starts), j + 1), F.col(n) + 1) - st).cast("long").alias("tf"),
            ),
        ),
    )
    return counted.drop(s, n, starts)
