"""Quality filters: fixed thresholds, then robust outlier detection per language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.llm.corpus import WORD_PATTERN, group_key, select_texts
from kerbflow.llm.outliers import RobustScatter, chi_square_quantile
from kerbflow.llm.tables import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Feature name -> (SQL expression, minimum scale). The log of lengths and the square root of ratios
# are variance-stabilizing transforms.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.12),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.08),
    "stutter": ("sqrt(n_stutters / n_words)", 0.08),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def evaluate_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    false_positive_rate: float = 1e-6,
) -> DataFrame:
    """Return each row's text statistics with ``base_failed``, ``distance`` and a ``kept`` flag.

    A row fails the base rules if it has fewer than ``max(1, min_words)`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated windows. The remaining rows are used to fit
    a robust estimate per group. They are kept unless their squared Mahalanobis ``distance`` exceeds
    the chi-square threshold that rejects ``false_positive_rate`` of normally distributed rows.

    Null and empty texts fail the base rules and have a null distance. A null language or source
    forms its own group. Groups with only a few rows are too small for outliers to be detected.
    Duplicate rows and rows with null ids each produce an output row.
    """
    stats = compute_text_statistics(
        select_texts(docs, *group_cols).withColumn("group", group_key(*group_cols))
    )
    too_short = col("n_words") < max(1, min_words)
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    stats = materialize(stats.drop(*group_cols)).withColumn(
        "base_failed", too_short | too_repetitive
    )

    base_passed = ~col("base_failed")
    features = stats.withColumns(
        {
            name: when(base_passed, F.expr(formula))
            for name, (formula, _) in FEATURES.items()
        }
    )
    scatter = RobustScatter(
        {name: min_scale for name, (_, min_scale) in FEATURES.items()}
    )
    scored = scatter.with_distances(
        features, scatter.fit(features.filter(base_passed)), "left"
    )
    is_inlier = col("distance") <= chi_square_quantile(
        1 - false_positive_rate, len(FEATURES)
    )
    results = scored.select(
        *stats.columns, "distance", (base_passed & is_inlier).alias("kept")
    )
    return results.drop("group")


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with statistics computed over the full text.

    ``word_chars`` counts code points in words, and ``n_stutters`` counts words equal to the
    previous word. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``n_repeat_words`` counts words in a repeated five-word window.
    """
    passthrough_cols = [name for name in df.columns if name != "text"]
    # Project each array separately to avoid recomputing it for every element.
    df = df.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    df = df.withColumn("windows", _sorted_word_windows(col("words")))
    df = df.withColumn("repeat_starts", _repeated_window_starts(col("windows")))
    words = col("words")
    starts = col("repeat_starts")
    newly_covered = transform(
        starts, lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1))
    )
    stat_exprs = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": zeroifnull(
            aggregate(newly_covered, lit(0), lambda acc, x: acc + x)
        ),
    }
    return df.select(
        *passthrough_cols,
        *(expr.cast("long").alias(name) for name, expr in stat_exprs.items())
    )


def _sorted_word_windows(words: Column) -> Column:
    """Return sliding windows and their starts, sorted by text; null if all hashes are distinct."""
    n_windows = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(0), n_windows - 1)

    def get_window(start):
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_window_struct(start):
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    may_repeat = size(array_distinct(hashes)) < n_windows
    return when(
        n_windows > 1, when(may_repeat, sort_array(transform(starts, to_window_struct)))
    )


def _repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window, i):
        return window.words.isin(get(windows, i - 1).words, get(windows, i + 1).words)

    return sort_array(F.filter(windows, is_duplicate).start)
