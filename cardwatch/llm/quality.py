"""Quality filtering with adaptive thresholds for each language and source.

Metrics are computed once per text. Quantile sketches of the metrics give outlier fences per language and source, which
are joined back to evaluate the documents. Fences lie far outside the quartiles, so a clean source loses no documents.

A null or empty text has no words and fails the base rule. A null language or source is a regular group. Every input
row is evaluated, even without an id, and duplicate rows get the same result. A value equal to a fence is not an outlier.
Texts are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    when,
)

from cardwatch.llm import quantiles
from cardwatch.llm.corpus import (
    WORD,
    join_groups,
    row_key,
    text_or_empty,
    exclude_keys,
    words,
)
from cardwatch.session import materialize

GROUP_COLUMNS = ("lang", "source")
SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as a ratio of metrics. ``step`` is its increase per additional occurrence.

    When most documents have similar values, the 1st to 99th percentile range replaces the interquartile range. This
    fallback is capped at ``widest_stand_in``, or frequent junk in a group would widen the fence enough to pass.
    """

    name: str
    sql: str
    widest_stand_in: float
    can_be_too_low: bool = False
    step: str = "0"


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.4, can_be_too_low=True),
    Signal("symbols", "n_symbols / n_words", 0.025, step="1 / n_words"),
    Signal("capitals", "n_capitals / word_chars", 0.05, step="1 / word_chars"),
    Signal("repeated_lines", "n_dup_lines / n_lines", 0.1, step="1 / n_lines"),
    Signal("repeated_words", "n_repeat_words / n_words", 0.1, step="3 / n_words"),
)
QUANTILES = {"bottom": 0.01, "lower": 0.25, "upper": 0.75, "top": 0.99}


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rule, which every document must pass, and for the outlier fences applied after it.

    A fence lies ``reach`` interquartile ranges beyond the quartile. A group with fewer than ``min_group_size``
    documents falls back to its language's quartiles, and a language with fewer falls back to the whole corpus.
    Up to ``reach`` occurrences, such as symbols, are tolerated even when nearly all documents have none.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 4.0
    min_group_size: int = 50
    signals: tuple[Signal, ...] = SIGNALS

    @property
    def base_failed(self) -> Column:
        too_short = col("n_words") < max(self.min_words, 1)
        return too_short | (
            100 * col("n_repeat_words") > self.max_repeat_percent * col("n_words")
        )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, group columns, join ``key`` and the following counts.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_capitals``; ``n_lines``, the lines
    containing a word; ``n_dup_lines``, those that duplicate an earlier line; ``n_repeat_words``, the words covered by
    repeated word trigrams.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenised = docs.select(
        "doc_id",
        *GROUP_COLUMNS,
        _document_key().alias("key"),
        text.alias("text"),
        words(text).alias("words"),
        lines.alias("lines"),
    )
    # Sorting makes duplicate trigrams adjacent, so finding them takes O(n log n) and needs no shuffle.
    trigrams_sql = """if(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3),
        start -> struct(xxhash64(words[start], words[start + 1], words[start + 2]) AS hash, start))))"""
    repeated_sql = """filter(windows, (window, i) ->
        window.hash = get(windows, i - 1).hash OR window.hash = get(windows, i + 1).hash)"""
    covered_sql = f"flatten(transform({repeated_sql}, window -> sequence(window.start, window.start + 2)))"
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(expr(covered_sql))),
    }
    return tokenised.withColumn("windows", expr(trigrams_sql)).select(
        "doc_id",
        *GROUP_COLUMNS,
        "key",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per language, source and signal from documents passing the base rule. Sketches merge by union."""
    values = create_map(
        *[
            part
            for signal in rules.signals
            for part in (lit(signal.name), expr(signal.sql))
        ]
    )
    signal_values = metrics.where(~rules.base_failed).select(
        *GROUP_COLUMNS, explode(values).alias("signal", "value")
    )
    return quantiles.build_sketches(signal_values, [*GROUP_COLUMNS, "signal"], "value")


def compute_fences(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences``, a map from signal to ``low`` and ``high`` thresholds, for each sufficiently large group.

    Each entry also includes the ``upper`` quartile.
    ``level`` is the number of grouping columns used: 2 for a source, 1 for a language and 0 for the corpus.
    """
    levels = sketches.withColumn(
        "level", explode(sequence(lit(0), lit(len(GROUP_COLUMNS))))
    )
    rollup = levels.withColumns(
        {
            name: when(col("level") > i, col(name))
            for i, name in enumerate(GROUP_COLUMNS)
        }
    )
    stats = quantiles.estimate_quantiles(
        rollup, ["level", *GROUP_COLUMNS, "signal"], QUANTILES
    )

    fallback_caps = create_map(
        *[
            lit(part)
            for signal in rules.signals
            for part in (signal.name, signal.widest_stand_in)
        ]
    )
    bin_width = 2 * quantiles.RELATIVE_ERROR * col("top")
    fallback_iqr = least(
        col("top") - col("bottom") + bin_width, fallback_caps[col("signal")]
    )
    margin = rules.reach * greatest(col("upper") - col("lower"), fallback_iqr)
    fence = struct(
        (col("lower") - margin).alias("low"),
        (col("upper") + margin).alias("high"),
        "upper",
    )
    eligible = stats.where(
        (col("count") >= rules.min_group_size) | (col("level") == 0)
    ).groupBy("level", *GROUP_COLUMNS)
    return eligible.agg(
        map_from_entries(collect_list(struct("signal", fence))).alias("fences")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    prior_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the output of :func:`compute_metrics` with ``base_failed``, ``outliers`` (signal names) and ``kept``.

    ``prior_sketches`` is stored :func:`sketch_signals` output for other documents, included when computing the fences.
    """
    metrics = materialize(compute_metrics(docs), "measures")
    sketches = sketch_signals(metrics, rules)
    fences = materialize(
        compute_fences(
            (
                sketches
                if prior_sketches is None
                else sketches.unionByName(prior_sketches)
            ),
            rules,
        ),
        "fences",
    )
    level_columns = [f"level{level}" for level in range(len(GROUP_COLUMNS) + 1)]
    for level, name in enumerate(level_columns):
        keys = GROUP_COLUMNS[:level]
        level_fences = fences.where(col("level") == level).select(
            *keys, col("fences").alias(name)
        )
        metrics = (
            join_groups(metrics, level_fences, keys, "left")
            if keys
            else metrics.withColumn(name, level_fences.scalar())
        )

    def flag_outlier(signal: Signal) -> Column:
        value = expr(signal.sql)
        fence = coalesce(*reversed(level_columns))[signal.name]
        noise_threshold = fence["upper"] + rules.reach * least(
            expr(signal.step), lit(signal.widest_stand_in)
        )
        too_high = value > greatest(fence["high"], noise_threshold)
        is_outlier = too_high | (lit(signal.can_be_too_low) & (value < fence["low"]))
        return when(~rules.base_failed, when(is_outlier, signal.name))

    return (
        metrics.withColumn("base_failed", rules.base_failed)
        .withColumn("outliers", array_compact(array(*map(flag_outlier, rules.signals))))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop(*level_columns)
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    return exclude_keys(
        docs,
        _document_key(),
        materialize(
            evaluate_quality(docs, rules).where("NOT kept").select("key"), "rejected"
        ),
    )


def _document_key() -> Column:
    return row_key(*GROUP_COLUMNS, "text")
