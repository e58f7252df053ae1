from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import corpus, quality, quantiles
from tests.llm.support import generate_text, table, split_words


def make_symbol_heavy_text(seed) -> str:
    return generate_text(seed).replace(" ", "# ")


# Symbol-heavy text is normal only for the "markup" source.
CLEAN_ROWS = [
    *[(i, generate_text(i), "en", "news") for i in range(160)],
    *[(i, make_symbol_heavy_text(i), "en", "markup") for i in range(200, 250)],
    (300, generate_text(300), None, None),
    (301, generate_text(301, 100_000), "en", "news"),
    (None, generate_text(302), "en", "news"),
    *[(303, generate_text(303), "de", "tiny")] * 2,
]
LOW_QUALITY_ROWS = [
    (400, make_symbol_heavy_text(400), "en", "news"),
    (401, make_symbol_heavy_text(401), "en", "tiny"),
    (402, make_symbol_heavy_text(402), None, None),
    (403, generate_text(403).upper(), "en", "news"),
    (404, generate_text(404, 20) + " again" * 60, "en", "news"),
    (405, None, "en", "news"),
    (406, "", "en", "news"),
    (None, "a b c\n \n \na b c\r\na b c\nd e 😀 <a>\x0bb\x0cc", "en", "news"),
    (408, "ab c d a bc d", "en", "news"),
]


def compute_expected_metrics(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_computes_quality_metrics_and_filter_decisions(spark):
    columns = [
        "doc_id",
        "kept",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = (
        quality.evaluate_quality(table(spark, CLEAN_ROWS + LOW_QUALITY_ROWS))
        .select(columns)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], row in CLEAN_ROWS, *compute_expected_metrics(row[1]))
        for row in CLEAN_ROWS + LOW_QUALITY_ROWS
    )


def test_outlier_thresholds_adapt_to_source_with_zero_quartiles(spark):
    def make_repetitive_text(seed, num_repeats) -> str:
        """Generate a 100-word text that ends with one word repeated `num_repeats` times."""
        return generate_text(seed, 100 - num_repeats) + " again" * num_repeats

    rows = [(i, make_repetitive_text(i, 0), "en", "news") for i in range(300)]
    rows += [
        (i, make_repetitive_text(i, 0 if i % 10 else 30), "en", "songs")
        for i in range(300, 500)
    ]
    rows += [(500, make_repetitive_text(500, 0), "en", "copies")] * 60
    rows += [
        (501, make_repetitive_text(501, 39), "en", "news"),
        (502, make_repetitive_text(502, 39), "en", "songs"),
    ]
    rows += [(503, make_repetitive_text(503, 0) + " R&D", "en", "news")]
    rejected_df = (
        quality.evaluate_quality(table(spark, rows))
        .where("NOT kept")
        .select("doc_id", "outliers")
    )
    assert rejected_df.collect() == [(501, ["repeated_words"])]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_filter_returns_clean_rows_unchanged(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_limit)
    assert Counter(
        quality.filter_by_quality(table(spark, CLEAN_ROWS + LOW_QUALITY_ROWS)).collect()
    ) == Counter(table(spark, CLEAN_ROWS).collect())


def test_merged_sketches_approximate_global_quantiles(spark):
    values_df = spark.range(2000).selectExpr(
        "'all' AS group", "id * id / 7 AS value", "id % 3 AS part"
    )
    sketches_df = quantiles.build_sketches(values_df, ["group", "part"], "value")
    estimated = quantiles.estimate_quantiles(
        sketches_df, ["group"], {"median": 0.5, "top": 0.99}
    ).first()
    exact = np.quantile(np.arange(2000) ** 2 / 7, [0.5, 0.99], method="inverted_cdf")
    assert [estimated.median, estimated.top] == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_handles_empty_input(spark):
    assert quality.filter_by_quality(table(spark, [])).collect() == []
