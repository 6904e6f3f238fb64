"""Tests for language identification."""

import math
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from gablemart.llm import jobs
from gablemart.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    estimate_probabilities,
)
from gablemart.llm.language import (
    CALIBRATION_FOLDS,
    fit_language_models,
    identify_languages,
)
from gablemart.session import create_report_df
from tests.llm import samples

SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    *(("ta", samples.generate_text(seed, 60)) for seed in range(10, 40)),
    *(("zü", samples.generate_text(seed, 60, "zü sch wa by gd")) for seed in range(30)),
]


def ngrams(text: str, order: int = 3) -> list[str]:
    words = regex.findall(r"[\p{L}\p{M}]+", "".join(c.lower()[0] for c in text))
    padded = " " * (order - 1) + "".join(f"{word} " for word in words)
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def ngram_probability(counts: Counter, gram: str) -> float:
    if not gram:
        return 1 / ALPHABET_SIZE
    backoff_prob = ngram_probability(Counter(seen[1:] for seen in counts), gram[1:])
    context_counts = [n for seen, n in counts.items() if seen[:-1] == gram[:-1]]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    if not context_counts:
        return backoff_prob
    return (
        max(counts[gram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.mark.parametrize("max_ngrams", [1000, 20])
def test_conditional_probabilities_sum_to_one(spark, max_ngrams):
    counts = Counter(
        gram.encode("utf-32-le") for gram in ngrams(samples.generate_text(0, 40))
    )
    counts_df = create_report_df(
        spark, list(counts.items()), "gram binary, occurrences long"
    )
    estimates = estimate_probabilities(counts_df, [], 3, max_ngrams).toArrow()
    ngrams_per_order = Counter(estimates["length"].to_pylist())
    assert len(ngrams_per_order) == 3 and max(ngrams_per_order.values()) <= max_ngrams
    for context in ("ta", " m", "qa", "qq"):
        continuations = np.array(
            [[*map(ord, context), code_point] for code_point in range(ALPHABET_SIZE)],
            np.uint32,
        )
        assert CharacterModel(estimates).probabilities(
            continuations
        ).sum() == pytest.approx(1)


def test_cross_entropies_match_reference_formula(spark):
    training_rows = [
        *TRAINING_ROWS,
        TRAINING_ROWS[0],
        ("ta", None),
        ("zü", ""),
        (None, "ignored words"),
    ]
    models = fit_language_models(
        create_report_df(spark, training_rows, SCHEMA), order=3
    )
    counts_by_lang = {
        lang: Counter(
            g
            for label, text in training_rows
            if label == lang
            for g in ngrams(text or "")
        )
        for lang in ("ta", "zü")
    }

    def compute_expected(text: str) -> tuple:
        if not (grams := Counter(ngrams(text))):
            return "und", None
        entropies = {
            lang: -sum(
                n * math.log2(ngram_probability(counts, g)) for g, n in grams.items()
            )
            / grams.total()
            for lang, counts in counts_by_lang.items()
        }
        return min(entropies, key=entropies.get), pytest.approx(
            list(entropies.values())
        )

    rows = samples.make_edge_case_rows(["ZÜSCH, wa-by!", "12 + 3", "a"])
    result_df = identify_languages(
        samples.make_documents_df(spark, rows, "score", "lang_pred"), models
    )
    samples.assert_each_row(
        result_df, rows, itemgetter("lang_pred", "cross_entropies"), compute_expected
    )


def test_ties_resolve_to_first_language_and_pruning_keeps_all_languages(spark):
    training_df = create_report_df(
        spark, [("b", "same words"), ("a", "same words"), *TRAINING_ROWS], SCHEMA
    )
    models = fit_language_models(training_df, max_ngrams=60)
    assert models.languages == ["a", "b", "ta", "zü"]
    row = identify_languages(
        samples.make_documents_df(spark, [(1, "same")]), models
    ).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5, abs=0.01))
    assert (
        identify_languages(samples.make_documents_df(spark, []), models).collect() == []
    )


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    models = fit_language_models(create_report_df(spark, [], SCHEMA))
    predictions_df = identify_languages(
        samples.make_documents_df(spark, [(1, "text"), (2, None)]), models
    )
    actual = [
        (row.lang_pred, row.score, row.rejected) for row in predictions_df.collect()
    ]
    assert actual == [("und", 0, False), ("und", 0, True)]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    held_out_df = (
        jobs.document_languages(spark, sample_dir)
        .join(docs_df, "doc_id")
        .filter("held_out")
    )
    metric_exprs = (
        "avg(int(lang = lang_pred))",
        "avg(int(rejected))",
        "min(score)",
        "max(score)",
    )
    accuracy, rejection_rate, min_score, max_score = held_out_df.selectExpr(
        *metric_exprs
    ).first()
    assert (
        accuracy > 0.98 and rejection_rate < 0.02 and 0 <= min_score <= max_score <= 1
    )


def test_rejects_unseen_language(spark, sample_dir):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    predictions_df = identify_languages(
        docs_df, fit_language_models(docs_df.filter("lang <> 'fr'"))
    )
    rejection_rates = dict(
        predictions_df.groupBy("lang").agg(F.expr("avg(int(rejected))")).collect()
    )
    assert rejection_rates.pop("fr") > 0.95 and max(rejection_rates.values()) < 0.02


@pytest.mark.parametrize(
    ("syllables", "held_back", "others"),
    [
        ("ta ri mon", False, TRAINING_ROWS),
        ("κα λη με ρα", True, TRAINING_ROWS),
        ("ta ri mon", False, []),
    ],
)
def test_rejects_unseen_script_when_a_label_has_one_example(
    spark, syllables, held_back, others
):
    # The Greek and Cyrillic words are synthetic.
    candidate_rows = [
        ("xx", samples.generate_text(seed, 60, syllables)) for seed in range(100)
    ]
    in_fold = F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS) == 0
    singleton_row = (
        create_report_df(spark, candidate_rows, SCHEMA)
        .filter(in_fold == held_back)
        .first()
    )
    models = fit_language_models(
        create_report_df(spark, [*others, singleton_row], SCHEMA)
    )
    cyrillic_rows = [
        (None, samples.generate_text(seed, 60, "да ри мон ел ус")) for seed in range(20)
    ]
    predictions_df = identify_languages(
        create_report_df(spark, [*others, singleton_row, *cyrillic_rows], SCHEMA),
        models,
    )
    assert [row.lang for row in predictions_df.filter("rejected").collect()] == [
        None
    ] * len(cyrillic_rows)
    assert (
        predictions_df.filter("rejected").agg(F.min("cross_entropy")).first()[0]
        > models.limits.max()
    )


def test_multi_block_models_match_single_block_models(spark):
    training_df = create_report_df(spark, TRAINING_ROWS, SCHEMA)
    single_block = fit_language_models(training_df)
    multi_block = fit_language_models(
        training_df, block_ngrams=single_block.ngrams.count() // 3
    )
    assert len(single_block.blocks) == 1 and len(multi_block.blocks) >= 3
    assert multi_block.limits == pytest.approx(single_block.limits)
    rows = samples.make_edge_case_rows(["ZÜSCH, wa-by!", "12 + 3", "a"])
    docs_df = samples.make_documents_df(spark, rows)
    columns = ("lang_pred", "rejected", "cross_entropies")
    expected = {
        text: (*prediction, entropies and pytest.approx(entropies, rel=1e-9))
        for text, *prediction, entropies in identify_languages(docs_df, single_block)
        .select("text", *columns)
        .collect()
    }
    samples.assert_each_row(
        identify_languages(docs_df, multi_block),
        rows,
        itemgetter(*columns),
        expected.get,
    )


def test_model_retains_over_a_million_ngrams(spark):
    # Use random CJK ideographs so that almost every n-gram is unique.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x4E00 + 100, (110, 10_000))
    docs_df = create_report_df(
        spark, [("zh", "".join(map(chr, row))) for row in code_points], SCHEMA
    )
    predictions_df = identify_languages(docs_df, fit_language_models(docs_df))
    assert predictions_df.agg(F.max("cross_entropy")).first()[0] < math.log2(100) - 1
