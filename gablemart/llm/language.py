"""Language identification by minimum cross-entropy across per-language character models.

Spark counts the n-grams of all labelled texts. Texts are lowercased, and each run of characters
other than letters and combining marks is collapsed to a single space.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.llm import batches
from gablemart.llm.columns import (
    attach_by_key,
    quoted_col,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from gablemart.llm.kneser_ney import (
    ALPHABET_SIZE,
    CODE_POINT_BYTES,
    NgramBlock,
    CharacterModel,
    estimate_probabilities,
    hash_rows,
    split_into_blocks,
)
from gablemart.operators.joins import union_all
from gablemart.storage.workspace import materialize

UNDETERMINED = "und"

# One of these folds is held out from the models used to calibrate the rejection thresholds.
CALIBRATION_FOLDS = 10

# Any text of unseen letters exceeds this cross-entropy, since at most half of it is spaces.
_DEFAULT_ENTROPY_THRESHOLD = np.log2(ALPHABET_SIZE) / 2

_SPACE = ord(" ")
_ACCENT, _LETTER = 1, 2

# Each distinct n-gram is looked up once per slice, so larger slices amortize the lookup cost.
_SLICE_BYTES = 2 * 2**20


class LanguageModels(NamedTuple):
    """Per-language models and their rejection thresholds in bits per character.

    The ``ngrams`` are stored in a scratch table. Only one of the ``blocks`` is loaded at a time.
    """

    order: int
    languages: list[str]
    ngrams: DataFrame
    blocks: list[NgramBlock]
    limits: np.ndarray


def _build_character_classes() -> np.ndarray:
    return batches.build_char_class_table({r"\p{M}": _ACCENT, r"\p{L}": _LETTER})


def _extract_ngrams(
    texts: pa.Array, order: int, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams, the n-gram ID at each position, and each text's start offset."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    padded = pc.binary_join_element_wise(" " * (order - 1), lowercased, " ", "")
    codes = batches.code_points(padded)
    starts = batches.sizes_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    in_word = classes.take(codes) > 0
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    symbols = np.where(in_word, codes, _SPACE)[keep_mask]
    windows = sliding_window_view(
        np.pad(symbols, (0, order - 1), constant_values=_SPACE), order
    )
    encoded = pa.array(hash_rows(windows)).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    offsets = np.empty(len(encoded.dictionary), np.intp)
    offsets[ngram_ids] = np.arange(len(ngram_ids))
    return (
        windows[offsets],
        ngram_ids,
        starts - np.searchsorted(np.flatnonzero(~keep_mask), starts),
    )


def _is_not_padding(ngrams: np.ndarray) -> np.ndarray:
    """Mask out n-grams ending in two spaces, which occur only in the padding between texts."""
    return (ngrams[:, -2:] != _SPACE).any(axis=1)


def _count_slice(texts: pa.Array, order: int, classes: np.ndarray) -> pa.Table:
    ngrams, ngram_ids, _ = _extract_ngrams(texts, order, classes)
    offsets = np.arange(len(ngrams) + 1) * order * CODE_POINT_BYTES
    packed = batches.strings_from_buffers(ngrams.ravel(), offsets, pa.binary())
    return pa.table({"gram": packed, "n": np.bincount(ngram_ids)}).filter(
        _is_not_padding(ngrams)
    )


def _count_batches(
    order: int, labelled: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    classes = _build_character_classes()
    for batch in labelled:
        rows = pa.table(batch.drop_columns("text")).append_column(
            "row", [np.arange(len(batch))]
        )
        groups = rows.group_by(["lang", "held_back"], use_threads=False)
        for lang, is_held_out, row_indices in zip(
            *groups.aggregate([("row", "list")]).columns
        ):
            chunks = batches.iter_slices(batch["text"].take(row_indices.values))
            counts = pa.concat_tables(
                _count_slice(chunk, order, classes) for chunk in chunks
            )
            totals = counts.group_by("gram", use_threads=False).aggregate(
                [("n", "sum")]
            )
            totals = totals.append_column("lang", pa.repeat(lang, len(totals)))
            totals = totals.append_column(
                "held_back", pa.repeat(is_held_out, len(totals))
            )
            yield from totals.to_batches()
            batches.release_memory()


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both over all texts and excluding held-out ones (``trial``)."""
    schema = "gram binary, n_sum long, lang string, held_back boolean"
    counts_df = materialize(
        labelled.mapInArrow(partial(_count_batches, order), schema)
        .groupBy("lang", "gram")
        .agg(
            F.expr("sum(n_sum) AS n"), F.expr("sum(if(held_back, 0, n_sum)) AS n_seen")
        )
    )
    unpivot_sql = "stack(2, false, n, true, n_seen) AS (trial, occurrences)"
    return counts_df.selectExpr("lang", "gram", unpivot_sql).filter("occurrences > 0")


def _build_models(
    probs_df: DataFrame,
    order: int,
    block_ngrams: int,
    languages: list[str] | None = None,
) -> LanguageModels:
    sizes = dict(probs_df.groupBy("lang").count().collect())
    languages = languages or sorted(sizes)
    blocks = split_into_blocks(
        probs_df, order, math.ceil(sum(sizes.values()) / block_ngrams)
    )
    limits = np.full(len(languages), np.inf)
    return LanguageModels(order, languages, probs_df.drop("trial"), blocks, limits)


def _score_texts(
    order: int,
    block: NgramBlock,
    models: list[CharacterModel],
    classes: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    """Score texts for one block: bits per language, then character, letter and unseen counts."""
    ngrams, ngram_ids, starts = _extract_ngrams(texts, order, classes)
    score_mask = _is_not_padding(ngrams) & block.holds(ngrams)
    ngrams, ngram_values = ngrams[score_mask], np.zeros(len(score_mask))

    def sum_per_text(values: np.ndarray | int) -> np.ndarray:
        ngram_values[score_mask] = values
        return np.add.reduceat(ngram_values.take(ngram_ids), starts)

    bits = [sum_per_text(-np.log2(model.probabilities(ngrams))) for model in models]
    is_letter = classes[ngrams[:, -1]] == _LETTER
    is_seen = np.isin(
        ngrams[:, -1], np.concatenate([model.alphabet for model in models])
    )
    counts = map(sum_per_text, (1, is_letter, is_letter & ~is_seen))
    return _to_list_array(np.column_stack([*bits, *counts]))


def _to_list_array(rows: np.ndarray, mask: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel(), mask=mask)


def _score_block(models: LanguageModels, block: NgramBlock, text_column: str) -> Column:
    rows = block.needed(models.ngrams, models.order).toArrow()
    char_models = [
        CharacterModel(rows.filter(pc.field("lang") == lang))
        for lang in models.languages
    ]
    score_fn = partial(_score_texts, models.order, block, char_models)
    return batches.map_texts(
        text_column,
        lambda: partial(score_fn, _build_character_classes()),
        "array<double>",
        _SLICE_BYTES,
    )


def _with_score_totals(
    docs: DataFrame, models: LanguageModels, text_column: str, output_column: str
) -> DataFrame:
    """Add scores summed over all blocks. Each block scans the texts once without storing them."""
    if len(models.blocks) == 1:
        return docs.withColumn(
            output_column, _score_block(models, models.blocks[0], text_column)
        )
    join_key = F.unhex(F.sha2(sanitize_text(text_column), 256))

    def compute_subtotals(block: NgramBlock) -> DataFrame:
        block_scores = _score_block(models, block, text_column).alias("value")
        return materialize(docs.select(join_key.alias("key"), block_scores).distinct())

    score_sums = F.aggregate(
        F.sort_array(F.collect_list("value")),
        F.array_repeat(F.lit(0.0), len(models.languages) + 3),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    totals_df = (
        union_all(map(compute_subtotals, models.blocks))
        .groupBy("key")
        .agg(score_sums.alias("value"))
    )
    return attach_by_key(docs, join_key, totals_df, output_column)


def _predict(languages: list[str], limits: np.ndarray, totals: pa.Array) -> pa.Array:
    matrix = totals.flatten().to_numpy().reshape(len(totals), len(languages) + 3)
    n_chars, n_letters, n_unseen = matrix[:, -3:].T
    entropies = matrix[:, :-3] / np.maximum(n_chars, 1)[:, None]
    best_idx = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    is_blank = n_letters == 0
    # Adjacent characters are highly correlated, so scale by the square root of the letter count.
    odds = np.exp2((min_entropy[:, None] - entropies) * np.sqrt(n_letters)[:, None])
    return batches.build_struct_array(
        lang_pred=pc.if_else(
            is_blank, UNDETERMINED, pa.array(languages).take(best_idx)
        ),
        score=np.where(is_blank, 0.0, 1 / odds.sum(axis=1)),
        cross_entropy=pa.array(min_entropy, mask=is_blank),
        cross_entropies=_to_list_array(entropies, pa.array(is_blank)),
        rejected=is_blank
        | (min_entropy > limits[best_idx])
        | (2 * n_unseen > n_letters),
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, based only on each row's full text.

    Single-block models need no shuffle. Larger models scan the texts once per block and join the
    summed scores back to the rows.

    Also adds ``score`` (confidence from 0 to 1), the prediction's ``cross_entropy`` in bits per
    character, the ``cross_entropies`` of all ``models.languages``, and ``rejected``: the best
    language's threshold is exceeded, or most letters were unseen in training. Ties resolve to the
    language that sorts first.

    Texts without letters, including null and empty ones, are rejected as ``und`` with score 0. If
    no language was trained, every text is ``und``, but only those without letters are rejected.
    Long texts are not truncated, and duplicate rows get identical results. Existing output columns
    are overwritten, and all others pass through. Empty input produces empty output.
    """
    schema = """struct<lang_pred: string, score: double, cross_entropy: double,
        cross_entropies: array<double>, rejected: boolean>"""
    if not models.languages:
        is_blank = ~sanitize_text(text_column).rlike(r"\p{L}")
        default_prediction = F.struct(
            *map(F.lit, (UNDETERMINED, 0.0, None, None)), is_blank
        )
        return with_struct_fields(docs, default_prediction.cast(schema))
    languages = models.languages
    limits = models.limits
    temp_column = unique_column_name(docs)

    def predict(totals: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_predict, languages, limits), totals)

    scored_df = _with_score_totals(docs, models, text_column, temp_column)
    return with_struct_fields(
        scored_df, F.arrow_udf(predict, schema)(temp_column)
    ).drop(temp_column)


def _calibrate_thresholds(
    texts: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> np.ndarray:
    """Return each language's threshold, or NaN if none of its texts is identified correctly."""
    correct_df = identify_languages(texts, models).filter(
        "lang = lang_pred AND NOT rejected"
    )
    entropies_df = correct_df.select(
        "lang", F.posexplode("cross_entropies").alias("model", "bits")
    )
    is_same_lang = F.lit(models.languages)[F.col("model")] == F.col("lang")
    # Round so that the exact percentiles only have to track a few thousand distinct values.
    same_lang_bits, other_lang_bits = (
        F.when(cond, F.round("bits", 2)) for cond in (is_same_lang, ~is_same_lang)
    )
    median = F.median(same_lang_bits)
    upper_quantile = F.percentile(same_lang_bits, 1 - false_rejection_rate)
    midpoint = (median + F.coalesce(F.median(other_lang_bits), 3 * median)) / 2
    limits_df = entropies_df.groupBy("model").agg(
        F.greatest(upper_quantile, midpoint).alias("limit")
    )
    limits = np.full(len(models.languages), np.nan)
    for model_idx, limit in limits_df.dropna().collect():
        limits[model_idx] = limit
    return limits


def fit_language_models(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    order: int = 4,
    max_ngrams: int | None = None,
    false_rejection_rate: float = 0.001,
    block_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Fit a model and a rejection threshold for each language, using all labelled rows.

    N-grams of up to ``order`` characters are counted over full texts, including duplicate rows, and
    all are stored. They are sent to executors in blocks of about ``block_ngrams``, which bounds
    memory without affecting results. If ``max_ngrams`` is set, the models are pruned to that many
    n-grams of each length, a budget shared with the calibration models.

    A language's threshold is the midpoint of the median cross-entropies of same-language and
    other-language texts, raised if needed to meet ``false_rejection_rate``. Both are measured on
    held-out texts. A language with too little data falls back to the median of the other
    thresholds, or the one measured on its training texts if higher, so every threshold is finite.

    Null and empty texts contribute no n-grams, other columns are ignored, and empty input produces
    no languages.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    text = sanitize_text(text_column)
    labelled = docs.filter(quoted_col(label_column).isNotNull()).select(
        quoted_col(label_column).cast("string").alias("lang"),
        (F.pmod(F.xxhash64(quoted_col(text_column)), CALIBRATION_FOLDS) == 0).alias(
            "held_back"
        ),
        text.alias("text"),
    )
    counts_df = _count_ngrams(labelled, order)
    probs_df = estimate_probabilities(counts_df, ["lang", "trial"], order, max_ngrams)
    models = _build_models(probs_df.filter("NOT trial"), order, block_ngrams)
    if not models.languages:
        return models
    calibration_models = _build_models(
        probs_df.filter("trial"), order, block_ngrams, models.languages
    )
    limits = _calibrate_thresholds(
        labelled.filter("held_back"), calibration_models, false_rejection_rate
    )
    is_rare = np.isnan(limits)
    if rare_languages := list(compress(models.languages, is_rare)):
        fallback = _DEFAULT_ENTROPY_THRESHOLD if is_rare.all() else np.nanmedian(limits)
        texts = labelled.filter(F.col("held_back") | F.col("lang").isin(rare_languages))
        limits[is_rare] = np.fmax(
            fallback, _calibrate_thresholds(texts, models, false_rejection_rate)
        )[is_rare]
    return models._replace(limits=limits)
