"""Threshold-based text quality rules, compiled into one projection of built-in Spark functions.

No shuffle is needed, and no text leaves the JVM.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.llm.columns import let, sanitize_text, with_struct_fields


class QualityRule(NamedTuple):
    """A text passes if its ``count``, divided by its ``per`` count if given, is within bounds."""

    name: str
    count: str
    per: str | None
    lowest: float | None
    highest: float | None


RULES = (
    QualityRule("too_short", "n_words", None, 20, None),
    QualityRule("repetitive", "n_repeat_words", "n_words", None, 0.3),
    QualityRule("word_length", "word_chars", "n_words", 2, 12),
    QualityRule("symbols", "n_symbols", "n_words", None, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", None, 0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", 0.03, None),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", None, 0.4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", None, 0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", None, 0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this have from".split(),
    *"der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les des en un du une que est pour qui dans par pas au sur avec".split(),
    *"de la que el en y a los se del las un por con no una su para es al".split(),
)

REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]+"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*$"


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _find_repeated_starts(windows: Column) -> Column:
    """Return the start positions of duplicate n-grams in the sorted array ``windows``."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    In most texts all n-gram hashes are distinct, which rules out repeats. Otherwise the n-grams are
    sorted and compared by their words, so hash collisions never affect the count.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def count_repeats(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda ngram_hash, i: F.struct(
                ngram_hash.alias("hash"),
                F.concat_ws(" ", get_ngram(i + 1)).alias("words"),
                i.alias("start"),
            ),
        )
        exact_count = let(
            let(F.sort_array(windows), _find_repeated_starts), _count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), exact_count
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    return F.when(F.size(words) > REPEAT_WINDOW, let(hashes, count_repeats)).otherwise(
        0
    )


def _compute_counts(text: Column, stop_words: Iterable[str]) -> Column:
    """Return a struct of all counts that a rule can reference."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matching_chars(_SYMBOLS),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _check_rule(rule: QualityRule) -> Column:
    """Return the rule's name for texts that violate it, and null otherwise."""
    value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
    return F.when((value < rule.lowest) | (value > rule.highest), rule.name)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, the names of its ``failed_rules``, and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are not counted. Bounds are inclusive, and
    a ratio with a zero denominator passes. All counts are zero for null and empty texts, so they
    fail ``too_short`` by default. Texts are never truncated, and duplicate rows get the same
    result. Existing columns with an output column's name are replaced, and all others pass
    through. Empty input produces an empty DataFrame.
    """
    with_counts = with_struct_fields(
        docs,
        let(sanitize_text(text_column), lambda text: _compute_counts(text, stop_words)),
    )
    violations = F.array(*(_check_rule(QualityRule(*rule)) for rule in rules)).cast(
        "array<string>"
    )
    return with_counts.withColumn(
        "failed_rules", F.array_compact(violations)
    ).withColumn("kept", F.size("failed_rules") == 0)
