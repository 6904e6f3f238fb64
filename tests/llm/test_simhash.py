"""Tests for SimHash near-duplicate detection."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gablemart.llm import jobs, simhash
from tests.llm import samples


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.array(
        [np.inf if doc_id is None else doc_id for doc_id, _ in rows], float
    )
    while (
        (propagated := np.where(adjacency, labels, np.inf).min(axis=1)) < labels
    ).any():
        labels = propagated
    component_ids = [None if np.isinf(label) else int(label) for label in labels]
    return [
        (row[0], f"{value:016x}", label)
        for row, value, label in zip(rows, fingerprints, component_ids)
    ]


def make_near_duplicate_chain(count: int) -> list[str]:
    """Generate shuffled texts by successive one-word edits, forming long near-duplicate chains."""
    rng = random.Random(1)
    words = samples.generate_text(3, 200).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"Edit{i}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def assert_rows_equal(actual: list, expected: list) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("min_matches", range(2, 9))
def test_any_min_matches_positions_cover_an_anchor_mask(min_matches):
    for width in range(1, min(min_matches, 4)):
        masks = [mask % 2**64 for mask in simhash.anchor_masks(min_matches, width)]
        assert all(mask.bit_count() == 8 * width for mask in masks)
        for positions in combinations(range(8), min_matches):
            shared_bits = sum(255 << 8 * position for position in positions)
            assert any(mask & shared_bits == mask for mask in masks)


@pytest.mark.parametrize(("block", "max_distance"), [(1024, 4), (8, 3)])
def test_groups_match_all_pairs_comparison(
    spark, monkeypatch, setting, block, max_distance
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", block)
    monkeypatch.setattr(simhash, "_TALLIED_AT_ONCE", 100 * block)
    setting("spark.gablemart.maxGroupRows", 2 * block)
    rows = samples.make_edge_case_rows(
        [*make_near_duplicate_chain(400), "Two Words", "two\twords", *["copy"] * 50]
    )
    result_df = simhash.near_duplicate_groups(
        samples.make_documents_df(spark, rows), max_distance=max_distance
    )
    expected = groups(rows, max_distance)
    assert 10 < len({row[2] for row in expected}) < 300
    assert_rows_equal(result_df.collect(), expected)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 16)
    words = samples.generate_text(4, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 :]])
        for n in range(3000)
    ]
    entry_counts, original_links = [], simhash._links

    def links_spy(entries_df, **kwargs):
        entry_counts.append(entries_df.count())
        return original_links(entries_df, **kwargs)

    monkeypatch.setattr(simhash, "_links", links_spy)
    rows = list(enumerate(texts))
    result_df = simhash.near_duplicate_groups(samples.make_documents_df(spark, rows))
    assert_rows_equal(result_df.collect(), groups(rows))
    within_block_count, cross_block_count = entry_counts
    assert cross_block_count < 3 * within_block_count


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = samples.make_edge_case_rows(make_near_duplicate_chain(40))
    docs_df = samples.make_documents_df(spark, rows, "fingerprint")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = {row for row, group in zip(rows, groups(rows)) if group[0] == group[2]}
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal([row[:2] for row in deduplicated_df.collect()], list(expected))


def test_empty_input(spark):
    assert (
        simhash.near_duplicate_groups(samples.make_documents_df(spark, [])).collect()
        == []
    )


def test_sample_groups_match_reference(spark, sample_dir):
    rows = list(samples.load_sample_texts(sample_dir).items())
    assert_rows_equal(jobs.near_duplicates(spark, sample_dir).collect(), groups(rows))
