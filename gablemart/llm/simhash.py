"""Near-duplicate detection using SimHash and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d share at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of fingerprints. Scanning these lists counts the shared bytes of
each pair; candidates that reach the minimum are verified by exact Hamming distance.

In a global index, each posting list would hold 1/256 of the corpus, so Spark first buckets the
fingerprints by anchors: sets of byte positions chosen so that every candidate pair matches on at
least one whole anchor. Each bucket is indexed separately and emits a spanning forest, not all pairs.

Oversized buckets are first split into blocks and linked per block, which connects nearly all of a
large near-duplicate cluster. Only fingerprints outside that cluster then probe the other blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gablemart.llm import batches
from gablemart.llm.columns import row_key, unique_column_name
from gablemart.operators.components import connected_components, find_component_roots
from gablemart.operators.skew import SALT_COLUMN, salt_hot_keys
from gablemart.storage.workspace import materialize

SHINGLE_SEED = 42

# Larger buckets are split into blocks of about this size. No index holds more than two blocks.
BLOCK_FINGERPRINTS = 1024

# Above this many duplicate keys, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_COPIES = 500_000

_BUCKET = ["mask", "anchor"]

_INDEX_BATCH_SIZE = 50_000
_TALLIED_AT_ONCE = 1_000_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = batches.find_words(pc.ascii_lower(texts))
    word_list = pa.ListArray.from_arrays([0, len(words.strings)], words.strings)
    joined = pc.binary_join(word_list, " ").cast(pa.binary())[0].as_py()
    word_offsets = batches.sizes_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.firsts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = batches.concat_ranges(words.firsts[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.firsts[text_indices + 1])
    byte_ranges = zip(
        memoryview(word_offsets[starts]), memoryview(word_offsets[ends] - 1)
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in byte_ranges), "<u8"
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def fingerprint(text_column: str, shingle_words: int = 4) -> Column:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a
    shingle is treated as one shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return batches.map_texts(
        text_column, lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )


def anchor_masks(min_matches: int, width: int) -> list[int]:
    """Return masks of ``width`` bytes such that any ``min_matches`` positions cover at least one.

    Positions are split into few enough groups that one must get ``width`` matches (pigeonhole).
    """
    num_groups = (min_matches - 1) // (width - 1) if width > 1 else 1
    positions = range(8 - min_matches + num_groups * (width - 1) + 1)
    return [
        int.from_bytes(
            bytes(255 * (p in anchor) for p in range(8)), "little", signed=True
        )
        for group in range(num_groups)
        for anchor in combinations(positions[group::num_groups], width)
    ]


def _count_shared_bytes(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    masks: np.ndarray,
    is_probe: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of (probe, later entry in the same bucket, shared non-anchor byte count)."""
    entry_ids, positions = np.nonzero(masks.view(np.uint8).reshape(-1, 8) == 0)
    byte_values = fingerprints.view(np.uint8).reshape(-1, 8)[entry_ids, positions]
    terms = (bucket_ids[entry_ids] * 8 + positions) * 256 + byte_values
    order = np.argsort(terms, kind="stable")
    postings, terms = entry_ids[order], terms[order]
    scan_starts = np.empty_like(order)
    scan_lengths = np.empty_like(order)
    scan_starts[order] = np.arange(1, len(order) + 1)
    scan_lengths[order] = np.searchsorted(terms, terms, "right") - scan_starts[order]
    scan_lengths *= is_probe[entry_ids]

    term_offsets = np.searchsorted(entry_ids, np.arange(len(fingerprints) + 1))
    for probes in batches.batch_by_size(
        batches.sizes_to_offsets(scan_lengths)[term_offsets], _TALLIED_AT_ONCE
    ):
        term_slice = slice(term_offsets[probes.start], term_offsets[probes.stop])
        candidates = postings[
            batches.concat_ranges(scan_starts[term_slice], scan_lengths[term_slice])
        ]
        pair_keys = (
            np.repeat(entry_ids[term_slice], scan_lengths[term_slice])
            * len(fingerprints)
            + candidates
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield *np.divmod(pairs, len(fingerprints)), match_counts


def _link_batches(
    max_distance: int, further_matches: int, buckets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in buckets:
        sizes = pc.list_value_length(batch["entries"]).to_numpy()
        for bucket_slice in batches.batch_by_size(
            batches.sizes_to_offsets(sizes), _INDEX_BATCH_SIZE
        ):
            fields = batch["entries"][bucket_slice].flatten().flatten()
            is_partner, fingerprints, nodes = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            bucket_ids = np.repeat(
                np.arange(bucket_slice.start, bucket_slice.stop), sizes[bucket_slice]
            )
            masks = batch["mask"].to_numpy()[bucket_ids]
            roots = np.arange(len(fingerprints))
            for a, b, match_counts in _count_shared_bytes(
                fingerprints, bucket_ids, masks, ~is_partner
            ):
                a = a[match_counts >= further_matches]
                b = b[match_counts >= further_matches]
                is_match = (
                    np.bitwise_count(
                        (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
                    )
                    <= max_distance
                )
                roots = find_component_roots(
                    len(fingerprints), roots[a[is_match]], roots[b[is_match]]
                )[roots]
            is_linked = nodes != nodes[roots]
            yield pa.record_batch({"a": nodes[is_linked], "b": nodes[roots[is_linked]]})


def _links(entries: DataFrame, max_distance: int, further_matches: int) -> DataFrame:
    """Return edges between near-duplicates' ``node`` values for each (``block``, ``other``) pair.

    Both blocks are indexed together, and the lower-numbered block's entries probe the index.
    """
    partition_keys = [*_BUCKET, "low", "high"]
    buckets = (
        entries.selectExpr(
            *_BUCKET,
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "struct(block > other AS is_partner, print, node) AS entry",
        )
        # An upstream join may partition by bucket, which would leave a whole bucket in one task.
        .repartition(*partition_keys)
        .groupBy(partition_keys)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .filter("size(entries) > 1")
    )
    find_edges = partial(_link_batches, max_distance, further_matches)
    return materialize(
        buckets.select("mask", "entries").mapInArrow(find_edges, "a bigint, b bigint")
    )


def _pair_bucket_blocks(oversized_entries: DataFrame) -> DataFrame:
    """Pair the blocks of each bucket, skipping pairs where both hold its most common ``node``."""
    block_counts = (
        oversized_entries.groupBy(*_BUCKET, "node")
        .count()
        .groupBy(_BUCKET)
        .agg(
            F.expr("max(struct(count, node)).node AS largest"),
            F.expr(f"ceil(max(count) / {BLOCK_FINGERPRINTS}) AS inner_blocks"),
            F.expr(
                f"ceil((sum(count) - max(count)) / {BLOCK_FINGERPRINTS}) AS outer_blocks"
            ),
        )
    )
    inner_block_expr = "outer_blocks + pmod(xxhash64(print), inner_blocks)"
    return oversized_entries.join(
        materialize(block_counts.filter("outer_blocks > 0")), _BUCKET
    ).selectExpr(
        "*",
        f"IF(node = largest, {inner_block_expr}, pmod(xxhash64(print), outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + IF(node = largest, 0, inner_blocks) - 1)) AS other",
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the connected ``component`` of each distinct ``print`` that has a near-duplicate."""
    min_matches = 8 - max_distance
    width = 2 if fingerprints.count() <= 256**2 * BLOCK_FINGERPRINTS // 2 else 3
    width = min(width, min_matches - 1)
    find_edges = partial(
        _links, max_distance=max_distance, further_matches=min_matches - width
    )
    masks = F.lit(anchor_masks(min_matches, width)).cast("array<bigint>")
    entries = fingerprints.select("print", F.explode(masks).alias("mask")).withColumn(
        "anchor", F.expr("print & mask")
    )
    num_blocks = F.expr(f"ceil(count(*) / {BLOCK_FINGERPRINTS}) AS blocks")
    oversized_buckets = materialize(
        entries.groupBy(_BUCKET).agg(num_blocks).filter("blocks > 1")
    )
    block = F.expr("pmod(xxhash64(print), coalesce(blocks, 1))")
    block_entries = entries.join(oversized_buckets, _BUCKET, "left").withColumns(
        {"node": F.col("print"), "block": block, "other": block}
    )
    labels = connected_components(find_edges(block_entries), "a", "b").toDF(
        "print", "component"
    )
    if oversized_buckets.isEmpty():
        return labels

    labels = materialize(labels)
    oversized_entries = entries.join(oversized_buckets, _BUCKET, "semi").join(
        labels, "print", "left"
    )
    oversized_entries = oversized_entries.selectExpr(
        *_BUCKET, "print", "coalesce(component, print) AS node"
    )
    merges = connected_components(
        find_edges(_pair_bucket_blocks(oversized_entries)), "a", "b"
    )
    merges = materialize(merges.toDF("component", "merged"))
    newly_linked = merges.selectExpr("component AS print", "merged").join(
        labels, "print", "anti"
    )
    relabelled = labels.join(merges, "component", "left")
    return relabelled.selectExpr(
        "print", "coalesce(merged, component) AS component"
    ).union(newly_linked)


def _assign_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``key``, ``print`` and ``keeper``, the key of its group's canonical row."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    keyed_docs = materialize(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            fingerprint(text_column, shingle_words).alias("print"),
        )
    )
    sort_key = F.expr("struct(key.id IS NULL AS nameless, key)")
    fingerprints = materialize(
        keyed_docs.groupBy("print").agg(F.min(sort_key).alias("claim"))
    )
    clustered = materialize(
        fingerprints.join(_cluster_fingerprints(fingerprints, max_distance), "print")
    )
    component_keys = clustered.groupBy("component").agg(F.min("claim").alias("winner"))
    clustered, component_keys = salt_hot_keys(
        clustered, component_keys, ["component"], "print"
    )
    remapped = clustered.join(component_keys, ["component", SALT_COLUMN]).select(
        "print", "winner"
    )
    canonical_keys = fingerprints.join(remapped, "print", "left").selectExpr(
        "print", "coalesce(winner, claim).key AS keeper"
    )
    keyed_docs, canonical_keys = salt_hot_keys(
        keyed_docs, canonical_keys, ["print"], "key"
    )
    return keyed_docs.join(canonical_keys, ["print", SALT_COLUMN]).drop(SALT_COLUMN)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, reading only id and text.

    Texts are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. No link is missed, regardless of
    group size. Texts are never truncated; null and empty texts have fingerprint zero and so form
    one group. Duplicate rows are preserved, and ``component_id`` is null only if every id in the
    group is null. Empty input produces an empty DataFrame.
    """
    return _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    ).select(
        F.col("key.id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Deduplicate to one row per group from ``near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest id. Ties are broken by text hash, then arbitrarily among rows
    with the same id and text. Null and empty texts form one group, and the other columns may have
    any names. Empty input produces an empty DataFrame.
    """
    duplicate_keys = materialize(
        _assign_duplicate_groups(
            docs, id_column, text_column, shingle_words, max_distance
        )
        .groupBy("key")
        .agg(F.expr("any(key = keeper) AS keeps"), F.expr("count(*) AS occurrences"))
        .filter("NOT keeps OR occurrences > 1")
    )
    num_duplicate_keys, num_repeated_canonical = duplicate_keys.selectExpr(
        "count(*)", "count_if(keeps)"
    ).first()
    key_column = unique_column_name(docs)
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))

    def select_join_keys(df: DataFrame) -> DataFrame:
        join_keys = df.select(F.col("key").alias(key_column))
        return (
            F.broadcast(join_keys)
            if num_duplicate_keys <= MAX_BROADCAST_COPIES
            else join_keys
        )

    deduplicated = keyed_docs.join(select_join_keys(duplicate_keys), key_column, "anti")
    if num_repeated_canonical:
        repeated_canonical = keyed_docs.join(
            select_join_keys(duplicate_keys.filter("keeps")), key_column, "semi"
        )
        deduplicated = deduplicated.union(
            repeated_canonical.dropDuplicates([key_column])
        )
    return deduplicated.drop(key_column)
