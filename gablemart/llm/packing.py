"""Pack documents into training sequences using minimum bin slack bin packing.

Documents longer than the context window are split into chunks. The packing plan is computed from
the histogram of chunk lengths, whose size depends on the window rather than the corpus. Spark then
numbers the chunks of each length and assigns their positions. The heuristic is from Gupta and
Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).

Some corpora cannot be packed tightly, e.g. when every text takes just over half a window. The bins
with the most slack are then concatenated and split again at window boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablemart.llm.columns import quoted_col, let
from gablemart.llm.token_ids import ID_BYTES, tokenize
from gablemart.operators.skew import find_hot_keys
from gablemart.session import create_report_df
from gablemart.storage.workspace import materialize


class _PlacementRun(NamedTuple):
    """Global token positions for a run of consecutively numbered chunks of the same length."""

    length: int
    first_number: int
    end_number: int
    per_filling: int
    first_position: int
    stride: int


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk counts by length that best fill ``capacity`` without exceeding it.

    Solves subset sum with a bitset: bit s of ``sums`` is set if the lengths seen so far can total s.
    Trying the longest first and stopping at an exact fit saves short chunks for gaps that need them.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        history.append((length, sums))
        for _ in range(min(available[length], capacity // length)):
            sums |= sums << length & capacity_mask
        if sums >> capacity:
            break
    chosen, total = Counter(), sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_windows(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (packing pattern, repeat count) pairs that together use every chunk exactly once.

    Each pattern starts with the longest remaining chunk and repeats while enough chunks remain.
    """
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        remaining[longest] -= 1
        pattern = find_best_fill(remaining, window - longest) + Counter([longest])
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _plan_runs(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> Iterator[_PlacementRun]:
    """Yield placement runs, fullest patterns first, padding them while ``max_padding`` allows."""
    plan = [
        (sum(pattern.elements()), pattern, repeats)
        for pattern, repeats in plan_windows(histogram, window)
    ]
    padding_budget = max_padding * sum(size * repeats for size, _, repeats in plan)
    placed, position = Counter(), 0
    for size, pattern, repeats in sorted(plan, key=lambda step: -step[0]):
        padding_budget -= (window - size) * repeats
        stride = window if padding_budget >= 0 else size
        run_start = position
        for length, count in sorted(pattern.items(), reverse=True):
            yield _PlacementRun(
                length,
                placed[length],
                placed[length] + count * repeats,
                count,
                run_start,
                stride,
            )
            placed[length] += count * repeats
            run_start += length * count
        position += stride * repeats


def _chunk_token_ids(ids: Column, window: int) -> Column:
    num_tokens = (F.octet_length(ids) / ID_BYTES).cast("int")
    return F.transform(
        F.sequence(F.lit(0), num_tokens - 1, F.lit(window)),
        lambda start: F.struct(
            start.cast("long").alias("start"),
            F.least(num_tokens - start, F.lit(window)).cast("long").alias("length"),
            F.substring(ids, start * ID_BYTES + 1, window * ID_BYTES).alias("ids"),
            num_tokens.cast("long").alias("doc_tokens"),
        ),
    )


def _number_chunks(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Number the chunks of each length from 0 without shuffling them all into one task.

    The n chunks of a length are hashed into sqrt(n) groups, which keeps both the size and the
    number of groups small. Heavily duplicated chunks (hot keys) are salted into dedicated groups.
    """
    group_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    group_counts_df = create_report_df(
        chunks.sparkSession, group_counts, "length long, groups long"
    )
    group_expr = "IF(_shards > 1, array(draw, pmod(hash(piece), _shards)), array(pmod(draw, groups)))"
    grouped = (
        chunks.join(F.broadcast(group_counts_df), "length")
        .join(F.broadcast(find_hot_keys(chunks, ["draw"])), "draw", "left")
        .selectExpr("piece", "length", "draw", f"{group_expr} AS group")
    )
    length_window = Window.partitionBy("length").orderBy("group")
    group_window = Window.partitionBy("length", "group").orderBy("draw", "piece")
    group_sizes = grouped.groupBy("length", "group").count()
    group_offsets = group_sizes.withColumn(
        "before", F.sum("count").over(length_window) - F.col("count")
    )
    return (
        grouped.withColumn("number", F.row_number().over(group_window) - 1)
        .join(group_offsets, ["length", "group"])
        .selectExpr("piece", "length", "before + number AS number")
    )


def _split_at_window_boundaries(chunks: DataFrame, window: int) -> DataFrame:
    """Split chunks that cross a window boundary, starting the next window with the overflow."""
    remaining = f"({window} - position % {window})"
    parts = f"array(struct(0L, least(length, {remaining})), struct({remaining}, length - {remaining}))"
    ids = F.expr(
        f"substring(ids, int(skipped) * {ID_BYTES} + 1, int(size) * {ID_BYTES})"
    )
    shifted_columns = {
        name: F.col(name) + F.col("skipped") for name in ("start", "position")
    }
    return (
        chunks.selectExpr("*", f"inline({parts}) AS (skipped, size)")
        .filter("size > 0")
        .withColumns(
            {
                **shifted_columns,
                "length": F.col("size"),
                "ids": ids,
                "ids_crc32": F.crc32(ids),
            }
        )
    )


def _assign_positions(chunks: DataFrame, window: int, max_padding: float) -> DataFrame:
    """Add each chunk's ``position``, its global token offset across all windows."""
    histogram = dict(chunks.groupBy("length").count().collect())
    runs = list(_plan_runs(histogram, window, max_padding))
    plan = create_report_df(
        chunks.sparkSession, runs, ", ".join(f"{f} long" for f in _PlacementRun._fields)
    )
    position_expr = (
        "first_position + place DIV per_filling * stride + place % per_filling * length"
    )
    positions = (
        _number_chunks(chunks, histogram)
        .join(F.broadcast(plan), "length")
        .filter("number >= first_number AND number < end_number")
        .withColumn("place", F.expr("number - first_number"))
        .selectExpr("piece", f"{position_expr} AS position")
    )
    positioned = chunks.join(positions.hint("shuffle_hash"), "piece")
    unpadded_tokens = sum(
        r.length * (r.end_number - r.first_number) for r in runs if r.stride < window
    )
    return (
        _split_at_window_boundaries(positioned, window)
        if unpadded_tokens > window
        else positioned
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize each text, append the EOS token ``end_id``, and pack the chunks into sequences.

    Returns one row per chunk: the document id, ``start`` and ``length`` within ``doc_tokens``, the
    token ``ids`` (little-endian 32-bit) with their ``ids_crc32``, and the ``offset`` in sequence
    ``sequence_id``. Sequences are numbered from 0 and have no gaps. Excluding the last one, they
    need at most ``max_padding`` padding tokens per text token. Only id and text columns are read.

    Null or empty texts produce only ``end_id``, and long texts are split into chunks. Duplicate
    rows and rows with null ids are packed normally. Chunks of equal length are ordered by hash, so
    the result does not depend on partitioning. Empty input produces no chunks.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    eos_token = F.lit(end_id.to_bytes(ID_BYTES, "little"))
    ids = F.concat(tokenize(text_column, tokenizer_path), eos_token)
    chunks = materialize(
        docs.select(
            quoted_col(id_column).alias("id"),
            F.inline(let(ids, lambda tokens: _chunk_token_ids(tokens, window))),
        ).select(
            "*",
            F.crc32("ids").alias("ids_crc32"),
            F.xxhash64("id", "start", "ids").alias("draw"),
            F.monotonically_increasing_id().alias("piece"),
        )
    )
    packed = _assign_positions(chunks, window, max_padding).withColumns(
        {
            "sequence_id": F.expr(f"position DIV {window}"),
            "offset": F.col("position") % window,
        }
    )
    output_columns = (
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return packed.select(F.col("id").alias(id_column), *output_columns)


def assemble_sequences(
    chunks: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per ``sequence_id``.

    Each row has ``n_tokens``, the chunk start ``offsets`` (for attention masks) and the token
    ``ids``. The ids are padded to ``window`` unless the token count is already a power of two.
    """
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        concatenated_ids.alias("ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    pad_token = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.withColumn(
        "ids", F.rpad("ids", (padded_length * ID_BYTES).cast("int"), pad_token)
    )
