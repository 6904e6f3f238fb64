"""Column expressions over arrays of spans: structs with ``start``, ``end`` and often ``kind``.

Overlaps are resolved without a loop. With starts and ends sorted separately, a new merged interval
begins wherever a start is greater than or equal to the previous end.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemart.llm.columns import let


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def merge_overlapping(spans: Column) -> Column:
    """Merge overlapping spans and return the result sorted by start."""

    def merge(starts: Column, ends: Column) -> Column:
        def is_interval_start(i: Column) -> Column:
            return F.coalesce(F.get(starts, i) >= F.get(ends, i - 1), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: is_interval_start(i)),
            F.filter(ends, lambda _, i: is_interval_start(i + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge(starts, ends)
        ),
    )


def _replaced(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    def rebuild(encoded: Column, ends: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing costs the same at any offset.
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]), replacement_fn(span)
            )
            return F.when(span["start"] >= previous_end, segment)

        tail = slice_text(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(
            F.sort_array(spans["end"]), lambda ends: rebuild(encoded, ends)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Spans must be sorted by start.

    Overlapping spans share the first span's placeholder. Null text stays null.
    """
    return _replaced(
        text, spans, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text. Spans must be sorted by start. Null text stays null."""
    return _replaced(text, spans, lambda _: F.lit(""))
