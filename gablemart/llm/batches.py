"""Vectorized text processing within a task, using size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemart.llm.columns import sanitize_text

SLICE_BYTES = 2**20
MEMO_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 32

TextFunction = Callable[[pa.Array], pa.Array]


def release_memory() -> None:
    """Release unused Arrow memory. The process would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    text_column: str,
    func_factory: Callable[[], TextFunction],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map a function over whole texts in an Arrow UDF. ``func_factory`` builds it once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield from map(func, iter_slices(batch, slice_bytes))
            release_memory()

    result = F.arrow_udf(process_batches, return_type)(sanitize_text(text_column))
    release_memory()
    return result


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def batch_by_size(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch consecutive segments up to a total size of ``limit``; a larger one gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the value offsets into that view."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from the bytes of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes without splitting any text."""
    return (texts[batch] for batch in batch_by_size(get_byte_buffers(texts)[1], limit))


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the code points of all texts as one flat array."""
    return np.frombuffer(
        str(get_byte_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )


def build_char_class_table(classes: dict[str, int], size: int = 0x110000) -> np.ndarray:
    """Build a lookup table from code point to the id of its last matching character class, or 0."""
    characters = (
        np.arange(size, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(size, np.uint8)
    for pattern, class_id in classes.items():
        for match in regex.finditer(f"{pattern}+", characters):
            table[match.start() : match.end()] = class_id
    return table


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, count: int
) -> pa.Array:
    """Group ``values`` into ``count`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


NOT_WHITESPACE = build_char_class_table({r"[^\x20\x09-\x0D]": 1}, 256).astype(bool)


class Words(NamedTuple):
    """Words in a batch of texts. Text ``i`` contains the words ``firsts[i]:firsts[i + 1]``."""

    texts: pa.Array
    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word range's start and end as code point offsets within its own text."""
        data, offsets = get_byte_buffers(self.texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        byte_positions = (
            offsets[self.owners(first)],
            self.starts[first],
            self.ends[last],
        )
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos) for pos in byte_positions
        )
        return start - text_start, end - text_start


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE) -> Words:
    """Split each text into words, defined as maximal runs of ``word_bytes``."""
    data, offsets = get_byte_buffers(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    strings = strings_from_buffers(data[in_word], sizes_to_offsets(ends - starts))
    return Words(texts, strings, starts, ends, np.searchsorted(starts, offsets))


def chunk_texts(
    texts: pa.Array, can_split: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks wherever ``can_split`` is true between two adjacent bytes.

    Returns the chunks and each text's offsets into the chunk array.
    """
    data, offsets = get_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def memoize(compute: Callable[[list[str]], list], kind: pa.DataType) -> TextFunction:
    """Wrap ``compute`` so it runs only on uncached strings. The cache is cleared when full."""
    cache: dict[str, object] = {}

    def lookup(strings: pa.Array) -> pa.Array:
        if len(cache) > MEMO_ENTRIES:
            cache.clear()
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(cache.get, distinct))
        if misses := [i for i, value in enumerate(values) if value is None]:
            for i, value in zip(misses, compute([distinct[i] for i in misses])):
                values[i] = value
                if len(distinct[i]) <= _MAX_CACHED_LENGTH:
                    cache[distinct[i]] = value
        return pa.array(values, kind).take(encoded.indices)

    return lookup
