"""Word features for the PII tagger: word shapes, cue words and payment card numbers.

A word shape uses ``X`` for a run of uppercase letters, ``x`` for a run of other letters and ``d``
for each digit, and keeps ASCII punctuation: ``(555)`` is ``(ddd)`` and ``McKay,`` is ``XxXx,``.
"""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gablemart.llm import batches
from gablemart.llm.crf import Sequences

# Cue words that often appear in or before PII.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "naming": "name named signed author patient customer",
    "street": "street road avenue lane drive boulevard rd ave",
    "phone": "phone tel telephone mobile fax call",
    "account": "card account iban ssn passport",
    "at": "[at] (at)",
    "dot": "[dot] (dot)",
}

# Surrounding punctuation to strip from a word.
LEADING_PUNCTUATION = "\"'<*“‘«"
TRAILING_PUNCTUATION = "\"'>*”’».,;:!?#$%&|"

CARD_DIGITS = range(12, 20)

_CUE_NAMES = ("", *CUES, "card")
_CUE_IDS_BY_WORD = {
    variant + suffix: cue_id
    for cue_id, cues in enumerate(CUES.values(), 1)
    for cue in cues.split()
    for variant in (cue, cue.capitalize(), cue.upper())
    for suffix in ("", ".", ",", ":")
}


def is_card_number(text: str) -> bool:
    """Return whether the text's digits have a valid payment card length and pass the Luhn check."""
    digits = [int(digit) for digit in reversed(text) if digit in string.digits]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return len(digits) in CARD_DIGITS and luhn_sum % 10 == 0


def build_shape_table() -> np.ndarray:
    """Build a lookup table from code point to shape character."""
    classes = {
        r"[\s\S]": "~",
        r"[\p{L}\p{M}]": "x",
        r"\p{Lu}": "X",
        "[0-9]": "d",
        "[“”‘’«»]": '"',
    }
    table = batches.build_char_class_table(
        {pattern: ord(shape) for pattern, shape in classes.items()}
    )
    punctuation = list(string.punctuation.encode())
    table[punctuation] = punctuation
    return table


def _compute_word_shapes(words: pa.Array, shape_table: np.ndarray) -> pa.Array:
    shape_chars = shape_table.take(batches.code_points(words))
    offsets = batches.sizes_to_offsets(pc.utf8_length(words).to_numpy())
    keep_mask = np.ones(len(shape_chars) + 1, bool)
    keep_mask[1:-1] = (shape_chars[1:] != shape_chars[:-1]) | (
        shape_chars[1:] | 0x20 != ord("x")
    )
    keep_mask[offsets] = True
    is_boundary = np.zeros(len(keep_mask), bool)
    is_boundary[offsets] = True
    return batches.strings_from_buffers(
        shape_chars.compress(keep_mask[:-1]),
        np.flatnonzero(is_boundary.compress(keep_mask)),
    )


def _extract_features(shape: str, cue: str) -> tuple[str, ...]:
    stripped = shape.lstrip(LEADING_PUNCTUATION).rstrip(TRAILING_PUNCTUATION)
    return (
        "any",
        f"shape={stripped}",
        f"outline={re.sub('d+', 'd', stripped)}",
        f"holds={''.join(sorted(set(stripped)))}",
        f"digits={min(stripped.count('d'), 20)}",
        # Ignore trailing punctuation on cues: an abbreviation's period does not end a sentence.
        (
            f"cue={cue}"
            if cue
            else f"closer={shape[len(shape.rstrip(TRAILING_PUNCTUATION)) :][:1]}"
        ),
    )


def build_line_sequences(words: batches.Words, shape_table: np.ndarray) -> Sequences:
    """Build one sequence of word features per line of text."""
    shapes = _compute_word_shapes(words.strings, shape_table).dictionary_encode()
    cue_word_indices = pc.index_in(
        words.strings, pa.array(_CUE_IDS_BY_WORD.keys(), pa.string())
    )
    cue_ids = np.array([*_CUE_IDS_BY_WORD.values(), 0])[
        cue_word_indices.fill_null(-1).to_numpy()
    ]
    unique_shapes = shapes.dictionary.to_pylist()
    shape_ids = shapes.indices.to_numpy()
    is_long_number = np.array(
        ["d" * CARD_DIGITS.start in shape for shape in unique_shapes], bool
    )
    for word_index in np.flatnonzero(is_long_number[shape_ids]).tolist():
        if is_card_number(words.strings[word_index].as_py()):
            cue_ids[word_index] = _CUE_NAMES.index("card")
    word_types = pa.array(shape_ids * len(_CUE_NAMES) + cue_ids).dictionary_encode()
    shape_cue_pairs = zip(*np.divmod(word_types.dictionary.to_numpy(), len(_CUE_NAMES)))

    newline_offsets = np.flatnonzero(
        batches.get_byte_buffers(words.texts)[0] == ord("\n")
    )
    line_starts = np.union1d(
        words.firsts, np.searchsorted(words.starts, newline_offsets)
    )
    return Sequences(
        [
            _extract_features(unique_shapes[shape_id], _CUE_NAMES[cue_id])
            for shape_id, cue_id in shape_cue_pairs
        ],
        word_types.indices.to_numpy().astype(np.intp),
        line_starts[line_starts < len(words.starts)],
    )
