"""Split a batch of texts into short parts, so that expensive work runs once per distinct part."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ordergauge.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    concat_binary_rows,
)


def _byte_class(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


NON_WHITESPACE = ~_byte_class(string.whitespace)
_LETTER = _byte_class(string.ascii_letters)
_PUNCTUATION = _byte_class(string.punctuation)
LETTER_OR_NON_ASCII = _LETTER | (np.arange(256) >= 0x80)


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded parts, where text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, offsets: np.ndarray) -> "Parts":
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` for each text, given one scalar or vector per distinct part."""
        sums = np.zeros((len(self.bounds) - 1, *values.shape[1:]), values.dtype)
        nonempty = np.diff(self.bounds) > 0
        sums[nonempty] = np.add.reduceat(
            values.take(self.codes, axis=0), self.bounds[:-1][nonempty]
        )
        return sums

    def joined(self, values: pa.Array) -> pa.Array:
        """Concatenate ``values`` for each text, given one byte string per distinct part."""
        return concat_binary_rows(values.take(self.codes), self.bounds)


def words(texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE) -> Parts:
    """Split texts into maximal runs of ``word_bytes``, dropping the separators."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = word_bytes[data]
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_data = data[in_word]
    parts = to_binary_array(
        word_data, np.append(np.flatnonzero(is_start[in_word]), len(word_data))
    )
    return Parts.of(parts, np.searchsorted(np.flatnonzero(is_start), offsets))


def split_segments(texts: pa.Array) -> Parts:
    """Split only where common BPE pre-tokenization patterns end a match regardless of context.

    Splits occur before a space or newline that follows a visible character, between an ASCII letter
    and punctuation, and after a single newline. All bytes are preserved.
    """
    data, offsets = to_bytes_and_offsets(texts)
    # These lead bytes start two-byte UTF-8 characters, none of which is whitespace.
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_letter = _LETTER[data]
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= is_lead_byte[:-1]
    is_newline = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (is_newline[1:] | (data[1:] == ord(" ")))
    is_boundary[1:-1] |= is_letter[:-1] & _PUNCTUATION[data[1:]]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & is_newline[1:-1] & (is_letter | is_lead_byte)[2:]
    )
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return Parts.of(
        to_binary_array(data, split_offsets), np.searchsorted(split_offsets, offsets)
    )
