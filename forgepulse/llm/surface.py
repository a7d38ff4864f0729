"""Character class counts used to build text quality features."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forgepulse.llm.batches import get_utf8_buffer


class CharacterCounts(NamedTuple):
    """Code point counts per text and character class. Non-ASCII characters count as ``lower``."""

    spaces: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    digits: np.ndarray
    symbols: np.ndarray
    stops: np.ndarray
    shouts: np.ndarray
    other: np.ndarray

    @property
    def visible(self) -> np.ndarray:
        """The number of non-whitespace code points in each text."""
        return sum(self[1:])


def _build_byte_kind_table() -> np.ndarray:
    char_classes = CharacterCounts(
        spaces=" \t\n\v\f\r",
        lower=string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100))),
        upper=string.ascii_uppercase,
        digits=string.digits,
        symbols="#*$%&|<>",
        stops=".,",
        shouts="!",
        other="",
    )
    lookup_table = np.full(256, char_classes._fields.index("other"), np.uint8)
    for class_id, characters in enumerate(char_classes):
        lookup_table[list(characters.encode("latin-1"))] = class_id
    # UTF-8 continuation bytes map to an extra class that is excluded from the counts.
    lookup_table[0x80:0xC0] = len(char_classes)
    return lookup_table


BYTE_TO_KIND = _build_byte_kind_table()


def count_characters(texts: pa.StringArray) -> CharacterCounts:
    """Count all character classes in a single pass over the bytes."""
    data, offsets = get_utf8_buffer(texts)
    n_classes = len(CharacterCounts._fields) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_indices += BYTE_TO_KIND[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return CharacterCounts(*np.ascontiguousarray(counts.T[:-1]))


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return ``counts / totals``, treating a zero total as 1 to avoid division by zero."""
    return counts / np.maximum(totals, 1)
