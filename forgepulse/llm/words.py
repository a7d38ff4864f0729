"""Dictionary-encoded words for a batch of texts, and 64-bit hashes of word n-grams."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forgepulse.llm.batches import lengths_to_segment_ids

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch's words in order. ``codes`` index ``vocabulary`` and ``owners`` index the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def where(self, vocabulary_mask: np.ndarray) -> "Words":
        """Keep only the words whose vocabulary entry is true in ``vocabulary_mask``."""
        if vocabulary_mask.all():
            return self
        word_mask = vocabulary_mask[self.codes]
        return replace(self, codes=self.codes[word_mask], owners=self.owners[word_mask])

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words per text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def stutters(self) -> np.ndarray:
        """Count the words per text that repeat the preceding word."""
        is_repeat = (self.codes[1:] == self.codes[:-1]) & (
            self.owners[1:] == self.owners[:-1]
        )
        return self.count(np.flatnonzero(is_repeat))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    text_ids = lengths_to_segment_ids(pc.list_value_length(word_lists).to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), text_ids, len(texts))
    return words.where(pc.binary_length(words.vocabulary).to_numpy() > 0)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(values))


def hash_word_windows(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every ``width``-word window within a single text."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= HASH_MULTIPLIER
    starts = np.flatnonzero(
        text_ids[:n_windows] == text_ids[width - 1 : width - 1 + n_windows]
    )
    return starts, window_hashes[starts]
