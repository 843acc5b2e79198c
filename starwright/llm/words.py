"""Split a batch of texts into words and word shingles, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starwright.llm.batches import strings_from_buffer, ranges, mix64, utf8_bytes

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text ``t`` consists of ``vocabulary[ids[bounds[t]:bounds[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = True) -> "Words":
        """Split on ASCII ``separators``, which must include the space, and optionally lowercase A-Z."""
        data, text_offsets = utf8_bytes(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(
            data.tobytes().translate(table.lower() if lower else table), np.uint8
        )
        in_word = data != ord(" ")
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[text_offsets] = True
        is_start = in_word & after_boundary[:-1]
        words = strings_from_buffer(
            data[in_word], np.flatnonzero(is_start[in_word])
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_start), text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spelled(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode the given spans into one flat array of words."""
        return self.vocabulary.take(self.ids[ranges(starts, lengths)])

    def window_counts(self, size: int) -> np.ndarray:
        """Count the sliding windows of ``size`` words in each text. A shorter, non-empty text counts as one."""
        return np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size``-word shingle starting at each word, truncated at the end of its text."""
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]
        hashes = word_hashes.copy()
        for offset in range(1, size):
            hashes += self._ahead(word_hashes, offset) * np.uint64(
                pow(_HASH_MULTIPLIER, offset, 2**64)
            )
        return mix64(hashes)

    def shingle_numbers(self, size: int) -> np.ndarray:
        """Like ``shingle_hashes``, but return dense, collision-free ids that are only valid within this batch."""
        shingle_ids = self.ids.astype(np.int64)
        for offset in range(1, size):
            shingle_ids, _ = pd.factorize(
                shingle_ids * (len(self.vocabulary) + 1)
                + self._ahead(self.ids + 1, offset)
            )
        return shingle_ids

    def _ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words after each position, or 0 past the end of its text."""
        shifted = np.roll(values, -offset)
        tail_lengths = np.minimum(self.counts, offset)
        shifted[ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = 0
        return shifted
