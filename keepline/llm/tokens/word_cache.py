"""A word-level token cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepline.llm.support.arrow import (
    to_binary_array,
    concatenated_ranges,
    to_list_array,
    sizes_to_offsets,
)

CACHED_BYTES = 6 * 2**20
# Every call rehashes the cached words, so batches should be about as large as the cache to amortise the cost.
TEXT_BYTES_PER_CALL = 4 * 2**20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.binary())
    data = pc.binary_join(to_list_array(values, np.array([len(values)])), b"")[
        0
    ].as_buffer()
    return np.frombuffer(data, np.uint8), sizes_to_offsets(
        pc.binary_length(values).to_numpy()
    )


class WordCache:
    """Caches token ids in flat arrays for the first words a worker sees, which tend to be the most frequent.

    ``find_word_starts`` marks the byte offsets, including the end offset, that no token can span.
    ``encode_words`` returns the flattened token ids of uncached words and each word's end offset in them.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ):
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._id_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        new_ids, ends = self._encode_words(words.dictionary[n_cached:])
        ids = np.append(self._ids, new_ids)
        id_offsets = np.append(self._id_bounds, len(self._ids) + ends)

        cutoff = np.searchsorted(
            np.cumsum(pc.binary_length(words.dictionary).to_numpy()), CACHED_BYTES
        )
        self._words, self._ids, self._id_bounds = (
            words.dictionary[:cutoff],
            ids[: id_offsets[cutoff]],
            id_offsets[: cutoff + 1],
        )

        word_indices = words.indices.to_numpy()[n_cached:]
        tokens_per_word = np.diff(id_offsets)[word_indices]
        counts = np.diff(
            sizes_to_offsets(tokens_per_word)[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )
        return (
            ids[concatenated_ranges(id_offsets[word_indices], tokens_per_word)],
            counts,
        )
