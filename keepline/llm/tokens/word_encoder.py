"""Running a ``tokenizers`` file over many texts at once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keepline.llm.support.arrow import to_binary_array, sizes_to_offsets
from keepline.llm.tokens.word_cache import WordCache, flatten_bytes

BYTES_PER_CALL = 2**12


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer is sure to split: at a space after a character that is not blank.

    Those are the visible ASCII characters and all from U+00C0 to U+07FF.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    is_start[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_start[:-1] &= data == ord(" ")
    return is_start


def _splits_at_words(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and [splitter.get(name) for name in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in settings["added_tokens"]
        )
    )


class WordEncoder:
    """Gives the tokenizer's own ids. Where its settings prove words independent, it remembers them."""

    def __init__(self, tokenizer_file: bytes):
        # A task has one core, on which the library's own threads would only spin.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        by_words = _splits_at_words(json.loads(tokenizer_file))
        self._cache = WordCache(_word_starts, self._encode_words) if by_words else None

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words that the tokenizer would split apart again are sent as one text, which saves most calls."""
        data, bounds = flatten_bytes(words)
        is_cut = ~_word_starts(data)[bounds] | (
            np.diff(bounds // BYTES_PER_CALL, prepend=-1) > 0
        )
        texts = to_binary_array(data, bounds[is_cut]).cast(pa.string()).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, texts)), "<u4")
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), bounds[1:]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, without special tokens, and how many each text has."""
        if self._cache:
            return self._cache.encode(texts)
        encoded = [np.array(self._ids_of(text), "<u4") for text in texts.to_pylist()]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
