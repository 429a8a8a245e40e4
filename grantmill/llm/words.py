"""Tokenize a batch of texts into dictionary-encoded words, lowercasing ASCII letters only."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from grantmill.llm.arrays import to_binary_array, get_bytes_and_offsets

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """A tokenized batch: token ``ids`` that index into ``vocabulary``, and the token count of each text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split each text into maximal runs of non-separator bytes. ``separators`` must be ASCII."""
    data, offsets = get_bytes_and_offsets(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(code not in separators for code in range(256))), bool
    )
    after_boundary = np.concatenate(([True], ~in_word))
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]

    word_bytes = np.frombuffer(
        raw_bytes.translate(_LOWERCASE_TABLE, separators), np.uint8
    )
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), lengths)
