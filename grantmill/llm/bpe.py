"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Supports byte-level vocabularies that either include spaces in their tokens or use an end-of-word suffix.
The vocabulary has a fixed size and is sent to every task, so the documents are not shuffled.

Merging and decoding are implemented here. Only normalisation and pre-tokenization are delegated to ``tokenizers``,
because classifying letters and accents depends on its Unicode tables and the token ids must match the library's.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import count
from pathlib import Path
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from tokenizers import Tokenizer

from grantmill.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    get_bytes_and_offsets,
    to_list_array,
    iter_text_blocks,
)
from grantmill.llm.corpus import cache_per_worker, select_texts

# Supported normalisers: those that give the same result when the text is split before its spaces.
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 128 << 20
_REMOVED = -1


class GenerationalCache[K: (str, bytes)](dict[K, bytes]):
    """A two-generation cache that memoises ``func(key)`` using about ``budget`` bytes.

    When the current generation exceeds half the budget, it replaces the old generation, evicting old entries that
    have not been accessed since the last rotation. Long keys are unlikely to recur and are not cached.
    """

    LONGEST_KEY, BYTES_PER_ENTRY = 64, 128

    def __init__(self, func: Callable[[K], bytes], budget: int):
        self.function = func
        self.budget = budget
        self.used = 0
        self.older = {}

    def __missing__(self, key: K) -> bytes:
        result = self.older.get(key) or self.function(key)
        if len(key) <= self.LONGEST_KEY:
            if 2 * self.used > self.budget:
                self.older, self.used = self.copy(), 0
                self.clear()
            self[key] = result
            self.used += len(key) + len(result) + self.BYTES_PER_ENTRY
        return result


class BytePairCodec:
    """A BPE encoder and decoder loaded from a tokenizer file. Raises ``ValueError`` for unsupported settings."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        alphabet = _byte_alphabet()
        self.byte_ids = {char: vocabulary[char] for char in alphabet}
        self.last_byte_ids = {char: vocabulary[char + suffix] for char in alphabet}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.ranks: dict[int, dict[int, int]] = {
            symbol: {} for symbol in (*vocabulary.values(), _REMOVED)
        }
        for rank, (left, right) in enumerate(merges):
            self.ranks[vocabulary[left]][vocabulary[right]] = rank
        self.merged_ids = [vocabulary[left + right] for left, right in merges]

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        specials_longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            "(" + ("|".join(map(re.escape, specials_longest_first)) or "(?!)") + ")"
        )
        self.lowers_case = {"type": "Lowercase"} in _get_component_steps(
            spec["normalizer"], "normalizers"
        )
        tokenizer = Tokenizer.from_file(str(path))
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.ends_word = np.zeros(256, bool)
        for delimiter in set(punctuation + whitespace).difference(*self.special_ids):
            (first_word, _), *_ = self.splitter.pre_tokenize_str(f"a{delimiter}s")
            self.ends_word[ord(delimiter)] = first_word == "a"

        self.restores_bytes = spec["decoder"] is not None
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self.restores_bytes
                else token.encode()
            )
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def encode_word(self, word: str) -> bytes:
        """Encode a byte-level word (one character per byte) as packed token ids in ``O(n log n)`` time.

        The symbols form a doubly linked list, and a priority queue holds the rank of each mergeable adjacent
        pair, with ties going to the leftmost. Entries invalidated by a merge are deleted lazily: they stay in
        the queue and are skipped when popped.
        """
        n, ranks = len(word), self.ranks
        # A sentinel that never merges sits both after the last symbol and, as index -1, before the first.
        symbols = [
            *map(self.byte_ids.__getitem__, word[:-1]),
            self.last_byte_ids[word[-1]],
            _REMOVED,
        ]
        prev_links = [*range(-1, n)]
        next_links = [*range(1, n + 1)]
        pair_ranks = [
            *map(dict.get, map(ranks.__getitem__, symbols), symbols[1:]),
            None,
        ]
        queue = [
            rank * n + left for left, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, left = entry // n, entry % n
            if pair_ranks[left] != rank:
                continue
            prev_index = prev_links[left]
            right = next_links[left]
            next_index = next_links[left] = next_links[right]
            merged_id = symbols[left] = self.merged_ids[rank]
            prev_links[next_index], symbols[right], pair_ranks[right] = (
                left,
                _REMOVED,
                None,
            )
            pair_ranks[prev_index] = rank = ranks[symbols[prev_index]].get(merged_id)
            if rank is not None:
                heappush(queue, rank * n + prev_index)
            pair_ranks[left] = rank = ranks[merged_id].get(symbols[next_index])
            if rank is not None:
                heappush(queue, rank * n + left)
        return array(
            "i", [symbol for symbol in symbols if symbol != _REMOVED]
        ).tobytes()

    def encoder(
        self, cache_bytes: int = _CACHE_BYTES
    ) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token id lists, with chunk and word caches of ``cache_bytes`` each."""
        encode_word = GenerationalCache(self.encode_word, cache_bytes).__getitem__
        normalize = str if self.normalizer is None else self.normalizer.normalize_str
        pre_tokenize = self.splitter.pre_tokenize_str

        def encode_part(text: str) -> bytes:
            if text in self.special_ids:
                return array("i", [self.special_ids[text]]).tobytes()
            return b"".join(
                [encode_word(word) for word, _ in pre_tokenize(normalize(text))]
            )

        def encode_uncached_chunk(chunk: bytes) -> bytes:
            parts = self.specials.split(chunk.decode(errors="replace"))
            # The lowercase form of a capitalised word is usually already cached.
            if (
                self.lowers_case
                and len(parts) == 1
                and chunk.isascii()
                and (lowercased := chunk.lower()) != chunk
            ):
                if not self.specials.search(lowercased.decode()):
                    return encode_chunk(lowercased)
            return b"".join(map(encode_part, parts))

        encode_chunk = GenerationalCache(encode_uncached_chunk, cache_bytes).__getitem__

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            chunks, first_chunk_indices = _split_into_chunks(texts, self.ends_word)
            packed_ids = pa.array(
                map(encode_chunk, chunks.dictionary.to_numpy(zero_copy_only=False)),
                pa.large_binary(),
            )
            id_bytes, offsets = get_bytes_and_offsets(packed_ids.take(chunks.indices))
            return to_list_array(
                id_bytes.view(np.int32), np.diff(offsets[first_chunk_indices]) // 4
            )

        return encode_texts

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode token ids by concatenating their bytes, or by joining tokens with spaces if the file has no decoder."""
        tokens = to_list_array(
            self.strings.take(token_ids.flatten()), token_ids.value_lengths().to_numpy()
        )
        if not self.restores_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates. Empty text gives an empty list.

    Special tokens are not added, but any that appear in the text map to their ids. Nothing is truncated or padded.
    """
    return _encode_documents(
        docs, codec, lambda ids: {"token_ids": ids}, "token_ids array<int>"
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into ``doc_id`` and ``text``. Null and unknown ids are skipped; a null list gives ``""``."""
    valid_ids = F.filter(
        coalesce("token_ids", F.array()),
        lambda token_id: token_id.between(0, len(codec.strings) - 1),
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(
                4 * batch["ids"].value_lengths().to_numpy(), _BLOCK_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block_slice],
                        "text": codec.decode(batch["ids"][block_slice]),
                    }
                )

    ids_df = encoded_df.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), valid_ids.alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and the ``decoded`` text.

    The ids are packed as little-endian unsigned 32-bit integers, the layout that training code memory-maps.
    """

    def build_columns(ids: pa.ListArray) -> dict[str, pa.Array]:
        return {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "packed_ids": to_binary_array(
                ids.values.to_numpy().astype("<u4"),
                ids.offsets.to_numpy().astype(np.int64),
            ),
            "decoded": codec.decode(ids),
        }

    return _encode_documents(
        docs, codec, build_columns, "n_tokens long, packed_ids binary, decoded string"
    )


def _encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    build_columns: Callable[[pa.ListArray], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    get_encoder = cache_per_worker(docs.sparkSession, codec.encoder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = get_encoder()
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {"doc_id": block["doc_id"]} | build_columns(encode_texts(block["text"]))
            )

    return (
        select_texts(docs)
        .drop("text_hash")
        .mapInArrow(encode_batches, f"doc_id long, {schema}")
    )


def _split_into_chunks(
    texts: pa.Array, ends_word: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts where a space follows a visible ASCII character, or an ``ends_word`` byte follows an ASCII letter.

    Returns the chunks, dictionary-encoded so each distinct one is tokenized once, and each text's offset into them.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    lowercased = data[:-1] | 0x20
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[1:-1] |= (
        ends_word[data[1:]] & (lowercased >= ord("a")) & (lowercased <= ord("z"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if that is visible, or else to the next unused code point from U+0100."""
    fallback_chars = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    if component is None:
        return []
    return component[steps_key] if component["type"] == "Sequence" else [component]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    steps = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
    layout = [
        (step["type"], step.get("use_regex"), step.get("behavior"), step.get("invert"))
        for step in steps
    ]
    supported_layouts = [("ByteLevel", True, None, None)], [
        ("Split", None, "Removed", True),
        ("ByteLevel", False, None, None),
    ]
    unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    unsupported_by_component = {
        "model": model["type"] != "BPE" or any(map(model.get, unsupported_options)),
        "normalizer": any(
            step not in _NORMALIZERS
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        ),
        "pre_tokenizer": layout not in supported_layouts
        or steps[-1]["add_prefix_space"],
        "decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
        "added_tokens": any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            for token in spec["added_tokens"]
        ),
    }
    if unsupported_components := [
        name
        for name, is_unsupported in unsupported_by_component.items()
        if is_unsupported
    ]:
        raise ValueError(
            f"these parts of the tokenizer are not supported: {', '.join(unsupported_components)}"
        )
