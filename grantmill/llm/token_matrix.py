"""Per-task step of the Jaccard similarity join: compare query sets against one page of a group's members."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantmill.llm.arrays import lengths_to_offsets, segment_ids

LINKS_SCHEMA = pa.schema(
    dict.fromkeys(["family", "other_family"], pa.binary())
    | dict.fromkeys(["doc_id", "other_id", "n_shared", "n_union"], pa.int64())
)


class TokenMatrix:
    """A lazily built set-by-token bit matrix whose columns are the sorted ``union`` of the sets' tokens."""

    def __init__(self, sets: pa.ChunkedArray):
        tokens, self._lengths = _flatten_sets(sets)
        self.union, self._columns = np.unique(tokens, return_inverse=True)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the tokens present in the union, and the column indices of those tokens."""
        columns = np.searchsorted(self.union, tokens)
        found = self.union.take(columns, mode="clip") == tokens
        return found, columns[found]

    def overlaps(self, columns: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with the tokens at ``columns``."""
        (query_bitmap,) = self._bitmaps(np.array([len(columns)]), columns).T
        word_idx = np.flatnonzero(query_bitmap)
        return np.bitwise_count(
            self._bits[word_idx] & query_bitmap[word_idx, None]
        ).sum(axis=0, dtype=np.int64)

    @cached_property
    def _bits(self) -> np.ndarray:
        return self._bitmaps(self._lengths, self._columns)

    def _bitmaps(self, lengths: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Pack the sets into bitmaps of shape ``(n_words, n_sets)``, with 64 tokens per word."""
        words = np.zeros((-(-len(self.union) // 64), len(lengths)), np.uint64)
        np.bitwise_or.at(
            words,
            (columns // 64, segment_ids(lengths)),
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )
        return words


def link_families(queries: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """Return one ``LINKS_SCHEMA`` row per pair of families with a matching query and member.

    A match has a Jaccard similarity of at least ``percent`` percent. ``size`` is a set's full token count, while
    ``tokens`` may omit tokens that occur in no other set. A query that is itself in the group (``is_member``) is
    only compared with families that have a greater ``number``.
    """
    if not len(queries) or not len(members):
        return LINKS_SCHEMA.empty_table()
    matrix = TokenMatrix(members["tokens"])
    tokens, lengths = _flatten_sets(queries["tokens"])
    found, columns = matrix.look_up(tokens)
    max_overlaps = np.bincount(segment_ids(lengths)[found], minlength=len(queries))
    offsets = lengths_to_offsets(max_overlaps)

    query_sizes = queries["size"].to_numpy()
    member_sizes = members["size"].to_numpy()
    query_numbers = queries["number"].to_numpy()
    member_numbers = members["number"].to_numpy()
    number_cutoffs = np.where(queries["is_member"].to_numpy(), query_numbers, -1)
    is_candidate = 100 * max_overlaps >= percent * (
        query_sizes + np.maximum(member_sizes.min() - max_overlaps, 0)
    )

    links = [np.zeros((3, 0), np.int64)]
    for query in np.flatnonzero(is_candidate):
        n_shared = matrix.overlaps(columns[offsets[query] : offsets[query + 1]])
        meets_threshold = 100 * n_shared >= percent * (
            query_sizes[query] + member_sizes - n_shared
        )
        matches = np.flatnonzero(
            meets_threshold & (member_numbers > number_cutoffs[query])
        )
        links.append(
            np.stack([np.full(len(matches), query), matches, n_shared[matches]])
        )
    links = np.concatenate(links, axis=1)

    query_ranks, member_ranks = (
        np.unique(numbers, return_inverse=True)[1]
        for numbers in (query_numbers, member_numbers)
    )
    query, member, n_shared = links[
        :,
        np.unique(
            query_ranks[links[0]] * len(member_ranks) + member_ranks[links[1]],
            return_index=True,
        )[1],
    ]
    doc_ids = queries["doc_id"].to_numpy()[query], members["doc_id"].to_numpy()[member]
    return pa.table(
        {
            "family": queries["family"].take(query),
            "other_family": members["family"].take(member),
            "doc_id": np.minimum(*doc_ids),
            "other_id": np.maximum(*doc_ids),
            "n_shared": n_shared,
            "n_union": query_sizes[query] + member_sizes[member] - n_shared,
        }
    )


def _flatten_sets(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(sets).to_numpy(), pc.list_value_length(sets).to_numpy()
