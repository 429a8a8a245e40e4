"""Bitmap-based co-occurrence counting for groups that are too large to enumerate pairwise.

Members are indexed, and each group is a bitmap over those indices, split into *chunks* of a few 60-bit words. Members
with identical large groups form an equivalence *class*, represented by its first member, the *delegate*. A block of
classes and a chunk form a *tile*, the unit of work: it receives each bitmap once and combines each class's bitmaps
locally. As a result, lists are bounded by the block size, no broadcast is needed, and member pairs are never generated.

A class's largest group is never expanded. It is only looked up for the chunks that the class's other groups touch, so
the cost of a group containing most members is linear in its size. Where large groups overlap randomly, the cost is
still proportional to classes times members, divided by the number of members per word.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from grantmill.operators.joins import left_join, match, spread, union_by_name
from grantmill.operators.ordering import with_row_number
from grantmill.sources.scratch import materialize

_WORD_BITS = 60
_CLASS_BLOCK_SIZE = 256
_CHUNK_KEY = ("chunk_needs", "chunk")
_TILE_KEY = ("largest", "block", *_CHUNK_KEY)

# Number of words combined in a single aggregation.
_WORDS_PER_BATCH = 30

# Maps a counter's bit width to the maximum number of groups it can count without setting its top bit.
_COUNTER_LIMITS = {width: (1 << width - 1) - 1 for width in (6, 30)}


class LargeGroupBitmaps:
    """Bitmap index of large-group memberships.

    ``memberships`` has the ``scope`` columns, ``group``, ``member`` and these member attributes: ``class``,
    ``n_large`` (large group count), ``largest``, ``largest_size`` and ``needs`` (shared groups required for a link).
    """

    def __init__(self, memberships: DataFrame, scope: Sequence[str]):
        self.scope = scope
        members = memberships.where("group = largest").drop("group")
        indexed = with_row_number(
            members, scope, ["needs", "largest", "class", "member"], "place"
        )
        class_key = [*scope, "needs", "largest", "class"]
        member_key = [*scope, "member"]
        delegates = indexed.groupBy(*class_key).agg(F.min("place").alias("delegate"))
        self._members = materialize(left_join(indexed, delegates, class_key))
        self._placed = materialize(
            match(memberships.select(*member_key, "group"), self._members, member_key)
        )

    def companions(self) -> DataFrame:
        """Return each ``member`` with the count ``n`` of other members that share at least one group with it."""
        word_indices = range(_WORDS_PER_BATCH)
        tiles = self._tiles(
            self._placed.withColumn("needs", lit(1)), lit(True), word_indices
        )
        outside_largest = tiles.withColumn(
            "words", _array_expr(f"words[{i}] & ~base[{i}]" for i in word_indices)
        )
        n_outside = expr(
            " + ".join(f"bit_count(bit_or(words[{i}]))" for i in word_indices)
        )
        tile_counts = self._by_class(outside_largest.where("array_max(words) > 0")).agg(
            n_outside.alias("n")
        )
        return self._for_members(tile_counts).selectExpr(
            *self.scope, "member", "largest_size - 1 + zeroifnull(n) AS n"
        )

    def links(self) -> tuple[DataFrame, DataFrame]:
        """Link members whose shared group count meets the ``needs`` threshold of both.

        Returns each linked ``member`` with its degree ``n``, and a sparse set of ``source``/``target`` edges with
        the same connected components as the full link graph.
        """
        eligible = self._placed.where("n_large >= needs")
        max_groups = eligible.agg(F.max("n_large")).first()[0] or 0
        counts, edges, prev_limit = [], [], -1
        for width, limit in _COUNTER_LIMITS.items():
            if max_groups > prev_limit:
                word_indices = range(_WORDS_PER_BATCH // width)
                tiles = self._tiles(
                    eligible,
                    col("n_large").between(prev_limit + 1, limit),
                    word_indices,
                )
                link_bitmaps = materialize(self._linked(tiles, word_indices, width))
                n_links = " + ".join(f"bit_count(words[{i}])" for i in word_indices)
                counts.append(
                    link_bitmaps.selectExpr(*self.scope, "delegate", f"{n_links} AS n")
                )
                edges.append(self._spanning_places(link_bitmaps, word_indices))
            prev_limit = limit
        # Subtract one because a class's bitmap includes the member's own bit.
        degrees = (
            self._for_members(union_by_name(counts))
            .where("n > 1")
            .selectExpr(*self.scope, "member", "n - 1 AS n")
        )
        spanning_edges = union_by_name(edges).where("one != other")
        for index_col, endpoint_col in (("one", "source"), ("other", "target")):
            member_lookup = self._members.selectExpr(
                *self.scope, f"place AS {index_col}", f"member AS {endpoint_col}"
            )
            spanning_edges = match(
                spanning_edges, member_lookup, [*self.scope, index_col]
            )
        return degrees, spanning_edges.select(*self.scope, "source", "target")

    def _tiles(
        self, memberships: DataFrame, class_filter: Column, word_indices: range
    ) -> DataFrame:
        """Return, per tile and group, its bitmap ``words``, selected ``classes`` and their largest group's ``base`` bitmap.

        All members of a chunk have the same link threshold, ``chunk_needs``.
        """
        scope = self.scope
        bits = memberships.selectExpr(
            *scope,
            "group",
            "needs AS chunk_needs",
            f"place div {_WORD_BITS * len(word_indices)} AS chunk",
            f"place div {_WORD_BITS} % {len(word_indices)} AS word",
            f"shiftleft(1L, int(place % {_WORD_BITS})) AS bit",
        )
        packed_words = _array_expr(
            f"bit_or(if(word = {i}, bit, 0L))" for i in word_indices
        ).alias("words")
        bitmaps = materialize(
            bits.groupBy(*scope, "group", *_CHUNK_KEY).agg(packed_words)
        )
        delegate_groups = memberships.where(class_filter).where(
            "place = delegate AND group != largest"
        )
        blocks = delegate_groups.groupBy(
            *scope, "largest", expr(f"place div {_CLASS_BLOCK_SIZE} AS block"), "group"
        ).agg(
            collect_list(struct("delegate", "needs")).alias("classes"),
            F.max("n_large").alias("most_groups"),
        )
        block_bitmaps = match(blocks, bitmaps, [*scope, "group"]).where(
            "most_groups >= chunk_needs"
        )
        tiles = left_join(
            block_bitmaps,
            bitmaps.toDF(*scope, "largest", *_CHUNK_KEY, "base"),
            [*scope, "largest", *_CHUNK_KEY],
        )
        return tiles.withColumn(
            "base", coalesce("base", _array_expr("0L" for _ in word_indices))
        )

    def _by_class(self, tiles: DataFrame) -> GroupedData:
        """Group by tile and class. Repartitioning by tile before exploding the classes avoids a further shuffle."""
        tile_key = [*self.scope, *_TILE_KEY]
        exploded = spread(tiles, tile_key).select(
            *tile_key, "words", "base", inline("classes")
        )
        return exploded.groupBy(*tile_key, "delegate", "needs")

    def _linked(self, tiles: DataFrame, word_indices: range, width: int) -> DataFrame:
        """Return, per class and chunk, the bitmap ``words`` of members meeting the link threshold, if non-empty.

        Each word packs several ``width``-bit counters, so a single sum counts for several members at once.
        Adding a bias of ``2 ** (width - 1) - threshold`` then sets the top bit of each counter that meets the threshold.
        """
        low_bit_mask = f"{sum(1 << offset for offset in range(0, _WORD_BITS, width))}L"
        bias = f"({1 << width - 1} - greatest(needs, chunk_needs)) * {low_bit_mask}"

        def build_threshold_mask(word_index: int, shift: int) -> str:
            group_bits, base_bits = (
                f"(shiftright({word}, {shift}) & {low_bit_mask})"
                for word in (f"words[{word_index}]", f"max(base[{word_index}])")
            )
            return f"shiftleft(shiftright(sum({group_bits}) + {base_bits} + {bias}, {width - 1}) & {low_bit_mask}, {shift})"

        masks = _array_expr(
            " | ".join(build_threshold_mask(i, shift) for shift in range(width))
            for i in word_indices
        )
        link_bitmaps = (
            self._by_class(tiles)
            .agg(masks.alias("words"))
            .where("array_max(words) > 0")
        )
        return link_bitmaps.select(*self.scope, "delegate", "chunk", "words")

    def _spanning_places(
        self, link_bitmaps: DataFrame, word_indices: range
    ) -> DataFrame:
        """Build edges from each class to its first linked member in a chunk, and from that member to the rest."""
        chunk_start = f"chunk * {_WORD_BITS * len(word_indices)}"
        lowest_set_bits = (
            f"{i * _WORD_BITS} + bit_count(nullifzero(words[{i}] & -words[{i}]) - 1)"
            for i in word_indices
        )
        with_first_member = link_bitmaps.withColumn(
            "one", expr(f"{chunk_start} + coalesce({', '.join(lowest_set_bits)})")
        )
        merged_words = _array_expr(f"bit_or(words[{i}])" for i in word_indices).alias(
            "words"
        )
        bit_positions = explode(
            sequence(lit(0), lit(_WORD_BITS * len(word_indices) - 1))
        )
        candidates = (
            with_first_member.groupBy(*self.scope, "chunk", "one")
            .agg(merged_words)
            .withColumn("at", bit_positions)
        )
        member_edges = candidates.where(
            f"getbit(words[int(at div {_WORD_BITS})], at % {_WORD_BITS}) = 1"
        )
        delegate_edges = with_first_member.selectExpr(
            *self.scope, "one", "delegate AS other"
        )
        return delegate_edges.unionByName(
            member_edges.selectExpr(*self.scope, "one", f"{chunk_start} + at AS other")
        )

    def _for_members(self, tile_counts: DataFrame) -> DataFrame:
        class_counts = tile_counts.groupBy(*self.scope, "delegate").agg(
            F.sum("n").alias("n")
        )
        return left_join(self._members, class_counts, [*self.scope, "delegate"])


def _array_expr(elements: Iterable[str]) -> Column:
    return expr(f"array({', '.join(elements)})")
