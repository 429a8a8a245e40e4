"""Exact Jaccard similarity self-join of documents on their word shingles, using a token-group matrix.

The method follows Li, Yu and Koudas (2021). A *token* is the 64-bit hash of a shingle, and two documents are
*linked* if their similarity meets the threshold.

1. Deduplicate documents with identical tokens into one *set*. Prune sets with too many unique tokens to be linked.
2. Attach each set to a more typical set that shares a MinHash with it, after verifying that the two are linked.
   The resulting clusters, called *families*, are connected regardless of their size.
3. Bucket small families that share a MinHash into one *group*, since they are similar even when not linked.
   A large family forms its own group and is partitioned into *pages* with a bounded number of tokens.
4. Find each set's candidate groups by prefix filtering on its rarest tokens, and replicate the set as one row per
   page of those groups. Its overlap with the page's token union is an upper bound on its overlap with any member.
5. Compute exact overlaps from the member-token bit matrix, only for pages whose bound meets the threshold.

MinHashes only affect grouping; the links do not depend on them. A task compares one page at a time with a query
batch of about the same token count. Finding connected components needs no comparisons within a family, so the cost
is roughly linear in the number of near-duplicates. Texts that are all similar but below the threshold still cost a
few bit operations per pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from grantmill.llm.arrays import (
    chain_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sorted_distinct,
)
from grantmill.llm.corpus import (
    DOC_KEY,
    filter_documents_by_key,
    store,
    store_and_count,
    select_texts,
    workspace,
)
from grantmill.llm.gram_counts import (
    BLOCK_BYTES,
    HashedTextBlock,
    BlockedCorpus,
    in_band,
)
from grantmill.llm.token_matrix import LINKS_SCHEMA, link_families
from grantmill.operators.graphs import connected_components
from grantmill.operators.joins import left_join, match
from grantmill.sources.scratch import release

PAGE_TOKENS = 1 << 17

# A minimum weight per set bounds a page's member count as well as its token count.
_MIN_WEIGHT = 128
_N_MIN_HASHES = 8
_SET_SUMMARY_SCHEMA = pa.schema(
    {
        "set": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "least_count": pa.int64(),
        "n_least": pa.int64(),
        "typicality": pa.float64(),
        "marks": pa.list_(pa.int64()),
    }
)
_PROFILE_SCHEMA = (
    "doc_id long, text_hash int, size long,"
    " set binary, tokens array<long>, least_count long, n_least long, typicality double, marks array<long>"
)


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_bytes: int = BLOCK_BYTES,
    page_tokens: int = PAGE_TOKENS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` per row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingles are its distinct n-grams of
    ``shingle_words`` words; a shorter text is a single shingle. Two texts are linked if their Jaccard similarity
    is at least ``min_percent`` percent. ``component_id`` is the smallest ``doc_id`` in the connected component.

    A text without words has no shingles and no links. Duplicate rows get the same result.
    """
    with workspace(docs.sparkSession) as store_result:
        profiles = _build_profiles(docs, shingle_words, min_percent, block_bytes)
        sets = _get_candidate_sets(profiles, min_percent)
        members = _assign_groups(
            sets, _find_set_leaders(sets, min_percent), page_tokens
        )
        release(sets)
        links = _find_links(members, min_percent, page_tokens)
        components = connected_components(
            links.selectExpr("family AS source", "other_family AS target"), []
        )
        labels = left_join(
            members.select("set", "family"),
            components.toDF("family", "component"),
            ["family"],
        )

        candidates = left_join(
            profiles.where("set IS NOT NULL").select(*DOC_KEY, "size", "set"),
            labels,
            ["set"],
        )
        labelled = store(
            candidates.select(
                *DOC_KEY, "size", coalesce("component", "family", "set").alias("label")
            )
        )
        clustered = match(
            labelled,
            labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")),
            ["label"],
        )
        singletons = profiles.where("set IS NULL").selectExpr(
            *DOC_KEY, "size", "doc_id AS component_id"
        )
        return store_result(
            clustered.drop("label")
            .unionByName(singletons)
            .withColumnRenamed("size", "n_shingles")
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` in each cluster from ``group_near_duplicates``."""
    groups = group_near_duplicates(
        docs, shingle_words=shingle_words, min_percent=min_percent
    )
    return filter_documents_by_key(docs, groups.where("doc_id = component_id"))


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    page_tokens: int = PAGE_TOKENS,
) -> DataFrame:
    """Return the linked document pairs as ``doc_id`` < ``other_id``, ``n_shared`` and ``n_union``.

    Documents with identical shingles are each paired with the smallest ``doc_id`` among them, and only that
    representative appears in links to other sets. Unlike with ``group_near_duplicates``, the output is quadratic
    in the size of a near-duplicate cluster.
    """
    with workspace(docs.sparkSession) as store_result:
        profiles = _build_profiles(docs, shingle_words, min_percent, BLOCK_BYTES)
        sets = _get_candidate_sets(profiles, min_percent)
        singleton_families = _assign_groups(
            sets, sets.selectExpr("set", "set AS leader"), page_tokens
        )
        links = _find_links(singleton_families, min_percent, page_tokens).drop(
            "family", "other_family"
        )
        members = profiles.selectExpr(
            "set", "doc_id AS other_id", "size AS n_shared", "size AS n_union"
        ).distinct()
        duplicates = match(
            members,
            profiles.groupBy("set").agg(F.min("doc_id").alias("doc_id")),
            ["set"],
        )
        return store_result(
            links.unionByName(duplicates.where("doc_id < other_id").drop("set"))
        )


def _build_profiles(
    docs: DataFrame, shingle_words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Materialize one profile row per document. ``set`` is null unless it shares enough tokens to be linked."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1 and min_percent from 1 to 100"
        )
    with workspace(docs.sparkSession) as store_result:
        corpus = BlockedCorpus.of(select_texts(docs), block_bytes)
        frequencies = corpus.count(
            partial(_count_document_frequencies, shingle_words=shingle_words)
        )
        profile_fn = partial(
            _profile_block, shingle_words=shingle_words, percent=percent
        )
        return store_result(corpus.map(profile_fn, [frequencies], _PROFILE_SCHEMA))


def _get_candidate_sets(profiles: DataFrame, percent: int) -> DataFrame:
    """Materialize the distinct sets that may be linked, each with a unique ``number`` and its ``weight`` in a page.

    ``size`` counts all tokens of a set. ``tokens`` lists only those shared with another set, rarest first.
    """
    details = first(
        struct("size", "tokens", "least_count", "n_least", "typicality", "marks")
    ).alias("details")
    distinct_sets = profiles.where("set IS NOT NULL").groupBy("set")
    distinct_sets = distinct_sets.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"), details
    )
    n_unshared = (
        when(col("least_count") == col("n_copies"), col("n_least"))
        .otherwise(0)
        .cast("int")
    )
    return store(
        distinct_sets.select("set", "doc_id", "n_copies", "details.*")
        .withColumn("tokens", F.slice("tokens", n_unshared + 1, size("tokens")))
        .where(100 * size("tokens").cast("long") >= percent * col("size"))
        .withColumn("number", monotonically_increasing_id())
        .withColumn("weight", greatest(size("tokens"), lit(_MIN_WEIGHT)))
    )


def _find_set_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Map each set that is linked to a more typical one to the root of that chain, its ``leader``."""
    bucketed = sets.select(
        "set",
        struct("typicality", "set").alias("standing"),
        explode("marks").alias("mark"),
    )
    best = bucketed.groupBy("mark").agg(F.max("standing").alias("best"))
    candidates = (
        match(bucketed, best, ["mark"])
        .where("standing < best")
        .selectExpr("set", "best", "best.set AS leader")
    )
    set_tokens = sets.select("set", struct("size", "tokens").alias("query"))
    pairs = match(
        match(candidates.distinct(), set_tokens, ["set"]),
        set_tokens.toDF("leader", "member"),
        ["leader"],
    )
    leaders = store(
        _linked(pairs, percent).groupBy("set").agg(F.max("best")["set"].alias("leader"))
    )
    while True:
        updates = match(leaders, leaders.toDF("leader", "next"), ["leader"]).select(
            "set", "next"
        )
        updates, n_updates = store_and_count(updates)
        if not n_updates:
            return leaders
        leaders = store(
            left_join(leaders, updates, ["set"]).selectExpr(
                "set", "coalesce(next, leader) AS leader"
            )
        )


def _assign_groups(sets: DataFrame, leaders: DataFrame, page_tokens: int) -> DataFrame:
    """Materialize the sets with their ``family``, the family's ``number``, their ``group`` and ``group_weight``."""
    members = left_join(sets.select("set", "weight"), leaders, ["set"]).withColumn(
        "family", coalesce("leader", "set")
    )
    roots = sets.selectExpr("set AS family", "number", "marks[0] AS mark")
    families = match(
        members.groupBy("family").agg(F.sum("weight").alias("weight")),
        roots,
        ["family"],
    )
    families = store(
        families.withColumn("mark", expr(f"if(weight > {page_tokens}, number, mark)"))
    )

    bucketed = match(
        families,
        families.groupBy("mark").agg(
            _count_partitions(F.sum("weight"), page_tokens).alias("n")
        ),
        ["mark"],
    )
    groups = bucketed.withColumn(
        "group", xxhash64("mark", _hash_partition("family", col("n")))
    )
    weighted_groups = match(
        groups,
        groups.groupBy("group").agg(F.sum("weight").alias("group_weight")),
        ["group"],
    )
    assignments = match(
        members.select("set", "family"),
        weighted_groups.drop("weight", "mark", "n"),
        ["family"],
    )
    return store(
        match(
            sets.select("set", "doc_id", "size", "tokens", "weight"),
            assignments,
            ["set"],
        )
    )


def _find_links(members: DataFrame, percent: int, page_tokens: int) -> DataFrame:
    """Return at least one ``LINKS_SCHEMA`` row per pair of linked families; exactly one if both are single sets.

    The sets that probe a group are hash-partitioned into page-sized batches (``lot``), and every batch is
    cogrouped with every page of that group.
    """
    candidates = store(_reached_groups(members, percent))
    targets = candidates.groupBy("target").agg(
        _count_partitions(F.sum("weight"), page_tokens).alias("n_lots")
    )
    payload_cols = ["family", "number", "doc_id", "size", "tokens"]
    cogroup_keys = ["target", "page", "lot"]

    def explode_range(n: Column) -> Column:
        return explode(sequence(lit(0), n - 1))

    probes = match(
        match(candidates, targets, ["target"]),
        members.select("set", "group", *payload_cols),
        ["set"],
    )
    queries = probes.select(
        "target",
        explode_range(_count_partitions(col("target_weight"), page_tokens)).alias(
            "page"
        ),
        _hash_partition("set", col("n_lots")).alias("lot"),
        (col("group") == col("target")).alias("is_member"),
        *payload_cols,
    )
    pages = match(members, targets.toDF("group", "n_lots"), ["group"]).select(
        col("group").alias("target"),
        _hash_partition(
            "set", _count_partitions(col("group_weight"), page_tokens)
        ).alias("page"),
        explode_range(col("n_lots")).alias("lot"),
        # Both sides derive from ``members``, so re-alias these columns to avoid ambiguous references.
        *(col(name).alias(name) for name in payload_cols),
    )
    cogrouped = queries.groupBy(*cogroup_keys).cogroup(pages.groupBy(*cogroup_keys))
    return cogrouped.applyInArrow(
        lambda batch, page: link_families(batch, page, percent),
        from_arrow_schema(LINKS_SCHEMA),
    )


def _count_partitions(weight: Column, page_tokens: int) -> Column:
    return ceil(weight / page_tokens)


def _hash_partition(key: str, n_partitions: Column) -> Column:
    return pmod(xxhash64(key, lit(key)), n_partitions)


def _reached_groups(members: DataFrame, percent: int) -> DataFrame:
    """Use prefix filtering to find each set's ``target`` groups, which may contain a match from another family.

    Two linked sets must each have enough tokens from their rarest common token onward. Each prefix token therefore
    has a ``reach``: the largest matching set size for which it can be the rarest common token. In the smaller of
    the two sets that token is also ``early``, meaning its ``reach`` is at least the set's own size. Boilerplate
    tokens sort last and generate no candidates. Across groups, the one with the lower weight probes the other;
    within a group, the family with the smaller ``number`` probes.
    """
    n_tokens = "bigint(size(tokens))"
    prefix = expr(f"slice(tokens, 1, int({n_tokens} - ({percent} * size - 1) DIV 100))")
    postings = (
        members.withColumn("n_tokens", expr(n_tokens))
        .select(
            "set",
            "size",
            "weight",
            "number",
            "group",
            "group_weight",
            "n_tokens",
            posexplode(prefix),
        )
        .withColumnRenamed("col", "token")
        .withColumn(
            "reach", expr(f"(n_tokens - pos) * {100 + percent} DIV {percent} - size")
        )
        .withColumn("early", col("reach") >= col("size"))
    )
    inverted_index = postings.withColumnsRenamed(
        {"group": "target", "group_weight": "target_weight"}
    )
    inverted_index = inverted_index.groupBy(
        "token", "early", "target", "target_weight"
    ).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max("number").alias("last_number"),
    )
    probes = postings.withColumn(
        "early", explode(expr("if(early, array(true, false), array(true))"))
    )
    should_probe = (
        "array(group_weight, group, number) < array(target_weight, target, last_number)"
    )
    candidates = (
        match(probes, inverted_index, ["token", "early"])
        .where(should_probe)
        .where("least_size <= reach AND size <= most_reach")
    )
    return candidates.select("set", "weight", "target", "target_weight").distinct()


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose ``query`` and ``member`` structs meet the Jaccard similarity threshold."""

    def meets_threshold(n_shared: Column) -> Column:
        return (100 + percent) * n_shared.cast("long") >= percent * (
            col("query.size") + col("member.size")
        )

    max_shared = least(size("query.tokens"), size("member.tokens"))
    n_shared = size(array_intersect("query.tokens", "member.tokens"))
    return pairs.where(meets_threshold(max_shared) & meets_threshold(n_shared))


def _hash_shingles(
    block: HashedTextBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle in the block."""
    n_shingles = np.minimum(
        block.lengths, np.maximum(block.lengths - shingle_words + 1, 1)
    )
    text_idx = segment_ids(n_shingles)
    offsets = lengths_to_offsets(block.lengths)
    start = concat_ranges(offsets[:-1], n_shingles)
    end = offsets[1:][text_idx]
    hashes = block.words[start]
    for shift in range(1, shingle_words):
        hashes = chain_hashes(
            hashes, block.words.take(start + shift, mode="clip") * (start + shift < end)
        )
    return hashes, text_idx


def _distinct_tokens(
    hashes: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens, and the distinct (text index, token index) pairs as two arrays."""
    tokens, token_idx = np.unique(hashes, return_inverse=True)
    pairs = sorted_distinct(text << 32 | token_idx)
    return tokens, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    block: HashedTextBlock, band: int, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, text_idx = _hash_shingles(block, shingle_words)
    band_idx = np.flatnonzero(in_band(hashes, band))
    tokens, _, token_idx = _distinct_tokens(hashes[band_idx], text_idx[band_idx])
    return tokens, np.bincount(token_idx)


def _profile_block(
    block: HashedTextBlock, totals: list[np.ndarray], shingle_words: int, percent: int
) -> pa.Table:
    tokens, text_idx, token_idx = _distinct_tokens(
        *_hash_shingles(block, shingle_words)
    )
    counts = totals[0][token_idx]
    sizes = np.bincount(text_idx, minlength=len(block.lengths))
    n_shared = np.bincount(text_idx[counts > 1], minlength=len(sizes))
    can_link = (sizes > 0) & (100 * n_shared >= percent * sizes)
    offsets = lengths_to_offsets(sizes)
    spans = (slice(offsets[row], offsets[row + 1]) for row in np.flatnonzero(can_link))
    summaries = pa.Table.from_pylist(
        [_summarize_set(tokens[token_idx[span]], counts[span]) for span in spans],
        _SET_SUMMARY_SCHEMA,
    )
    aligned = summaries.take(pa.array(np.cumsum(can_link) - 1, mask=~can_link))
    return pa.table(
        [*block.documents.columns, sizes, *aligned.columns],
        [*DOC_KEY, "size", *aligned.column_names],
    )


def _summarize_set(tokens: np.ndarray, counts: np.ndarray) -> dict:
    """Build a ``_SET_SUMMARY_SCHEMA`` row from a set's sorted tokens and their document frequencies."""
    by_rarity = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
    shared_tokens = tokens[by_rarity]
    counts = counts[by_rarity]
    seeds = np.arange(_N_MIN_HASHES, dtype=np.uint64)
    min_hashes = chain_hashes(shared_tokens + seeds[:, None], seeds[:, None]).min(
        axis=1
    )
    # Sets of very different sizes cannot link, so the bucket keys (``marks``) include staggered size classes.
    size_classes = (2 * np.log2(len(tokens)) + seeds / _N_MIN_HASHES).astype(np.uint64)
    return {
        "set": xxh3_128_digest(tokens.tobytes()),
        "tokens": shared_tokens.view(np.int64),
        "least_count": counts[0],
        "n_least": np.count_nonzero(counts == counts[0]),
        "typicality": np.log(counts).sum() / len(tokens),
        "marks": chain_hashes(min_hashes, size_classes).view(np.int64),
    }
