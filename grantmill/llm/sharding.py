"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

1. A document's *leader* is the highest-degree node among itself and its neighbours. Only leaders are seeded with a
   shard label, spaced so that each shard has capacity for their followers.
2. Labels propagate: a document requests the shard with most of its neighbours, if that is more than its own shard has.
3. Moves are granted subject to quotas: into a shard's free capacity, or around a cycle of full shards.
4. This repeats until no move is granted. Unlinked documents then fill the remaining capacity.

Once every document is labelled, each iteration strictly reduces the edge cut, so the algorithm always converges.
Only one count per pair of shards is collected to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from grantmill.llm.corpus import store, store_and_count, select_texts, workspace
from grantmill.operators.joins import (
    left_join,
    anti_join,
    semi_join,
    with_match_flag,
    match,
)
from grantmill.operators.ordering import with_row_number, with_running_totals
from grantmill.sources.scratch import release

Route = tuple[int, int]

# Sentinel label for a document that is not yet assigned to a shard.
_OUTSIDE = -1


def shard_by_links(docs: DataFrame, links: DataFrame, n_shards: int = 16) -> DataFrame:
    """Assign each ``doc_id`` a zero-based ``shard`` and ``slot`` within it, keeping the edge cut small.

    ``links`` has the columns ``source`` and ``target`` and is treated as undirected. Shard sizes differ by at most
    one document, so a connected component larger than a shard is split. On convergence, no document can reduce
    the edge cut by swapping with an unlinked one.

    Rows with the same ``doc_id`` count as one document. Duplicate links count once; self-loops and links to null or
    unknown ids are ignored. Ties are broken by hash and ``doc_id``, so the result is deterministic.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    with workspace(docs.sparkSession) as result:
        nodes, n_nodes = store_and_count(
            docs.select(col("doc_id").cast("long")).dropna().distinct()
        )
        propagation = _LabelPropagation(
            store(_symmetrize_edges(links, nodes)), _even_shard_sizes(n_nodes, n_shards)
        )
        propagation.label_followers()
        while propagation.step():
            pass
        labels = propagation.labels.select("doc_id", "shard")
        unlinked = _assign_shards_by_capacity(
            anti_join(nodes, labels, ["doc_id"]),
            [xxhash64("doc_id"), "doc_id"],
            propagation.room,
        )
        numbered = with_row_number(
            labels.unionByName(unlinked), ["shard"], ["doc_id"], "place"
        )
        return result(numbered.selectExpr("doc_id", "shard", "place - 1 AS slot"))


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return a link from each duplicate document to the smallest ``doc_id`` with identical text."""
    with workspace(docs.sparkSession) as result:
        digests = store(
            select_texts(docs).selectExpr(
                "doc_id AS source", "unhex(sha2(text, 256)) AS digest"
            )
        )
        canonical = (
            digests.groupBy("digest")
            .agg(F.min("source").alias("target"), count("*").alias("n"))
            .where("n > 1")
        )
        return result(
            match(digests, canonical, ["digest"])
            .where("source != target")
            .select("source", "target")
        )


def compute_move_quotas(
    request_counts: Mapping[Route, int], free_capacity: Sequence[int]
) -> tuple[dict[Route, int], list[int]]:
    """Return how many requested moves are granted on each route, and each shard's remaining capacity.

    Requests are traversed as a directed graph of shards. A cycle is granted as many moves as its bottleneck route
    requests. A path that reaches a dead end is further limited by the free capacity of its last shard.
    """
    pending = defaultdict(dict)
    quotas = Counter()
    free = Counter(dict(enumerate(free_capacity)))
    for (shard, target), n_requests in sorted(request_counts.items()):
        pending[shard][target] = n_requests
    for start in list(pending):
        while pending[start]:
            path_index, end = {}, start
            while pending[end] and end not in path_index:
                path_index[end] = len(path_index)
                end = next(iter(pending[end]))
            path = [*path_index, end][path_index.get(end, 0) :]
            n_moves = min(pending[shard][target] for shard, target in pairwise(path))
            if end not in path_index and not (n_moves := min(n_moves, free[end])):
                del pending[path[-2]][end]
                continue
            free[end] -= n_moves
            free[path[0]] += n_moves
            for shard, target in pairwise(path):
                quotas[shard, target] += n_moves
                pending[shard][target] -= n_moves
                if not pending[shard][target]:
                    del pending[shard][target]
    return dict(quotas), [free[shard] for shard in range(len(free_capacity))]


class _LabelPropagation:
    """State of balanced label propagation.

    ``labels`` is the materialized assignment of the linked documents (``doc_id``, ``leader``, ``shard``), and
    ``room`` is each shard's free capacity.
    """

    def __init__(self, edges: DataFrame, capacities: Sequence[int]):
        self.edges, self.capacities = edges, capacities
        linked_docs, self.n_linked = store_and_count(_with_leaders(edges))
        group_totals = with_running_totals(
            linked_docs.groupBy("leader").count(),
            [],
            ["leader.doc_id"],
            {"n": col("count")},
        )
        shard = _bucket_for_position(
            expr("running_n - count div 2"),
            _even_shard_sizes(self.n_linked, len(capacities)),
        )
        seeded = left_join(
            linked_docs,
            group_totals.select("leader.doc_id", shard.alias("shard")),
            ["doc_id"],
        )
        self.labels = store(seeded.fillna({"shard": _OUTSIDE}))
        self.room = self._counted_room()

    def label_followers(self) -> None:
        """Run the first iteration, for unlabelled documents only. Rejected ones go to shards with free capacity."""
        self._move(self._wishes(self.labels.where(col("shard") == _OUTSIDE)))
        if sum(self.capacities) - sum(self.room) < self.n_linked:
            rejected = _assign_shards_by_capacity(
                self.labels.where(col("shard") == _OUTSIDE),
                ["leader", "doc_id"],
                self.room,
            )
            self._relabel(
                self.labels.where(col("shard") != _OUTSIDE).unionByName(rejected)
            )
            self.room = self._counted_room()

    def step(self) -> bool:
        """Apply the granted moves that reduce the edge cut, and return whether any document moved."""
        candidates = self._wishes(self.labels)
        if not compute_move_quotas(_count_requests_by_route(candidates), self.room)[0]:
            return False
        requests = store(_drop_conflicting_moves(candidates, self.edges))
        release(candidates)
        return self._move(requests)

    def _wishes(self, nodes: DataFrame) -> DataFrame:
        """Materialize the ``nodes`` that gain by moving, with their best ``target``, preferring non-full shards."""
        neighbours = self.labels.where(col("shard") != _OUTSIDE).selectExpr(
            "doc_id AS neighbour", "shard AS target"
        )
        votes = (
            match(self.edges, neighbours, ["neighbour"])
            .groupBy("doc_id", "target")
            .agg(count("*").alias("n"))
        )
        has_capacity = lit([n_free > 0 for n_free in self.room])[col("target")]
        # Break ties by hashing the leader, so that its followers pick the same one of several equally good shards.
        option = struct(
            "n",
            xxhash64("leader.doc_id", "target").alias("lot"),
            "target",
            has_capacity.alias("has_room"),
        )
        best_options = (
            match(votes, nodes, ["doc_id"])
            .groupBy("doc_id", "leader", "shard")
            .agg(
                F.max(option).alias("best"),
                F.max(when(has_capacity, option)).alias("open"),
                F.sum(when(col("target") == col("shard"), col("n")).otherwise(0)).alias(
                    "at_home"
                ),
            )
        )
        candidates = best_options.withColumn(
            "best", expr("if(open.n > at_home, open, best)")
        ).where("best.n > at_home")
        # For equal gains, rank smaller groups first and keep each contiguous, so that a full shard splits few of them.
        priority = "struct(best.has_room, best.n - at_home AS gain, -leader.degree AS smallness, best.lot, doc_id) AS claim"
        return store(candidates.selectExpr("doc_id", "shard", "best.target", priority))

    def _move(self, requests: DataFrame) -> bool:
        request_counts = _count_requests_by_route(requests)
        quotas, self.room = compute_move_quotas(request_counts, self.room)
        if quotas:
            moves = (
                requests
                if quotas == request_counts
                else _filter_within_quotas(requests, quotas)
            )
            with_targets = left_join(
                self.labels, moves.select("doc_id", "target"), ["doc_id"]
            )
            self._relabel(
                with_targets.selectExpr(
                    "doc_id", "leader", "coalesce(target, shard) AS shard"
                )
            )
        release(requests)
        return bool(quotas)

    def _relabel(self, labels: DataFrame) -> None:
        self.labels, previous = store(labels), self.labels
        release(previous)

    def _counted_room(self) -> list[int]:
        loads = dict(self.labels.groupBy("shard").count().collect())
        return [
            capacity - loads.get(shard, 0)
            for shard, capacity in enumerate(self.capacities)
        ]


def _even_shard_sizes(total: int, n_shards: int) -> list[int]:
    return [len(range(shard, total, n_shards)) for shard in range(n_shards)]


def _bucket_for_position(position: Column, sizes: Sequence[int]) -> Column:
    """Return the index of the bucket containing the one-based ``position``, given consecutive bucket ``sizes``."""
    return size(F.filter(lit(list(accumulate(sizes))), lambda end: end < position))


def _assign_shards_by_capacity(
    df: DataFrame, order_by: Sequence[Column | str], free_capacity: Sequence[int]
) -> DataFrame:
    """Assign each row a ``shard`` in ``order_by`` order, filling the shards with the most free capacity first."""
    shards = sorted(range(len(free_capacity)), key=lambda shard: -free_capacity[shard])
    bucket = _bucket_for_position(
        col("place"), [free_capacity[shard] for shard in shards]
    )
    return (
        with_row_number(df, [], order_by, "place")
        .withColumn("shard", lit(shards)[bucket])
        .drop("place")
    )


def _symmetrize_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    valid_links = links.selectExpr(
        "bigint(source) AS source", "bigint(target) AS target"
    ).where("source != target")
    for endpoint in ("source", "target"):
        valid_links = semi_join(valid_links, nodes.toDF(endpoint), [endpoint])
    both_directions = "struct(source AS doc_id, target AS neighbour), struct(target AS doc_id, source AS neighbour)"
    return valid_links.selectExpr(f"inline(array({both_directions}))").distinct()


def _with_leaders(edges: DataFrame) -> DataFrame:
    """Return each linked document with its ``leader``, a struct of ``degree`` and ``doc_id``.

    A document that leads any other is its own leader.
    """
    degrees = edges.groupBy("doc_id").agg(
        struct(count("*").alias("degree"), "doc_id").alias("own")
    )
    neighbour_degrees = match(
        edges, degrees.toDF("neighbour", "near"), ["neighbour"]
    ).drop("neighbour")
    grouped = neighbour_degrees.unionByName(degrees, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    leaders = store(
        grouped.agg(
            F.max("own").alias("own"), F.max(coalesce("near", "own")).alias("leader")
        )
    )
    flagged = with_match_flag(
        leaders, leaders.select("leader.doc_id"), ["doc_id"], "leads"
    )
    return flagged.selectExpr("doc_id", "if(leads, own, leader) AS leader")


def _count_requests_by_route(requests: DataFrame) -> dict[Route, int]:
    return {
        (shard, target): n
        for shard, target, n in requests.groupBy("shard", "target").count().collect()
    }


def _drop_conflicting_moves(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the candidate moves that can be applied together without reducing any move's expected gain.

    A conflict arises only when a document moves to a shard that its neighbour is leaving. The move with the lower
    priority (``claim``) is deferred.
    """
    incoming = match(edges, candidates.select("doc_id", "target", "claim"), ["doc_id"])
    outgoing = candidates.selectExpr(
        "doc_id AS neighbour", "shard AS target", "claim AS rival"
    )
    deferred = match(incoming, outgoing, ["neighbour", "target"]).selectExpr(
        "if(claim < rival, doc_id, neighbour) AS doc_id"
    )
    return anti_join(candidates, deferred.distinct(), ["doc_id"])


def _filter_within_quotas(
    requests: DataFrame, quotas: Mapping[Route, int]
) -> DataFrame:
    rows = [(*route, quota) for route, quota in quotas.items()]
    quotas_df = requests.sparkSession.createDataFrame(
        rows, "shard int, target int, quota long"
    )
    ranked = with_row_number(requests, ["shard", "target"], [desc("claim")], "place")
    return match(ranked, quotas_df, ["shard", "target"]).where("place <= quota")
