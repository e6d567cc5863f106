"""Graph iterations over a two-sided membership table (people on titles).

Two people are linked when they share a title. The person-to-person graph is
never built: a title with n people would give n*(n-1)/2 links. Distances go
person -> title -> person over the membership rows; groups of linked people
need only one link from each member of a title to its smallest member.

Each iteration's state is written to the session's shared checkpoint
folder, which cuts the growing lineage and lets a lost executor's share be
re-read instead of recomputed from the first iteration. Join strategies and
the splitting of heavy keys are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.parquet import stored, stored_by


def _freeze(df: DataFrame) -> DataFrame:
    """``df`` as Parquet files, which are a fraction of the size of a checkpoint."""
    return stored(df, "graph")


def bfs_distances(members: DataFrame, source: str, node: str = "nconst", group: str = "tconst",
                  max_steps: int | None = None) -> DataFrame:
    """Fewest shared-group steps from ``source`` to every reachable node.

    ``members`` holds (group, node) rows. A frontier of nodes found at
    distance d reaches its groups not seen before, and those groups' nodes
    not seen before are at distance d + 1. Every node and group is expanded
    once."""
    spark = members.sparkSession
    edges = _freeze(members.select(group, node).where(F.col(group).isNotNull() & F.col(node).isNotNull())
                    .distinct())
    seen_nodes = _freeze(spark.createDataFrame([(source, 0)], f"{node} string, distance int"))
    seen_groups = spark.createDataFrame([], f"{group} string")
    frontier = seen_nodes.select(node)
    distance = 0
    while max_steps is None or distance < max_steps:
        new_groups = _freeze(edges.join(frontier, node, "left_semi").select(group).distinct()
                             .join(seen_groups, group, "left_anti"))
        if new_groups.isEmpty():
            break
        distance += 1
        frontier = _freeze(edges.join(new_groups, group, "left_semi").select(node).distinct()
                           .join(seen_nodes.select(node), node, "left_anti"))
        if frontier.isEmpty():
            break
        # each round's finds are already written, so the visited sets are
        # unions of those scans and nothing is rewritten
        seen_groups = seen_groups.unionByName(new_groups)
        seen_nodes = seen_nodes.unionByName(frontier.withColumn("distance", F.lit(distance)))
    return seen_nodes


def link_components(links: DataFrame, on_round=None) -> DataFrame:
    """Smallest connected value per value: ``links`` holds undirected links as
    columns a and b; the result holds node and label for every value that
    occurs in a link.

    Alternates two steps. The large-star step links every larger neighbour of
    a node to the node's smallest neighbour; the small-star step does so for
    the smaller neighbours and the node itself. Both keep what is connected
    connected and pull nodes towards the smallest one, so long chains shrink
    by a factor each round. When nothing changes, every node is linked to the
    smallest value of its component. ``on_round`` is called after each round
    with its number."""
    proper = links.where(F.col("a") != F.col("b"))
    edges = _freeze(proper.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone = links.where(F.col("a") == F.col("b")).select(F.col("a").alias("node")).distinct()
    state, rounds = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b")
            .where(F.col("a") != F.col("b")).distinct())
        edges = _freeze(small)
        rounds += 1
        if on_round:
            on_round(rounds)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        roots.select("node", F.col("node").alias("label")))
    return named.unionByName(alone.join(named, "node", "left_anti").select("node", F.col("node").alias("label")))


def connected_components(members: DataFrame, node: str = "nconst", group: str = "tconst") -> DataFrame:
    """Label every node with the smallest node id connected to it through
    shared groups, with the component's size. Each group contributes one link
    per member, to its smallest member."""
    edges = _freeze(members.select(group, node).where(F.col(group).isNotNull() & F.col(node).isNotNull())
                    .distinct())
    smallest = edges.groupBy(group).agg(F.min(node).alias("b"))
    labels = link_components(edges.join(smallest, group).select(F.col(node).alias("a"), "b"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias(node), F.col("label").alias("component_id"),
                                              "component_size")


def influence_scores(members: DataFrame, node: str = "nconst", group: str = "tconst", passed_on: float = 0.85,
                     tolerance: float = 0.01) -> DataFrame:
    """How central each node is: the node, its ``groups`` and a ``score``. All
    scores sum to 1.

    A node shares its score equally among its groups, and a group shares what it
    gets equally among its nodes. A score is ``passed_on`` times what the node
    receives, plus an equal part of the rest. Each score is within ``tolerance``
    of the exact solution, as a share of it.

    Plain repetition closes in on the solution by ``passed_on`` a round. Rounds
    here combine the last two states with Chebyshev's weights, which more than
    halves the distance each time: the exchange is symmetric and never negative,
    so its eigenvalues lie between 0 and ``passed_on``. What bounds the error is
    the score per group: one exchange only averages it, so a difference shrinks
    by ``passed_on`` everywhere.

    The memberships are written twice, hashed on the node and on the group, with
    numbers in place of ids. So a round shuffles two numbers for each membership
    on the way to the group and on the way back, and nothing else."""
    edges = stored(members.select(F.col(node).alias("node"), F.col(group).alias("group")).dropna().distinct(), "memberships")

    def numbered(side: str, count: str) -> DataFrame:
        counted = edges.groupBy(side).agg(F.count(F.lit(1)).alias(count))
        return stored(counted.withColumn(f"{side}_no", F.monotonically_increasing_id()), f"numbered-{side}s")

    people, places = numbered("node", "groups"), numbered("group", "size")
    nodes = people.count()
    if not nodes:
        return people.select(F.col("node").alias(node), "groups", F.lit(0.0).alias("score"))
    pairs = edges.join(people, "node").join(places, "group").select("node_no", "group_no", "size")
    by_node = stored_by(pairs, "node_no", "memberships-by-node")
    by_group = stored_by(by_node.select("node_no", "group_no"), "group_no", "memberships-by-group")
    start = F.lit(1 / nodes)
    state = stored_by(people.select("node_no", "groups", start.alias("score"), start.alias("before")), "node_no", "influence")
    centre = 2 / (2 - passed_on)
    spread, weight = passed_on / (2 - passed_on), 1.0
    while True:
        offers = by_node.join(state, "node_no").select("group_no", (F.col("score") / F.col("groups") / F.col("size")).alias("share"))
        shares = offers.groupBy("group_no").agg(F.sum("share").alias("share"))
        received = by_group.join(shares, "group_no").groupBy("node_no").agg(
            ((1 - passed_on) / nodes + passed_on * F.sum("share")).alias("next"))
        state = stored_by(state.join(received, "node_no"), "node_no", "influence")
        change, least = state.agg(F.max(F.abs(F.col("next") - F.col("score")) / F.col("groups")),
                                  F.min(F.col("next") / F.col("groups"))).first()
        error = change * passed_on / (1 - passed_on)
        if error <= tolerance * (least - error):
            return people.select(F.col("node").alias(node), "node_no", "groups").join(
                state.select("node_no", F.col("next").alias("score")), "node_no").drop("node_no")
        step = centre * (F.col("next") - F.col("score")) + F.col("score")
        state = state.select("node_no", "groups", (weight * step + (1 - weight) * F.col("before")).alias("score"),
                             F.col("score").alias("before"))
        weight = 1 / (1 - spread ** 2 / 2) if weight == 1 else 1 / (1 - spread ** 2 * weight / 4)
