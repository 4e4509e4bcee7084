"""Co-star and collaboration graphs.

The co-star graph links two performers who appear in one film's cast.
Writing those links out would emit every pair of a cast, which grows with
the square of the largest cast.  The jobs here never do: they work on the
bipartite person-film membership table, where a co-star step is person ->
film -> person and every aggregate has a map-side partial step.

* connected components: smallest ids spread through films, and paths to them are halved;
* distances: breadth-first search, one film hop per round;
* PageRank: the weight of a link (films shared) factors through films, so
  each round pushes rank person -> film -> person.

Triangles need links, but only between people with different films: all
people with the same films are one node, however many they are.

Iterative jobs materialise their input graph once and cut their lineage
every round with ``checkpoint()`` into the session's checkpoint folder, so
rounds never re-parse the raw cast lists and a lost executor recomputes one
round only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.functions import nested
from filmlens.operators.catalog import credit_row_is_valid
from filmlens.operators.lineage import cut_lineage
from filmlens.operators.ordering import number_in_order

DAMPING = 0.85
MAX_ROUNDS = 200

# Rows of the membership table in a partition while ranks are worked out.
PARTITION_ROWS = 500_000

# Links between co-stars that one task looks at to find triangles, and the least number of such tasks.
BLOCK_LINKS = 1 << 20
LEAST_BLOCKS = 32


def cast_membership(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct (film_id, person_id) of the cast lists of valid credits rows.

    Only films of the films table count; cast entries without an id are
    ignored and a person cast twice in one film counts once.
    """
    cast = nested.parse_json_list("cast", nested.CAST)
    rows = (
        credits.where(credit_row_is_valid())
        .select(F.col("movie_id").alias("film_id"), F.explode(cast).alias("c"))
        .select("film_id", F.col("c.id").alias("person_id"))
        .where(F.col("person_id").isNotNull())
    )
    return rows.join(films.select(F.col("id").alias("film_id")), "film_id", "left_semi").distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's result and drop its lineage."""
    return cut_lineage(df)


def connected_components(membership: DataFrame) -> DataFrame:
    """(person_id, component): the smallest person id of each co-star component.

    Every person points to a smaller id of its component, or to itself.  Each
    round a film offers the smallest pointer of its cast to the cast and to
    those they point to, and then everyone follows the pointer of whom they
    point to.  Paths halve in this way, so a chain of n films settles in about
    log n rounds.
    """
    membership = _cut(membership)
    labels = _cut(membership.select("person_id").distinct().withColumn("component", F.col("person_id")))
    while True:
        cast = membership.join(labels, "person_id")
        smallest = cast.groupBy("film_id").agg(F.min("component").alias("offer"))
        # Only pointers that get smaller are sent on.
        offers = (
            cast.join(smallest, "film_id")
            .where(F.col("offer") < F.col("component"))
            .select(F.explode(F.array("person_id", "component")).alias("person_id"), "offer")
            .groupBy("person_id")
            .agg(F.min("offer").alias("offer"))
        )
        moved = labels.join(offers, "person_id", "left").select(
            "person_id", F.least("component", "offer").alias("component"), F.col("offer").isNotNull().alias("_moved")
        )
        # Whoever points to itself has nothing to pass on, which leaves out the busiest targets.
        passed = moved.where(F.col("component") < F.col("person_id")).select(
            F.col("person_id").alias("component"), F.col("component").alias("next")
        )
        followed = moved.join(passed, "component", "left")
        updated = _cut(followed.select("person_id", F.coalesce("next", "component").alias("component"), "_moved"))
        labels = updated.drop("_moved")
        if updated.where("_moved").isEmpty():
            return labels


def distances(membership: DataFrame, source: int) -> DataFrame:
    """(person_id, hops): fewest co-star links from ``source`` to every reachable person."""
    membership = _cut(membership)
    reached = _cut(
        membership.where(F.col("person_id") == source).select("person_id").distinct().withColumn("hops", F.lit(0))
    )
    frontier = reached
    seen_films = _cut(membership.where(F.lit(False)).select("film_id"))
    for hops in count(1):
        films = (
            membership.join(frontier.select("person_id"), "person_id", "left_semi")
            .select("film_id")
            .distinct()
            .join(seen_films, "film_id", "left_anti")
        )
        films = _cut(films)
        if films.isEmpty():
            break
        seen_films = _cut(seen_films.unionByName(films))
        frontier = _cut(
            membership.join(films, "film_id", "left_semi")
            .select("person_id")
            .distinct()
            .join(reached.select("person_id"), "person_id", "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        if frontier.isEmpty():
            break
        reached = _cut(reached.unionByName(frontier))
    return reached.select("person_id", F.col("hops").cast("int").alias("hops"))


@contextmanager
def _dealt_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Cut tables stay dealt by their key, so that rounds can join them without another shuffle.

    Adaptive plans forget how their result is dealt, so the number of
    partitions is set here, by the number of rows.
    """
    parts = max(spark.sparkContext.defaultParallelism, rows // PARTITION_ROWS + 1)
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(parts)}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _dealt(df: DataFrame, key: str) -> DataFrame:
    return _cut(df.repartition(key).sortWithinPartitions(key)).hint("merge")


def _pagerank_round(by_person: DataFrame, by_film: DataFrame, ranks: DataFrame, n: int, damping: float, dangling: float) -> DataFrame:
    shares = ranks.select(
        "person_id",
        F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).otherwise(F.lit(0.0)).alias("share"),
    )
    film_totals = by_person.join(shares, "person_id").groupBy("film_id").agg(F.sum("share").alias("total"))
    inflow = by_film.join(film_totals, "film_id").groupBy("person_id").agg(F.sum("total").alias("pulled"))
    own = F.when(F.col("weight") > 0, F.col("rank") / F.col("weight") * F.col("films")).otherwise(F.lit(0.0))
    pulled = F.coalesce("pulled", F.lit(0.0)) - own
    return ranks.join(inflow.hint("merge"), "person_id", "left").select(
        "person_id",
        "weight",
        "films",
        (F.lit((1.0 - damping) / n) + F.lit(damping) * (pulled + F.lit(dangling / n))).alias("rank"),
        F.col("rank").alias("_previous"),
    )


def pagerank(
    membership: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-6,
    max_rounds: int = MAX_ROUNDS,
    rounds_per_check: int = 5,
) -> DataFrame:
    """(person_id, rank): PageRank of the co-star graph weighted by films shared.

    A person's out-weight is the sum over its films of (cast size - 1).  Rank
    r(u) spreads as share(u) = r(u) / weight(u) to every co-star once per
    shared film, which equals pushing share(u) into each film and pulling a
    film's total back to its cast minus the person's own share.  Persons with
    no co-star spread their rank uniformly.  They receive nothing but the
    uniform part, so they all hold the same rank and their total mass D
    follows D' = m ((1 - d) / N + d D / N) for m such persons; it is tracked
    on the driver as one number, and rounds need no global aggregate.

    Every ``rounds_per_check`` rounds the largest relative change of the
    last round is checked; the error left
    when it is below ``tolerance`` is at most tolerance x d / (1 - d).

    The membership table is dealt by person and by film once.  A round only
    shuffles the shares that go to films and the totals that come back.
    """
    membership = _cut(membership)
    with _dealt_once(membership.sparkSession, membership.count()):
        by_person, by_film = _dealt(membership, "person_id"), _dealt(membership, "film_id")
        sizes = by_film.groupBy("film_id").agg(F.count(F.lit(1)).alias("size"))
        nodes = (
            by_film.join(sizes, "film_id")
            .groupBy("person_id")
            .agg(F.sum(F.col("size") - 1).alias("weight"), F.count(F.lit(1)).alias("films"))
        )
        nodes = _cut(nodes.sortWithinPartitions("person_id"))
        n = nodes.count()
        m = nodes.where(F.col("weight") == 0).count()
        ranks = _cut(nodes.select("person_id", "weight", "films", F.lit(1.0 / max(n, 1)).alias("rank")))
        dangling = m / max(n, 1)
        done = 0
        while n and done < max_rounds:
            for _ in range(rounds_per_check):
                # Each round reads the previous ranks twice, so they are cut
                # every round to keep the plan from doubling.
                ranks = _cut(_pagerank_round(by_person, by_film, ranks.drop("_previous"), n, damping, dangling))
                dangling = m * ((1.0 - damping) / n + damping * dangling / n)
                done += 1
            change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("_previous")) / F.col("_previous"))).first()[0]
            if change is None or change < tolerance:
                break
        else:
            if n:
                raise RuntimeError(f"ranks still change by {change} after {done} rounds")
    return ranks.select("person_id", "rank")


FIGURES = "place int, others bigint, within bigint, between bigint"


def _block_figures(block: pa.Table) -> pa.Table:
    """What the links of one block add to the figures of the groups they touch.

    Each row holds a group, all groups ``ahead`` that it is linked to, and
    those of them whose link is counted in this block (``own``).  The third
    corner of a triangle is ahead of both ends of a link.
    """
    block = block.combine_chunks()
    place, n = (block[c].to_numpy() for c in ("place", "n"))
    ahead, sizes, own = (pa.concat_arrays(block[c].chunks) for c in ("ahead", "sizes", "own"))
    ends, own_ends = (np.cumsum(lists.value_lengths().to_numpy()) for lists in (ahead, own))
    groups, index = np.unique(np.concatenate([place, ahead.flatten().to_numpy()]), return_inverse=True)
    rows, near = index[: len(place)], index[len(place) :].astype(np.int32)
    sizes, own = sizes.flatten().to_numpy().astype(np.int64), np.searchsorted(groups, own.flatten().to_numpy())
    start, end = np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64)
    start[rows], end[rows] = np.r_[0, ends[:-1]], ends
    others, within, between = np.zeros((3, len(groups)), np.int64)
    spot = np.zeros(len(groups), np.int32)  # where a group stands in the current list, from 1
    for g, members, first, last in zip(rows, n.astype(np.int64), np.r_[0, own_ends[:-1]], own_ends):
        if first == last:
            continue
        mine, weights, linked = near[start[g] : end[g]], sizes[start[g] : end[g]], own[first:last]
        spot[mine] = np.arange(1, len(mine) + 1)
        m = weights[spot[linked] - 1]
        others[g] += m.sum()
        within[g] += (m * (m - 1) // 2).sum()
        others[linked] += members
        within[linked] += members * (members - 1) // 2
        lengths = end[linked] - start[linked]
        linked, m, lengths = linked[lengths > 0], m[lengths > 0], lengths[lengths > 0]
        if len(linked):
            met = spot[np.concatenate([near[a:b] for a, b in zip(start[linked].tolist(), end[linked].tolist())])]
            third = np.add.reduceat(np.r_[0, weights][met], np.cumsum(lengths) - lengths)
            between[g] += (m * third).sum()
            between[linked] += members * third
            between[mine] += members * np.bincount(met, np.repeat(m, lengths), len(mine) + 1)[1:].astype(np.int64)
        spot[mine] = 0
    some = (others > 0) | (between > 0)
    return pa.table({"place": groups[some], "others": others[some], "within": within[some], "between": between[some]})


def triangles(membership: DataFrame) -> DataFrame:
    """(person_id, degree, triangles): distinct co-stars, and pairs of them that are co-stars too.

    People with the same films have the same co-stars, so they are one group
    with a number of members.  Links between groups point to the one with more
    co-stars, so no group has a long list of links.  Films are dealt over
    blocks, and a link is counted in the block of one film that it comes from.
    A group's list goes once to each block with a film of that group.  Pairs
    of links are only looked at inside a block and never shuffled.
    """
    films = F.sort_array(F.collect_list("film_id"))
    people = _cut(membership.groupBy("person_id").agg(films.alias("films")))
    groups = people.groupBy("films").agg(F.min("person_id").alias("g"), F.count(F.lit(1)).cast("int").alias("n"))
    casts = groups.select("g", F.explode("films").alias("film"))
    sizes = casts.groupBy("film").agg((F.count(F.lit(1)) - 1).alias("near"))
    busy = casts.join(sizes, "film").groupBy("g").agg(F.sum("near").alias("near"))
    groups = number_in_order(groups.join(busy, "g"), [F.col("near"), F.col("g")], "place")
    groups = _cut(groups.select("place", "n", "films", "near"))
    blocks = (groups.agg(F.sum("near")).first()[0] or 0) // 2 // BLOCK_LINKS + LEAST_BLOCKS

    def block(film: Column) -> Column:
        return F.pmod(F.xxhash64(film), F.lit(blocks)).cast("int")

    cast = groups.select("place", F.explode("films").alias("film"))
    other = groups.select(F.col("place").alias("to"), F.col("n").alias("size"), F.explode("films").alias("film"))
    links = cast.join(other, "film").where("place < to").select("place", "to", "size", "film").repartition("place")
    links = links.groupBy("place", "to", "size").agg(block(F.min("film")).alias("block"))
    lists = links.groupBy("place").agg(F.collect_list(F.struct("to", "size", "block")).alias("links"))
    homes = groups.select("place", "n", F.array_distinct(F.transform("films", block)).alias("blocks"))
    dealt = lists.join(homes, "place").select(
        "place", "n", F.col("links.to").alias("ahead"), F.col("links.size").alias("sizes"), "links", F.explode("blocks").alias("block")
    )
    own = F.filter("links", lambda link: link["block"] == F.col("block"))["to"]
    figures = dealt.select("block", "place", "n", "ahead", "sizes", own.alias("own")).groupBy("block").applyInArrow(_block_figures, FIGURES)
    figures = figures.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("others", "within", "between")])
    figures = groups.join(figures, "place", "left").fillna(0, ["others", "within", "between"]).select(
        "films",
        F.expr("n - 1 + others").alias("degree"),
        F.expr("(n - 1L) * (n - 2) div 2 + (n - 1) * others + within + between").alias("triangles"),
    )
    return people.join(figures, "films").select("person_id", "degree", "triangles")


def weighted_edges(counts: DataFrame) -> DataFrame:
    """Undirected (src, dst, weight) edges of the director-actor collaboration graph."""
    known = counts.where(
        F.col("director_name").isNotNull() & F.col("actor_name").isNotNull() & (F.col("counts") > 0)
    ).where(F.col("director_name") != F.col("actor_name"))
    forward = known.select(F.col("director_name").alias("src"), F.col("actor_name").alias("dst"), F.col("counts").alias("w"))
    backward = known.select(F.col("actor_name").alias("src"), F.col("director_name").alias("dst"), F.col("counts").alias("w"))
    return forward.unionByName(backward).groupBy("src", "dst").agg(F.sum("w").alias("weight"))


def label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """(name, community, community_size) by weighted label propagation, until no node would change.

    Every node starts in its own community; each round it adopts the label
    carrying the greatest total edge weight among its neighbours (ties to the
    smallest label).  The choice is one aggregate, min of (-weight, label),
    so a hub with many partners never gathers its neighbourhood in one task.

    Neighbours that move at once can chase each other for ever.  After
    ``rounds`` rounds, of two neighbours only one moves at a time.  Each move
    then adds to the weight inside the communities, so the search must end.

    Both sides of the joins grow with the graph, so they are merge joins: a
    broadcast would gather the labels on the driver in every round.
    """
    # A node also votes for its own label, as strongly as its closest partner.
    # Otherwise two partners would swap labels in every round.
    own = edges.groupBy("src").agg(F.max("weight").alias("weight")).select("src", F.col("src").alias("dst"), "weight")
    edges = _cut(edges.unionByName(own))
    labels = _cut(edges.select(F.col("src").alias("name")).distinct().withColumn("label", F.col("name")))
    for step in count():
        votes = (
            edges.join(labels.withColumnRenamed("name", "dst").hint("merge"), "dst")
            .groupBy("src", "label")
            .agg(F.sum("weight").alias("w"))
        )
        best = votes.groupBy("src").agg(F.min(F.struct(F.negative("w").alias("nw"), F.col("label").alias("label"))).alias("b"))
        movers = labels.join(best.withColumnRenamed("src", "name").hint("merge"), "name").where(F.col("b.label") != F.col("label"))
        movers = _cut(movers.select("name", F.col("b.label").alias("next"), F.xxhash64("name", F.lit(step)).alias("turn")))
        if movers.isEmpty():
            break
        if step >= rounds:
            order = F.struct("turn", "name")
            near = edges.where("src <> dst").join(movers.select(F.col("name").alias("dst"), order.alias("order")).hint("merge"), "dst")
            near = near.groupBy(F.col("src").alias("name")).agg(F.max("order").alias("before"))
            movers = movers.join(near.hint("merge"), "name", "left").where(F.col("before").isNull() | (order > F.col("before")))
        labels = _cut(labels.join(movers.hint("merge"), "name", "left").select("name", F.coalesce("next", "label").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes.hint("merge"), "label").select("name", F.col("label").alias("community"), "community_size")
