"""Graph jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pytest

from conftest import data_dir, most_rows_shuffled
from filmlens.operators import graph
from filmlens.operators.lineage import cut_lineage
from filmlens.plans import jobs


@pytest.fixture(scope="module")
def membership(spark):
    folder = data_dir("odd")
    return graph.cast_membership(jobs.films(spark, folder), jobs.read_credits(spark, folder))


@pytest.fixture(scope="module")
def casts(membership):
    by_film = collections.defaultdict(set)
    for r in membership.collect():
        by_film[r.film_id].add(r.person_id)
    return by_film


def _neighbours(casts):
    weights = collections.Counter()
    people = set()
    for cast in casts.values():
        people |= cast
        for a, b in itertools.permutations(sorted(cast), 2):
            weights[(a, b)] += 1
    return people, weights


def test_components_match_union_find(membership, casts):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cast in casts.values():
        cast = sorted(cast)
        for p in cast:
            find(p)
        for p in cast[1:]:
            ra, rb = find(cast[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {p: min(members) for members in groups.values() for p in members}
    got = {r.person_id: r.component for r in graph.connected_components(membership).collect()}
    assert got == expected


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    n = 10_000
    chain = [(film, film + i) for film in range(n - 1) for i in (0, 1)]
    cuts = []
    monkeypatch.setattr(graph, "_cut", lambda df: cuts.append(1) or cut_lineage(df))
    found = graph.connected_components(spark.createDataFrame(chain, "film_id long, person_id long"))
    assert found.count() == n and found.where("component <> 0").isEmpty()
    assert len(cuts) < 30

def test_distances_match_breadth_first_search(membership, casts):
    people, weights = _neighbours(casts)
    adjacency = collections.defaultdict(set)
    for a, b in weights:
        adjacency[a].add(b)
    source = min(people)
    expected = {source: 0}
    queue = collections.deque([source])
    while queue:
        u = queue.popleft()
        for v in adjacency[u]:
            if v not in expected:
                expected[v] = expected[u] + 1
                queue.append(v)
    got = {r.person_id: r.hops for r in graph.distances(membership, source).collect()}
    assert got == expected
    assert graph.distances(membership, -12345).count() == 0


def test_pagerank_matches_power_iteration(membership, casts):
    people, weights = _neighbours(casts)
    order = sorted(people)
    index = {p: i for i, p in enumerate(order)}
    n = len(order)
    w = np.zeros((n, n))
    for (a, b), c in weights.items():
        w[index[a], index[b]] = c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) @ w
        new = 0.15 / n + 0.85 * (spread + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    got = {row.person_id: row.rank for row in graph.pagerank(membership).collect()}
    assert set(got) == set(order)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    worst = max(abs(got[p] - r[index[p]]) / r[index[p]] for p in order)
    assert worst < 1e-4


def _check_triangles(membership, casts):
    people, weights = _neighbours(casts)
    near = collections.defaultdict(set)
    for a, b in weights:
        near[a].add(b)
    want = {p: (len(near[p]), sum(len(near[p] & near[q]) for q in near[p]) // 2) for p in people}
    assert {r.person_id: (r.degree, r.triangles) for r in graph.triangles(membership).collect()} == want


def test_triangles_match_brute_force(membership, casts):
    _check_triangles(membership, casts)


def test_triangles_of_small_casts(spark):
    casts = {1: {1, 2, 3}, 2: {3, 4}, 3: {4, 5, 2}, 4: {6}, 5: {7, 8}, 6: set(range(100, 130)) | {1, 7}}
    rows = [(f, p) for f, cast in casts.items() for p in cast]
    _check_triangles(spark.createDataFrame(rows, "film_id long, person_id long"), casts)


def test_a_large_cast_of_people_without_other_films_is_one_group(spark):
    rows = spark.range(100_000).selectExpr("1L AS film_id", "id AS person_id").union(spark.createDataFrame([(2, 0), (2, -1)], "a long, b long"))
    got = {r.person_id: (r.degree, r.triangles) for r in graph.triangles(rows).where("person_id < 2").collect()}
    n = 99_999
    assert got == {-1: (1, 0), 0: (n + 1, n * (n - 1) // 2), 1: (n, n * (n - 1) // 2)}


@pytest.fixture()
def joined_as_large_tables(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_triangles_shuffle_links_but_no_pairs_of_links(spark, monkeypatch, joined_as_large_tables):
    monkeypatch.setattr(graph, "BLOCK_LINKS", 500)
    n = 120
    casts = {0: set(range(n))} | {1 + p: {p, n + p % 7} for p in range(n)}
    rows = spark.createDataFrame([(f, p) for f, cast in casts.items() for p in cast], "film_id long, person_id long")
    _check_triangles(rows, casts)
    assert most_rows_shuffled(graph.triangles(rows)) < n * n


def test_a_round_of_pagerank_shuffles_only_shares_and_totals(spark, monkeypatch, joined_as_large_tables):
    plans = []
    monkeypatch.setattr(graph, "_cut", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut_lineage(df))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    graph.pagerank(spark.range(60).selectExpr("id % 7 AS film_id", "id % 20 AS person_id"))
    assert plans[-1].count("Exchange hashpartitioning") == 2
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_communities_settle(spark):
    random = np.random.default_rng(3)
    counts = [(f"d{a}", f"a{b}", int(w)) for a, b, w in zip(random.integers(0, 40, 300), random.integers(0, 60, 300), random.integers(1, 4, 300))]
    edges = graph.weighted_edges(spark.createDataFrame(counts, "director_name string, actor_name string, counts long"))
    weights = {(r.src, r.dst): r.weight for r in edges.collect()}
    for rounds in (0, 10):
        found = {r.name: r.community for r in graph.label_propagation(edges, rounds).select("name", "community").toPandas().itertuples()}
        for name in found:
            near = collections.Counter({found[name]: max(w for (a, _), w in weights.items() if a == name)})
            for (a, b), w in weights.items():
                if a == name:
                    near[found[b]] += w
            assert found[name] == min(near, key=lambda c: (-near[c], c))


def test_communities_gather_no_table_on_the_driver(spark):
    counts = [(f"d{i % 7}", f"a{i}", 1 + i % 3) for i in range(60)]
    edges = graph.weighted_edges(spark.createDataFrame(counts, "director_name string, actor_name string, counts long"))
    found = graph.label_propagation(edges)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
