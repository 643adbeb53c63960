from collections import defaultdict, deque

import pytest

from tests.oracle import duckdb_rows
from tripweave.operators import graph
from tripweave.operators.graph import connected_components, pagerank, shortest_hops
from tripweave.plans import network
from tripweave.plans.mart_sql import CLEAN_TABLES_CTE

ROUTES = CLEAN_TABLES_CTE + """
SELECT DISTINCT origin, destination FROM s
WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> '' AND destination <> '' AND origin <> destination
"""


def bfs_all_pairs(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for start in list(adj):
        seen = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for nxt in adj[node]:
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        for node, d in seen.items():
            if node != start:
                out[(start, node)] = d
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reachability_equals_breadth_first_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, edges = duckdb_rows(ROUTES, data_dir)
    got = {(r[0], r[1]): r[2] for r in network.route_reachability_query(spark, data_dir).collect()}
    assert got == bfs_all_pairs(edges)


def test_shortest_hops_on_a_chain_with_a_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d")], "src string, dst string")
    got = {(r["src"], r["dst"]): r["hops"] for r in shortest_hops(edges).collect()}
    assert got[("a", "d")] == 3 and got[("b", "a")] == 2
    assert ("d", "a") not in got and ("a", "a") not in got


def power_iteration(weighted):
    nodes = sorted({a for a, _ in weighted} | {b for _, b in weighted})
    n = len(nodes)
    out = defaultdict(float)
    for (a, _), w in weighted.items():
        out[a] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        sink = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * sink / n for v in nodes}
        for (a, b), w in weighted.items():
            new[b] += 0.85 * rank[a] * w / out[a]
        rank = new
    return rank


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_airport_rank_is_the_fixed_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duckdb_rows(
        CLEAN_TABLES_CTE
        + "SELECT origin, destination, count(*) FROM b WHERE origin IS NOT NULL AND destination IS NOT NULL "
        "AND origin <> '' AND destination <> '' AND origin <> destination GROUP BY ALL",
        data_dir,
    )
    expected = power_iteration({(a, b): float(n) for a, b, n in rows})
    got = {r["airport_code"]: r["rank"] for r in network.airport_rank_query(spark, data_dir).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, value in expected.items():
        assert abs(got[node] - value) <= 1e-6 * value


def test_pagerank_spreads_sink_mass(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0)], "src string, dst string, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(edges).collect()}
    expected = power_iteration({("a", "b"): 1.0, ("a", "c"): 3.0, ("b", "c"): 1.0})
    for node in expected:
        assert abs(got[node] - expected[node]) < 1e-9


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for node, grp in pairs:
        by_group[grp].append(node)
    for members in by_group.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    smallest = {}
    for n, c in comp.items():
        smallest[c] = min(smallest.get(c, n), n)
    return {n: smallest[c] for n, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_clusters_equal_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duckdb_rows(CLEAN_TABLES_CTE + "SELECT DISTINCT user_id, session_id FROM s WHERE user_id IS NOT NULL", data_dir)
    nodes = {u for u, _ in rows}
    expected = union_find([(u, g) for u, g in rows if g is not None], nodes)
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in network.user_identity_clusters_query(spark, data_dir).collect()}
    assert {u: c for u, (c, _) in got.items()} == expected
    sizes = defaultdict(int)
    for c in expected.values():
        sizes[c] += 1
    assert all(size == sizes[c] for c, size in got.values())


def test_components_link_through_chains(spark):
    memberships = spark.createDataFrame(
        [("u3", "s1"), ("u2", "s1"), ("u2", "s2"), ("u1", "s2"), ("u9", None), ("u5", "s3")], "node string, grp string"
    )
    got = {r["node"]: r["component"] for r in connected_components(memberships).collect()}
    assert got == {"u1": "u1", "u2": "u1", "u3": "u1", "u9": "u9", "u5": "u5"}


def test_components_of_sorted_chains_take_few_rounds(spark, monkeypatch):
    """Chains whose links join neighbours in order, two of them joined by a group."""
    written = []
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df, *observe: written.append(df.columns) or cut(df, *observe))
    rows = [(f"{chain:02d}-{i + k:03d}", f"{chain}/{i}") for chain in range(4) for i in range(49) for k in (0, 1)]
    rows += [("00-020", "shared"), ("02-030", "shared")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(rows, "node string, grp string")).collect()}
    assert got == union_find(rows, {node for node, _ in rows})
    assert len(written) < 30


def test_clean_searches_are_shuffled_once_for_identity_clusters(spark, sf001):
    """The clusters come from stored tables, not from a second pass over the raw searches."""
    plan = network.user_identity_clusters_query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "passenger_types" not in plan and "request_id" not in plan
