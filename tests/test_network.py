"""Graph queries against brute-force answers computed from the same routes."""

from collections import defaultdict, deque

import numpy as np

from aerostat.plans import network
from aerostat.plans.sql_views import with_views
from support import data_folder, duck_rows

FOLDER = "sf0.001"


def _edges(folder, where="TRUE"):
    _, rows = duck_rows(folder, with_views(
        f"SELECT origin, dest, count(*) FROM flights WHERE {where} GROUP BY 1, 2", "flights"))
    return rows


def test_pagerank_is_the_fixed_point(spark):
    folder = data_folder(FOLDER)
    edges = _edges(folder)
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for u, v, w in edges:
        if u != v:
            weights[index[u], index[v]] += w
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has_out = out > 0
        flow += (rank[has_out] / out[has_out]) @ weights[has_out]
        new = 0.15 / n + 0.85 * (flow + rank[~has_out].sum() / n)
        if np.max(np.abs(new - rank)) < 1e-15:
            rank = new
            break
        rank = new
    got = {r["airport"]: r["rank"] for r in network.airport_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for node, i in index.items():
        assert abs(got[node] - rank[i]) <= 1e-4 * rank[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_connected_components_match_union_find(spark):
    folder = data_folder(FOLDER)
    edges = _edges(folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {node: (min(members), len(members)) for members in groups.values() for node in members}
    got = {r["airport"]: (r["component"], r["component_size"])
           for r in network.airport_connected_components(spark, folder).collect()}
    assert got == expected


def test_min_hops_match_breadth_first_search(spark):
    folder = data_folder(FOLDER)
    _, departures = duck_rows(folder, with_views(
        "SELECT origin, count(*) AS n FROM flights GROUP BY 1 ORDER BY n DESC, origin LIMIT 1",
        "flights"))
    hub = departures[0][0]
    adjacency = defaultdict(set)
    for u, v, _ in _edges(folder, "cancelled = 0 AND diverted = 0"):
        adjacency[u].add(v)
    hops = {hub: 0}
    queue = deque([hub])
    while queue:
        u = queue.popleft()
        for v in adjacency[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    got = {r["airport"]: (r["hub"], r["hops"]) for r in network.min_hops_from_hub(spark, folder).collect()}
    assert got == {a: (hub, h) for a, h in hops.items()}
