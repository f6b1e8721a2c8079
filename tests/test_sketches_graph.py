"""Approximate queries against exact brute force, and components against union-find."""

import math
from crease.operators import graph
from crease.plans.marts import first_innings_scores


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    out = {}
    for members in comp.values():
        root = min(members)
        for m in members:
            out[m] = (root, len(members))
    return out


def test_components_match_union_find(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/deliveries_raw.parquet")
    got = {r.player: (r.component, r.component_size) for r in graph.partnership_components(raw).collect()}
    rows = raw.select("batter", "non_striker").collect()
    nodes = {x for r in rows for x in (r.batter, r.non_striker) if x is not None}
    pairs = [(r.batter, r.non_striker) for r in rows if r.batter is not None and r.non_striker is not None]
    assert got == _union_find(pairs, nodes)


def test_components_on_a_long_chain(spark):
    # Made-up path graph: a deep chain needs many rounds of label passing.
    names = [f"n{i:03d}" for i in range(200)]
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names + ["lonely"]], "node string")
    comp = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert all(comp[n] == "n000" for n in names)
    assert comp["lonely"] == "lonely"
