"""Grouping operators checked against brute force on generated events, including dense spots."""

import random

from roadlens.operators.components import connected_components
from roadlens.operators.density import density_clusters
from roadlens.operators.proximity import proximity_groups
from pyspark.sql import functions as F


def _brute_groups(events, km_gap, t_gap):
    parent = {e[0]: e[0] for e in events}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(events):
        for b in events[i + 1:]:
            if a[1] == b[1] and abs(a[2] - b[2]) <= km_gap and abs(a[3] - b[3]) <= t_gap:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for e in events:
        members.setdefault(find(e[0]), []).append(e[0])
    out = {}
    for ids in members.values():
        if len(ids) >= 2:
            for i in ids:
                out[i] = (min(ids), len(ids))
    return out


def test_proximity_groups_match_brute_force(spark):
    rnd = random.Random(11)
    events = []
    for i in range(600):
        road = rnd.choice(["SP1", "SP2"])
        if rnd.random() < 0.3:
            km, t = 5000 + rnd.randint(0, 400), 100_000 + rnd.randint(0, 3000)
        else:
            km, t = rnd.randint(0, 40_000), rnd.randint(0, 400_000)
        events.append((i, road, km, t))
    df = spark.createDataFrame(events, "id long, road string, km long, t long")
    got = {r["id"]: (r["group"], r["group_size"]) for r in
           proximity_groups(df, F.col("id"), km_gap=500.0, seconds_gap=3600).collect()}
    assert got == _brute_groups(events, 500, 3600)


def test_proximity_diagonal_cells_link_only_when_close(spark):
    events = [(1, "R", 499, 3599), (2, "R", 998, 7198), (3, "R", 1499, 3599), (4, "R", 2000, 10)]
    df = spark.createDataFrame(events, "id long, road string, km long, t long")
    got = {r["id"]: (r["group"], r["group_size"]) for r in
           proximity_groups(df, F.col("id"), km_gap=500.0, seconds_gap=3600).collect()}
    assert got == _brute_groups(events, 500, 3600)


def test_connected_components_long_path(spark):
    n = 40
    vertices = spark.createDataFrame([(i, i) for i in range(n)], "v long, label long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1) if i != 19], "src long, dst long")
    got = {r["v"]: r["label"] for r in connected_components(vertices, edges).collect()}
    assert got == {i: (0 if i < 20 else 20) for i in range(n)}


def test_density_clusters_match_brute_force(spark):
    rnd = random.Random(3)
    pts = []
    for road in ["A", "B"]:
        for _ in range(300):
            pts.append((len(pts), road, rnd.choice([rnd.randint(0, 20000), rnd.randint(5000, 6000), 5500])))
    df = spark.createDataFrame(pts, "id long, road string, pos long")
    got = {r["id"]: (r["role"], r["cluster_start"]) for r in density_clusters(df, 500, 5).collect()}
    exp = {}
    for road in ["A", "B"]:
        lst = sorted((p, i) for i, r, p in pts if r == road)
        pos = [p for p, _ in lst]
        core = {i: sum(1 for q in pos if abs(q - p) <= 500) >= 5 for p, i in lst}
        starts, prev, cur = {}, None, None
        for p in sorted(p for p, i in lst if core[i]):
            if prev is None or p - prev > 500:
                cur = p
            starts[p], prev = cur, p
        cores = sorted(starts)
        for p, i in lst:
            if core[i]:
                exp[i] = ("core", starts[p])
            else:
                near = [(abs(q - p), q) for q in cores if abs(q - p) <= 500]
                exp[i] = ("border", starts[min(near)[1]]) if near else ("noise", None)
    assert got == exp


def test_connected_components_match_union_find_on_random_graphs(spark):
    rnd = random.Random(7)
    for trial in range(3):
        n = 120
        edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(rnd.randint(40, 140))]
        edges += [(i, i + 1) for i in range(60, 100)]
        parent = list(range(n))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in edges:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        labels = {i: 1000 - i for i in range(n)}
        comp_min = {}
        for i in range(n):
            comp_min[find(i)] = min(comp_min.get(find(i), 10**9), labels[i])
        vertices = spark.createDataFrame([(i, labels[i]) for i in range(n)], "v long, label long")
        e = spark.createDataFrame(edges, "src long, dst long")
        got = {r["v"]: r["label"] for r in connected_components(vertices, e).collect()}
        assert got == {i: comp_min[find(i)] for i in range(n)}
