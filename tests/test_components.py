"""Connected components against union-find on chains, stars, cliques and random graphs."""

import random

from marketlens.operators.components import connected_components


def expected(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in edges:
        if a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


def test_components(spark):
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7), (3, 2), (3, 2), (2, 3)]
    edges += [(i, j) for i in range(600, 612) for j in range(i) if j >= 600] + [(draw.randrange(1000, 1300), draw.randrange(1000, 1300)) for _ in range(170)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(out) == len({r.id for r in out})
    assert {r.id: r.component for r in out} == expected(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
