"""Mined negatives against a plain loop over all pairs."""

import math

import numpy as np

from marketlens.llm.hard_negatives import BestEntries, Mining, mine_hard_negatives, strassen


def test_strassen_equals_plain_product():
    draw = np.random.default_rng(3)
    for shape in ((70, 65, 131), (33, 64, 40), (1, 5, 9), (0, 4, 3), (90, 0, 80)):
        for size in (1000, 2**30):
            a = draw.integers(-size, size, shape[:2])
            b = draw.integers(-size, size, shape[1:])
            assert (strassen(a, b) == a @ b).all()


def test_best_entries_keep_ties_by_id():
    best = BestEntries(2, 3)
    best.offer(np.array([0, 0, 0, 1]), np.array([5, 5, 7, 1]), np.array([9, 4, 8, 2]))
    best.offer(np.array([0, 0, 1]), np.array([5, 5, 3]), np.array([1, 30, 6]))
    where, scores, ids = best.filled()
    assert list(zip(where, scores, ids)) == [(0, 7, 8), (0, 5, 1), (0, 5, 4), (1, 3, 6), (1, 1, 2)]


def expected(rows, how):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vector is None or label is None or any(v is None or not math.isfinite(v) for v in vector):
            continue
        row = (label, [math.floor(how.scale * v) for v in vector])
        usable[vec_id] = min(usable.get(vec_id, row), row)
    out = set()
    for anchor, (label, x) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other == label) for i, (other, y) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][: how.positives]:
            fits = [s for s in scored if not s[2] and how.low_percent * -score <= 100 * -s[0] <= how.high_percent * -score]
            out |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fits[: how.negatives])}
    return out


def test_negatives_match_all_pairs(spark):
    draw = np.random.default_rng(8)
    x = np.round(draw.normal(size=(300, 40)) + 0.4, 1).astype(np.float32)
    x[200:260] = x[7]  # many equal vectors: scores tie
    rows = [(i, v.tolist(), int(draw.integers(0, 4)), "x") for i, v in enumerate(x)]
    rows += [(400, None, 1, ""), (410, [1.0] * 40, None, ""), (420, [float("inf")] * 40, 1, ""), (430, [None] * 40, 1, "")]
    rows += [(440, [], 1, ""), (450, [1.0, 2.0, -1.0], 2, ""), (460, [1.0] * 40, 99, ""), (10, x[11].tolist(), 0, ""), (20, x[20].tolist(), rows[20][2], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, rank string").repartition(5)
    for how in (Mining(), Mining(anchor_block=9, anchor_tile=4, candidate_tile=64, positives=3, negatives=4)):
        out = mine_hard_negatives(vectors, "vec_id % 10 = 0", how)
        got = [tuple(r) for r in out.collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, how)
    assert mine_hard_negatives(vectors.limit(0), "vec_id % 10 = 0").count() == 0
