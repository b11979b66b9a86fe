"""Hard negatives against plain comparison of all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import hard_negatives
from farebox.llm.hard_negatives import mine_hard_negatives, products

COLUMNS = "vec_id long, embedding array<float>, label int, rank string, id long"


def expected(rows, most=(5, 10)):
    own = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            own[i] = min(own.get(i, (math.inf,)), (label, [math.floor(256 * x) for x in np.float32(vector).astype(float)]))
    out = []
    for i, (label, vector) in own.items():
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), j, theirs) for j, (theirs, other) in own.items() if j != i)
        for positive, j, _ in [s for s in scores if s[2] == label][: most[0]] if i % 10 == 0 else ():
            near = [(k, -s) for s, k, theirs in scores if theirs != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            out += [(i, j, rank, k, -positive, s) for rank, (k, s) in enumerate(near[: most[1]], 1)]
    return sorted(out)


def test_products_are_exact_at_any_size():
    rng = np.random.default_rng(1)
    for size in (3, 200, 10**5, 10**8):
        rows, anchors = rng.integers(-size, size, (17, 6)), rng.integers(-size, size, (5, 6))
        assert (products(rows, anchors) == rows @ anchors.T).all()
    wide = np.array([[2**31, 0], [7, -(2**31)]])
    assert (products(wide, wide) == wide @ wide.T).all()
    assert products(np.zeros((2, 3), int), np.zeros((1, 3), int)).tolist() == [[0], [0]]


def test_negatives_match_comparison_of_all_rows(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0.1, 0.2) for _ in range(rng.choice((8, 8, 5)))], rng.randrange(3), "clash", 1) for i in range(240)]
    rows += [(300 + i, rows[10][1], i % 3, "tie", 1) for i in range(40)] + [rows[20], (20, rows[21][1], 0, "same id", 1)]
    rows += [(410, None, 1, "", 1), (420, [1.0, None], 1, "", 1), (430, [math.nan], 1, "", 1), (440, [math.inf], 1, "", 1), (450, [0.5] * 8, None, "", 1), (None, [0.5] * 8, 1, "", 1), (460, [], 1, "", 1)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for sizes in ((8192, 4096, 256), (7, 50, 3)):  # as usual, and with many small blocks
        for name, size in zip(("ANCHORS", "ROWS", "HELD"), sizes):
            monkeypatch.setattr(hard_negatives, name, size)
        assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == expected(rows)


def test_nothing_to_ask_for_gives_nothing(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "", 1), (10, [1.0], 2, "", 1)], COLUMNS)
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
