"""Near duplicates among vectors against a comparison of all pairs."""

import math

import numpy as np
import pytest

from tillstar.llm import vectors

SCHEMA = "vec_id bigint, embedding array<double>, label string, node int"


def expected(rows, threshold):
    """Links and groups by comparing every pair of usable vectors of the same length."""
    usable = lambda v: v is not None and any(v) and all(x is not None and math.isfinite(x) for x in v)
    near = lambda v, w: usable(v) and usable(w) and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= threshold
    links = [[j for j, (_, w) in enumerate(rows) if j != i and near(v, w)] for i, (_, v) in enumerate(rows)]
    out = []
    for i, (name, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((name, len(links[i]), least, name == least))
    return sorted(out, key=str)


@pytest.mark.parametrize("cell_rows", [4_000, 8])
def test_groups_equal_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 20))
    points = [c + random.normal(size=20) * spread for c in centres for spread in (0, 0, 0.1, 0.2, 0.3, 0.4, 0.5)]
    points += [points[0] * 7, points[0] * 1e100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(500, None), (501, []), (502, [0.0] * 20), (503, [1.0, None]), (504, [1.0, math.nan]), (505, [math.inf, 1.0])]
    rows += [(506, [1.0, 2.0]), (507, [2.0, 4.0]), (508, [-1.0, -2.0]), (3, points[3].tolist()), (None, points[9].tolist())]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    assert sorted(map(tuple, vectors.similar_vectors(table, 0.95).collect()), key=str) == expected(rows, 0.95)


def test_empty_table_and_no_usable_vector(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([(1, None, "x", 1)], SCHEMA)
    assert [tuple(r) for r in vectors.similar_vectors(alone).collect()] == [(1, 0, 1, True)]
