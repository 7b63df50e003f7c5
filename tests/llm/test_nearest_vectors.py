"""Searches by inner product against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from borderlake.llm import nearest_vectors as nearest

COLUMNS = "vec_id long, embedding array<float>, score string, list int"


def _table(spark, path, vectors):
    """Vectors with extra columns whose names the operator also uses."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in vectors]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def _all_compared(vectors, k=20):
    rows = [(i, np.array(v, np.float32).astype(float)) for i, v in vectors]
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    want = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = (matrix * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            want[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return want


def _found(table):
    assert table.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    found = {}
    for r in sorted(table.collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_small_tables_are_searched_exactly(spark, tmp_path):
    pick = np.random.default_rng(3)
    # Whole numbers, so that many scores are equal; a third of the rows are one vector.
    vectors = [(i, pick.integers(-2, 3, 6) if i % 3 else [1, 2, 0, 0, 1, 0]) for i in range(200)]
    vectors = [(i, v) for i, v in vectors if np.any(v)]
    odd = [(1000, None), (1020, [0] * 6), (1040, [float("nan")] * 6), (1060, [None] * 6), (1080, []), (1100, [float("inf")] * 6), (1120, [1, 2])]
    found = _found(nearest.nearest_embeddings(spark, _table(spark, tmp_path, vectors + odd)))
    want = _all_compared(vectors)
    assert found.keys() == want.keys()
    for query, rows in want.items():
        assert [i for i, _ in found[query]] == [i for i, _ in rows]
        assert [s for _, s in found[query]] == pytest.approx([s for _, s in rows], abs=1e-12)


def test_few_or_no_vectors(spark, tmp_path):
    path = _table(spark, tmp_path / "few", [(0, [1, 0]), (20, [0, 1]), (3, [1, 1])])
    assert _found(nearest.nearest_embeddings(spark, path)) == {0: [(3, 1.0), (20, 0.0)], 20: [(3, 1.0), (0, 0.0)]}
    for name, rows in (("none", []), ("zero", [(0, [0, 0])])):
        assert _found(nearest.nearest_embeddings(spark, _table(spark, tmp_path / name, rows))) == {}


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_over_many_lists(spark, tmp_path, spread):
    """Vectors of one length, and of very different ones; a third lies in one small region."""
    pick = np.random.default_rng(4)
    points = pick.standard_normal((3000, 12))
    points[:1000] = points[0] + 0.05 * points[:1000]
    vectors = list(enumerate(points * np.exp(spread * pick.standard_normal((3000, 1)))))
    table = spark.read.parquet(_table(spark, tmp_path, vectors) + "/embeddings.parquet")
    found = _found(nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), list_size=60, block=50))
    want = _all_compared(vectors)
    assert found.keys() == want.keys() and all(len(rows) == 20 for rows in found.values())
    hits = sum(len({i for i, _ in rows} & {i for i, _ in found[query]}) for query, rows in want.items())
    assert hits >= 0.93 * 20 * len(want)


def test_other_lists_give_only_what_reaches_the_first():
    vectors = pa.table({"embedding": [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]], "ids": [[1], [2], [3]]})
    queries = pa.table({"vec_id": [8, 9], "embedding": [[1.0, 0.0], [1.0, 0.0]], "least": [2.0, float("-inf")]})
    found = nearest._compared(3)(vectors, queries)
    assert [*zip(*found.to_pydict().values(), strict=True)] == [(8, 3.0, 3), (8, 2.0, 2), (9, 3.0, 3), (9, 2.0, 2), (9, 1.0, 1)]
