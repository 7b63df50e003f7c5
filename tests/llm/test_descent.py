"""The neighbour graph behind linked vectors, and texts without repeats on repeated rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from borderlake.llm import near_vectors, repeated_text


def test_descent_finds_closer_neighbours_and_lists_grow_when_full_of_links(spark):
    pick = np.random.default_rng(6)
    # Twelve vectors that all link, and others around a circle, each of which first knows the next two only.
    crowd = np.array([5.0, 0, 0]) + 0.01 * pick.standard_normal((12, 3))
    angles = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    circle = np.stack((0 * angles, np.cos(angles), np.sin(angles)), axis=1)
    vectors = np.concatenate((crowd, circle))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    units = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(vectors)], "vec_id long, unit binary")
    codes = units.mapInArrow(near_vectors._search_codes, "vec_id long, code binary")
    known = [(i, (i + k) % 12) for i in range(12) for k in (1, 2)] + [(12 + i, 12 + (i + k) % 60) for i in range(60) for k in (1, 2)]
    lists = spark.createDataFrame([(a, b, float(vectors[a] @ vectors[b]), True) for a, b in known], "vec_id long, other long, cosine float, fresh boolean")
    for room in (4, 8, 16, 16):
        lists = near_vectors.neighbours_of_neighbours(codes, lists, 2, room, 0.9999, 5).checkpoint()
    found = {}
    for r in lists.collect():
        found.setdefault(r["vec_id"], set()).add(r["other"])
    assert {i: found[i] for i in range(12)} == {i: set(range(12)) - {i} for i in range(12)}
    assert {i: found[12 + i] for i in range(60)} == {i: {12 + (i - 1) % 60, 12 + (i + 1) % 60} for i in range(60)}


def test_audit_goes_on_until_it_has_seen_linked_vectors(spark):
    pick = np.random.default_rng(7)
    vectors = pick.standard_normal((3000, 24))
    vectors[2990:] = vectors[:10]
    rows = [(i, "a", bytearray((v / np.linalg.norm(v)).tobytes()), 1) for i, v in enumerate(vectors)]
    units = spark.createDataFrame(rows, "vec_id long, label string, unit binary, copies int")
    nothing = spark.range(0).select(F.col("id").alias("vec_id"), F.lit(1).alias("n_links"))
    assert near_vectors.link_recall(units, nothing, 0.93, sample=10) == 0


def test_repeated_rows_come_back_once_each(spark, tmp_path):
    rows = [(1, "abcdefgh " * 60), (1, "abcdefgh " * 60), (2, None), (3, "short")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = repeated_text.text_without_repeats(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"]) for r in out) == [
        (1, 540, 540, 1), (1, 540, 540, 1), (2, 0, 0, 0), (3, 5, 0, 0)]
