"""Every stage of the corpus pipeline on documents made up for these tests, with odd rows and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

NOTICE = "all pages of this site carry the same long notice about terms of use and privacy"
COLUMNS = "doc_id long, text string, source string, n_chars long, kept string, n_dropped string, n_lines string, size string"
CLEAN, TOXIC, COPIES = range(400), range(400, 500), range(500, 520)
NULL, EMPTY, TWICE = 600, 601, 602


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    pick = random.Random(3)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(3, 8))) for _ in range(2000)]

    def words(count: int) -> str:
        return " ".join(pick.choice(vocabulary) for _ in range(count))

    texts = {i: f"{words(40)}\n{NOTICE}\n{words(20)}" if i % 4 == 0 else words(60) for i in CLEAN}
    texts |= {i: f"{words(20)} you zonkhead {words(20)}" for i in TOXIC}
    base = words(200)
    texts |= {i: f"{base} {words(2)}" for i in COPIES}
    texts |= {NULL: None, EMPTY: "", TWICE: words(50)}
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, len(t or ""), "a", "b", "c", "d") for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[-1]], COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in TOXIC)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _texts(table) -> dict:
    return {r["doc_id"]: r["text"] for r in table.collect()}


def test_toxic_documents_go_and_all_others_stay(spark, docs, folder):
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter([*CLEAN, *COPIES, NULL, EMPTY, TWICE, TWICE])


def test_shared_lines_stay_in_the_first_document_only(spark, docs, folder):
    left = corpus_pipeline.drop_shared_lines(spark, docs, folder)
    before, after = _texts(docs), _texts(left)
    assert left.columns == docs.columns and {r["n_dropped"] for r in left.collect()} == {"b"}
    assert after[0] == before[0] and after[NULL] is None and after[EMPTY] == ""
    assert all(after[i] == before[i].replace(f"{NOTICE}\n", "") for i in CLEAN if i)
    # The length of a null text is null.
    assert {r["doc_id"]: r["n_chars"] for r in left.collect()} == {i: None if t is None else len(t) for i, t in after.items()}


def test_one_of_each_group_of_near_copies_stays(spark, docs, folder):
    left = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert left.columns == docs.columns
    assert set(_texts(left)) == {*CLEAN, *TOXIC, COPIES[0], NULL, EMPTY, TWICE}


def test_mixed_documents_are_whole_rows(spark, docs, folder):
    mixed = corpus_pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.columns == docs.columns
    known = set(map(tuple, docs.collect()))
    assert all(tuple(r) in known for r in mixed.collect())
    times = Counter(r["doc_id"] for r in mixed.collect())
    assert max(times[i] for i in CLEAN) == 2 and times[TWICE] <= 4


def test_the_whole_pipeline_and_an_empty_corpus(spark, docs, folder, tmp_path):
    out = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in out}
    assert not ids & {*TOXIC, *COPIES[1:]} and len(ids & set(CLEAN)) > 200
    assert all(len(r["ids"]) == 4 * r["n_tokens"] and (r["n_tokens"] > 0) == (r["doc_id"] not in (NULL, EMPTY)) for r in out)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
