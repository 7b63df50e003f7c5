"""Texts cut for filling in the middle against plain slicing."""

from __future__ import annotations

import hashlib
import random

import pytest

from borderlake.llm import fill_in_middle as middle


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(doc_id, text):
    text = text or ""
    one, two, form, first = (int(_sha(f"1:{doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or form % 100 >= 90:
        return len(text), "plain", None, None, _sha(text), _sha(text)
    prefix, mid, rest = text[:a], text[a:b], text[b:]
    spm = first % 100 < 20
    out = f"<S>{rest}<P>{prefix}<M>{mid}" if spm else f"<P>{prefix}<S>{rest}<M>{mid}"
    return len(text), "spm" if spm else "psm", a, b - a, _sha(out), _sha(text)


def test_documents_are_cut_and_restored(spark, tmp_path):
    pick = random.Random(3)
    texts = ["".join(pick.choice("ab <>\n PSMé中😀") for _ in range(pick.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "a<S>b", "é" * 70_000 + "a" * 70_000 + "é a" * 50_000, "x", "x"]
    rows = [(i, t, "own", "out") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, output string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    out = middle.rearranged_documents(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert {r["doc_id"]: tuple(r)[1:] for r in out.collect()} == {i: _expected(i, t) for i, t, *_ in rows}
    assert {r["form"] for r in out.collect()} == {"plain", "psm", "spm"}
    assert middle.fill_in_middle(table.limit(0)).count() == 0
    assert middle.fill_in_middle(table.where("doc_id = 3").union(table.where("doc_id = 3"))).count() == 2


@pytest.mark.parametrize("letters", ["a", "aé", "中", "aaaaaaaaaaaaaaaaaaaa中"])
def test_boundaries_are_where_characters_start(letters):
    pick = random.Random(5)
    for size in (0, 1, 300, 65_535, 65_536, 90_000):
        text = "".join(pick.choice(letters) for _ in range(size))
        boundaries = middle.BoundarySet(text.encode())
        assert len(boundaries) == size + 1
        for number in {0, size, size // 2, *(pick.randint(0, size) for _ in range(50))}:
            assert boundaries.select(number) == len(text[:number].encode())


def test_each_container_is_used_where_it_is_smallest():
    def kind(text):
        return middle.BoundarySet(text.encode()).containers[0][1]

    assert (kind("a" * 60_000), kind("aé" * 20_000), kind("中" * 10 + "é")) == ("run", "bitmap", "array")
