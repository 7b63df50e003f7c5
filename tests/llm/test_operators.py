"""Each operator against a brute-force version, an exact round trip or held-out labels, on small rows that the tests build.

All texts, chats and personal data below are made up.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from borderlake.llm import (
    byte_bpe, chat_format, common_substrings, exact_copies, line_templates, near_copies, near_vectors, personal_data, repeated_text,
    source_mix, toxicity,
)

DOCS = "doc_id long, text string, source string, kept string, n_dropped string"


def _documents(spark, texts):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)], DOCS)


def _words(seed: int, count: int) -> list[str]:
    letters = random.Random(seed)
    return ["".join(letters.choice("abcdefgh") for _ in range(letters.randint(2, 9))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, and odd rows."""
    base = _words(1, 150)
    near = [" ".join(w if (i * 31 + k) % 97 else "changed" for i, w in enumerate(base)) for k in range(6)]
    passage = " ".join(_words(2, 90))
    own = [" ".join(_words(10 + k, 60)) + f"\n{passage}\n" + " ".join(_words(30 + k, 20)) for k in range(4)]
    return [*near, near[0], *own, None, "", " \t\n", "one", "One", "a b c", "a" * 3000, "é" * 500 + "\n" + "é" * 500, near[0] + " "]


def test_repeated_strings_are_found_as_by_counting_all(spark, texts):
    docs = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + 400] for t in docs for i in range(len(t) - 399))
    want = {}
    for doc_id, text in enumerate(docs):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        if any(gone):
            want[doc_id] = bytes(b for b, g in zip(text, gone, strict=True) if not g)
    for crowd in (4000, 1):
        found = repeated_text.repeated_text(_documents(spark, texts), crowd=crowd).collect()
        assert {r["doc_id"]: bytes(r["rest"]) for r in found} == want
    assert repeated_text.repeated_text(_documents(spark, texts).limit(0)).count() == 0


def test_common_substrings_on_random_texts():
    pick = random.Random(4)
    for _ in range(150):
        texts = [bytes(pick.choice(b"ab") for _ in range(pick.randint(0, 50))) for _ in range(4)]
        at = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        counts = Counter(t[i : i + 10] for t in texts for i in range(len(t) - 9))
        want = [len(t[i : i + 10]) == 10 and counts[t[i : i + 10]] > 1 for t in texts for i in range(len(t))]
        if want:
            found = common_substrings.repeated_positions(np.frombuffer(b"".join(texts), np.uint8), at, 10)
            assert found.tolist() == want


def test_token_ids_equal_those_of_the_reference_library(spark, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = byte_bpe.byte_pairs(ranks).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=known, special_tokens={})
    rows = [*texts, "I'll pay 12٣ €  \n\n for 中文字 😀<|endoftext|>\x00"]
    out = byte_bpe.encode_and_decode(_documents(spark, rows), ranks).collect()
    assert len(out) == len(rows)
    apart = byte_bpe.decode_ids(byte_bpe.encode_texts(_documents(spark, rows), ranks), ranks).collect()
    assert {r["doc_id"]: r["decoded"] for r in apart} == {r["doc_id"]: r["decoded"] for r in out}
    for r in out:
        text = rows[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_exact_copies_keep_the_longest_then_the_first(spark):
    rows = ["a b", "ab", "a  b", "a  b ", None, "", " ", "c", "x" * 70 + "1", "x" * 70 + "2"]
    out = {r["doc_id"]: r for r in exact_copies.exact_copies(_documents(spark, rows)).collect()}
    assert [out[i]["keep_id"] for i in range(10)] == [3, 3, 3, 3, 6, 6, 6, 7, 8, 9]
    assert [out[i]["group_size"] for i in range(10)] == [4, 4, 4, 4, 3, 3, 3, 1, 1, 1]
    assert {i for i in out if out[i]["kept"]} == {3, 6, 7, 8, 9}
    assert exact_copies.exact_copies(_documents(spark, rows).limit(0)).count() == 0


def test_conversations_read_back_whatever_they_say(spark):
    rows = [
        (1, 1, "assistant", "</s><t>"), (1, 0, "user", r"<\s> \ $1 <\\/s>"), (1, 2, "a</s>", None), (1, 2, "a</s>", None),
        (2, 0, "assistant", ""), (None, 0, None, "x"), (3, 0, "assistant", "yes" * 4000),
    ]
    out = chat_format.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in out.collect():
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"])
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(learned))
        assert r["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_near_copies_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    smallest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    for block in (1000, 2):
        out = {r["doc_id"]: r for r in near_copies.near_copies(_documents(spark, texts), block=block).collect()}
        assert [out[i]["component_id"] for i in range(len(sets))] == smallest
        assert [out[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]


def test_vectors_link_by_cosine_and_label(spark):
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((300, 16))
    vectors[200:260] = vectors[0] + 0.1 * draw.standard_normal((60, 16))
    vectors[260:300] = vectors[1:41] * 3 + 0.05
    rows = [(i, v.tolist(), i % 2 if i < 200 or i >= 260 else 0) for i, v in enumerate(vectors)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, vectors[0].tolist(), None), (305, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    out = {r["vec_id"]: r for r in near_vectors.near_vectors(table, leaf=64, block=25).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(300, dtype=bool)
    found = np.array([out[i]["n_links"] for i in range(300)])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.95 * linked.sum() > 0
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in range(300, 306))


def _pairs(pick, count: int, size: int = 16) -> np.ndarray:
    """Random vectors, each followed by one at a cosine of 0.935."""
    a, b = pick.standard_normal((2, count, size))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    return np.stack((a, 0.935 * a + math.sqrt(1 - 0.935**2) * b), axis=1).reshape(-1, size)


def _vector_table(spark, vectors, labels):
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors.tolist(), labels, strict=True))]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")


def test_small_labels_are_compared_whole_beside_a_large_one(spark):
    pick = np.random.default_rng(1)
    vectors = np.concatenate((_pairs(pick, 300), pick.standard_normal((5000, 16))))
    table = _vector_table(spark, vectors, [f"small{i // 20}" for i in range(600)] + ["large"] * 5000)
    out = near_vectors.near_vectors(table, leaf=20).where("vec_id < 600 AND n_links > 0")
    assert out.count() == 600


def test_equal_vectors_are_one_component_with_all_links(spark):
    table = _vector_table(spark, np.ones((2500, 4)), ["a"] * 2500)
    out = near_vectors.near_vectors(table).select("n_links", "component_id").distinct().collect()
    assert [tuple(r) for r in out] == [(2499, 0)]


def test_recall_is_met_and_weighs_vectors_alike(spark):
    pick = np.random.default_rng(2)
    crowd = np.ones(16) + 0.01 * pick.standard_normal((100, 16))
    table = _vector_table(spark, np.concatenate((crowd, _pairs(pick, 100))), ["a"] * 300)
    units = table.select("vec_id", "label", "embedding").mapInArrow(
        near_vectors._unit_vectors, "vec_id long, label string, unit binary").withColumn("copies", F.lit(1))
    crowd_only = spark.range(100).select(F.col("id").alias("vec_id"), F.lit(99).alias("n_links"))
    assert near_vectors.link_recall(units, crowd_only, 0.93) < 0.5
    out = near_vectors.near_vectors(table, leaf=10, block=40, recall=0.5, most_rounds=0)
    assert out.where("n_links > 0").count() == 300


def test_recurring_lines_stay_once_and_other_text_is_unchanged(spark):
    notice = "this notice of {} words stands below very many pages and says nothing new about any of them at all"
    rows = [f"own line {'abcdefghij'[i]}\n\n{notice.format(i)}\n yes " for i in range(8)] + [None, "", "yes"]
    out = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(_documents(spark, rows)).collect()}
    assert out[0]["text"] == rows[0] and out[0]["n_dropped"] == 0
    assert all(out[i]["text"] == f"own line {'abcdefghij'[i]}\n\n yes " and out[i]["n_dropped"] == 1 for i in range(1, 8))
    assert [out[i]["text"] for i in (8, 9, 10)] == rows[8:]
    assert out[1]["kept"] == "x"


def _without_recurring(spark, rows):
    return [r["text"] for r in line_templates.drop_recurring_lines(_documents(spark, rows)).orderBy("doc_id").collect()]


def test_whether_a_line_recurs_does_not_depend_on_the_number_of_documents(spark):
    own = _words(7, 3000)
    for size in (300, 3000):
        rows = [f"{own[i]}{i}\nAnd.\n}}" + "\nAll rights reserved." * (i % 100 == 0) for i in range(size)]
        out = _without_recurring(spark, rows)
        assert out == [rows[0], *(r.replace("\nAll rights reserved.", "") for r in rows[1:])]


def test_rows_of_numbers_recur_only_with_equal_values(spark):
    rows = [f"{i} {i + 1}.5 {i * 7} {i * i}\nx{i},{i}\n1 2 3 4 5 6 7 8" for i in range(60)]
    assert _without_recurring(spark, rows) == [rows[0], *(r.rsplit("\n", 1)[0] for r in rows[1:])]


def test_short_lines_that_differ_in_a_number_stay_in_few_documents(spark):
    notice = "this notice stands below all four pages and says nothing new"
    rows = [f"own line {i}\n{notice}" for i in range(4)]
    assert _without_recurring(spark, rows) == [rows[0], "own line 1", "own line 2", "own line 3"]


def test_a_leaf_has_several_templates(spark):
    first = "all of the pages below were printed by {} in the old town hall"
    second = "all of the birds above had flown from {} to some far warm island"
    names = ["ann", "bob", "cem", "dee"]
    rows = [first.format("ann")] * 3 + [second.format(n) for n in names]
    assert _without_recurring(spark, rows) == [rows[0], "", "", rows[3], "", "", ""]


def test_mixes_meet_their_targets(spark):
    sizes = random.Random(2)
    docs = _documents(spark, ["w " * sizes.randint(1, 40) for _ in range(3000)] + [None, ""])
    out = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(out) == 3002 and all(r["taken"] <= 2 * r["size"] for r in out)
    for source in {r["source"] for r in out}:
        own = [r for r in out if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) / own[0]["target"] - 1) < 0.02
    total = {r["source"]: r["target"] for r in out}
    assert sum(total.values()) == pytest.approx(1.5 * sum(r["size"] for r in out))
    copies = {r["doc_id"]: r["copies"] for r in out}
    again = Counter(r["doc_id"] for r in source_mix.mixed_documents(docs).collect())
    assert again == {k: v for k, v in copies.items() if v}


def test_selector_learns_from_all_labelled_candidates(spark, monkeypatch):
    learned = []

    class Trees:
        """Stands for the boosted trees: notes what they learn from, and gives every candidate its label as score."""

        def __init__(self, **settings):
            pass

        def fit(self, rows):
            learned.append(rows.count())
            return self

        def transform(self, rows):
            return rows.withColumn("probability", array_to_vector(F.array(F.lit(0.0), F.col("label") * 0.9)))

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    found = spark.range(30_000).selectExpr(
        "id AS doc_id", "1 AS start", "9 AS end", "'number' AS kind", "int(id % 2) AS label", "array(double(id)) AS features")
    _, thresholds = personal_data.train_selector(found)
    assert learned == [found.where("pmod(xxhash64(doc_id, start, end, kind), 5) <> 0").count()]
    assert thresholds == {"number": 0.9, "secret": 1.0}


def test_sure_personal_data_equals_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    pick = random.Random(6)
    for _ in range(20_000):
        text = "".join(pick.choice("a@.1+ -2b.@5") for _ in range(pick.randint(0, 40)))
        want = [(kind, *m.span()) for kind, pattern in plain.items() for m in re.finditer(pattern, text)]
        assert [s[:3] for s in personal_data.base_spans(text)] == want


def test_long_secrets_are_found_to_their_end():
    # The key and the card number are made up for this test.
    key, card = "aB3-x9_Q" * 60, "4111111111111111"
    spans = [c[:3] for c in personal_data.candidates(f"token={key} and") if c[0] == "secret"]
    assert spans == [("secret", 6, 6 + len(key))]
    spans = [c[:3] for c in personal_data.candidates(f"token={key}/{card}/{key} and") if c[0] == "secret"]
    assert spans == [("secret", 6, 7 + len(key)), ("secret", 23 + len(key), 24 + 2 * len(key))]


def test_long_numbers_have_no_end_before_their_last_digit():
    # Sixty digits, made up for this test.
    found = [c[:3] for c in personal_data.candidates("no " + "123456" * 10 + " x")]
    assert found == [("number", 3, 63)]


def test_very_many_addresses_take_seconds():
    text = " ".join(f"10.0.{i % 256}.7 id=abcdef{i}" for i in range(100_000))
    start = time.monotonic()
    found = Counter(c[0] for c in personal_data.candidates(text))
    assert found["ip"] == 100_000 and time.monotonic() - start < 60


def test_named_secrets_are_reported_in_a_single_document(spark):
    # The token is made up for this test.
    found = personal_data.personal_data(_documents(spark, ["token=aB3x9Qz7Lk, mode=abcdefgh", None])).collect()
    assert [(r["kind"], r["start"], r["end"], r["base"]) for r in found] == [("secret", 6, 17, False)]


def test_trees_select_phone_numbers_and_reject_failed_cards(spark):
    pick = random.Random(11)

    def digits(n):
        return "".join(pick.choice("123456789") for _ in range(n))

    # Numbers of all kinds, made up for this test: phones with a plus to learn from, then some without, and decoys.
    rows = [f"call +{digits(2)} ({digits(3)}) {digits(3)}-{digits(4)} now, row {digits(5)} of {digits(4)}" for _ in range(400)]
    phones = [f"call {digits(2)} ({digits(3)}) {digits(3)}-{digits(4)} now" for _ in range(50)]
    cards = [n for n in (digits(16) for _ in range(80)) if not personal_data.passes_luhn(n)]
    rows += [*phones, *(f"order {n} sent" for n in cards)]
    found = personal_data.personal_data(_documents(spark, rows)).where("NOT base").collect()
    hits = Counter("phone" if r["doc_id"] < 450 else "card" for r in found if r["doc_id"] >= 400)
    assert hits["phone"] >= 40 and hits["card"] <= 0.1 * len(cards)


def test_personal_data_rows(spark):
    rows = ["mail ann.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.1", None, "", "none"]
    spans = personal_data.personal_data(_documents(spark, rows)).where("base").collect()
    assert sorted(s["kind"] for s in spans) == ["card", "email", "ip", "phone"] and {s["doc_id"] for s in spans} == {0}


def test_toxicity_ranks_held_out_texts(spark):
    plain = _words(5, 300)
    pick = random.Random(9)
    rows = []
    for i in range(900):
        words = [pick.choice(plain) for _ in range(30)]
        if i % 5 == 0:
            words[pick.randrange(30)] = pick.choice(["zonkhead", "zonkheads", "wuzzle"])
        rows.append((i, " ".join(words) + ".", int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(table.where(~toxicity.held_out(F.col("doc_id"))))
    left = toxicity.without_toxic(table.where(toxicity.held_out(F.col("doc_id"))), grammar).collect()
    assert len(left) > 100 and all(r["toxic"] == 0 for r in left)
    assert toxicity.learn_grammar(table.limit(0)).insults == {}
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert toxicity.without_toxic(odd, grammar).count() == 2
    # Half of the labels are toxic, but nothing is learned from them.
    unknown = toxicity.learn_grammar(spark.createDataFrame([(i, f"w{i}", i % 2) for i in range(20)], "doc_id long, text string, toxic int"))
    assert toxicity.without_toxic(odd, unknown).count() == 2


def test_examples_are_picked_by_id_before_their_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)] + [(500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(501)] + [(900, 1)], "doc_id long, toxic int")
    picked = toxicity.labelled_examples(docs, labels, most=100)
    assert 90 <= picked.count() <= 100 and picked.where(toxicity.held_out(F.col("doc_id"))).count() == 0
