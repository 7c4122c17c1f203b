"""Repeated passages, fingerprints and vectors against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stockwise.llm import repeats, simhash, vectors

DOCS = "doc_id long, text string, anchor string, component string"


def made_up_texts(count: int = 60) -> list[tuple]:
    """Random words, shared passages, near copies, exact copies, runs of one byte, nulls and empty texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(200)]
    passage = " ".join(rng.choices(words, k=40))
    texts = []
    for i in range(count):
        text = " ".join(rng.choices(words, k=rng.randint(1, 120)))
        if i % 4 == 1:
            text = text[: len(text) // 2] + passage + text[len(text) // 2 :]
        if i % 7 == 3:
            text = texts[-1][:-1] + "x"
        texts.append(text)
    texts += [texts[0], texts[0], None, "", " \n ", "a" * 450, "short", passage * 60]
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


def removed_bytes(rows: list[tuple], length: int) -> dict:
    seen, result = set(), {}
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        result[doc] = (len(data), hashlib.sha256(kept).hexdigest(), spans)
    return result


def test_repeated_passages_match_brute_force(spark):
    rows = made_up_texts()
    done = repeats.without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    found = {r.doc_id: (r.n_bytes, hashlib.sha256(r.kept_bytes).hexdigest(), r.n_spans) for r in done}
    assert found == removed_bytes(rows, repeats.LENGTH)


def test_texts_that_share_an_id_and_most_of_a_hash_stay_apart(spark):
    rng = random.Random(6)
    passage, own, other = ("".join(rng.choices("abcdefgh", k=150)) for _ in range(3))
    ends: dict = {}
    for i in range(20_000):
        text = f"{passage}{own}{i}"
        ends[xxhash.xxh64_intdigest(text, 42) >> 41] = text
    alone = (f"{other}{other[::-1]}{i}" for i in range(10**6))
    alone = next(t for t in alone if xxhash.xxh64_intdigest(t, 42) >> 41 in ends)
    texts = [passage, ends[xxhash.xxh64_intdigest(alone, 42) >> 41], alone]
    done = repeats.without_repeats(spark.createDataFrame([(i, t, "", "") for i, t in zip((1, 5, 5), texts, strict=True)], DOCS))
    assert {bytes(r.kept_bytes).decode() for r in done.collect()} == {passage, texts[1][150:], alone}


def test_passage_with_very_many_surroundings_is_compared_in_parts(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh", k=130))
    texts = ["".join(rng.choices("abcdefgh", k=60)) + passage + "".join(rng.choices("abcdefgh", k=60)) for _ in range(repeats.CROWDED + 100)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    done = repeats.without_repeats(spark.createDataFrame([*rows, *rows[:3]], DOCS)).collect()
    found = {r.doc_id: (r.n_bytes, hashlib.sha256(r.kept_bytes).hexdigest(), r.n_spans) for r in done}
    assert found == removed_bytes(rows, repeats.LENGTH)
    around = [(1, i, 7, 52 << repeats.WIDTH_BITS | 52, (passage[:100] + t[:52]).encode(), True) for i, t in enumerate(texts)]
    parts = repeats.split_crowded(spark.createDataFrame(around, "anchor long, doc long, part long, place long, context binary, crowded boolean"), repeats.LENGTH)
    assert parts.count() == 53 * len(texts)
    assert parts.groupBy("anchor", "own", "group").count().agg(F.max("count")).first()[0] < len(texts) / 16


def test_a_row_given_twice_is_one_document(spark):
    text = made_up_texts()[0][1] * 3
    docs = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, "other", "", "")], DOCS)
    kept = {(r.doc_id, bytes(r.kept_bytes)) for r in repeats.without_repeats(docs).collect()}
    assert len(kept) == 2
    assert repeats.first_passages(docs).columns == docs.columns


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 900])
def test_suffixes_are_sorted(size):
    data = np.random.default_rng(size).integers(97, 99, size).astype(np.uint8)
    data[size // 2 :] = data[: size - size // 2]
    order = repeats.sort_suffixes(data).tolist()
    assert order == sorted(range(size), key=lambda i: bytes(data[i:]))


def linked(pairs: list[tuple], nodes: list) -> dict:
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_fingerprint_components_match_brute_force(spark):
    rows = made_up_texts()
    prints = {doc: simhash.fingerprint_of((t or "").encode(), 3) for doc, t, *_ in rows}
    for distance in (2, 3):
        pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
        found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS), "doc_id", "text", 3, distance).collect()
        assert {r.doc_id: r.component_id for r in found} == linked(pairs, list(prints))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d", "", ""), (3, "A b c d", "", ""), (3, "A b c d", "", ""), (9, None, "", ""), (8, "", "", "")], DOCS)
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == [3, 8]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared_with_their_like(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size, copies in ((8, 3), (3, 2), (7, 4), (1, 2), (300, 2)):
        x = rng.normal(size=size).astype(np.float32)
        rows += [(len(rows) + i, (x * (i + 1)).tolist(), 0) for i in range(copies)]
        rows.append((len(rows), [*x.tolist(), 0.0], 0))
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98)
    expected = {}
    for i, x, _ in rows:
        like = [j for j, y, _ in rows if len(x) == len(y) and np.dot(x, y) >= 0.98 * np.linalg.norm(x) * np.linalg.norm(y)]
        expected[i] = len(like) - 1, min(like)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:25] + rng.normal(size=(25, 16)) * 0.12, base[:3], np.repeat(base[:1], 20, 0) + rng.normal(size=(20, 16)) * 0.1])
    x = x.astype(np.float32).astype(float)
    label = [int(i) % 2 for i in rng.integers(0, 4, len(x))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows = [(i, v.tolist(), g) for i, (v, g) in enumerate(zip(x, label, strict=True))]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    pairs = [(i, j) for i in range(len(x)) for j in range(len(x)) if i != j and near[i, j] and label[i] == label[j]]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98).collect()}
    component = linked(pairs, [r[0] for r in rows])
    assert {i: found[i].component_id for i in found} == component
    assert {i: found[i].n_links for i in found} == {r[0]: sum(a == r[0] for a, _ in pairs) for r in rows}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert repeats.without_repeats(docs).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98).count() == 0
