"""Toxicity, importance resampling and tokenizer alignment against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwise.llm import alignment, resampling, toxicity

ODD_TEXTS = [None, "", " ", "\n\t ", "!!", "é", "日本語 テキスト", "a" * 5000, "x y " * 3000]


def bytes_of(texts):
    data = [(t or "").encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


# Insults and syllables are made up for the test.
def made_up_texts(n: int, seed: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    syllables = ["lo", "mi", "ra", "ten", "gu", "shi", "per", "and", "the", "ol"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 200))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["zukwob", "brefnik", "Vlodge!"]))
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_insults_are_found_in_texts_held_out_also_with_inserted_characters():
    train, rest = made_up_texts(500, 1), made_up_texts(200, 2)
    model = toxicity.fit([t.encode() for t, _ in train], [y for _, y in train])
    found = model.score(*bytes_of([t for t, _ in rest])) >= 0.5
    assert (found == [bool(y) for _, y in rest]).mean() >= 0.98
    variants = ["z.u.k.w.o.b", "zuk*wob", "ZUKxWOB", "bref-nik", "vl0dge"]
    assert (model.score(*bytes_of([f"the ra {v} ten lo" for v in variants])) >= 0.5).all()
    assert (model.score(*bytes_of(ODD_TEXTS)) < 0.5).all()
    late = "ra the ten " * 200_000
    clean, toxic = model.score(*bytes_of([late, late + "zukwob the"]))
    assert clean < 0.5 <= toxic


def test_a_phrase_scores_the_kernel_sum_of_its_letters():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=toxicity.LETTERS**4).astype(np.float32)
    code = toxicity.classes(np.frombuffer(b"So. l-o ser!", np.uint8))
    assert code[: len(" so lo ser")].tolist() == [0 if c == " " else ord(c) - 96 for c in " so lo ser"]
    scores = toxicity.phrase_scores(code, weights)
    for start, score in enumerate(scores):
        total = 0.0
        for first in range(start, start + toxicity.PHRASE):
            for a, b, c in toxicity.GAPS:
                at = np.cumsum([first, a + 1, b + 1, c + 1])
                total += 0.5 ** (a + b + c) * weights[int(np.polyval(code[at], toxicity.LETTERS))]
        assert abs(total - score) < 1e-3


def test_toxicity_of_a_table_with_odd_rows(spark):
    rows = [(i, t, y, "x") for i, (t, y) in enumerate(made_up_texts(300, 3))]
    rows += [(1000 + i, t, 0, None) for i, t in enumerate(ODD_TEXTS)] + [(None, "zukwob", 1, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") != 4, F.col("toxic")).alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("toxic", toxicity.toxicity_score("text", model).alias("p")).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.p <= 1 for r in scored)
    assert sum((r.p >= 0.5) == r.toxic for r in scored) >= len(rows) - 3
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(*bytes_of(["x", None])).tolist() == [0.5, 0.5]
    assert docs.limit(0).select(toxicity.toxicity_score("text", model)).count() == 0


def plain_runs(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_resampling_matches_a_plain_version(spark):
    rng = random.Random(5)
    vocabulary = ["tea", "Über", "river", "7", "code-base", "ÉTÉ", "日本", "x", "it's"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(400)] + ODD_TEXTS
    rows = [(i, t, 1.5) for i, t in enumerate(texts)]
    rows += [(None, texts[3], 0.0), (7, "river tea " * 30, 0.0), (7, "river tea " * 30, 0.0)]
    target = ["river tea", "tea river river", None, "日本 tea"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight double").repartition(5)
    asked = spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string")

    own, wanted = (Counter(b for t in side for b in plain_runs(t)[1]) for side in ([r[1] for r in rows], target))
    def gain(b: int) -> int:
        above, below = (wanted[b] + 1) * (own.total() + 10_000), (own[b] + 1) * (wanted.total() + 10_000)
        return math.floor(1000 * math.log(above / below))

    expected = []
    for doc_id, text, _ in rows:
        words, runs = plain_runs(text)
        weight = sum(map(gain, runs))
        name = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20])
    order = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = [(*r[:4], i) for i, r in enumerate(order[: 20 * len(order) // 100], 1)]
    rest = [(*r[:4], None) for r in [*order[len(drawn) :], *(r for r in expected if not r[4])]]
    got = [tuple(r) for r in resampling.resampled(docs, asked, percent=20).collect()]
    assert Counter(got) == Counter(drawn + rest)
    assert resampling.resampled(docs.limit(0), asked).count() == 0
    assert resampling.resampled(docs, asked.limit(0)).count() == len(rows)


def test_bit_planes_give_the_plain_sum():
    rng = np.random.default_rng(1)
    gains = rng.integers(-12_000, 12_000, resampling.BUCKETS)
    runs = np.concatenate([rng.integers(0, resampling.BUCKETS, 3000), np.full(70_000, 17), np.full(5, 9_999)])
    assert resampling.GainPlanes(gains).weight(runs) == gains[runs].sum()
    assert resampling.GainPlanes(np.zeros_like(gains)).weight(runs) == 0


@pytest.fixture(scope="module")
def tokenizer_files() -> tuple[bytes, bytes]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()


SPELLED = ODD_TEXTS + [
    "plain text, it's 12345 times!", "</s> <s> <|endoftext|> [INST]", "a ▁ b", "tab\tand\r\n\n  lines  ", "\x00 zero \x7f", "😀👍🏽 naïve ÇÀ",
    " leading", "ﬁne ① ²", "é combined",
]


def test_alignment_matches_a_plain_version(spark, tokenizer_files):
    rng = random.Random(9)
    texts = SPELLED + ["".join(rng.choices("ab the ing Éx0.\n", k=rng.randint(1, 300))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2), (3, texts[9], 2), (3, texts[9], 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(3)
    bytewise = Tokenizer.from_str(tokenizer_files[0].decode())
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_files[1])
    letters = alignment.byte_letters()

    def spelled(text: str) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
        first = bytewise.encode(" " + text, add_special_tokens=False)
        second = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        return [(i, bytes(letters[c] for c in t)) for i, t in zip(first.ids, first.tokens, strict=True)], [
            (i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in second]

    plain, counts = [], Counter()
    for doc_id, text, _ in rows:
        a, b = spelled(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            plain.append((doc_id, 0, 0, [], []))
            continue
        groups, links, left, right = [], [], [[], 0], [[], 0]
        a_rest, b_rest = list(a), list(b)
        while a_rest or b_rest:
            side, rest = (left, a_rest) if left[1] <= right[1] and a_rest else (right, b_rest)
            token, data = rest.pop(0)
            side[0].append(token)
            side[1] += len(data)
            if left[1] == right[1]:
                groups.append(",".join(map(str, left[0])) + "|" + ",".join(map(str, right[0])))
                links.append((left[0][-1], right[0][-1]))
                left[0], right[0] = [], []
        counts.update(links)
        plain.append((doc_id, len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [(i, a, b, len(g), len(k), sum(counts[x] == most[x[1]] for x in k), sum(counts[x] for x in k),
                 hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, a, b, g, k in plain]
    got = [tuple(r) for r in alignment.alignment(docs, *tokenizer_files).collect()]
    assert Counter(got) == Counter(expected)
    assert sum(1 for r in expected if r[1]) > 70
    assert alignment.alignment(docs.limit(0), *tokenizer_files).count() == 0


def test_aligned_documents_are_stored_one_by_one(spark, tokenizer_files):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)] + [(50, None)], "doc_id long, text string").coalesce(1)
    rows = alignment.aligned_documents(docs, *tokenizer_files).collect()
    assert sorted(r.doc_id for r in rows) == list(range(51))
    assert [len(r.links) for r in rows] == [4 * r.n_groups for r in rows]
    # The pairs of a block are kept once, not with each document.
    assert sum(r.pairs is not None for r in rows) == len({r.block for r in rows}) == 1


def test_shared_ends_are_all_found():
    rng = np.random.default_rng(3)
    for share in (0.02, 0.3, 0.9):
        a, b = (np.unique(rng.integers(0, 5000, int(5000 * s))) for s in (share, 0.5))
        at_a, at_b = alignment.shared_ends(a, b, np.array([0]), np.array([len(a)]))
        both = np.intersect1d(a, b)
        assert a[at_a].tolist() == both.tolist() == b[at_b].tolist()
