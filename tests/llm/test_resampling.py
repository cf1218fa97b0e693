"""Importance resampling against a plain version over small made-up texts."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from tablesentry.llm.resampling import bit_planes, drawn, importance_weights, sliced_product

TEXTS = [
    (1, "The cat sat. THE CAT sat on 3 mats!"), (2, None), (3, ""), (4, "Ünïcode words — and más Élan"), (5, "solve for x " * 300),
    (6, "x" * 70_000), (7, "a b"), (7, "a b"), (None, "what is the answer to question number seven of the long test that nobody likes to take at all , ever ? again"),
    *((i, f"solve for y{i} and tell what it is " * 4) for i in range(10, 60)),
]
TARGET = [(1, "Solve for x and tell what it is"), (2, None), (3, "question number seven")]


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def test_weights_and_draw_match_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, weight int")
    target = spark.createDataFrame(TARGET, "item_id long, text string")
    source, wanted = Counter(), Counter()
    for _, t in TEXTS:
        source.update(_features(t)[1])
    for _, t in TARGET:
        wanted.update(_features(t)[1])
    s_all, t_all = source.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    plain = []
    for i, t in TEXTS:
        words, found = _features(t)
        weight = sum(map(gain, found))
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        plain.append((words, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in plain if r[0] >= 20), key=lambda r: (-r[4], r[1] is not None, r[1]))
    rank = {r[1]: k + 1 for k, r in enumerate(long[: 20 * len(long) // 100])}
    assert len(rank) > 5
    found = drawn(importance_weights(docs, target), percent=20).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(((r.id, r.n_features, r.weight, r.score, r["rank"]) for r in found), key=key) == sorted(
        ((r[1], *r[2:], rank.get(r[1]) if r[0] >= 20 else None) for r in plain), key=key
    )
    assert drawn(importance_weights(docs.limit(0), target)).count() == 0


def test_sliced_product_is_the_sum_of_products():
    rng = np.random.default_rng(3)
    for most in (1, 2, 900, 10**6):
        a, b = rng.integers(0, most, 1001), rng.integers(0, 9000, 1001)
        assert sliced_product(bit_planes(a), bit_planes(b)) == int(a @ b)
    assert sliced_product(bit_planes(a), bit_planes(0 * b)) == 0
