"""Exact and near duplicates against brute force on small made-up texts."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tablesentry.llm import exact_dedup, simhash
from tablesentry.llm.components import components
from tablesentry.llm.exact_dedup import exact_duplicates
from tablesentry.llm.simhash import fingerprint, links, near_duplicates, plan_parts

LONG = "the quick brown fox " * 400
# Made up: copies, spacing variants, long shared beginnings, empty and null texts, repeated rows.
ROWS = [
    (1, "a b c d"), (2, "ab cd"), (3, "a  b c\td"), (4, None), (5, ""), (6, " \n"), (7, LONG), (8, LONG + "x"), (9, LONG + "y"),
    (10, LONG.replace(" ", "")), (11, "x" * 64), (12, "x" * 65), (13, "x" * 64), (14, "only one"), (15, "é e"), (15, "é e"), (None, "ab cd"),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in ROWS], "doc_id long, text string, id string, grp string")


def test_exact_duplicates_match_brute_force(docs):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0))
    found = exact_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    wanted = sorted((i is None, i or 0, *_best(groups, t)) for i, t in ROWS)
    assert sorted((r.id is None, r.id or 0, r.keep_id, r.group_size, r.text_sha256) for r in found) == wanted
    assert sum(r.kept for r in found) == len(groups)


def _best(groups, text):
    bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
    return min(groups[bare])[2], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest()


def test_texts_that_stand_alone_are_not_moved(spark, monkeypatch):
    # Made-up texts: 300 of their own, and two pairs of copies.
    texts = [f"{i:03} " + "x" * 2000 for i in range(300)] + ["y" * 2000, "z" * 2000] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = []
    maybe_shared = exact_dedup._maybe_shared

    def seen(*args):
        marked.append(maybe_shared(*args))
        return marked[-1]

    monkeypatch.setattr(exact_dedup, "_maybe_shared", seen)
    found = exact_duplicates(rows).where("group_size > 1")
    assert sorted((r.id, r.keep_id) for r in found.collect()) == [(300, 300), (301, 301), (302, 300), (303, 301)]
    assert [m.where("maybe").count() for m in marked] == [4] * len(marked)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_duplicates(none).count() == 0
    assert near_duplicates(none).count() == 0


def test_fingerprint_counts_bits_of_all_shingles():
    text = "One TWO\tthree  two one É two one two three"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % 2**64 == bits
    assert fingerprint(b"Two words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(b" \n") == 0


@pytest.mark.parametrize("count", [100, 10**7, 10**11])
def test_every_close_pair_is_found(spark, count):
    """Whatever plan the assumed number of rows leads to, the links are those of brute force."""
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**63), 2**63 - 1, 30).tolist()
    prints = set(base)
    for value in base:
        for flips in range(1, 6):
            mask = sum(1 << int(b) for b in rng.choice(63, flips, replace=False))
            prints.add(value ^ mask)
    prints = sorted(prints)
    close = {(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) % 2**64).bit_count() <= 3}
    plan = plan_parts(count, np.eye(65), 3)
    assert sum(t + 1 for _, t in plan) == 4
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(prints)], "fingerprint long, first_id long")
    assert {tuple(sorted(r, reverse=True)) for r in links(rows, plan, 3).collect()} == close


def test_near_duplicates_keep_every_row(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    by_id = {r.id: r.component_id for r in found}
    assert by_id[3] == by_id[1] and by_id[5] == by_id[6] == by_id[4] == 4 and by_id[13] == 11 and by_id[None] == 2


def test_rows_without_an_id_link_others(spark, monkeypatch):
    # Made-up fingerprints: 0 and 63 are near only by way of 7, whose row has no id.
    prints = spark.createDataFrame([(5, 0), (None, 7), (3, 63), (None, 2**40 - 1)], "id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: prints)
    found = {r.fingerprint: r.component_id for r in near_duplicates(prints).collect()}
    assert found == {0: 3, 7: 3, 63: 3, 2**40 - 1: None}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
