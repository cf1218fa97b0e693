"""Pairs of renamed columns, against trying every choice."""

from __future__ import annotations

import random
from datetime import datetime
from fractions import Fraction
from itertools import combinations

from tablesentry.operators.renames import best_pairs, column_renames


def _tried(pairs):
    options = []
    for size in range(len(pairs) + 1):
        for some in combinations(sorted(pairs), size):
            if len({o for o, _ in some}) == len({n for _, n in some}) == size:
                options.append((-sum(pairs[p] for p in some), list(some)))
    return min(options)[1]


def test_choice_matches_trying_all():
    rng = random.Random(2)
    for _ in range(300):
        all_pairs = [(o, n) for o in "abcd" for n in "wxyz"]
        pairs = {p: Fraction(rng.randint(2, 5), 5) for p in rng.sample(all_pairs, rng.randint(0, 9))}
        assert best_pairs(pairs) == _tried(pairs)


def test_renames_between_captures(spark):
    captures = {
        1: [("email", "string"), ("Total ", "double"), ("city", "string"), ("old", "int")],
        2: [("e_mail", "string"), ("total", "double"), ("postcode", "string"), ("olds", "bigint")],
        3: [("e_mail", "string"), ("total", "double"), ("post_code", "string"), ("olds", "bigint")],
    }
    rows = [("shop", "t", datetime(2026, 1, day), i, name, kind, "NULLABLE") for day, columns in captures.items() for i, (name, kind) in enumerate(columns)]
    schema = "dataset string, table_name string, captured_at timestamp, ordinal int, column_name string, data_type string, mode string"
    found = column_renames(spark.createDataFrame(rows + rows[:1], schema)).collect()
    got = sorted((r.captured_at.day, r.old_name, r.new_name, round(r.similarity, 4)) for r in found)
    assert got == [(2, "Total ", "total", 1.0), (2, "email", "e_mail", 0.8333), (3, "postcode", "post_code", 0.8889)]
