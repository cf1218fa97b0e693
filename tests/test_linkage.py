"""Duplicate accounts against comparing all pairs; names and addresses are made up for the test."""

from __future__ import annotations

import random

from tablesentry.operators.linkage import duplicate_accounts, linked_groups


def _close(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _match(a, b) -> bool:
    clean = lambda v: (v or "").strip(" ").lower()
    mails, names = (clean(a[1]), clean(b[1])), (clean(a[2]), clean(b[2]))
    same_mail = mails[0] and mails[0] == mails[1]
    return bool(same_mail or (a[3] is not None and a[3] == b[3] and all(names) and _close(*names)))


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(11)
    name = lambda: "".join(rng.choice("aéb😀") for _ in range(rng.randint(0, 6)))
    rows = [
        (f"c{i:03}", rng.choice([None, "", f" M{rng.randint(0, 300)}@x "]), rng.choice([None, name().upper(), name() + " "]), rng.choice(["AT", "DE", "at", "FR", None]))
        for i in range(160)
    ]
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if group[b[0]] < group[a[0]] and _match(a, b):
                    group[a[0]] = group[b[0]]
        if all(group[a[0]] == group[b[0]] for a in rows for b in rows if group[a[0]] != group[b[0]] and _match(a, b)):
            break
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    want = {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}
    accounts = spark.createDataFrame(rows, "id string, mail string, name string, country string")
    got = [tuple(r) for r in duplicate_accounts(accounts, "id", "mail", "name", "country").collect()]
    assert len(got) == len(want) and set(got) == want
    assert len(sizes) > len(set(sizes.values())) and max(sizes.values()) > 2


def test_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (7, 7)], "a int, b int")
    groups = {r.id: r.group_id for r in linked_groups(links).collect()}
    assert groups == {**{i: 0 for i in range(101)}, 400: 400, 500: 400}
