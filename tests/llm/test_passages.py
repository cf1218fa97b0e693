"""Removal of repeated passages against brute force on made-up documents."""

import random
import re

import pytest

from tablesentry.llm.passages import runs, windows, without_repeats

SPAN = 50


def _plain(rows):
    """``(id, n_words, n_removed, text)`` by comparing all windows; null ids come last."""
    last = 2**63
    first, split = {}, []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        split.append((last if i is None else i, words))
        for k in range(len(words) - SPAN + 1):
            key = tuple(words[k : k + SPAN])
            first[key] = min(first.get(key, last), split[-1][0])
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - SPAN + 1) if first[tuple(words[k : k + SPAN])] < i for j in range(SPAN)}
        left = [w for k, w in enumerate(words) if k not in gone]
        out.append((None if i == last else i, len(words), len(gone), " ".join(left)))
    return out


def _rows():
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(3000)}é" for _ in range(n)]
    passage, long = words(55), words(400)
    rows = [(3, None), (4, ""), (5, " \n"), (6, " ".join(words(49))), (9, " ".join(words(50))), (8, "same " * 300), (7, "same " * 180 + "end")]
    # Made-up texts with a shared passage in other surroundings, copies, near copies and repeats within one text.
    rows += [(i, " ".join(words(rng.randrange(60)) + passage + words(rng.randrange(60)))) for i in range(20, 60)]
    for i in range(60, 75):
        near = list(long)
        near[rng.randrange(400)] = "changed"
        rows.append((i, "\t".join(near)))
    rows += [(i, " ".join(long)) for i in (80, 81, 81, 2)]
    rows += [(90, " ".join(long[:120] * 3)), (None, " ".join(long[50:130])), (None, " ".join(long[50:130])), (91, "x y z " * 60), (92, "y z x " * 60)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("bits", "most"), [(20, 10_000), (15, 3)])
def test_repeats_match_brute_force(spark, bits, most):
    """Also where every bit of the map is soon set and most buckets are cut up."""
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, key string, id int")
    found = without_repeats(docs, map_bits=bits, bucket_pieces=most).collect()
    assert sorted(map(tuple, found), key=lambda r: str(r)) == sorted(_plain(rows), key=lambda r: str(r))


def test_an_empty_table_gives_an_empty_result(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string"), map_bits=15).count() == 0


def test_runs_cover_every_window_once():
    words = [f"{i * i % 83}".encode() for i in range(500)]
    starts, lengths, keys = runs(words)
    assert starts[0] == 0 and (starts[1:] == starts[:-1] + lengths[:-1]).all() and lengths.sum() == 451
    assert len(keys) == len(starts) < 60
    packed = b" ".join(words[:60])
    assert windows(packed) == [b" ".join(words[i : i + 50]) for i in range(11)]
