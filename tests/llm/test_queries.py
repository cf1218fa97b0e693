"""The ready-made queries over a folder of tables: columns, rows, and rules that hold for every row."""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import pytest

from tablesentry.llm import queries

COLUMNS = {
    "quality_neighbours": "doc_id:bigint held_out:boolean score:double predicted:int",
    "toxicity_scores": "doc_id:bigint held_out:boolean score:double predicted:int",
    "simhash_near_duplicates": "doc_id:bigint fingerprint:string component_id:bigint",
    "radix_exact_duplicates": "doc_id:bigint keep_id:bigint group_size:bigint kept:boolean text_sha256:string",
    "dataset_manifest": "doc_id:bigint leaf:string subroot:string root:string proof_sha256:string folded_root:string verified:boolean",
    "importance_sample": "doc_id:bigint n_features:bigint weight:bigint score:bigint rank:bigint",
    "repeated_passages": "doc_id:bigint n_words:bigint n_removed:bigint kept_sha256:string",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_document_gets_its_row(spark, sf0001, name):
    found = getattr(queries, name)(spark, sf0001)
    assert " ".join(f"{c}:{t}" for c, t in found.dtypes) == COLUMNS[name]
    texts = {r.doc_id: r.text for r in queries.table(spark, sf0001, "documents").select("doc_id", "text").collect()}
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        if "held_out" in r:
            limit = queries.TOXIC_LIMIT if name == "toxicity_scores" else queries.QUALITY_LIMIT
            assert r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= limit) and 0 <= r.score <= 1
        if name == "simhash_near_duplicates":
            assert re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id
        if name == "dataset_manifest":
            assert r.verified == (crc32(str(r.doc_id).encode()) % 7 != 0)
        if name == "repeated_passages" and not r.n_removed:
            words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
            assert (r.n_words, r.kept_sha256) == (len(words), hashlib.sha256(" ".join(words).encode()).hexdigest())
