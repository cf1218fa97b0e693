"""The stages of the corpus pipeline on documents without an id, with a repeated one, and with columns of any name."""

import tempfile

import pytest

import corpus_pipeline

WORDS = lambda k, n=60: " ".join(f"w{k}x{i * i % 97}" for i in range(n))
ITEM = WORDS("item", 24)
# Made-up documents: copies, near copies and a benchmark leak, most without an id.
ROWS = [(None, WORDS("a")), (None, WORDS("a")), (7, WORDS("b")), (7, WORDS("c")), (None, WORDS("d")), (9, WORDS("e")), (None, WORDS("e")), (None, f"{WORDS('f')} {ITEM}")]
COLUMNS = "doc_id long, text string, source string, key string, row int, doc string"


@pytest.fixture
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "web", "clash", 5, None) for i, t in ROWS]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(7, 0, 1), (9, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def _kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_stages_tell_rows_apart(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    once = sorted([(None, WORDS("a")), (7, WORDS("b")), (7, WORDS("c")), (None, WORDS("d")), (9, WORDS("e")), ROWS[-1]], key=str)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and _kept(found) == once
        assert {(r.key, r.row, r.doc) for r in found.collect()} == {("clash", 5, None)}
    assert _kept(corpus_pipeline.drop_leaks(spark, docs, folder)) == sorted(ROWS[:-1], key=str)
    assert _kept(corpus_pipeline.mix_sources(spark, docs, folder).where("pass = 0")) == sorted(ROWS, key=str)


def test_all_stages_in_a_row(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    wanted = [(None, WORDS("a")), (7, WORDS("b")), (7, WORDS("c")), (None, WORDS("d")), (9, WORDS("e"))]
    assert _kept(mix.where("pass = 0")) == sorted(wanted, key=str)
    assert sum(r.words for r in mix.collect()) == 1.5 * 60 * len(wanted)


def test_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    none.write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
