"""Archives, training mix, licence notices and tool calls on small made-up rows."""

import json

import pytest
from pyspark.sql import functions as F

from tablesentry.llm.curriculum import training_order, training_plan, word_count
from tablesentry.llm.licenses import NOTICES, bands_for, license_matches
from tablesentry.llm.tool_calls import canonical, linked_calls
from tablesentry.llm.warc import new_folder, read_archive, write_archive


def test_archive_round_trip(spark):
    big = "<p>é</p>" * 200
    rows = [(1, "http://a/ü x%20y?q=%2Fb", big), (2, None, big), (3, "http://c", ""), (4, "http://d", None), (5, "e", "short"), (6, "f", "short"), (7, "g", "x\r\n\r\n" * 200_000), (None, "h", big)]
    pages = spark.createDataFrame(rows, "page long, url string, body string")
    index = write_archive(pages, new_folder(pages), "page", "url", "body", "2026-01-01T00:00:00Z")
    found = {r.id: r for r in read_archive(index).collect()}
    assert len(found) == len(rows)
    for page, url, body in rows:
        record = found[str(page or "")]
        assert record.payload_bytes == len((body or "").encode()) and record.url == (url or "")
        if page in (1, None):
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", "2", None)
            assert record.payload_digest == found["2"].payload_digest
        else:
            assert (record.record_type, record.refers_to, record.payload.decode()) == ("response", None, body or "")
    assert read_archive(write_archive(pages.limit(0), new_folder(pages), "page", "url", "body", "")).count() == 0


def test_training_plan_meets_its_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, f"{'w ' * (i % 50)}") for i in range(3000)] + [(5000, "lone", "w " * 900), (5001, "empty", None)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    sizes = docs.select("id", "source", word_count(F.col("text")).alias("size"))
    weights = spark.createDataFrame([("a", [4.0, 2.0]), ("b", [1.0]), ("c", [0.0, 2.0, 4.0]), (None, [1.0, 1.0]), ("lone", [1.0, 1.0])], "source string, weights array<double>")
    plan = training_plan(sizes, weights)
    assert plan.count() == len(rows)
    assert plan.where("taken > 2 * size").count() == 0
    total = sizes.agg(F.sum("size")).first()[0]
    per = {r.source: r for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()}
    assert all(abs(r.taken - r.target) <= 0.5 for r in per.values())
    assert sum(r.target for r in per.values()) == pytest.approx(1.5 * total)
    assert per["a"].target == pytest.approx(min(2 * per["a"].size, 3 * per["b"].target))
    order = training_order(plan, docs.select("id", "text")).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    middle = lambda s: sum(r.position * r.words for r in order if r.source == s) / per[s].taken
    # A falling line of weights has its centre before the middle, a rising one after it.
    assert middle("a") == pytest.approx(4 / 9, abs=0.02) and middle("c") == pytest.approx(2 / 3, abs=0.02)
    assert plan.exceptAll(training_plan(sizes, weights)).count() == 0


def test_license_notices(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    rows = [(i, f"{filler}\n{text.upper()}\n{filler}") for i, (_, text) in enumerate(NOTICES)]
    rows += [(90, " ".join(t for _, t in NOTICES)), (91, filler), (92, None), (93, ""), (94, "the MIT License"), (None, NOTICES[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("clash"))
    found = {(r.id, r.license) for r in license_matches(docs, spark.createDataFrame(NOTICES, "license string, text string")).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(NOTICES)} | {(90, name) for name, _ in NOTICES} | {(None, "MIT")}
    assert (1 - 0.2) ** bands_for(0.2, 1e-4) <= 1e-4


def test_linked_calls(spark):
    # Made-up calls: a chain, a circle, wrong arguments, broken JSON, no answer, a repeat, no id.
    calls = [
        (1, "a", 3, "add", '{"y": 2.0, "x": {"$result": "b"}}'), (1, "b", 1, "add", '{"x":1,"y":1}'), (1, "b", 5, "add", "{}"),
        (1, "c", 4, "add", '{"x": {"$result": "a"}, "y": {"$result": "b"}}'), (1, "d", 6, "add", '{"x": {"$result": "e"}, "y": 1}'),
        (1, "e", 7, "add", '{"x": {"$result": "d"}, "y": 1}'), (2, "a", 1, "add", '{"x": "1"}'), (2, "b", 1, "add", '{"x"'), (2, "c", 1, "gone", None), (2, None, 1, "add", '{"x":1,"y":1}'),
    ]
    results = [(1, x, 9, f'{x} "said"') for x in "abde"] + [(1, "b", 10, "late"), (3, "a", 1, "stray")]
    schema = json.dumps({"type": "object", "required": ["x", "y"], "properties": {"x": {"type": "number"}, "y": {"type": "number"}}})
    found = linked_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn int, content string"),
        spark.createDataFrame([("add", schema)], "name string, schema string"),
    ).collect()
    got = {(r.conv_id, r.call_id): r for r in found}
    assert len(found) == len(got) == 9
    assert [got[1, x].step for x in "bac"] == [1, 2, 3] and got[1, "d"].step is None
    status = {k: r.status for k, r in got.items()}
    assert status == {(1, "a"): "ok", (1, "b"): "ok", (1, "c"): "unanswered", (1, "d"): "circular", (1, "e"): "circular", (2, "a"): "invalid", (2, "b"): "invalid", (2, "c"): "invalid", (2, None): "unanswered"}
    assert got[1, "a"].message == '{"arguments":{"x":{"$result":"b"},"y":2},"id":"a","name":"add","result":"a \\"said\\""}'
    assert json.loads(got[1, "c"].message)["result"] is None
    assert got[2, "a"].errors == ["y: missing", "x: not of type number"]
    with pytest.raises(ValueError):
        canonical(float("nan"))
