"""The bit table that keeps rows out of a join they have no part in."""

from __future__ import annotations

import pytest

from tagtrail.llm import texts


@pytest.mark.parametrize("bits", [2**23, 64])
def test_every_match_passes_the_filter(spark, monkeypatch, bits):
    monkeypatch.setattr(texts, "FILTER_BITS", bits)
    rows = spark.createDataFrame([(i if i % 10 else None, f"row {i}") for i in range(2000)], "doc_id bigint, filter_word string")
    keys = spark.createDataFrame([(i,) for i in range(1, 2000, 50)] + [(None,)], "doc_id bigint")
    likely, others = texts.possible_matches(rows, "doc_id", keys)
    found = {row.doc_id for row in likely.collect()}
    assert found >= set(range(1, 2000, 50)) and None not in found
    assert likely.count() + others.count() == 2000
    if bits > 64:
        assert len(found) < 60
    assert texts.possible_matches(rows, "doc_id", keys.limit(0))[0].count() == 0


def test_texts_of_documents_that_stay_are_not_shuffled(spark):
    documents = spark.createDataFrame([(i or None, f"text {i}", i) for i in range(300)], "doc_id bigint, text string, filter_mask int")
    removed = spark.createDataFrame([(7,), (7,), (9,), (None,)], "doc_id bigint")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = texts.possible_matches(documents, "doc_id", removed)[1]._jdf.queryExecution().executedPlan().toString()
        left = texts.without_ids(documents, removed)
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert left.columns == documents.columns
        assert sorted(row.filter_mask for row in left.collect()) == [i for i in range(300) if i not in (7, 9)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
