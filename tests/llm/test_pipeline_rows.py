"""Rows without an id and rows that repeat one."""

import corpus_pipeline


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    docs = spark.createDataFrame([(None, one), (5, two), (5, two), (None, two), (7, three), (8, three)], "doc_id bigint, text string")
    kept = [tuple(row) for row in corpus_pipeline.one_of_each_class(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (5, two), (7, three)], key=str)
