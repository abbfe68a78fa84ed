"""Archives of pages without ids, and damaged records."""

import pytest

from staywise.llm import warc


def test_pages_without_an_id_are_kept(spark, tmp_path):
    rows = [(None, "u", "same"), (None, None, "alone"), (None, "v", "twice"), (None, "w", "twice"), (7, "x", "same"), (7, "x", "same")]
    path = f"file://{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = [(r["page_id"], r["url"], r["record_type"], r["refers_to"], bytes(r["block"]).decode()) for r in warc.read_archives(spark, path).collect()]
    assert sorted(found, key=str) == sorted([
        (None, "u", "revisit", 7, ""), (None, "", "response", None, "alone"), (None, "v", "response", None, "twice"),
        (None, "w", "response", None, "twice"), (7, "x", "response", None, "same"), (7, "x", "response", None, "same"),
    ], key=str)


def test_records_need_a_date_and_their_whole_payload():
    whole = warc.record(1, "u", b"text", None, "2025-01-02T03:04:05Z")
    assert warc.parse(whole)[1] == b"text"
    for damaged in (whole.replace(b"2025-01-02T", b"yesterday "), whole.replace(b"text", b"next"), whole[:-5]):
        with pytest.raises(ValueError):
            warc.parse(damaged)
