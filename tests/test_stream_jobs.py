"""The registered stream jobs read the whole event table, in either layout."""

import os
import tempfile

from conftest import data_dir

from staywise.plans import etl, streams


def _folder_of_parts(spark, source):
    folder = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    for name in ("web_events", "hotel_hosts"):
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_streamed_profiles_equal_the_batch_table_for_a_file_and_for_part_files(spark):
    source = data_dir("sf0.001")
    wanted = {r["user_pseudo_id"] for r in etl.build_users(spark, source).select("user_pseudo_id").collect()}
    for folder in (source, _folder_of_parts(spark, source)):
        users = streams.stream_user_profiles(spark, folder, files_per_batch=2).select("user_pseudo_id").collect()
        assert {r["user_pseudo_id"] for r in users} == wanted
        assert len(users) == len(wanted)


def test_streamed_facts_have_as_many_rows_from_part_files_as_from_one_file(spark):
    source = data_dir("sf0.001")
    counts = [streams.stream_booking_facts(spark, f).groupBy("fact").count().collect() for f in (source, _folder_of_parts(spark, source))]
    assert sorted(map(tuple, counts[0])) == sorted(map(tuple, counts[1])) != []
