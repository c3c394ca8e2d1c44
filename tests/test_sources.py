"""Sources: topics as folders of JSON or text files, text lines, and the processing-time stamp."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators.routing import stamp_ingestion_time
from sluice.sinks.streams import await_all, stream_table_append
from sluice.sinks.tables import read_table
from sluice.sources.streams import message_stream_scan
from sluice.sources.text import text_scan

BODIES = ['{"name":"Ada","age":36}', "", "  {name:'Cy',age:7}  ", "[1]"]


def test_text_topic_keeps_bodies_unchanged(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/topic")
    with open(f"{tmp_dir}/topic/part-0.txt", "w") as f:
        f.write("\n".join(BODIES) + "\n")
    stream = message_stream_scan(spark, "text", f"{tmp_dir}/topic", options={"lineSep": "\n"})
    await_all([stream_table_append(stream, f"{tmp_dir}/out", None, f"{tmp_dir}/cp")])
    assert Counter(r.value for r in read_table(spark, f"{tmp_dir}/out").collect()) == Counter(BODIES)


def test_json_topic_with_a_schema(spark, tmp_dir):
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(BODIES)], "message_id string, value string")
    df.write.json(f"{tmp_dir}/topic")
    stream = message_stream_scan(spark, "json", f"{tmp_dir}/topic", df.schema)
    await_all([stream_table_append(stream, f"{tmp_dir}/out", None, f"{tmp_dir}/cp")])
    got = {r.message_id: r.value for r in read_table(spark, f"{tmp_dir}/out").collect()}
    assert got == {str(i): b for i, b in enumerate(BODIES)}


def test_text_scan_handles_crlf_blank_lines_and_odd_names(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in/sub dir")
    with open(f"{tmp_dir}/in/sub dir/a+b.txt", "wb") as f:
        f.write(b"one\r\n\r\n  \r\nlast")
    rows = text_scan(spark, f"{tmp_dir}/in", recursive=True).collect()
    assert [r.value for r in rows] == ["one", "", "  ", "last"]
    assert {r.path.rsplit("/", 2)[-2:] == ["sub dir", "a+b.txt"] for r in rows} == {True}


def test_processing_time_stamp_is_one_value_per_query(spark):
    df = stamp_ingestion_time(spark.range(1000).repartition(8))
    assert df.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1
