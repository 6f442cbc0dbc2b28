"""Jobs that write: each run sees the current input, and nothing of the last run's stays."""

from __future__ import annotations

from stockplan.functions import is_json_object, whole_units
from stockplan.operators import messages, validation
from stockplan.plans.params import RECORDS_TODAY
from stockplan.sources.tables import read_table
from pyspark.sql import functions as F


def test_files_added_during_a_session_are_read(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    assert read_table(spark, scratch, "t").count() == 3
    spark.range(4).write.mode("append").parquet(f"{scratch}/t.parquet")
    assert read_table(spark, scratch, "t").count() == 7


def test_publishing_again_drops_queues_without_messages(spark, scratch):
    columns = "seq long, queue string, topic string, module string, ts timestamp_ntz, body string"
    rows = spark.createDataFrame([(1, "a", None, "m", None, "x"), (2, "b", None, "m", None, None)], columns)
    messages.publish(rows, f"{scratch}/out")
    messages.publish(rows.where("queue = 'a'"), f"{scratch}/out")
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out").collect()] == [1]


def test_only_whole_json_objects_count(spark):
    good = ['{"a":1}', ' {"a": {"b": [1]}} ', "{}"]
    bad = ['{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}', "{'a':1}", '{"a":"x\ny"}', "[1]", "1", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_json_object(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_record_times_do_not_depend_on_the_session_time_zone(spark):
    text = '{"created_at":"2021-03-14 02:30:00","updated_at":"2021-03-14","pred_ratio":"1.5d","shortage":1}'
    rows = spark.createDataFrame([(1, text)], "record_id long, payload string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = validation.conform_orders(rows, "payload", RECORDS_TODAY).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (str(found.created_at), str(found.updated_at)) == ("2021-03-14 02:30:00", "2021-03-14 00:00:00")
    assert found.errors == ["pred_ratio"] and found.pred_ratio is None and found.valid is False


def test_whole_units_of_nan_is_zero(spark):
    assert spark.range(1).select(whole_units(F.lit(float("nan")))).first()[0] == 0
