"""Lines, numbers and outputs at the edge of what counts; all rows are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabwright.functions.jsonfields import json_number, json_record
from tabwright.plans import aircraft, wrangle
from tabwright.session import fresh_dir
from tabwright.sources.files import read_json_lines
from tabwright.sources.schemas import BUSINESS_LINE

BROKEN = [
    '{"a":1} trailing', '{"a":1}{"b":2}', "{'a':1}", '{"a":1}] x', '{"a":1},{"b":2}', '{"a":NaN}',
    "[1]", "null", "", "{", '"text"', '[{"a":1}]',
]  # each is not one JSON object


def test_only_one_whole_object_is_a_record(spark):
    good = ['{"a":1}', ' {"a":null, "b":{"c":[1]}} ', "{}"]
    rows = spark.createDataFrame([(line,) for line in good + BROKEN], "line string")
    accepted = rows.where(json_record("line").isNotNull()).collect()
    assert [r.line for r in accepted] == good


@pytest.mark.parametrize(
    ("text", "number"),
    [('"NaN"', None), ('"Infinity"', None), ('"5d"', None), ('" 4.5 "', 4.5), ("57", 57.0), ('"-1e2"', -100.0)],
)
def test_only_numbers_become_numbers(spark, text, number):
    record = json_record(F.lit(f'{{"n":{text}}}'))
    assert spark.range(1).select(json_number(record, "n", "double")).first()[0] == number


@pytest.mark.parametrize("lines", [[], ["broken"], ['{"business_id":"b"}']])
def test_ingest_of_one_kind_of_lines(spark, lines):
    path = fresh_dir(spark, "test-ingest")
    frame = spark.createDataFrame(list(enumerate(lines)), BUSINESS_LINE)
    wrangle.ingest_lines(frame, path)
    records = wrangle.ingested_records(spark, path)
    assert records.count() == sum(line.startswith("{") for line in lines)
    assert records.columns[:2] == ["line_no", "business_id"]


@pytest.mark.parametrize(("icao", "failing"), [("ABC123", 0), ("ABC123\n", 1)])
def test_validation_where_every_report_has_one_outcome(spark, icao, failing):
    folder = fresh_dir(spark, "test-positions")
    row = (1, icao, 1, 1_700_000_000_000, 1.0, 2.0, datetime(2024, 1, 1))
    schema = "pos_id long, icao string, f_seen long, pos_time long, lat float, lon float, received_at timestamp"
    spark.createDataFrame([row], schema).write.parquet(f"{folder}/aircraft_positions.parquet")
    assert aircraft.aircraft_position_validation(spark, folder).count() == failing


def test_a_busy_aircraft_is_spread_over_tasks_without_broadcast(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        week = spark.range(7 * 24 * 60).select(
            F.lit("ABC123").alias("icao"), (F.col("id") * 60_000 + 1_700_000_000_000).alias("pos_time"),
            F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"),
        )
        stray = week.limit(1).withColumn("pos_time", F.lit(0).cast("long"))
        legs = aircraft.tracked(week.unionByName(stray))
        assert legs.select(F.max("seq")).first()[0] == 7 * 24 * 60 + 1
        slices = aircraft.usable(week.unionByName(stray)).repartition(8, "icao", "__bucket")
        assert slices.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("line", [line for line in BROKEN if line])
def test_json_lines_stop_at_anything_but_one_object(spark, tmp_path, line):
    (tmp_path / "good.json").write_text('{"a":1}\n\n {"a":null} \n')
    assert {r.a for r in read_json_lines(spark, str(tmp_path), "a long").collect()} == {1, None}
    (tmp_path / "more.json").write_text('{"a":2}\n' + line + "\n")
    with pytest.raises(Exception, match="not one JSON object"):
        read_json_lines(spark, str(tmp_path), "a long").count()
    assert read_json_lines(spark, str(tmp_path), "a long", mode="PERMISSIVE").count() >= 3
