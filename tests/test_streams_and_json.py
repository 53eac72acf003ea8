import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.operators import products
from clickscope.streaming import adclicks


def test_publish_rejects_what_the_line_cannot_carry(spark):
    t = dt.datetime(2026, 3, 1, 0, 1, 43, 772000)
    rows = [(t, "Aldora", "Brevik", 1000003691, 2073), (t, "Aldora", "Selby Vale", 1, 2), (t, "", "X", 1, 2),
            (None, "A", "B", 1, 2), (t, "A", "B", None, 2), (t, "A", "B\t", 1, 2), (t, "Aldora", "Brevik", 1000003691, 2073)]
    clicks = spark.createDataFrame(rows, schemas.AD_CLICK_SOURCE)
    lines = [r.value for r in adclicks.to_lines(clicks).collect()]
    assert lines == ["1772323303772 Aldora Brevik 1000003691 2073"] * 2
    assert adclicks.rejected(clicks).count() == 5
    back = adclicks.parse_lines(adclicks.to_lines(clicks)).collect()[0]
    assert (back.province, back.city, back.user_id, back.ad_id, back.is_valid) == ("Aldora", "Brevik", 1000003691, 2073, True)


def test_ingest_flags_malformed_records(spark):
    # Records made up for the test; all but the first are malformed on purpose.
    values = ["1772324531889 Aldora Brevik 7 3", "bad line", "", None, "1772324531889  Aldora  Brevik  7  3",
              "1772324531889 Aldora Brevik 7 3\r", "1772324531889 Aldora Brevik 7 -3", "1772324531889 Aldora Brevik 7",
              "1772324531889 Aldora Brevik 7 99999999999999999999", "2026-03-01 05:12:59 A B 7 3",
              "1772324531889 Aldora Brevik user7 3", "1772324531889 Aldora Brevik 7 3 4"]
    log = spark.createDataFrame([(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)], schemas.AD_LOG)
    got = adclicks.ingest(log).orderBy("log_offset").collect()
    assert [r.is_valid for r in got] == [True] + [False] * (len(values) - 1)
    millis = adclicks.ingest(log).where("is_valid").select(F.unix_millis("ts")).collect()
    assert millis == [(1772324531889,)]
    assert all(r.province is None and r.ts is None for r in got[1:])


def test_stream_restart_does_not_republish(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    t = dt.datetime(2026, 3, 1, 0, 0, 0)
    spark.createDataFrame([(t, "A", "B", 1, 2)] * 3, schemas.AD_CLICK_SOURCE).write.parquet(f"{src}/part1")
    def run():
        for q in adclicks.publish_stream(spark, f"{src}/*", f"{work}/log", f"{work}/rejected", f"{work}/ck"):
            q.awaitTermination()
    run()
    assert spark.read.text(f"{work}/log").count() == 3
    run()  # restart with nothing new: nothing published twice
    assert spark.read.text(f"{work}/log").count() == 3
    spark.createDataFrame([(t, "C", "D", 5, 6), (None, "C", "D", 5, 6)], schemas.AD_CLICK_SOURCE).write.parquet(f"{src}/part2")
    run()
    assert spark.read.text(f"{work}/log").count() == 4
    assert spark.read.parquet(f"{work}/rejected").count() == 1


def test_minute_counts_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="minutes-")
    src = os.path.join(work, "src")
    def batch(part, values):
        rows = [(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, schemas.AD_LOG).write.parquet(f"{src}/{part}")
    def run():
        adclicks.minute_counts_stream(spark, f"{src}/*", f"{work}/out", f"{work}/ck").awaitTermination()
    batch("a", ["1772323303772 A B 1 2", "1772323303999 A B 1 2", "junk"])
    run()
    batch("b", ["1772323260000 A B 1 2", "1772323303772 A B 1 2"])
    run()
    run()
    got = {r.time_key: r.clicks for r in adclicks.read_minute_counts(spark, f"{work}/out").collect()}
    assert got == {"202603010001": 4}


def test_json_attributes(spark):
    # Extension fields made up for the test, truncated and non-JSON ones included.
    values = ['{"product_status": 0}', '{"product_status": "1", "seller": {"tier": 2}}', '{"product_status": null}',
              '{"x": {"product_status": 1}}', '{"product_status": 0', "status=0", "", None,
              '{"brand_id": 54.47, "product_status": {"a": [1, 2]}}', '[{"product_status": 1}]']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "product_id long, extend_info string")
    got = [tuple(r)[2:] for r in products.extract_json(df, "extend_info", ["product_status", "brand_id"])
           .orderBy("product_id").collect()]
    assert got == [("0", None), ("1", None), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None), ('{"a":[1,2]}', "54.47"), (None, None)]


def test_kafka_records_map_onto_the_log(spark):
    # A made-up Kafka batch: binary values with partition, offset and timestamp.
    records = spark.createDataFrame(
        [(b"1772324531889 Aldora Brevik 7 3", 2, 10, dt.datetime(2026, 3, 1))],
        "value binary, partition int, offset long, timestamp timestamp")
    row = adclicks.ingest(adclicks.from_kafka(records)).collect()[0]
    assert (row.log_partition, row.log_offset, row.city, row.is_valid) == (2, 10, "Brevik", True)


def test_published_records_ingest_back_to_the_same_clicks(spark):
    work = tempfile.mkdtemp(prefix="round-trip-")
    src = os.path.join(work, "src")
    # Clicks made up for the test, one of them not publishable.
    rows = [(dt.datetime(2026, 3, 1, 0, 1, 43, 772000), "Aldora", "Brevik", 1000003691, 2073),
            (dt.datetime(2026, 3, 1, 0, 2, 0), "Belmar", "Kelso", 7, 3),
            (dt.datetime(2026, 3, 1, 0, 2, 0), "Belmar", "Kelso", 7, 3),
            (dt.datetime(2026, 3, 1, 0, 3, 0), "Drevia", "Selby Vale", 8, 4)]
    clicks = spark.createDataFrame(rows, schemas.AD_CLICK_SOURCE)
    clicks.write.parquet(f"{src}/part1")
    for q in adclicks.publish_stream(spark, f"{src}/*", f"{work}/log", f"{work}/rejected", f"{work}/ck-pub"):
        q.awaitTermination()
    adclicks.ingest_stream(spark, f"{work}/log", f"{work}/clicks", f"{work}/ck-in", fmt="text").awaitTermination()
    back = adclicks.read_ingested(spark, f"{work}/clicks").select("click_time", "province", "city", "user_id", "ad_id")
    sent = clicks.where(adclicks.publishable(clicks))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sent.collect()))


def test_minute_counts_of_an_empty_log_read_back_empty(spark):
    work = tempfile.mkdtemp(prefix="empty-minutes-")
    spark.createDataFrame([], schemas.AD_LOG).write.parquet(f"{work}/src/part")
    adclicks.minute_counts_stream(spark, f"{work}/src/*", f"{work}/out", f"{work}/ck").awaitTermination()
    assert adclicks.read_minute_counts(spark, f"{work}/out").count() == 0


def test_minutes_are_counted_in_parallel(spark):
    work = tempfile.mkdtemp(prefix="parallel-minutes-")
    rows = [(0, i, dt.datetime(2026, 3, 1), f"{1772323303772 + 60_000 * i} A B 1 2") for i in range(50)]
    spark.createDataFrame(rows, schemas.AD_LOG).coalesce(1).write.parquet(f"{work}/src/part")
    query = adclicks.minute_counts_stream(spark, f"{work}/src/*", f"{work}/out", f"{work}/ck")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId))
              for s in tracker.getJobInfo(j).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [s.numTasks for s in stages if s]


def test_ingest_writes_each_record_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="ingest-restart-")

    def arrive(name, offset, *values):  # records made up for the test
        rows = [(0, offset + i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, schemas.AD_LOG).write.parquet(f"{work}/src/{name}")

    def run():
        adclicks.ingest_stream(spark, f"{work}/src/*", f"{work}/clicks", f"{work}/ck").awaitTermination()
        found = adclicks.read_ingested(spark, f"{work}/clicks").orderBy("log_offset").collect()
        bad = adclicks.read_quarantined(spark, f"{work}/clicks").orderBy("log_offset").collect()
        return [(r.log_offset, r.city, r.is_valid) for r in found], [r.value for r in bad]

    arrive("a", 0, "1772323303772 A B 1 2", "junk")
    first = [(0, "B", True), (1, None, False)], ["junk"]
    assert run() == first and run() == first
    arrive("b", 2, "1772323303772 A C 1 2", None)
    assert run() == (first[0] + [(2, "C", True), (3, None, False)], ["junk", None])
