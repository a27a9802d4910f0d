"""Message decoding and exactly-once stream ingest across restarts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from scholarlake.operators.storage import read_raw, store_raw
from scholarlake.plans import streams
from scholarlake.schemas import MESSAGES, RAW
from scholarlake.session import accept_repeated_keys
from scholarlake.streaming import decode, ingest, publish, stats


def message_files(spark, src, folder, parts=3):
    """Split the message table into ``parts`` files by offset and redeliver a
    slice of the first file inside the last one."""
    msgs = spark.read.parquet(src)
    bounds = msgs.agg(F.max("msg_offset")).first()[0] + 1
    step = bounds // parts + 1
    paths = []
    for i in range(parts):
        part = msgs.filter((F.col("msg_offset") >= i * step) & (F.col("msg_offset") < (i + 1) * step))
        if i == parts - 1:
            part = part.unionByName(msgs.filter(F.col("msg_offset") < step // 2))
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def stream_from(spark, folder):
    raw = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)
    return decode.decode_messages(decode.distinct_messages(raw), keep_value=True)


def run_ingest(spark, folder, table, state):
    q = ingest.start_ingest(spark, stream_from(spark, folder), table, state, f"{state}/checkpoint")
    q.awaitTermination()
    assert q.exception() is None


def publish_files(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, os.path.basename(p) + f)):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + f))


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("msgs"))
    return message_files(spark, os.path.join(sf001, "paper_messages.parquet"), folder)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_and_redelivery_give_one_result(spark, sf001, parts, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "papers_raw.parquet"))
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    for base in (once, twice):
        store_raw(raw, f"{base}/raw")
    publish_files(parts, f"{once}/landing", 3)
    run_ingest(spark, f"{once}/landing", f"{once}/raw", f"{once}/state")
    publish_files(parts, f"{twice}/landing", 1)
    run_ingest(spark, f"{twice}/landing", f"{twice}/raw", f"{twice}/state")
    publish_files(parts, f"{twice}/landing", 3)
    run_ingest(spark, f"{twice}/landing", f"{twice}/raw", f"{twice}/state")
    a, b = read_raw(spark, f"{once}/raw"), read_raw(spark, f"{twice}/raw")
    assert rows_of(a) == rows_of(b)
    assert a.groupBy("batch_id", "arxiv_id").count().filter("count > 1").count() == 0

    # The stream equals the batch computation over all distinct messages.
    messages = spark.read.parquet(*parts)
    classified = ingest.classify(decode.decode_messages(decode.distinct_messages(messages), keep_value=True))
    loads = ingest.with_batch_dates(ingest.winners(ingest.loadable(classified)))
    untouched = raw.join(loads.select("batch_id", "arxiv_id"), ["batch_id", "arxiv_id"], "left_anti")
    expected = untouched.select(*raw.columns).unionByName(loads.select(*raw.columns))
    assert rows_of(a) == rows_of(expected)

    # Loaded messages plus dead letters are the distinct messages.
    dead = ingest.read_dead_letters(spark, f"{twice}/state")
    loaded = classified.filter(F.col("reason").isNull()).count()
    assert dead.count() + loaded == messages.dropDuplicates(["msg_partition", "msg_offset"]).count()
    assert set(r[0] for r in dead.select("reason").distinct().collect()) <= {"malformed", "empty", "no_batch",
                                                                           "invalid"}


def test_decode_labels(spark):
    # Made-up envelopes for the test.
    values = [
        json.dumps({"batch_id": "B", "domain": "cs.LG", "timestamp": "t",
                    "paper": {"arxiv_id": "x1", "title": 42, "authors": ["A", None], "extra": 1}}),
        json.dumps({"batch_id": "B", "paper": {}}),
        json.dumps({"batch_id": "B", "paper": None}),
        json.dumps({"kind": "heartbeat"}),
        '{"batch_id": "B", "paper": {"arxiv_id": "x2"',
        "[1, 2]",
        json.dumps({"paper": {"title": "Café"}}, ensure_ascii=True),
    ]
    df = spark.createDataFrame([(0, i, None, None, v) for i, v in enumerate(values)],
                               "msg_partition int, msg_offset bigint, msg_time timestamp, msg_key string, value string")
    got = {r["msg_offset"]: r for r in decode.decode_messages(df).collect()}
    assert [got[i]["status"] for i in range(7)] == ["ok", "empty", "empty", "empty", "malformed", "malformed", "ok"]
    assert got[0]["title"] == "42" and got[0]["authors"] == ["A", None] and got[0]["domain"] == "cs.LG"
    assert got[1]["batch_id"] == "B" and got[1]["arxiv_id"] is None
    assert got[6]["title"] == "Café" and got[6]["batch_id"] is None


def test_envelopes_decode_back(spark, sf001):
    import datetime as dt
    raw = spark.read.parquet(os.path.join(sf001, "papers_raw.parquet")).limit(50)
    now = dt.datetime(2024, 7, 1, 12, 30, 5, tzinfo=dt.timezone.utc)
    env = publish.encode_envelopes(raw, "s1", now)
    assert env.first()["batch_id"] == "BATCH-20240701-123005-s1"
    msgs = env.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                      F.lit(None).cast("timestamp").alias("msg_time"), F.lit(None).cast("string").alias("msg_key"),
                      "value")
    back = decode.decode_messages(msgs)
    nonempty = raw.count()
    assert back.filter("status = 'ok'").count() == nonempty
    ids = sorted(r[0] for r in back.select("arxiv_id").collect())
    assert ids == sorted(r[0] for r in raw.select("arxiv_id").collect())


def test_consumer_totals_count_each_message_once(spark, parts):
    messages = spark.read.parquet(*parts)
    classified = ingest.classify(decode.decode_messages(decode.distinct_messages(messages), keep_value=True))
    t = stats.consumer_totals(classified).first()
    distinct = messages.dropDuplicates(["msg_partition", "msg_offset"]).count()
    assert t["messages_received"] + t["errors"] + classified.filter("status = 'empty'").count() == distinct
    assert t["papers_inserted"] + t["papers_skipped"] == t["messages_received"] + classified.filter(
        "status = 'empty'").count()


def test_interval_publishing_writes_each_tick(spark, sf001, tmp_path):
    import datetime as dt
    from scholarlake.operators.refine import clean_papers
    papers = clean_papers(spark.read.parquet(os.path.join(sf001, "papers_raw.parquet")), extra=["raw_json"])
    sink = str(tmp_path / "sink")

    def batch():
        return publish.publish_batch(papers, ["cs.LG"], 5, "s1", dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))

    q = publish.publish_on_interval(spark, batch, sink, str(tmp_path / "ck"), interval="1 second")
    try:
        # A rate source always has a next tick, so wait a bounded time.
        for _ in range(60):
            if q.lastProgress is not None and q.lastProgress.get("batchId", -1) >= 0:
                break
            q.awaitTermination(1)
    finally:
        q.stop()
    got = publish.read_published(spark, sink)
    assert got.count() >= 5 and got.select("domain").distinct().first()[0] == "cs.LG"


def test_failure_mid_batch_then_restart(spark, sf001, parts, tmp_path, monkeypatch):
    raw = spark.read.parquet(os.path.join(sf001, "papers_raw.parquet"))
    clean_run, failed_run = str(tmp_path / "clean"), str(tmp_path / "failed")
    for base in (clean_run, failed_run):
        store_raw(raw, f"{base}/raw")
        publish_files(parts, f"{base}/landing", 3)
    run_ingest(spark, f"{clean_run}/landing", f"{clean_run}/raw", f"{clean_run}/state")

    real_upsert = ingest.upsert_batches
    calls = {"n": 0}

    def failing_upsert(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated loss of the job after the loads were written")
        return real_upsert(*args, **kwargs)

    monkeypatch.setattr(ingest, "upsert_batches", failing_upsert)
    q = ingest.start_ingest(spark, stream_from(spark, f"{failed_run}/landing"), f"{failed_run}/raw",
                            f"{failed_run}/state", f"{failed_run}/state/checkpoint")
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(ingest, "upsert_batches", real_upsert)
    run_ingest(spark, f"{failed_run}/landing", f"{failed_run}/raw", f"{failed_run}/state")
    assert rows_of(read_raw(spark, f"{failed_run}/raw")) == rows_of(read_raw(spark, f"{clean_run}/raw"))


def test_messages_far_behind_the_newest_are_kept(spark, tmp_dir):
    """Made-up messages in three files, newest first, one file per trigger."""
    schema = "msg_partition int, msg_offset long, msg_time timestamp, value string"
    for offset, day in ((2, "2024-12-01"), (1, "2024-09-01"), (0, "2024-06-01")):
        row = spark.createDataFrame([(0, offset, day, "{}")], schema.replace("timestamp", "string"))
        row.withColumn("msg_time", row.msg_time.cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/in")
    query = (decode.distinct_messages(stream).writeStream.format("memory").queryName("late_messages")
             .option("checkpointLocation", f"{tmp_dir}/state").trigger(availableNow=True).start())
    assert query.awaitTermination(60)
    assert sorted(r.msg_offset for r in spark.table("late_messages").collect()) == [0, 1, 2]


def test_late_papers_count_in_their_hour(spark, tmp_dir):
    """Made-up envelopes in three files, one file per trigger: an hour, the next day, then the first hour again."""
    for offset, time in enumerate(("2024-06-01T10:05:00Z", "2024-06-02T10:05:00Z", "2024-06-01T10:45:00Z")):
        value = json.dumps({"batch_id": "b", "domain": "cs.LG", "timestamp": time, "paper": {"arxiv_id": f"x{offset}"}})
        (spark.createDataFrame([(0, offset, None, None, value)], MESSAGES).coalesce(1)
         .write.mode("append").parquet(f"{tmp_dir}/paper_messages.parquet"))
    found = streams.live_domain_counts(spark, tmp_dir).collect()
    assert [(r.window_start.day, r.papers, r.late_papers) for r in found] == [(1, 2, 1), (2, 1, 0)]


def test_numbers_and_repeated_keys_as_received(spark):
    # Made-up envelopes.
    accept_repeated_keys(spark)
    values = ['{"batch_id": 2301.00010, "paper": {"arxiv_id": 1e3, "title": "\\"arxiv_id\\": 5"}}',
              '{"batch_id": "a", "batch_id": "b", "paper": {"arxiv_id": "x"}}']
    rows = spark.createDataFrame([(0, i, None, None, v) for i, v in enumerate(values)], MESSAGES)
    found = decode.decode_messages(rows).orderBy("msg_offset").collect()
    assert [(r.status, r.batch_id, r.arxiv_id) for r in found] == [("ok", "2301.00010", "1e3"), ("ok", "b", "x")]


def test_numbers_come_from_their_own_place(spark):
    # Made-up envelopes whose paper, strings and lists repeat the names and forms of envelope numbers.
    noisy = '"title": "say \\"batch_id\\": 3, \\\\", "authors": ["-4"], "raw_json": "' + '\\"batch_id\\": 1, ' * 20_000 + '"'
    texts = ['{"batch_id": 12, "timestamp": 5, "paper": {"batch_id": 99, "timestamp": 7, "title": 1.50}}',
             '{"x": [1, {"batch_id": 8}], "batch_id":-1.20e+3 , "timestamp": "6", "paper": {' + noisy + ', "pdf_url": 0.10}}']
    df = spark.createDataFrame([(0, i, None, None, text) for i, text in enumerate(texts)], MESSAGES)
    first, second = decode.decode_messages(df).orderBy("msg_offset").collect()
    assert (first.batch_id, first.envelope_ts, first.title) == ("12", "5", "1.50")
    assert (second.batch_id, second.envelope_ts, second.pdf_url, second.authors) == ("-1.20e+3", "6", "0.10", ["-4"])
    assert second.title == 'say "batch_id": 3, \\'


def parses(df):
    """How often the plan parses the text of a message."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_dead_letters_decode_each_message_once(spark, parts):
    classified = ingest.classify(decode.decode_messages(spark.read.parquet(*parts), keep_value=True))
    assert parses(ingest.dead_letters(classified)) == parses(classified) > 0


def test_decoding_parses_the_text_and_its_quoted_copy_once(spark, parts):
    assert parses(decode.decode_messages(spark.read.parquet(*parts))) == 2


def micro_batches(spark, job, folder, monkeypatch):
    """Micro-batches that a job takes for made-up messages in four small files."""
    for offset in range(4):
        (spark.createDataFrame([(0, offset, None, None, '{"batch_id": "b"}')], MESSAGES).coalesce(1)
         .write.mode("append").parquet(f"{folder}/paper_messages.parquet"))
    monkeypatch.setattr(streams, "new_work_dir", lambda spark, label: f"{folder}/work")
    job(spark, folder)
    return len([f for f in os.listdir(f"{folder}/work/checkpoint/commits") if f.isdigit()])


def test_ingest_takes_small_files_together(spark, tmp_dir, monkeypatch):
    def load(spark, folder):
        store_raw(spark.createDataFrame([], RAW), f"{folder}/raw")
        return streams.stream_ingest(spark, folder, f"{folder}/raw")

    assert micro_batches(spark, load, tmp_dir, monkeypatch) == 1


def test_consumer_totals_take_small_files_together(spark, tmp_dir, monkeypatch):
    assert micro_batches(spark, streams.consumer_stats, tmp_dir, monkeypatch) == 1


def test_batch_quality_takes_small_files_together(spark, tmp_dir, monkeypatch):
    assert micro_batches(spark, streams.stream_quality_metrics, tmp_dir, monkeypatch) == 1


def test_hourly_counts_take_small_files_together(spark, tmp_dir, monkeypatch):
    assert micro_batches(spark, streams.live_domain_counts, tmp_dir, monkeypatch) == 1
