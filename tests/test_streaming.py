import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.plans import revenue
from marketlens.session import RUN_SETTING, job_dir
from marketlens.sources.tables import scan_table
from marketlens.streaming import common, impression_dedup, revenue_incremental, title_clicks, visibility_state
from marketlens.streaming.common import read_current
from oracle import assert_same, duck

TITLE_CLICKS_SQL = title_clicks.DAILY_TITLE_CLICKS_SQL
DEDUP_SQL = impression_dedup.DISTINCT_IMPRESSIONS_SQL
STATE_SQL = visibility_state.NEWEST_UPDATE_TIES_SQL


def _land(source, name, folder, parts, sort_by=None):
    """Split a table into ``parts`` files named ``<name>-NNNN.parquet`` in arrival order."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths, landing):
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def _check_state(df, source):
    _, want = duck(STATE_SQL, source)
    got = {r.job_id: r for r in df.collect()}
    assert len(got) == len(want)
    for job, last, tied in want:
        r = got[job]
        assert (r.last_unixtime, r.tied_updates) == (last, tied)
    # the payload comes from one of the newest rows
    rows = pq.read_table(os.path.join(source, "visibility_updates.parquet")).to_pylist()
    ups = {(x["job_id"], x["unixtime"], x["visibility"], x["feed_id"], x["current_country"]) for x in rows}
    for r in got.values():
        assert (r.job_id, r.last_unixtime, r.visibility, r.feed_id, r.current_country) in ups


def test_upsert_in_any_order_and_replay(spark, odd, scratch):
    updates = scan_table(spark, odd, "visibility_updates")
    state = f"{scratch}/state"
    df = visibility_state.upsert_in_batches(spark, updates, state)
    _check_state(df, odd)
    before = sorted(tuple(r) for r in df.select("job_id", "last_unixtime", "tied_updates").collect())
    # re-merging an already merged batch leaves the state unchanged
    keyed = updates.withColumn("_b", F.floor(F.col("unixtime") / visibility_state.BATCH_SECONDS).cast("bigint"))
    some = keyed.agg(F.max("_b")).collect()[0][0]
    visibility_state.merge_batch(spark, state, keyed.where(F.col("_b") == some).drop("_b"), some)
    after = sorted(tuple(r) for r in visibility_state.read_state(spark, state)
                   .select("job_id", "last_unixtime", "tied_updates").collect())
    assert before == after


def test_visibility_stream_resumes(spark, odd, scratch):
    files = _land(odd, "visibility_updates", scratch, 4)
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)
    base = os.path.join(scratch, "out")
    # files arrive newest first, so late and older updates come after newer ones
    _stage(files[2:], landing)
    visibility_state.stream_state(spark, landing, f"{base}/state", f"{base}/cp", "visibility_updates-*.parquet", 1)
    _stage(files[:2], landing)
    df = visibility_state.stream_state(spark, landing, f"{base}/state", f"{base}/cp", "visibility_updates-*.parquet", 1)
    _check_state(df, odd)


def test_title_clicks_stream_resumes(spark, odd, scratch):
    files = _land(odd, "impressions", scratch, 5, sort_by="logged_at")
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)
    base = os.path.join(scratch, "out")
    _stage(files[:3], landing)
    title_clicks.stream_title_clicks(spark, landing, base, "impressions-*.parquet", 1)
    _stage(files[3:], landing)
    df = title_clicks.stream_title_clicks(spark, landing, base, "impressions-*.parquet", 1)
    assert_same(df, TITLE_CLICKS_SQL, odd)
    # a restart with nothing new changes nothing
    again = title_clicks.stream_title_clicks(spark, landing, base, "impressions-*.parquet", 1)
    assert_same(again, TITLE_CLICKS_SQL, odd)


def test_dedup_stream_drops_copies_across_batches(spark, odd, scratch):
    files = _land(odd, "impressions", scratch, 3, sort_by="logged_at")
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)
    base = os.path.join(scratch, "out")
    _stage(files, landing)
    # the first file arrives a second time under another name: all its rows are copies
    os.link(files[0], os.path.join(landing, "impressions-9999.parquet"))
    df = impression_dedup.stream_dedup(spark, landing, base, "impressions-*.parquet", 1)
    assert_same(df, DEDUP_SQL, odd)


def test_dedup_replayed_batch_is_idempotent(spark, odd, scratch):
    batch = scan_table(spark, odd, "impressions")
    table = f"{scratch}/t"
    impression_dedup.process_batch(spark, batch, 0, table)
    impression_dedup.process_batch(spark, batch, 0, table)
    impression_dedup.process_batch(spark, batch, 1, table)
    assert_same(impression_dedup.rows_per_date_device(spark, table), DEDUP_SQL, odd)


def test_revenue_incremental_resumes(spark, odd, scratch):
    files = _land(odd, "job_revenue_daily", scratch, 4, sort_by="day")
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)
    base = os.path.join(scratch, "out")
    _stage([files[3], files[0]], landing)
    revenue_incremental.stream_revenue(spark, landing, base, "job_revenue_daily-*.parquet", 1)
    _stage(files[1:3], landing)
    df = revenue_incremental.stream_revenue(spark, landing, base, "job_revenue_daily-*.parquet", 1)
    assert_same(df, revenue.REVENUE_PER_JOB_ALL_WEEKS_SQL, odd)


def test_state_counts_a_large_group_of_copies(spark, scratch):
    # one update repeated 600 times holds most of the batch; it must count as 600 tied rows
    rows = [(100, 1, 5, 0, ["7"], "US")] * 600 + [(100, 1, 5, 1, ["8"], "US"), (99, 1, 5, 2, [], "US")]
    rows += [(50 + i, 2 + i, 5, 1, None, None) for i in range(200)]
    ups = spark.createDataFrame(
        rows, "unixtime long, job_id long, feed_id long, visibility int, rule_ids array<string>, current_country string")
    state = f"{scratch}/state"
    visibility_state.merge_batch(spark, state, ups, 0)
    visibility_state.merge_batch(spark, state, ups.where("unixtime >= 100"), 1)
    got = {r.job_id: (r.last_unixtime, r.tied_updates) for r in visibility_state.read_state(spark, state).collect()}
    assert got[1] == (100, 601 + 601) and len(got) == 201


def test_dedup_stays_exact_when_every_hash_collides(spark, odd, scratch, monkeypatch):
    # a constant hash makes every stored row a candidate: rows must be told apart column by column
    monkeypatch.setattr(impression_dedup, "_row_hash", lambda: F.lit(7).cast("bigint"))
    batch = scan_table(spark, odd, "impressions")
    first, second = batch.where("device = 'mobile'"), batch
    table = f"{scratch}/t"
    impression_dedup.process_batch(spark, first, 0, table)
    impression_dedup.process_batch(spark, second, 1, table)
    assert_same(impression_dedup.rows_per_date_device(spark, table), DEDUP_SQL, odd)


def test_replayed_batches_are_not_counted_twice(spark, odd, scratch):
    imp = scan_table(spark, odd, "impressions")
    table = f"{scratch}/clicks"
    title_clicks.process_batch(spark, imp.where("device = 'mobile'"), 0, table)
    title_clicks.process_batch(spark, imp.where("device = 'desktop'"), 1, table)
    title_clicks.process_batch(spark, imp.where("device = 'desktop'"), 1, table)  # replay of the last batch

    daily = read_current(spark, table, title_clicks.TABLE_SCHEMA, "month").select(
        "date", "title_id", "device", "impressions", "clicks")
    assert_same(daily, TITLE_CLICKS_SQL, odd)
    daily_rev = scan_table(spark, odd, "job_revenue_daily")
    ledger, report = f"{scratch}/ledger", f"{scratch}/weekly"
    revenue_incremental.process_batch(spark, daily_rev.where("day < '2023-08-20'"), 0, ledger, report)
    revenue_incremental.process_batch(spark, daily_rev.where("day >= '2023-08-20'"), 1, ledger, report)
    revenue_incremental.process_batch(spark, daily_rev.where("day >= '2023-08-20'"), 1, ledger, report)
    weekly = read_current(spark, report, revenue_incremental.REPORT_SCHEMA, "week").select(
        "week", "occupation", "country", "revenue_cents", "job_count", "revenue_per_job")
    assert_same(weekly, revenue.REVENUE_PER_JOB_ALL_WEEKS_SQL, odd)


def test_stream_of_one_file_or_many_part_files(spark, sf0001, scratch):
    """A table stored as a folder of part files streams like the same table in one file."""
    updates = spark.read.parquet(f"{sf0001}/visibility_updates.parquet")
    updates.repartition(5).write.parquet(f"{scratch}/parts/visibility_updates.parquet")
    states = []
    for n, folder in enumerate((sf0001, f"{scratch}/parts")):
        state = visibility_state.stream_state(spark, folder, f"{scratch}/state{n}", f"{scratch}/checkpoint{n}")
        states.append(sorted(map(tuple, state.select("job_id", "last_unixtime", "tied_updates").collect())))
    assert states[0] == states[1] and len(states[0]) == updates.select("job_id").distinct().count()


def test_merging_a_grown_batch_again_replaces_its_count(spark, scratch):
    row = (100, 1, 5, 2, ["7"], "us")
    columns = "unixtime long, job_id long, feed_id long, visibility int, rule_ids array<string>, current_country string"
    for copies in (1, 2):
        visibility_state.merge_batch(spark, f"{scratch}/state", spark.createDataFrame([row] * copies, columns), 4)
        assert visibility_state.read_state(spark, f"{scratch}/state").first().tied_updates == copies


def test_remote_inputs_keep_their_job_folder_in_any_working_directory(spark, monkeypatch, scratch):
    before = [job_dir(spark, "job", source) for source in ("s3a://bucket/data", "table:shop")]
    monkeypatch.chdir(scratch)
    assert [job_dir(spark, "job", source) for source in ("s3a://bucket/data", "table:shop")] == before


def test_a_write_that_fails_halfway_loses_nothing(spark, odd, scratch, monkeypatch):
    imp = scan_table(spark, odd, "impressions")
    table = f"{scratch}/clicks"
    stored = lambda: sorted(map(tuple, read_current(spark, table, title_clicks.TABLE_SCHEMA, "month").drop("last_batch").collect()), key=repr)
    title_clicks.process_batch(spark, imp.where("device = 'mobile'"), 0, table)
    first = stored()

    def broken(df, *args):
        write(df, *args)
        raise OSError("the cluster went away")

    write = common.overwrite_partitions
    monkeypatch.setattr(common, "overwrite_partitions", broken)
    with pytest.raises(OSError):
        title_clicks.process_batch(spark, imp.where("device = 'desktop'"), 1, table)
    assert first and stored() == first
    monkeypatch.undo()
    title_clicks.process_batch(spark, imp.where("device = 'desktop'"), 1, table)
    assert_same(read_current(spark, table, title_clicks.TABLE_SCHEMA, "month").select("date", "title_id", "device", "impressions", "clicks"), TITLE_CLICKS_SQL, odd)


def test_replaced_input_starts_new_state(spark, sf0001, scratch):
    spark.conf.set(RUN_SETTING, os.path.basename(scratch))
    runs = (title_clicks.run_title_clicks_stream, visibility_state.run_job_visibility_state_upsert)
    names = ("impressions", "visibility_updates")
    try:
        for part in (0, 1):
            for name in names:
                rows = scan_table(spark, sf0001, name).where(F.abs(F.xxhash64("unixtime" if name == "visibility_updates" else "title_id") % 2) == part)
                rows.write.mode("overwrite").parquet(f"{scratch}/in/{name}.parquet")
            for _ in range(2):
                clicks, state = [run(spark, f"{scratch}/in") for run in runs]
                assert clicks.agg(F.sum("impressions")).first()[0] == spark.read.parquet(f"{scratch}/in/impressions.parquet").count()
                assert state.count() == spark.read.parquet(f"{scratch}/in/visibility_updates.parquet").select("job_id").distinct().count()
    finally:
        spark.conf.unset(RUN_SETTING)
