import datetime as dt

from marketlens.operators.quality import Check, quality_report
from marketlens.plans import attach_rate, cohort


def test_quality_suite_on_repeated_nulls_orphans_and_empty_table(spark):
    parents = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "id long, name string")
    children = spark.createDataFrame(
        [(10, 1, "completed"), (11, 2, None), (12, None, "Completed"), (13, 3, "weird"), (14, 3, "weird")],
        "id long, parent long, status string",
    )
    empty = spark.createDataFrame([], "id long")
    checks = [
        Check("p", "id", "unique"), Check("p", "id", "not_null"),
        Check("c", "parent", "not_null"), Check("c", "parent", "relationships", parent="p", parent_field="id"),
        Check("c", "status", "accepted_values", values=("completed",)),
        Check("e", "id", "unique"), Check("e", "id", "not_null"),
    ]
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.passed)
           for r in quality_report(spark, {"p": parents, "c": children, "e": empty}, checks).collect()}
    assert got == {
        ("p", "id", "unique"): (1, False),  # repeated NULL keys are not duplicates
        ("p", "id", "not_null"): (2, False),
        ("c", "parent", "not_null"): (1, False),
        ("c", "parent", "relationships"): (3, False),  # parents 2, 3 and 3; the NULL key is not an orphan
        ("c", "status", "accepted_values"): (2, False),  # 'Completed' and 'weird'; NULL passes
        ("e", "id", "unique"): (0, True),
        ("e", "id", "not_null"): (0, True),
    }


def test_top_k_tie_at_the_cut_prefers_smaller_title(spark):
    d = dt.date(2025, 1, 1)
    rows = [(d, 1, t, "us", "control", 1, "desktop", "x", dt.datetime(2025, 1, 1)) for t in (30, 20, 10, 10)]
    rows += [(d, 2, None, "us", "control", 1, "mobile", "x", dt.datetime(2025, 1, 1))]
    imp = spark.createDataFrame(
        rows, "date date, account_id long, title_id long, country string, grp string, clicked int, device string, "
        "title string, logged_at timestamp")
    members = spark.createDataFrame([(1,), (2,)], "account_id long")
    got = [(r.title_id, r.qualified_clicks) for r in cohort.cohort_ctr(imp, members, as_of="2025-01-02", k=3).collect()]
    # title 10 has 2 clicks; 20, 30 and the NULL title tie at 1: smaller ids first, NULL last
    assert got == [(10, 2), (20, 1), (30, 1)]


def test_attach_rate_zero_denominator_and_hourly_rows(spark):
    def row(hour, job, attached, defined, occ=("occ_1",)):
        return (0, hour, job, "US", 50461, "xml", list(occ), attached, defined, "organic", None, 0, 0)

    snaps = spark.createDataFrame(
        [
            row("2023-08-21 01:00:00", 1, 1, 2),
            row("2023-08-21 02:00:00", 1, 2, 2),  # two hourly rows of one job add up
            row("2023-08-21 01:00:00", 2, 1, 0),  # zero denominator only: dropped
            row("2023-08-21 01:00:00", 3, None, 4),  # NULL attached only: dropped
            row("2023-08-21 01:00:00", 4, 3, 2, occ=("a__b", "c_d", None)),  # two underscores dropped
        ],
        "unixtime long, hour string, job_id long, country string, feed_id long, feed_type string, "
        "occupations array<string>, classes_attached int, classes_defined int, visibility_level string, "
        "sponsored_status string, dupe_status int, age_days int",
    )
    got = {(r.job_id, r.occupation): r.attach_rate for r in attach_rate.segment_attach_rate(snaps).collect()}
    assert got == {(1, "occ_1"): 1.5, (4, "c_d"): 1.5}
    mean = attach_rate.attach_rate_avg_over_jobs(snaps).collect()
    by_occ = {r.occupation: (r.jobs, r.avg_attach_rate) for r in mean}
    # occ_1: job 1 -> 3/4, job 2 -> 1/max(0,1) = 1, job 3 -> 0/4 = 0
    assert by_occ["occ_1"][0] == 3 and abs(by_occ["occ_1"][1] - (0.75 + 1 + 0) / 3) < 1e-12


def test_multi_dataset_aggregate_and_row_count_reconciliation(spark):
    from marketlens.operators.quality import reconcile_row_counts
    from marketlens.operators.relational import agg_multi_dataset

    desk = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "title long, clicked int")
    mob = spark.createDataFrame([(1, 1), (3, 1)], "title long, clicked int")
    out = agg_multi_dataset(
        {"desk": desk, "mob": mob},
        ["title"],
        {"desk_clicks": ("desk", "sum", "clicked"), "desk_rows": ("desk", "count", "*"),
         "mob_clicks": ("mob", "sum", "clicked"), "mob_rows": ("mob", "count", "*")},
    )
    got = {r.title: (r.desk_clicks, r.desk_rows, r.mob_clicks, r.mob_rows) for r in out.collect()}
    assert got == {1: (1, 2, 1, 1), 2: (None, 1, None, 0), 3: (None, 0, 1, 1)}
    rec = reconcile_row_counts(desk, mob).first()
    assert (rec.first_rows, rec.second_rows) == (3, 2) and abs(rec.pct - 200 / 3) < 1e-9
    empty = reconcile_row_counts(desk.limit(0), mob).first()
    assert empty.first_rows == 0 and empty.pct is None
