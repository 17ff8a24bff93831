"""Status intervals and blocked time against SQL and a plain walk through each job's updates."""

import random
from collections import defaultdict

import pytest
from oracle import assert_same

from marketlens.plans import visibility_history as vh


def walk(rows):
    """Open and close intervals while going through each job's moments in order."""
    moments = defaultdict(lambda: defaultdict(set))
    for job, time, status in rows:
        moments[job][time].add(status)
    out = set()
    for job, times in moments.items():
        since = {}
        for time in sorted(times):
            for status in [s for s in since if s not in times[time]]:
                out.add((job, status, since.pop(status), time))
            for status in times[time]:
                since.setdefault(status, time)
        out |= {(job, status, start, None) for status, start in since.items()}
    return out


def test_history_equals_a_walk(spark):
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 1, 2, 3]), draw.randrange(60), draw.choice([0, 0, 1, 2, None])) for _ in range(400)]
    rows += rows[:50] + [(9, 5, None)]
    got = [tuple(r) for r in vh.job_visibility_history(spark.createDataFrame(rows, "job_id long, unixtime long, visibility int")).collect()]
    assert len(got) == len(set(got)) and set(got) == walk(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_equal_sql(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert assert_same(vh.run_job_visibility_history(spark, source), vh.JOB_VISIBILITY_HISTORY_SQL, source)
    assert assert_same(vh.run_partner_blocked_time(spark, source), vh.PARTNER_BLOCKED_TIME_SQL, source)


def test_blocked_time_is_cut_to_the_window(spark):
    updates = spark.createDataFrame(
        [(1, 5, 0, ["7"]), (1, 12, 0, ["x", None, "7"]), (1, 15, 1, ["7"]), (2, 3, 0, ["7"]), (2, 4, 0, ["8"]), (3, 19, 0, ["7"]), (3, 19, 1, None), (4, 8, 0, None)],
        "job_id long, unixtime long, visibility int, rule_ids array<string>",
    )
    rules = spark.createDataFrame([(7,), (7,)], "rule_id long")
    got = {tuple(r) for r in vh.blocked_time(updates, rules, 10, 20).collect()}
    assert got == {(1, 5, False), (2, 0, False), (3, 1, True), (4, 0, False)}
