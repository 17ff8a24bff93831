"""Persons behind customer ids and segment moves, against SQL and a plain search. Addresses are made up for the tests."""

import random

import pytest
from oracle import assert_same

from marketlens.plans import customers


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_equal_sql(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert assert_same(customers.run_customer_identity_groups(spark, source), customers.CUSTOMER_IDENTITY_GROUPS_SQL, source)
    assert assert_same(customers.run_customer_segment_moves(spark, source), customers.CUSTOMER_SEGMENT_MOVES_SQL, source)


def test_persons_equal_a_search(spark):
    draw = random.Random(12)
    rows = [(draw.randrange(200), f"{draw.choice(['', ' ', chr(160)])}{draw.choice(['A', 'a'])}{draw.randrange(150)}@example.org\t") for _ in range(220)]
    rows += [(i, "shared@example.org") for i in range(300, 1300)]  # one address of many ids
    rows += [(2000, None), (2001, "  "), (2002, " "), (2003, "Ö@example.org"), (2004, "ö@example.org")]
    got = {r[0]: tuple(r)[1:] for r in customers.customer_identity_groups(spark.createDataFrame(rows, "customer_id long, email string")).collect()}
    person = {i: i for i, _ in rows}
    ids = {}
    for i, email in rows:
        if email and email.strip():
            ids.setdefault(email.strip().lower(), set()).add(i)
    changed = True
    while changed:
        changed = False
        for group in ids.values():
            low = min(person[i] for i in group)
            changed |= any(person[i] != low for i in group)
            person.update(dict.fromkeys(group, low))
    sizes = {p: sum(q == p for q in person.values()) for p in set(person.values())}
    assert got == {i: (p, sizes[p]) for i, p in person.items()}
