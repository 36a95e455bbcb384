"""Corporate groups, active customers and sessions against brute force, on made-up rows."""

import random
from decimal import Decimal

from tidemark.operators import groups

R = random.Random(12)


def test_groups_equal_brute_force(spark):
    names = [f"C{k}" for k in range(60)] + ["Éa", "eA", "ea "]
    accounts = [(n, R.choice([None, None, *names, "no account"])) for n in names]
    accounts += [("A", "B"), ("B", "C"), ("C", "A"), (None, "lonely parent"), (None, None), ("A", "B"), ("self", "self")]
    deals = [(R.choice([*names, "A", "no account", None]), R.choice([None, 5]), R.choice([None, Decimal("1.50")])) for _ in range(400)]
    group = {n: n for pair in accounts for n in pair if n}
    for _ in group:
        for a, b in accounts:
            if a and b:
                low = min(group[a], group[b])
                group[a] = group[b] = low
    for _ in group:  # every company follows its group's smallest name
        group = {n: group[g] for n, g in group.items()}
    known = {a for a, _ in accounts if a}
    want = {g: [0, None] for g in group.values()}
    for n, g in group.items():
        want[g][0] += 1
    for account, closed, value in deals:
        if account in known and closed and value is not None:
            want[group[account]][1] = (want[group[account]][1] or 0) + value
    got = groups.corporate_groups(spark.createDataFrame(accounts, "account string, subsidiary_of string"), spark.createDataFrame(
        deals, "account string, close_date int, close_value decimal(20,2)"))
    assert {r.group_name: [r.companies, r.total_revenue] for r in got.collect()} == want
