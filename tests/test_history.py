"""Histories against a row-by-row model, on change events made up for these tests."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import history
from tidemark.operators.sequence import DAY_MS, with_neighbour
from tidemark.schemas import TableSpec

SMALL = TableSpec("small", (("id", T.LongType()), ("v", T.StringType()), ("w", T.IntegerType())))
R = random.Random(6)


def random_events(n, keys=6, days=5):
    """(key, seq, op, ts, v, w) in no order of time; some share a time, some are repeated."""
    events = [(R.randrange(keys), seq, R.choice("cuurd"), R.randrange(days * 24) * DAY_MS // 24 - DAY_MS,
               R.choice([None, "p", "q"]), R.choice([None, 1])) for seq in range(n)]
    return events + R.sample(events, n // 10)


def events_of(spark, events):
    rows = [(k, s, op, ts, None if op == "d" else (k, v, w)) for k, s, op, ts, v, w in events]
    return spark.createDataFrame(rows, "key_id long, seq long, op string, ts_ms long, after struct<id:long,v:string,w:int>")


def model(events):
    """Versions, by playing each key's events in the order of their times."""
    out = []
    latest = {}
    for k, seq, op, ts, v, w in sorted(events, key=lambda e: e[1]):
        latest[k, ts] = None if op == "d" else (v, w)
    held = {}
    for (k, ts), image in sorted(latest.items(), key=lambda x: x[0]):
        if k in held and held[k][0] == image:
            continue
        if k in held:
            old, start = held.pop(k)
            out.append((k, *old, start, ts))
        if image is not None:
            held[k] = image, ts
    return sorted(out + [(k, *image, start, None) for k, (image, start) in held.items()], key=str)


def test_versions_equal_the_model(spark):
    for n in (0, 1, 300):
        events = random_events(n)
        got = history.versions(events_of(spark, events), SMALL)
        assert sorted(map(tuple, got.collect()), key=str) == model(events)


def test_events_without_key_or_time_are_left_out(spark):
    assert history.versions(events_of(spark, [(None, 1, "c", 5, "p", 1), (1, 2, "c", None, "p", 1)]), SMALL).isEmpty()


def test_neighbours_beyond_a_day(spark):
    times = [5, DAY_MS - 1, DAY_MS, 9 * DAY_MS + 3]
    rows = spark.createDataFrame([(1, t) for t in times] + [(2, 7)], "k long, t long")
    for following in (False, True):
        got = {(r.k, r.t): r.n and r.n.t for r in with_neighbour(rows, "k", "t", F.struct("t"), "n", following).collect()}
        near = times[1:] + [None] if following else [None] + times[:-1]
        assert got == {**{(1, t): n for t, n in zip(times, near)}, (2, 7): None}


def test_runs_equal_the_model(spark):
    events = random_events(400)
    per_key = defaultdict(list)
    for k, v, _, start, end in sorted(model(events), key=lambda r: (r[0], r[3])):
        last = per_key[k][-1] if per_key[k] else None
        if last and last[2] == start and last[0] == v:
            last[2] = end
        else:
            if last and last[2] == start:
                last[3] = (v,)
            per_key[k].append([v, start, end, None])
    got = history.runs(history.versions(events_of(spark, events), SMALL), "id", F.struct("v"))
    assert sorted(((r.id, r.same.v, r.run_from, r.run_to, r.next and tuple(r.next)) for r in got.collect()), key=str) == sorted(
        ((k, *run) for k, runs in per_key.items() for run in runs), key=str)


def test_lookup_at_a_past_time(spark):
    versions = model(random_events(400, days=40))
    facts = [(i, R.choice(["p", "q", "x", None]), R.randrange(40 * 24) * DAY_MS // 24) for i in range(200)]
    until = max(t for *_, t in facts)
    rows = spark.createDataFrame(versions, "id long, v string, w int, valid_from long, valid_to long")
    asked = spark.createDataFrame(facts, "fact long, name string, at long")
    got = history.as_known(asked, "fact", "name", "at", rows, "id", "v", ["w"], until)
    want = {}
    for fact, name, at in facts:
        held = [(k, w) for k, v, w, start, end in versions if v == name is not None and start <= at and (end is None or end > at)]
        if held:
            want[fact] = min(held, key=lambda h: h[0])[1]
    assert {r.fact: r.w for r in got.collect()} == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
