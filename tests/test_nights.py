"""Nightly runs that break off; the crashes are made up for these tests."""

import os

import pytest

from tidemark.plans import reconcile_jobs
from tidemark.session import new_work_dir
from tidemark.sources import storage
from tidemark.sources.storage import VersionedTable
from tidemark.sources.tables import read_table


def counts(df):
    return {(r.batch_id, r.table_name, r.outcome): r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def undisturbed(spark, sf0001):
    return counts(reconcile_jobs.consecutive_nights(spark, sf0001))


def test_a_night_that_dies_before_each_tag_changes_nothing(spark, sf0001, undisturbed, monkeypatch):
    real, died = storage.create_marker, set()

    def dies_once(session, path, text=""):
        if "/_tags/" in path and path not in died:
            died.add(path)
            raise OSError("made up: the run dies between data and tag")
        return real(session, path, text)

    monkeypatch.setattr(storage, "create_marker", dies_once)
    monkeypatch.setattr(reconcile_jobs.time, "sleep", lambda seconds: None)
    monkeypatch.setattr(reconcile_jobs.nightly_batch, "__defaults__", tuple(
        20 if d == 3 and i == 4 else d for i, d in enumerate(reconcile_jobs.nightly_batch.__defaults__)))
    assert counts(reconcile_jobs.consecutive_nights(spark, sf0001)) == undisturbed
    assert len(died) >= 5


def test_a_version_without_its_tag_is_still_known_by_it(spark, monkeypatch):
    rows = spark.createDataFrame([(1,)], "id long")
    table, real = VersionedTable(spark, new_work_dir(spark, "untagged")), storage.create_marker
    monkeypatch.setattr(storage, "create_marker", lambda s, path, text="": "/_tags/" in path or real(s, path, text))
    table.commit(rows, 0, tag="a")
    assert table.tag_version("a") == 1 and table.tag_version("b") is None
    monkeypatch.undo()
    table.commit(rows, 1, tag="b")
    assert (table.tag_version("a"), table.tag_version("b")) == (1, 2)
