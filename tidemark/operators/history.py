"""The full history of a table's rows, from change events in any order.

A version is what an event left in a row, with the time span in which it held. Time is
when a change was made (``ts_ms``), not when its message arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import DELETE_OP
from tidemark.operators.sequence import with_neighbour
from tidemark.schemas import TableSpec

WEEK_MS = 7 * 86_400_000


def versions(events: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per version: the table's columns, valid_from and valid_to (NULL if it
    still holds).

    ``events``: key_id, seq, op, ts_ms and a typed ``after`` (see ``cdc.applicable_events``).
    Of several events of a key at one time the one that arrived last counts. An upsert that
    changes nothing starts no version. Repeated events change nothing, and events
    without a key or time are left out."""
    attributes = [n for n in spec.names if n != spec.key]
    image = F.struct(*[F.col("after")[n].alias(n) for n in attributes])
    state = F.struct((F.col("op") == DELETE_OP).alias("gone"), F.when(F.col("op") != DELETE_OP, image).alias("image"))
    states = (events.where("key_id is not null and ts_ms is not null").groupBy("key_id", "ts_ms")
              .agg(F.max_by(state, "seq").alias("state")))
    before = with_neighbour(states, "key_id", "ts_ms", F.col("state"), "before")
    held = F.coalesce(~F.col("before.gone"), F.lit(False))
    changed = F.when(F.col("state.gone"), held).otherwise(
        ~held | ~F.col("state.image").eqNullSafe(F.col("before.image")))
    changes = before.where(changed).select("key_id", "ts_ms", "state")
    spans = with_neighbour(changes, "key_id", "ts_ms", F.struct("ts_ms"), "next", following=True).where("not state.gone")
    return spans.select(F.col("key_id").alias(spec.key), *[F.col("state.image")[n].alias(n) for n in attributes],
                        F.col("ts_ms").alias("valid_from"), F.col("next.ts_ms").alias("valid_to"))


def runs(history: DataFrame, key: str, same: Column) -> DataFrame:
    """The longest runs of versions without a gap in which ``same`` (a struct of the
    version's columns) does not change: key, same, run_from, run_to, and ``next``
    (the next version's ``same`` if that version follows directly, else NULL)."""
    marked = history.select(key, "valid_from", "valid_to", same.alias("same"))
    whole = F.struct("valid_from", "valid_to", "same")
    marked = with_neighbour(marked, key, "valid_from", whole, "previous")
    marked = with_neighbour(marked, key, "valid_from", whole, "next", following=True)
    first = ~F.coalesce((F.col("previous.valid_to") == F.col("valid_from")) & F.col("previous.same").eqNullSafe(F.col("same")),
                        F.lit(False))
    follows = F.coalesce(F.col("next.valid_from") == F.col("valid_to"), F.lit(False))
    last = ~(follows & F.col("next.same").eqNullSafe(F.col("same")))
    ends = marked.select(key, "valid_from", "valid_to", "same", first.alias("first"), last.alias("last"),
                         F.when(follows, F.col("next.same")).alias("next")).where("first or last")
    ends = with_neighbour(ends, key, "valid_from", F.struct("valid_from"), "start")
    return ends.where("last").select(
        key, "same", F.when(F.col("first"), F.col("valid_from")).otherwise(F.col("start.valid_from")).alias("run_from"),
        F.col("valid_to").alias("run_to"), "next")


def as_known(facts: DataFrame, fact_key: str, name: str, at: str, history: DataFrame, key: str, named: str,
             attributes: list[str], until: int, span_ms: int = WEEK_MS) -> DataFrame:
    """(fact_key, attributes): what ``history`` said at time ``at`` about the row whose
    ``named`` column equalled the fact's ``name``; of several rows the one with the smallest
    ``key``. Facts without such a row are absent. ``until`` is the latest time asked for.

    Facts meet only versions of their name that held in the same week, not all of them."""
    week = lambda t: F.floor(t / span_ms)
    asked = facts.where(F.col(name).isNotNull()).select(
        F.col(fact_key).alias("_fact"), F.col(name).alias("_name"), F.col(at).alias("_at"), week(F.col(at)).alias("_week"))
    last = F.least(F.coalesce("valid_to", F.lit(until)), F.lit(until))
    known = history.where((F.col("valid_from") <= until) & F.col(named).isNotNull()).select(
        F.col(named).alias("_name"), F.struct(key, *attributes).alias("_row"), "valid_from", "valid_to",
        F.explode(F.sequence(week(F.col("valid_from")), week(last))).alias("_week"))
    held = (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_at")))
    return (asked.join(known, ["_name", "_week"]).where(held).groupBy("_fact").agg(F.min_by("_row", f"_row.{key}").alias("_row"))
            .select(F.col("_fact").alias(fact_key), *[f"_row.{a}" for a in attributes]))
