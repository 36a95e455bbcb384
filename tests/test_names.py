"""Finding names that were meant, forgetting names, and comparing two consumers; all
people, names and messages are made up for these tests."""

import json

from tidemark.operators import quality
from tidemark.operators.erasure import renamed_in_json
from tidemark.streaming import agreement

NAME = 'Zoë "Zed" O\'Br\\ien \U0001f600'


def test_orphans_find_the_name_that_was_meant(spark):
    parents = spark.createDataFrame([("Café Noir",), ("Café Noir",), ("ANNA",), ("anna ",), (None,), ("İzmir",), ("",)], "name string")
    values = ["cafe noir", " CAFÉ NOIR\t", "Anna", "Bob", "izmir", "  ", "cafenoir"]
    orphans = spark.createDataFrame([(i, "account", v) for i, v in enumerate(values)], "id long, column_name string, value string")
    got = {r.id: (r.outcome, r.name) for r in quality.relinked(orphans, parents, "name").collect()}
    assert got == {0: ("relinked", "Café Noir"), 1: ("relinked", "Café Noir"), 2: ("ambiguous", None), 3: ("unknown", None),
                   4: ("relinked", "İzmir"), 5: ("relinked", ""), 6: ("unknown", None)}
    assert quality.relinked(orphans.limit(0), parents, "name").isEmpty()
    assert {r.outcome for r in quality.relinked(orphans, parents.limit(0), "name").collect()} == {"unknown"}


def test_a_name_leaves_json_however_it_is_written(spark):
    image = {"id": 1, "sales_agent": NAME, "manager": NAME + "x", "note": f'"sales_agent": "{NAME}"', "product": NAME}
    wanted = image | {"sales_agent": "agent-1"}
    texts = [json.dumps({"before": None, "after": image}, ensure_ascii=a, indent=i) for a in (True, False) for i in (None, 2)]
    archived = [json.dumps({"17": t, "18": None}, ensure_ascii=a, indent=2) for t in texts for a in (True, False)]
    rows = spark.createDataFrame([(t, 0) for t in texts] + [(t, 1) for t in archived] + [(None, 0)], "text string, depth int")
    for r in rows.where("depth = 0").select("text", renamed_in_json("text", NAME, "agent-1").alias("new")).collect():
        assert r.new is None if r.text is None else json.loads(r.new) == {"before": None, "after": wanted}
    for r in rows.where("depth = 1").select(renamed_in_json("text", NAME, "agent-1", 1).alias("new")).collect():
        files = json.loads(r.new)
        assert json.loads(files["17"])["after"] == wanted and files["18"] is None


def test_messages_that_one_consumer_missed(spark, tmp_path):
    schema = "topic string, partition int, offset long, timestamp timestamp"

    def write(side, batch, offsets):
        rows = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
        rows.selectExpr("*", "timestamp_seconds(offset) timestamp").write.mode("append").parquet(str(tmp_path / side / f"batch={batch}"))

    def compare():
        sides = [spark.readStream.schema(schema).parquet(str(tmp_path / side / "*")) for side in "ab"]
        rows = agreement.stored_by_one(spark, *sides, ("a", "b"), str(tmp_path / "out")).collect()
        return {(r.offset, r.stored_by) for r in rows}

    write("a", 1, [1, 2, 3, 900])
    write("b", 1, [2, 2, 4])
    assert compare() == {(1, "a"), (3, "a"), (900, "a"), (4, "b")}
    # later receipts of old messages count, and repeated ones change nothing
    write("a", 2, [2, 5])
    write("b", 2, [1, 900, 900])
    assert compare() == {(3, "a"), (4, "b"), (5, "a")}
