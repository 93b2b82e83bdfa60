import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerloom.operators.asof import point_in_time_join

D = dt.datetime
VSCHEMA = "k string, valid_from timestamp, valid_to timestamp, sk string"

def test_half_open_windows(spark):
    v = spark.createDataFrame([("m", D(2024, 1, 5), D(2024, 1, 10), "first"), ("m", D(2024, 1, 10), None, "second")],
                              VSCHEMA)
    e = spark.createDataFrame([("e4", "m", D(2024, 1, 4)), ("e5", "m", D(2024, 1, 5)), ("e10", "m", D(2024, 1, 10)),
                               ("enull", "m", None), ("eunk", "x", D(2024, 1, 6)), ("enokey", None, D(2024, 1, 6))],
                              "id string, k string, t timestamp")
    got = {r.id: r.sk for r in point_in_time_join(e, v, "k", "t", "k", {"sk": "sk"}).collect()}
    assert got == {"e4": None, "e5": "first", "e10": "second", "enull": None, "eunk": None, "enokey": None}

def test_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    versions, events = [], []
    for k in ["hot"] + [f"k{i}" for i in range(20)]:
        n = 200 if k == "hot" else rnd.randint(0, 4)
        starts = sorted({D(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 30)) for _ in range(n)})
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else (None if rnd.random() < 0.7 else s + dt.timedelta(days=1))
            versions.append((k, s, end, f"{k}-{i}"))
        m = 2000 if k == "hot" else rnd.randint(0, 30)
        for j in range(m):
            t = D(2023, 12, 30) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 35))
            events.append((f"{k}-e{j}", k, t))
    v = spark.createDataFrame(versions, VSCHEMA)
    e = spark.createDataFrame(events, "id string, k string, t timestamp")
    got = {r.id: r.sk for r in point_in_time_join(e, v, "k", "t", "k", {"sk": "sk"}).collect()}
    assert len(got) == len(events)
    for eid, k, t in events:
        want = [sk for vk, s, end, sk in versions if vk == k and s <= t and (end is None or t < end)]
        assert got[eid] == (want[0] if want else None)

def test_no_nested_loop_or_python_in_plan(spark):
    v = spark.createDataFrame([("m", D(2024, 1, 5), None, "a")], VSCHEMA)
    e = spark.createDataFrame([("e", "m", D(2024, 1, 6))], "id string, k string, t timestamp")
    plan = point_in_time_join(e, v, "k", "t", "k", {"sk": "sk"})._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Python" not in plan

def test_events_of_a_hot_key_are_shuffled_once_and_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        v = spark.range(80).select(F.when(F.col("id") < 40, "hot").otherwise("unused").alias("k"), F.timestamp_seconds(F.col("id") * 1000).alias("valid_from"),
                                   F.timestamp_seconds(F.col("id") * 1000 + 1000).alias("valid_to"), F.col("id").cast("string").alias("sk"))
        e = spark.range(0, 40000, 1, 8).select("id", F.when(F.col("id") % 50 > 0, "hot").otherwise(F.col("id").cast("string")).alias("k"),
                                               F.timestamp_seconds("id").alias("t"))
        found = point_in_time_join(e, v, "k", "t", "k", {"sk": "sk"})
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert all(r.sk == (str(r.id // 1000) if r.k == "hot" else None) for r in rows) and len(rows) == 40000
    assert "skew=true" in plan and plan.split("Initial Plan")[0].count("Range (0, 40000") == 1

def test_a_version_without_duration_hides_no_other(spark):
    times = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(16)]
    versions = [("m", a, b, f"v{i}") for i, (a, b) in enumerate(zip(times, times[1:]))]
    versions += [("m", times[-1], None, "last"), ("m", times[-1], times[-1], "none")]
    v = spark.createDataFrame(versions, VSCHEMA)
    e = spark.createDataFrame([("m", D(2024, 2, 1)), ("m", D(2024, 1, 3))], "k string, t timestamp")
    assert {r.sk for r in point_in_time_join(e, v, "k", "t", "k", {"sk": "sk"}).collect()} == {"last", "v2"}
