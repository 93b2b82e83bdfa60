"""Publishing with checks counted during the write.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.publish import ContractBroken, RowRule, publish_checked


@pytest.fixture
def rules(spark):
    return [RowRule("id_given", F.col("id").isNotNull()),
            RowRule("colour_known", F.col("colour").isin("red", "blue"), "warn")]


def test_rules_are_counted_during_the_write(spark, rules):
    rows = [("a", "red"), (None, "green"), ("c", None), ("d", "Red")]
    df = spark.createDataFrame(rows, "id string, colour string").repartition(3)
    done = publish_checked(spark, df, "t_checked", "colours", rules)
    assert (done.rows, done.broken) == (4, {"id_given": 1, "colour_known": 2})
    assert spark.table(done.table).count() == 4
    again = publish_checked(spark, df.where("id = 'a'"), "t_checked", "colours", rules)
    assert (again.rows, again.broken) == (1, {"id_given": 0, "colour_known": 0})
    assert spark.table(done.table).count() == 1


def test_empty_table_breaks_no_rule(spark, rules):
    empty = spark.createDataFrame([], "id string, colour string")
    done = publish_checked(spark, empty, "t_checked", "nothing", rules)
    assert (done.rows, done.broken) == (0, {"id_given": 0, "colour_known": 0})
    assert spark.table(done.table).columns == ["id", "colour"]


def test_broken_contract_keeps_the_old_table(spark):
    df = spark.createDataFrame([("a", 1)], "id string, n int")
    publish_checked(spark, df, "t_checked", "typed", contract=df.schema)
    for wrong in (df.withColumn("n", F.col("n").cast("long")), df.drop("n"), df.withColumn("extra", F.lit(1))):
        with pytest.raises(ContractBroken, match="typed: (n|extra) is"):
            publish_checked(spark, wrong, "t_checked", "typed", contract=df.schema)
    publish_checked(spark, df.select("n", "id"), "t_checked", "typed", contract=df.schema)
    assert spark.table("t_checked.typed").columns == ["id", "n"]
