"""Tables that switch together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridspark.plans import catalog, releases


def values(spark, ns, *tables):
    return {t: sorted(r[0] for r in spark.table(f"{ns}.{t}").collect()) for t in tables}


def test_a_stopped_release_reaches_nobody(spark):
    ns = catalog.fresh_namespace(spark, "t_release")
    releases.publish_together({"a": spark.range(2), "b": spark.range(3)}, ns, {"b": "said of b"})
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        releases.publish_together({"a": spark.range(9), "b": broken}, ns)
    assert values(spark, ns, "a", "b") == {"a": [0, 1], "b": [0, 1, 2]}
    releases.publish_together({"a": spark.range(1), "b": spark.range(1)}, ns)
    assert values(spark, ns, "a", "b") == {"a": [0], "b": [0]}
    assert catalog.table_comment(spark, ns, "b") == "said of b"
    assert {r.table_name for r in catalog.row_counts(spark, ns).collect()} == {"a", "b"}


def test_until_the_switch_everything_is_old(spark, monkeypatch):
    ns = catalog.fresh_namespace(spark, "t_release")
    releases.publish_together({"a": spark.range(2), "b": spark.range(3)}, ns)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(releases, "_switch", stop)
    with pytest.raises(KeyboardInterrupt):
        releases.publish_together({"a": spark.range(7), "b": spark.range(8)}, ns)
    monkeypatch.undo()
    assert values(spark, ns, "a", "b") == {"a": [0, 1], "b": [0, 1, 2]}
    releases.publish_together({"b": spark.range(1)}, ns)
    assert values(spark, ns, "a", "b") == {"a": [0, 1], "b": [0]}


def test_tables_opened_together_stay_together(spark):
    ns = catalog.fresh_namespace(spark, "t_release")
    releases.publish_together({"a": spark.range(2), "b": spark.range(2)}, ns)
    opened = releases.read_together(spark, ns, ["a", "b"])
    assert opened["a"].count() == 2
    releases.publish_together({"a": spark.range(6), "b": spark.range(6)}, ns)
    assert opened["b"].count() == 2 and spark.table(f"{ns}.b").count() == 6


def test_columns_may_come_and_go(spark):
    ns = catalog.fresh_namespace(spark, "t_release")
    releases.publish_together({"a": spark.range(2)}, ns)
    releases.publish_together({"a": spark.range(3).selectExpr("'x' AS name", "id")}, ns)
    assert spark.table(f"{ns}.a").columns == ["name", "id"] and spark.table(f"{ns}.a").where("name = 'x'").count() == 3
    releases.publish_together({"a": spark.createDataFrame([("y",)], "name string")}, ns)
    assert [tuple(r) for r in spark.table(f"{ns}.a").collect()] == [("y",)]
    with pytest.raises(ValueError, match="name"):
        releases.publish_together({"a": spark.range(3).selectExpr("id AS name")}, ns)
