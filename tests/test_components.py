"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import functions as F

from bugscope.operators.components import connected_components


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(
        spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}
