"""Utilities for spans of word positions within documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge [`start`, `stop`) intervals into disjoint `spans` per `doc_id`, with their total length in `words`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.select(
        "doc_id", "start", "stop", (F.col("start") > prev_max_stop).alias("after_gap")
    )
    with_island_id = with_gap_flag.withColumn(
        "island", F.count_if("after_gap").over(doc_window)
    )
    islands = with_island_id.groupBy("doc_id", "island").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return islands.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, stop))) AS spans"),
        F.expr("sum(stop - start) AS words"),
    )
