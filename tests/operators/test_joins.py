from holdfast.operators.joins import enrich, broadcast_if_small
from holdfast.session import session_settings
from holdfast.sources.tables import create_local_table


def test_enrich_preserves_left_rows_and_columns(spark):
    df = create_local_table(
        spark,
        [(1, 1, None), (2, None, "b"), (3, 9, "c")],
        "id int, k int, shared string",
    )
    attributes_df = create_local_table(
        spark,
        [(1, "theirs", "x"), (None, "theirs", "y")],
        "k int, shared string, extra string",
    )
    enriched_df = enrich(df, attributes_df, "k")
    assert sorted(enriched_df.collect()) == [
        (1, 1, None, "x"),
        (2, None, "b", None),
        (3, 9, "c", None),
    ]


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_bytes, should_broadcast in ((10_000, True), (100, False)):
            joined_df = spark.range(500).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            )
            joined_df.explain()
            assert (
                "BroadcastHashJoin" in capsys.readouterr().out,
                joined_df.count(),
            ) == (should_broadcast, 100)
