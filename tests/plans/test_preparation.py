from datetime import UTC, datetime

import pytest

from holdfast.errors import GrainError
from holdfast.plans.preparation import activity, modelling_table
from holdfast.plans.preparation.accounts import get_accounts, materialise_account_table
from holdfast.plans.preparation.modelling_table import Recipe, prepare, get_workspace
from holdfast.sources.schemas import (
    CUSTOMERS,
    EVENTS,
    GEOGRAPHY,
    LATER_EXTRACT_PARTS,
    USAGE,
)
from holdfast.sources.tables import IncrementalSource, Source
from tests.support.compare import assert_same_rows
from tests.support.odd_extract import (
    CUSTOMER_IDS,
    make_edge_case_tables,
    write_rows,
    write_tables,
)


def test_saved_recipe_prepares_account_subset_identically(
    spark, odd_dir, workspace, tmp_path
):
    full_output = prepare(Source(spark, odd_dir), workspace)
    report = full_output.read_document("report")
    assert report["dropped_duplicate_keys"][CUSTOMERS] == 68
    assert report["missing_cells_after_filling"] == len(CUSTOMER_IDS)

    tables = make_edge_case_tables()
    tables[CUSTOMERS] = [row for row in tables[CUSTOMERS] if row["customer_id"] <= 10]
    subset_source = Source(spark, write_tables(tmp_path / "smaller", tables))
    subset_df = prepare(subset_source, workspace, Recipe.load(full_output)).read_table(
        "modelling_table"
    )
    assert_same_rows(
        subset_df.toArrow(),
        full_output.read_table("modelling_table").filter("customer_id <= 10").toArrow(),
    )
    assert (
        get_workspace(subset_source).root != get_workspace(Source(spark, odd_dir)).root
    )


def test_join_fan_out_raises_grain_error(spark, odd_dir):
    source = Source(spark, odd_dir)
    fanned_out_df = get_accounts(source).join(
        source.table(GEOGRAPHY).select("geo_id"), "geo_id", "left"
    )
    with pytest.raises(GrainError, match="120 accounts"):
        materialise_account_table(fanned_out_df, source, "The join")


@pytest.mark.parametrize(
    ("name", "summarise"),
    [(USAGE, activity.summarise_usage), (EVENTS, activity.summarise_engagement)],
)
def test_distinct_month_and_event_type_counts_add_no_shuffle(
    spark, odd_dir, capsys, name, summarise
):
    summarise(Source(spark, odd_dir).table(name)).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_deduplicates_events_across_exports_only_when_all_columns_match(
    spark, tmp_path
):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    event = {
        "engagement_event_id": 1,
        "customer_id": 1,
        "event_at": noon,
        "loaded_at": noon,
        "score": 2.0,
    }
    variants = [
        event | {"event_at": noon.replace(microsecond=1)},
        event | {"score": None, "resolution_days": 2.0},
    ]
    for part_name, rows in zip(
        LATER_EXTRACT_PARTS[EVENTS], ([event], [event, *variants]), strict=True
    ):
        write_rows(tmp_path / f"{part_name}.parquet", EVENTS, rows)
    summary = activity.summarise_engagement(
        IncrementalSource(spark, str(tmp_path)).table(EVENTS)
    ).first()
    assert (summary.eng_event_count, summary.eng_distinct_event_types) == (3, 0)
