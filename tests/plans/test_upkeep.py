from datetime import UTC, date, datetime
from statistics import median_low

import pytest

from holdfast.plans.upkeep.corrections import TransactionLedger
from holdfast.plans.upkeep.drift import compute_stability_indices
from holdfast.plans.upkeep.refresh import CustomerSummary
from holdfast.plans.upkeep.sql import (
    MERGE_TRANSACTION_CORRECTIONS_SQL,
    REFRESH_CUSTOMER_AGGREGATES_SQL,
)
from holdfast.sources.schemas import (
    ACTIVITY_TABLES,
    EVENTS,
    POSTING_LINES,
    TRANSACTIONS,
)
from holdfast.sources.tables import Source
from tests.support.compare import assert_same_rows, run_sql
from tests.support.odd_extract import make_edge_case_tables, write_tables


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, workspace):
    source = Source(spark, odd_dir)
    ledger = TransactionLedger(workspace)
    ledger.start(source.table(TRANSACTIONS))
    for file_name in ("file1", "file0", "file2", "file1"):
        ledger.merge(source.table(POSTING_LINES).filter(f"file_name = '{file_name}'"))
    assert_same_rows(
        ledger.read().toArrow(), run_sql(odd_dir, MERGE_TRANSACTION_CORRECTIONS_SQL)
    )
    quarantined = workspace.latest("deliveries").read_table("quarantine").collect()
    assert {(row.file_name, row.reason) for row in quarantined} == {
        ("file1", "bad_shape"),
        ("file1", "bad_value"),
    }


def test_refresh_resumes_mid_month_and_is_idempotent(spark, odd_dir, workspace):
    source = Source(spark, odd_dir)
    summary = CustomerSummary(workspace)
    facts = {name: source.table(name) for name in ACTIVITY_TABLES}
    for day in (15, 15, 3):
        summary.apply(
            facts,
            through=dict.fromkeys(
                facts, int(datetime(2025, 12, day, tzinfo=UTC).timestamp() * 1e6)
            ),
        )

    summary.refresh(source)
    refreshed_version = workspace.latest("customer_summary")
    summary.refresh(source)
    assert workspace.latest("customer_summary") == refreshed_version
    assert_same_rows(
        summary.read().toArrow(), run_sql(odd_dir, REFRESH_CUSTOMER_AGGREGATES_SQL)
    )


def test_refresh_includes_late_arriving_table_data(spark, odd_dir, workspace, tmp_path):
    tables = make_edge_case_tables()
    summary = CustomerSummary(workspace)
    cutoff = median_low(row["loaded_at"] for row in tables[EVENTS])
    tables[EVENTS] = [row for row in tables[EVENTS] if row["loaded_at"] < cutoff]
    for source_dir in (write_tables(tmp_path / "early", tables), odd_dir):
        summary.refresh(Source(spark, source_dir), first_month=date(2030, 1, 1))
    assert_same_rows(
        summary.read().toArrow(), run_sql(odd_dir, REFRESH_CUSTOMER_AGGREGATES_SQL)
    )


def test_only_drifted_measure_is_flagged_for_retraining(spark):
    df = spark.range(2000).selectExpr(
        "id < 1000 AS is_baseline",
        "id % 100 AS steady",
        "id AS shifted",
        "IF(id < 1000, NULL, id) AS new",
    )
    steady, shifted, new = compute_stability_indices(
        df, ["steady", "shifted", "new"]
    ).collect()
    assert (steady.psi, steady.retrain, shifted.retrain) == (0, False, True)
    assert new == ("new", 0, 1000, None, None)
