"""End-to-end tests of the pipeline stages and other CLI commands on the dirty extract."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from holdfast.cli import main
from holdfast.plans.modelling.training import TrainingOptions
from holdfast.sources.schemas import CUSTOMERS, SCORE_REQUESTS, TRANSACTIONS
from tests.support.odd_extract import make_edge_case_tables, write_rows

FAST_TRAINING_OPTIONS = TrainingOptions(
    validate=False, cross_check=False, trial_trees=10
)


def get_file_mtimes(folder: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    ("command", "needed"),
    [("train", "prepared"), ("score", "trained"), ("report", "trained")],
)
def test_missing_input_exits_with_clear_message(spark, workspace, command, needed):
    with pytest.raises(SystemExit, match=f"No finished '{needed}'"):
        main([command, "--output", workspace.root.path], spark)


def test_model_independent_commands_publish_outputs(
    spark, odd_dir, workspace, tmp_path
):
    output_args = ["--output", workspace.root.path]
    write_rows(
        tmp_path / "landing" / "first.parquet",
        TRANSACTIONS,
        make_edge_case_tables()[TRANSACTIONS],
    )
    main(
        [
            "follow",
            "--table",
            TRANSACTIONS,
            "--landing",
            str(tmp_path / "landing"),
            *output_args,
        ],
        spark,
    )
    main(
        ["refresh", "--source", odd_dir, "--first-month", "2026-01-01", *output_args],
        spark,
    )
    main(["correct", "--source", odd_dir, *output_args], spark)
    main(["brief", "--source", odd_dir, *output_args], spark)
    assert all(
        map(
            workspace.find,
            [
                "quarterly_revenue",
                "customer_summary",
                "transactions",
                "executive_briefings",
            ],
        )
    )
