from pathlib import Path

import pytest

from holdfast.errors import MissingColumnError, MissingInputError
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import checkpoint_table, create_scratch_folder
from holdfast.sources.tables import Source, read_table
from holdfast.sources.workspace import FINISHED_MARKER, VERSION_LOG


def test_new_version_becomes_latest_only_after_successful_publish(workspace):
    with pytest.raises(MissingInputError, match="notes"):
        workspace.latest("notes")
    with workspace.publish("notes") as folder:
        folder.write_document("content", "première")
    with pytest.raises(RuntimeError), workspace.publish("notes") as folder:
        folder.write_document("content", "half-written")
        raise RuntimeError("stopped")
    assert workspace.latest("notes").read_document("content") == "première"

    with workspace.publish("notes", made_from=["a", "b"]) as folder:
        folder.write_document("content", "third")
    assert workspace.latest("notes").read_document("content") == "third"
    assert workspace.up_to_date("notes", ["a", "b", "c"]) == folder
    assert workspace.up_to_date("notes", ["a", "c"]) is None


def test_resolves_latest_version_without_directory_listing(workspace, monkeypatch):
    for version in range(1, 10):
        with workspace.publish("notes") as folder:
            monkeypatch.setattr(Folder, "children", None)
        assert workspace.latest("notes") == folder and folder.name.startswith(
            f"v{version:06d}-"
        )


def test_resolves_version_one_million_despite_incomplete_log_entry(workspace):
    (workspace.root / "notes" / "v999999-old").write_text(FINISHED_MARKER, "")
    with workspace.publish("notes") as folder:
        assert folder.name.startswith("v1000000-")
    assert workspace.latest("notes") == folder
    (workspace.root / "notes" / VERSION_LOG).write_text("2", "")
    assert workspace.latest("notes") == folder


def test_intermediate_results_are_stored_in_checkpoint_directory(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.path.startswith(spark.sparkContext.getCheckpointDir())
    df = checkpoint_table(spark.range(5))
    assert (
        list(Path(folder.path.removeprefix("file:")).parent.glob("rdd-*/part-*"))
        and df.count() == 5
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="dim_product"):
        read_table(spark, str(tmp_path), "dim_product")


def test_missing_column_error_includes_column_name(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "dim_product").drop("sku").write.parquet(
        str(tmp_path / "dim_product.parquet")
    )
    with pytest.raises(MissingColumnError, match="sku"):
        read_table(spark, str(tmp_path), "dim_product")


def test_fingerprint_detects_same_size_rewrite_of_nested_file(spark, tmp_path):
    file = tmp_path / "dim_product.parquet" / "year=2025" / "part.parquet"
    source = Source(spark, str(tmp_path))
    file.parent.mkdir(parents=True)
    file.write_text("before")
    original_fingerprint = source.fingerprint(["dim_product"])
    assert source.fingerprint(["dim_product"]) == original_fingerprint
    file.write_text("after!")
    assert source.fingerprint(["dim_product"]) != original_fingerprint
