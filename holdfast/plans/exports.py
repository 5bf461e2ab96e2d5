"""CSV exports of the main tables, for spreadsheets and other tools that cannot read Parquet."""

from pyspark.sql.types import ArrayType

from holdfast.plans.fusion.profiles import FUSED
from holdfast.plans.modelling.balancing import TRAINING_SETS
from holdfast.plans.modelling.training import TRAINED
from holdfast.plans.preparation.modelling_table import PREPARED
from holdfast.plans.segmentation.model import SEGMENT_MODEL
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import columns_of_type
from holdfast.sources.workspace import Workspace

EXPORTED_TABLES = {
    PREPARED: ("modelling_table",),
    TRAINING_SETS: ("train_balanced", "test_holdout"),
    TRAINED: (
        "driver_importance",
        f"{SEGMENT_MODEL}/sweep",
        f"{SEGMENT_MODEL}/cluster_profiles",
    ),
    FUSED: ("summary",),
}


def export_csv(workspace: Workspace) -> Folder:
    """Export the modelling table and any available downstream tables to CSV, dropping array columns."""
    outputs = {name: workspace.find(name) for name in EXPORTED_TABLES} | {
        PREPARED: workspace.latest(PREPARED)
    }
    with workspace.publish("csv") as folder:
        for name, output in outputs.items():
            for path in EXPORTED_TABLES[name] if output else ():
                df = output.read_table(path)
                folder.write_csv(
                    f"{(output / path).name}.csv",
                    df.drop(*columns_of_type(df.schema, ArrayType)),
                )
    return folder
