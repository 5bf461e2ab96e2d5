"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002).

The input has a unique bigint `id`, a `label` of 0 or 1, and `features`, an array of doubles. It is read several
times, so it should be checkpointed.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.partitioning import salted_join
from holdfast.operators.sampling import (
    SEED,
    draw,
    uniform_from_key,
    with_shuffled_positions,
)
from holdfast.operators.spatial.neighbours import nearest_neighbours
from holdfast.operators.spatial.tiles import TILE_ROWS, TiledPoints
from holdfast.session import run_concurrently
from holdfast.sources.scratch import checkpoint_table

NEIGHBOURS = 5
SAMPLES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ClassSizes:
    """Row counts per class. The smaller class is the minority; on a tie, class 1 is."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, examples: DataFrame) -> "ClassSizes":
        return cls(
            *examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )

    @property
    def minority_label(self) -> int:
        return int(self.positives <= self.negatives)

    @property
    def minority_rows(self) -> int:
        return min(self.negatives, self.positives)

    @property
    def synthetic_rows(self) -> int:
        """The number of rows to generate. Interpolation needs at least two minority rows, so this is 0 with fewer."""
        return abs(self.negatives - self.positives) if self.minority_rows >= 2 else 0

    @property
    def balanced_rows(self) -> int:
        return self.negatives + self.positives + self.synthetic_rows


def minority_neighbours(
    examples: DataFrame, class_sizes: ClassSizes, probes: int | None = None
) -> DataFrame:
    """Find each minority row's five nearest neighbours within its class. Null features are treated as 0.

    With `probes`, each row searches only that many fixed-size tiles, so the cost is linear in the row count.
    """
    minority_df = examples.filter(f"label = {class_sizes.minority_label}")
    points_df = minority_df.selectExpr(
        "id", "transform(features, x -> coalesce(x, 0)) AS point"
    )
    return nearest_neighbours(
        TiledPoints.of(points_df, TILE_ROWS if probes else None),
        NEIGHBOURS,
        probes=probes,
    )


def generate_smote_samples(
    examples: DataFrame, class_sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Generate the synthetic rows needed to balance the classes.

    Each row is interpolated at fraction `gap` between a random minority row and one of its nearest minority
    neighbours, also chosen at random. Returns `synthetic_no`, `label`, `base_id`, `neighbour_id`, `gap` and `features`.
    """
    count = class_sizes.synthetic_rows
    ids_df = examples.sparkSession.range(
        1, count + 1, numPartitions=max(1, ceil(count / SAMPLES_PER_TASK))
    )
    num_neighbours = max(1, min(NEIGHBOURS, class_sizes.minority_rows - 1))
    draws_df = ids_df.select(
        F.col("id").alias("synthetic_no"),
        F.pmod(draw("id", seed, "base"), max(1, class_sizes.minority_rows)).alias(
            "position"
        ),
        (F.pmod(draw("id", seed, "neighbour"), num_neighbours) + 1)
        .cast("int")
        .alias("neighbour_rank"),
        uniform_from_key("id", seed, "gap").alias("gap"),
    )
    minority_df = checkpoint_table(
        examples.filter(f"label = {class_sizes.minority_label}").select(
            "id", "label", "features"
        )
    )
    positions_df, neighbours_df = run_concurrently(
        examples.sparkSession,
        lambda: with_shuffled_positions(minority_df.select("id"), "id", seed=seed),
        lambda: minority_neighbours(minority_df, class_sizes),
    )
    pairs_df = draws_df.join(positions_df, "position").join(
        neighbours_df, ["id", "neighbour_rank"]
    )
    neighbour_features_df = minority_df.selectExpr(
        "id AS neighbour_id", "features AS far_end"
    )
    # Identical rows all share the same few neighbours, which skews the join on `neighbour_id`.
    joined_df = salted_join(
        checkpoint_table(pairs_df),
        neighbour_features_df,
        ["neighbour_id"],
        "synthetic_no",
        "inner",
    )
    return joined_df.join(minority_df, "id").selectExpr(
        "synthetic_no",
        "label",
        "id AS base_id",
        "neighbour_id",
        "gap",
        "zip_with(features, far_end, (near, far) -> near + gap * (far - near)) AS features",
    )


def oversample_minority(
    examples: DataFrame, class_sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Union the original and synthetic rows, flagged by `synthetic`. `id` is unique only within each group."""
    original_df = examples.selectExpr("id", "label", "features", "false AS synthetic")
    if not class_sizes.synthetic_rows:
        return original_df
    return original_df.union(
        generate_smote_samples(examples, class_sizes, seed).selectExpr(
            "synthetic_no", "label", "features", "true"
        )
    )
