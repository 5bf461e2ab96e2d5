"""Spatial partitioning of points into balanced tiles, and routing of query points to nearby tiles."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from holdfast.operators.matrices import iter_slices, squared_norms, to_matrix
from holdfast.operators.sampling import SEED, sample_for_split_points, uniform_from_key
from holdfast.operators.spatial.blocks import DISTANCE_TOLERANCE, closest
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint_table
from holdfast.sources.tables import create_local_table

# A point is shuffled once per tile within its search radius, and tasks prune further locally. Tiles are therefore as
# large as possible while still giving every core one, from this many rows up to 4 MB.
TILE_ROWS = 1024
VALUES_PER_TILE = 1 << 19
# A tile with more than this multiple of its target row count is split across several tasks.
SKEW_FACTOR = 8
# Each pass adds this many tree levels, splitting every existing tile in its own task using a sample of its points.
LEVELS_PER_PASS = 8
SAMPLE_ROWS_PER_TILE = 64
MIN_DISTINCT_SAMPLES_PER_TILE = 16
# The whole tree is sent to every task. At this depth it takes 64 MB, and its tiles hold 8 TB before they must grow.
MAX_DEPTH = 21
MAX_AXES = 16
# To bound memory, routing limits the points per input batch and the tile assignments per output batch.
ROUTING_BATCH_SIZE = 512
ASSIGNMENTS_PER_BATCH = 8192

# (batch row indices, tree nodes) -> whether each row should search its node's subtree.
RoutingPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Tiling:
    """A k-d tree of median splits along the principal `axes`, whose leaves are the tiles.

    Node 1 is the root and node n has children 2n and 2n + 1. It splits on `axis[n]` at `cut[n]`, and spans `low[n]` to
    `high[n]` on that axis. Dropping the low-variance axes can only shorten distances, so no tile is wrongly pruned.
    """

    depth: int
    axes: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, rows: int, num_tiles: int) -> "Tiling":
        """Fit about `num_tiles` tiles, balanced by distinct point count, to a checkpointed table with `rows` rows."""
        depth = min(ceil(log2(num_tiles)), MAX_DEPTH)
        levels = min(depth, LEVELS_PER_PASS)
        sample = sample_for_split_points(
            points, "id", rows, SAMPLE_ROWS_PER_TILE << levels
        )
        unique_points = np.unique(to_matrix(sample.toArrow()["point"]), axis=0)
        centred = unique_points - unique_points.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_AXES:]
        tiling = cls._of_cuts(
            axes, *_compute_median_splits(unique_points @ axes, levels)
        )
        while tiling.depth < depth:
            tiling = tiling._deepened(
                points, rows, min(depth - tiling.depth, LEVELS_PER_PASS)
            )
        return tiling

    @property
    def tiles(self) -> int:
        return 2**self.depth

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the tile that contains each point."""
        projected = points @ self.axes
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (projected[rows, self.axis[nodes]] > self.cut[nodes])
        return nodes - self.tiles

    def with_homes(self, points: DataFrame) -> DataFrame:
        """Add a `tile` column identifying the tile that contains each `point`."""

        @F.arrow_udf("int")
        def assign_tile(point: pa.Array) -> pa.Array:
            return pa.array(self.home(to_matrix(point)), pa.int32())

        return points.withColumn("tile", assign_tile("point"))

    def within(
        self,
        points: np.ndarray,
        reach: np.ndarray,
        predicate: RoutingPredicate | None,
        probes: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, tiles) for all tiles within each point's radius, or only the nearest `probes` of them."""
        projected = points @ self.axes
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        sq_radii = (
            reach + DISTANCE_TOLERANCE * (reach + np.sqrt(squared_norms(points)))
        ) ** 2
        min_sq_dist = np.zeros(len(points))
        # Descend into both children of each split. The near child inherits the parent's minimum distance. For the far
        # child, the distance to the split replaces this axis's previous contribution.
        for _ in range(self.depth):
            coords = projected[rows, self.axis[nodes]]
            split_offset = coords - self.cut[nodes]
            bounds_offset = coords - np.clip(coords, self.low[nodes], self.high[nodes])
            rows = np.concatenate([rows, rows])
            nodes = np.concatenate(
                [2 * nodes + (split_offset > 0), 2 * nodes + (split_offset <= 0)]
            )
            min_sq_dist = np.concatenate(
                [min_sq_dist, min_sq_dist - bounds_offset**2 + split_offset**2]
            )
            keep = (min_sq_dist <= sq_radii[rows]) & np.isfinite(min_sq_dist)
            if predicate:
                keep &= predicate(rows, nodes)
            if probes:
                keep = np.flatnonzero(keep)
                keep = keep[closest(rows[keep], keep, min_sq_dist[keep], probes)]
            rows = rows[keep]
            nodes = nodes[keep]
            min_sq_dist = min_sq_dist[keep]
        return rows, nodes - self.tiles

    @classmethod
    def _of_cuts(cls, axes: np.ndarray, axis: np.ndarray, cut: np.ndarray) -> "Tiling":
        depth = len(axis).bit_length() - 1
        nodes = np.arange(len(axis))
        low = np.full(len(axis), -np.inf)
        high = np.full(len(axis), np.inf)
        for _ in range(depth):
            parents, is_upper = np.divmod(nodes, 2)
            is_same_axis = (parents > 0) & (axis[parents] == axis)
            np.maximum(low, cut[parents], out=low, where=is_same_axis & (is_upper == 1))
            np.minimum(
                high, cut[parents], out=high, where=is_same_axis & (is_upper == 0)
            )
            nodes = parents
        return cls(depth, axes, axis, cut, low, high)

    def _deepened(self, points: DataFrame, rows: int, levels: int) -> "Tiling":
        def build_subtree(tile_sample: pa.Table) -> pa.Table:
            axis, cut = _compute_median_splits(
                np.unique(to_matrix(tile_sample["point"]), axis=0) @ self.axes, levels
            )
            root = self.tiles + tile_sample["tile"][0].as_py()
            nodes = np.concatenate(
                [(root << level) + np.arange(1 << level) for level in range(levels)]
            )
            return pa.table({"node": nodes, "axis": axis[1:], "cut": cut[1:]})

        num_tiles = self.tiles << levels
        sample = points.filter(
            uniform_from_key("id", SEED, f"cuts {num_tiles}")
            < SAMPLE_ROWS_PER_TILE * num_tiles / rows
        )
        by_tile = self.with_homes(sample.select("point").distinct()).groupBy("tile")
        splits = by_tile.applyInArrow(
            build_subtree, "node bigint, axis bigint, cut double"
        ).toArrow()
        axis = np.zeros(num_tiles, dtype=int)
        cut = np.full(num_tiles, np.inf)
        axis[: self.tiles], cut[: self.tiles] = self.axis, self.cut
        axis[splits["node"]], cut[splits["node"]] = splits["axis"], splits["cut"]
        return self._of_cuts(self.axes, axis, cut)


def _compute_median_splits(
    projected: np.ndarray, levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split axis and value for a small tree. Undersampled nodes send all points to the lower child."""
    axis = np.zeros(1 << levels, dtype=int)
    cut = np.full(1 << levels, np.inf)
    points_by_node = {1: projected}
    for node in range(1, 1 << levels):
        node_points = points_by_node.pop(node, ())
        if len(node_points) >= 2 * MIN_DISTINCT_SAMPLES_PER_TILE:
            axis[node], mid = node_points.var(axis=0).argmax(), len(node_points) // 2
            node_points = node_points[node_points[:, axis[node]].argsort()]
            cut[node] = node_points[mid - 1 : mid + 1, axis[node]].mean()
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[:mid],
                node_points[mid:],
            )
    return axis, cut


@dataclass(frozen=True)
class TiledPoints:
    """A checkpointed table with a unique `id`, a `point` and its `tile` per row. Small inputs use a single tile."""

    table: DataFrame
    tiling: Tiling | None
    tile_rows: int

    @classmethod
    def of(cls, points: DataFrame, tile_rows: int | None = None) -> "TiledPoints":
        """Partition rows with a bigint `id` and a null-free array `point` into tiles. Tile size never affects exact results."""
        points, num_cores = (
            checkpoint_table(points.select("id", "point")),
            points.sparkSession.sparkContext.defaultParallelism,
        )
        num_rows, num_dims = points.selectExpr(
            "count(*)", "coalesce(max(size(point)), 1)"
        ).first()
        tile_rows = tile_rows or max(
            TILE_ROWS, min(ceil(num_rows / num_cores), VALUES_PER_TILE // num_dims)
        )
        if num_rows <= tile_rows:
            return cls(points.withColumn("tile", F.lit(0)), None, tile_rows)
        tiling = Tiling.fit(points, num_rows, ceil(num_rows / tile_rows))
        return cls(checkpoint_table(tiling.with_homes(points)), tiling, tile_rows)

    def visits(
        self,
        queries: DataFrame,
        predicate_factory: Callable[[pa.RecordBatch], RoutingPredicate] | None = None,
        probes: int | None = None,
    ) -> DataFrame:
        """Replicate each query row to every `tile` within `reach` of its `point`, or to the nearest `probes` of them."""
        queries = queries.drop("tile")
        tiling = self.tiling
        if tiling is None:
            return queries.withColumn("tile", F.lit(0))

        def route_to_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[row_slice]
                    for row_slice in iter_slices(batch.num_rows, ROUTING_BATCH_SIZE)
                ):
                    predicate = predicate_factory(chunk) if predicate_factory else None
                    rows, tiles = tiling.within(
                        to_matrix(chunk["point"]),
                        chunk["reach"].to_numpy(),
                        predicate,
                        probes,
                    )
                    for row_slice in iter_slices(len(rows), ASSIGNMENTS_PER_BATCH):
                        yield chunk.take(rows[row_slice]).append_column(
                            "tile", pa.array(tiles[row_slice], pa.int32())
                        )

        return checkpoint_table(
            queries.mapInArrow(
                route_to_tiles,
                StructType([*queries.schema, StructField("tile", IntegerType())]),
            )
        )

    def in_blocks(self, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `work` to each tile's points. Skewed tiles are split into blocks by a hash of `id`."""
        (salted_df,) = self._with_lanes(own=self.table)
        return salted_df.groupBy("tile", "own_lane").applyInArrow(work, schema)

    def meet(
        self,
        queries: DataFrame,
        references: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `compare` to cogrouped blocks, covering each query-reference pair in a tile exactly once."""
        queries, references = self._with_lanes(visitor=queries, resident=references)
        group_keys = ["tile", "visitor_lane", "resident_lane"]
        return (
            queries.groupBy(*group_keys)
            .cogroup(references.groupBy(*group_keys))
            .applyInArrow(compare, schema)
        )

    def _with_lanes(self, **sides: DataFrame) -> list[DataFrame]:
        """Salt skewed tiles: hash each row to one salt bucket (lane) of its side and replicate it across the other side's."""
        skewed_tiles = self._crowded_tiles(sides)
        salt_cols = [f"{side}_lane" for side in sides]
        # Blocks are far more expensive to process than their size suggests, so Spark must not coalesce their partitions.
        num_blocks = (self.tiling.tiles if self.tiling else 1) + sum(
            prod(row[1:]) for row in skewed_tiles
        )
        num_partitions = min(
            num_blocks, get_shuffle_partitions(self.table.sparkSession)
        )

        def add_salt(side: str) -> DataFrame:
            df = sides[side]
            columns = [*df.columns, *salt_cols]
            if skewed_tiles:
                schema = ", ".join(
                    ["tile int", *(f"{salt_side}_lanes bigint" for salt_side in sides)]
                )
                df = df.join(
                    F.broadcast(
                        create_local_table(df.sparkSession, skewed_tiles, schema)
                    ),
                    "tile",
                    "left",
                )
            for salt_side in sides:
                num_buckets_sql = f"coalesce({salt_side}_lanes, 1)"
                salt_sql = (
                    f"pmod(xxhash64(id), {num_buckets_sql})"
                    if salt_side == side
                    else f"explode(sequence(0L, {num_buckets_sql} - 1))"
                )
                df = df.selectExpr(
                    "*", f"{salt_sql if skewed_tiles else 0} AS {salt_side}_lane"
                )
            # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
            return df.selectExpr(
                *(f"{column} AS {column}" for column in columns)
            ).repartition(num_partitions, "tile", *salt_cols)

        return [add_salt(side) for side in sides]

    def _crowded_tiles(self, sides: dict[str, DataFrame]) -> list[Row]:
        """Collect the number of salt buckets per side for each skewed tile. Returns at most 2 ** MAX_DEPTH rows."""
        if self.tiling is None:
            return []
        combined_df = reduce(
            DataFrame.union,
            (df.selectExpr("tile", f"'{side}' AS side") for side, df in sides.items()),
        )
        bucket_exprs = [
            f"greatest(1, ceil(count_if(side = '{side}') / {self.tile_rows * SKEW_FACTOR}))"
            for side in sides
        ]
        bucket_counts = (
            combined_df.groupBy("tile")
            .agg(*map(F.expr, bucket_exprs))
            .toDF("tile", *sides)
        )
        return bucket_counts.filter(
            " OR ".join(f"{side} > 1" for side in sides)
        ).collect()
