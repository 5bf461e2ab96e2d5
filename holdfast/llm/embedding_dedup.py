"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialised from the leaves of random-projection trees. Each round then runs a local join, which
compares a vector's neighbours with each other, since a neighbour's neighbour is likely a neighbour. A link is a pair
whose cosine similarity meets the threshold, and a list that fills up with links doubles in capacity. A vector is
saturated ("crowded") if its links fill a list of the maximum size. Saturated vectors form dense clusters, and links
within and between those clusters are counted exactly but never materialised. Recall is estimated by brute force on a
sample, and the search is repeated with new trees until it reaches the target.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    component_ids,
    in_tiles,
    with_blocks,
    propagate_components,
    with_representatives,
)
from holdfast.llm.corpus import deduplicate_by_id
from holdfast.llm.cosine_groups import (
    BALL_SCHEMA,
    CANDIDATE_SCHEMA,
    ComparisonConfig,
    enclosing_ball,
    hyperplane_codes,
)
from holdfast.operators.joins import lookup_join
from holdfast.operators.partitioning import salted_join
from holdfast.operators.ranking import with_row_numbers
from holdfast.operators.sampling import SEED, sample_for_split_points
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint_table, checkpoint_small_table

log = logging.getLogger(__name__)

ROUNDING_TOLERANCE = 1e-9
IS_VALID_EMBEDDING = """label IS NOT NULL AND exists(embedding, x -> x != 0)
            AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the search. None of them caps the number of links per vector."""

    neighbours: int = 4
    max_neighbours: int = 32
    trees: int = 8
    group_size: int = 512
    # A descent converges once a round grows the links outside dense clusters by no more than this fraction.
    min_gain: float = 0.001
    audit_probes: int = 4096
    target_recall: float = 0.97
    max_attempts: int = 16
    seed: int = SEED


@dataclass(frozen=True)
class NearDuplicates:
    """The result of a near-duplicate search.

    `classes` has one row per vector. `links` has the links with at least one unsaturated endpoint, with identical
    vectors represented by their lowest id.
    """

    classes: DataFrame
    links: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame, threshold: float, config: NNDescentConfig = NNDescentConfig()
) -> NearDuplicates:
    """Link embeddings that have the same label and a cosine similarity of at least `threshold`.

    The input needs `vec_id`, `embedding` and `label`; other columns are ignored. Rows are deduplicated by `vec_id`,
    and rows without one are dropped. A row gets no links if its label is null, or if its vector is null, zero or has a
    null or non-finite component. Vectors of different dimensions are never linked.

    There are no false positives. `recall` is the estimated fraction of true links found. It is measured separately
    for saturated and unsaturated vectors, and the lower value is reported.

    `classes` has `vec_id`, `n_links`, `component_id` (the lowest vec_id in the connected component) and `kept`.
    """
    vectors = deduplicate_by_id(
        embeddings.select("vec_id", "label", "embedding"), "vec_id"
    ).selectExpr(
        "bigint(vec_id) AS id",
        "xxhash64(label, size(embedding)) AS space",
        "embedding AS vector",
        f"IF({IS_VALID_EMBEDDING}, struct(xxhash64(label, embedding), xxhash64(embedding, label, 1)), NULL) AS fingerprint",
    )
    members = with_representatives(
        checkpoint_table(
            vectors.selectExpr("id", "fingerprint", "fingerprint IS NOT NULL AS usable")
        )
    )
    points = checkpoint_table(
        vectors.drop("fingerprint").join(
            members.filter("usable AND id = leader").select("id", "copies"), "id"
        )
    )

    graph = _NeighbourGraph(points, threshold, config)
    recall = 0.0
    for attempt in range(config.max_attempts):
        graph.descend(attempt)
        # Estimate recall separately for unsaturated vectors, as a large dense cluster would mask their missed links.
        recall = graph.audit(graph.uncrowded(), graph.listed_counts())
        if recall < config.target_recall and attempt + 1 < config.max_attempts:
            continue
        components, link_counts = graph.settle()
        if (
            recall := min(recall, graph.audit(graph.crowded(), link_counts))
        ) >= config.target_recall:
            break
    else:
        log.warning(
            "The search stopped at a recall of %.3f; raise the trees or the attempts",
            recall,
        )

    classes = propagate_components(members, components, link_counts)
    classes = classes.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )
    return NearDuplicates(classes, graph.links(), recall)


class _NeighbourGraph:
    """An approximate nearest-neighbour graph.

    `lists` has one row per `id` and neighbour (`other`), with the `round` that found it and the id's count of `links`.
    """

    def __init__(self, points: DataFrame, threshold: float, config: NNDescentConfig):
        self.points, self.descent = points, config
        self.comparison = ComparisonConfig(
            threshold, config.neighbours, config.max_neighbours
        )
        self.is_link = F.col("cosine") >= threshold
        self.is_crowded = F.col("links") >= config.max_neighbours
        columns = (
            "id",
            "id AS other",
            "0D AS cosine",
            "0 AS round",
            "0L AS links",
            "0D AS floor",
        )
        self.lists = points.selectExpr(*columns).limit(0)
        self.proposals = []

    def descend(self, attempt: int) -> None:
        """Add neighbours from a new set of random-projection trees, then run local joins until convergence."""
        self._refine(self._leaves(attempt))
        self._refine(self._neighbourhoods())
        while self._is_gaining():
            self._refine(self._neighbourhoods())

    def crowded(self) -> DataFrame:
        """Return the saturated points, whose links fill a neighbour list of the maximum size."""
        return self.points.join(self.lists.filter(self.is_crowded), "id", "left_semi")

    def uncrowded(self) -> DataFrame:
        """Return the unsaturated points, including those without a neighbour list."""
        return self.points.join(self.lists.filter(self.is_crowded), "id", "left_anti")

    def audit(self, population: DataFrame, link_counts: DataFrame) -> float:
        """Estimate the mean recall of `link_counts` on a sample of `population`, ignoring probes with no true links."""
        if not (population_size := population.count()):
            return 1.0
        found_counts = link_counts.groupBy("id").agg(F.sum("links").alias("links"))
        probe_recall = F.least(
            F.lit(1), F.coalesce("links", F.lit(0)) / F.col("true_links")
        )
        mean_recall = F.coalesce(F.avg(probe_recall), F.lit(1.0))
        return (
            self._brute_force(population, population_size)
            .join(found_counts, "id", "left")
            .agg(mean_recall)
            .first()[0]
        )

    def settle(self) -> tuple[DataFrame, DataFrame]:
        """Return the connected components and link counts, including all links between saturated vectors.

        The counts have the same format as `listed_counts`.
        """
        components = checkpoint_small_table(component_ids(self.connections()))
        if self.lists.filter(self.is_crowded).isEmpty():
            return components, self.listed_counts()
        clusters = self._crowds(components)
        cross_links = checkpoint_small_table(
            self._links_between(clusters), after_heavy_work=True
        )
        if not cross_links.isEmpty():
            edges = cross_links.select("id", "root").union(components).distinct()
            components = checkpoint_small_table(
                component_ids(checkpoint_small_table(edges))
            )
        link_counts = (
            self._links_within(clusters)
            .union(cross_links.select("id", "links"))
            .union(self.listed_counts())
        )
        return components, checkpoint_small_table(
            link_counts.groupBy("id").agg(F.sum("links").alias("links"))
        )

    def connections(self) -> DataFrame:
        """Return spanning edges (`id`, `root`) that preserve the connectivity of all links seen so far."""
        spanning_edges = reduce(DataFrame.union, self.proposals).filter(
            "cosine IS NULL"
        )
        return checkpoint_small_table(
            spanning_edges.selectExpr("id", "other AS root").distinct()
        )

    def links(self) -> DataFrame:
        """Return the links with at least one unsaturated endpoint as (`a`, `b`, `cosine`), where `a` < `b`."""
        unsaturated_links = self.lists.filter(self.is_link & ~self.is_crowded)
        pairs = unsaturated_links.groupBy(
            F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
        )
        return pairs.agg(F.max("cosine").alias("cosine"))

    def listed_counts(self) -> DataFrame:
        """Return partial counts (`id`, `links`) that sum to each id's neighbours in `links()`, copies included."""
        endpoints = self.links().selectExpr(
            "inline(array(struct(a AS own, b AS id), struct(b AS own, a AS id)))"
        )
        weighted_links = salted_join(
            endpoints, self.points.select("id", "copies"), ["id"], "own", "inner"
        )
        return weighted_links.selectExpr("own AS id", "copies AS links")

    def _links_within(self, clusters: DataFrame) -> DataFrame:
        """Count the links within each dense cluster, as (`id`, `links`) rows."""
        core_points = clusters.filter("in_core").select("group", "id", "copies")
        core_totals = lookup_join(
            core_points,
            core_points.groupBy("group").agg(F.sum("copies").alias("total")),
            ["group"],
            "id",
            "inner",
        )
        tiles = in_tiles(
            with_blocks(clusters, F.lit(1), self.descent.group_size, settled="in_core")
        )
        tile_counts = _apply_per_group(
            tiles, "tile", self.comparison.count_tile, LINK_SUMMARY_SCHEMA
        )
        return tile_counts.select("id", "links").union(
            core_totals.selectExpr("id", "total - copies")
        )

    def _links_between(self, clusters: DataFrame) -> DataFrame:
        """Summarise the links between dense clusters as `LINK_SUMMARY_SCHEMA` rows.

        Pairs of blocks are pruned when their bounding balls are too far apart for any link.
        """
        block_size = self.descent.group_size
        comparison = self.comparison
        blocks = with_blocks(clusters, F.lit(1), block_size).withColumn(
            "block", F.xxhash64("group", "block")
        )
        balls = _apply_per_group(
            blocks, "block", enclosing_ball, BALL_SCHEMA
        ).withColumnRenamed("space", "group")
        balls = in_tiles(
            with_blocks(
                checkpoint_small_table(balls, after_heavy_work=True),
                F.lit(1),
                block_size,
            )
        )
        block_pairs = _apply_per_group(
            balls, "tile", comparison.balls_in_reach, "low bigint, high bigint"
        )
        tile_blocks = block_pairs.selectExpr(
            "struct(low, high) AS tile", "explode(array(low, high)) AS block"
        )
        tile_blocks = checkpoint_small_table(tile_blocks, after_heavy_work=True)
        tiles = salted_join(
            tile_blocks,
            blocks.select("block", "id", "vector", "copies"),
            ["block"],
            "tile",
            "inner",
        )
        return _apply_per_group(
            tiles, "tile", comparison.count_tile, LINK_SUMMARY_SCHEMA
        )

    def _crowds(self, components: DataFrame) -> DataFrame:
        """Return the saturated vectors, with their component id as `group`.

        `in_core` marks those within half the threshold angle of the component's lowest-id vector. By the triangle
        inequality, they are all linked to each other.
        """

        def dot_sql(left: str, right: str) -> str:
            return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * double(y)), 0D, (s, x) -> s + x)"

        saturated = components.join(
            self.lists.filter(self.is_crowded), "id", "left_semi"
        ).toDF("id", "group")
        candidate_centres = self.points.selectExpr("id AS group", "vector AS centre")
        centres = candidate_centres.join(
            saturated.select("group").distinct(), "group", "left_semi"
        )
        joined = lookup_join(
            saturated.join(self.points, "id"), centres, ["group"], "id", "inner"
        )
        norm_product = (
            f"sqrt({dot_sql('vector', 'vector')} * {dot_sql('centre', 'centre')})"
        )
        min_core_cosine = sqrt((1 + self.comparison.threshold) / 2) + ROUNDING_TOLERANCE
        cosine = F.expr(
            f"coalesce(try_divide({dot_sql('vector', 'centre')}, {norm_product}), 0)"
        )
        return checkpoint_small_table(
            joined.withColumn(
                "in_core", cosine.between(min_core_cosine, 1 + ROUNDING_TOLERANCE)
            ).drop("centre")
        )

    def _leaves(self, attempt: int) -> DataFrame:
        """Sort vectors by each tree's codes and split them into leaves. Leaf size is fixed, even in dense clusters."""
        encode = partial(
            hyperplane_codes,
            trees=self.descent.trees,
            seed=(self.descent.seed, attempt),
        )
        encoded = self.points.drop("copies").mapInArrow(
            encode, "id bigint, space bigint, codes array<bigint>"
        )
        tree_codes = encoded.selectExpr(
            "id", "space", "posexplode(codes) AS (tree, code)"
        )
        ranked = with_row_numbers(tree_codes, ["space", "tree", "code", "id"], "rank")
        return ranked.selectExpr(
            "id", f"xxhash64(tree, rank DIV {self.descent.group_size}) AS group"
        )

    def _neighbourhoods(self) -> DataFrame:
        """Group each vector with its forward and reverse neighbours, if any are new. Large groups are split."""
        neighbourhoods = self.lists.selectExpr(
            "round", "inline(arrays_zip(array(id, other, id), array(other, id, id)))"
        )
        neighbourhoods = neighbourhoods.toDF("round", "group", "id")
        changed_groups = (
            neighbourhoods.filter(F.col("round") == len(self.proposals))
            .select("group")
            .distinct()
        )
        members = checkpoint_small_table(
            salted_join(neighbourhoods, changed_groups, ["group"], "id", "inner")
            .select("group", "id")
            .distinct()
        )
        blocks = with_blocks(members, F.lit(1), self.descent.group_size)
        return blocks.selectExpr("id", "xxhash64(group, block) AS group")

    def _refine(self, groups: DataFrame) -> None:
        """Run a local join within each group and merge the candidates into the neighbour lists."""
        cutoffs = self.lists.groupBy("id").agg(F.max("floor").alias("floor"))
        points = (
            self.points.drop("copies")
            .join(cutoffs, "id", "left")
            .fillna({"floor": -2.0})
        )
        members = salted_join(
            checkpoint_small_table(groups), points, ["id"], "group", "inner"
        )
        grouped = members.repartition(
            get_shuffle_partitions(groups.sparkSession), "space", "group"
        ).groupBy("space", "group")
        member_lists = grouped.agg(
            F.expr("collect_list(struct(id, vector, floor)) AS members")
        ).select("members")
        candidates = member_lists.mapInArrow(
            self.comparison.local_joins, CANDIDATE_SCHEMA
        )
        self.proposals.append(checkpoint_small_table(candidates, after_heavy_work=True))

        scored_candidates = (
            self.proposals[-1]
            .filter("cosine IS NOT NULL")
            .withColumn("round", F.lit(len(self.proposals)))
        )
        pairs = (
            self.lists.select(scored_candidates.columns)
            .union(scored_candidates)
            .groupBy("id", "other")
        )
        self.lists = checkpoint_small_table(
            self._best(
                pairs.agg(
                    F.max("cosine").alias("cosine"), F.min("round").alias("round")
                )
            )
        )

    def _is_gaining(self) -> bool:
        """Return whether the last round grew the links in unsaturated lists by a fraction greater than `min_gain`."""
        unsaturated_links = self.lists.filter(self.is_link & ~self.is_crowded)
        is_new = F.col("round") == len(self.proposals)
        new_count, existing_count = unsaturated_links.agg(
            F.count_if(is_new), F.count_if(~is_new)
        ).first()
        return new_count > existing_count * self.descent.min_gain

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Keep the top k candidates per id, doubling k until it exceeds the link count or reaches `max_neighbours`."""
        initial_k = self.descent.neighbours
        max_k = self.descent.max_neighbours
        id_window = Window.partitionBy("id")
        ranked = candidates.withColumn(
            "rank", F.row_number().over(id_window.orderBy(F.desc("cosine"), "other"))
        )
        counted = ranked.filter(F.col("rank") <= max_k).withColumn(
            "links", F.count_if(self.is_link).over(id_window)
        )
        capacity = F.expr(
            f"least({max_k}, {initial_k} * pow(2, greatest(0, ceil(log2((links + 0.5) / {initial_k})))))"
        )
        # Only a full list has a similarity cutoff for new candidates. A saturated list rejects them all.
        cutoff = (
            F.when(self.is_crowded, 2.0)
            .when(F.col("rank") == capacity, F.col("cosine"))
            .otherwise(-2.0)
        )
        return (
            counted.filter(F.col("rank") <= capacity)
            .withColumn("floor", cutoff)
            .drop("rank")
        )

    def _brute_force(self, population: DataFrame, population_size: int) -> DataFrame:
        """Count `true_links` for a bounded sample of `population` by comparing each probe with all other vectors."""
        sample = sample_for_split_points(
            population,
            "id",
            population_size,
            self.descent.audit_probes,
            self.descent.seed,
        )
        probes = self.points.sparkSession.sparkContext.broadcast(sample.toArrow())
        comparison = self.comparison
        partial_counts = self.points.mapInArrow(
            lambda batches: comparison.count_probe_links(batches, probes.value),
            "id bigint, true_links bigint",
        )
        return checkpoint_small_table(
            partial_counts.groupBy("id").agg(F.sum("true_links").alias("true_links"))
        )


def _apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each `key` group, repartitioning explicitly so that even small inputs use all cores."""
    groups = df.repartition(get_shuffle_partitions(df.sparkSession), key).groupBy(key)
    return groups.applyInArrow(lambda group: func(group), schema)
