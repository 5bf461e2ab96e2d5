"""An exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Deduplicate documents with identical shingle sets.
2. Order shingles globally, rarest first. Only each set's prefix needs a good ordering, so document frequencies are
   counted, across the whole corpus, for one hash range. All other shingles follow in hash order.
3. Prune sets with too many unique shingles to reach the similarity threshold. This removes most of a corpus.
4. Apply prefix filtering: similar sets share a prefix shingle. Sets are grouped by the lowest id with that shingle in
   its prefix, so near-duplicates share a few groups rather than one per shingle. Large groups are split into tiles.
5. In each tile, index one side in a trie and probe it with the other. A pair is counted exactly once, in the group of
   its first common shingle, and the task emits only link counts and spanning edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.classes import (
    ADJACENT_BLOCKS,
    ALL_BLOCKS,
    LINK_SUMMARY_SCHEMA,
    component_ids,
    in_tiles,
    summarise_links,
    tile_block_indices,
    with_blocks,
    propagate_components,
    with_representatives,
)
from holdfast.llm.corpus import get_document_texts
from holdfast.llm.memory import releasing_memory
from holdfast.llm.prefix_tree import PrefixTree
from holdfast.llm.words import (
    Words,
    lengths_to_offsets,
    change_mask,
    concat_ranges,
    span_hashes,
    rebatch_by_text_size,
)
from holdfast.operators.joins import lookup_join, broadcast_if_small
from holdfast.operators.matrices import iter_slices
from holdfast.operators.partitioning import salted_join
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint_table, checkpoint_small_table

# Bits per shingle hash. The global sort key has the frequency class in its high bits and the hash in its low bits.
HASH_BITS = 56
UNCOUNTED_CLASS = 127

# Target number of shingles per block, and approximate maximum number of sets per block.
BLOCK_SHINGLES = 1 << 18
MAX_BLOCK_SETS = 128
# Maximum number of cells in the probe-by-shingle membership matrix.
PROBE_CELLS = 1 << 25


@dataclass(frozen=True)
class ShingleConfig:
    """The shingle width in words and the Jaccard similarity threshold in percent."""

    width: int
    percent: int

    @property
    def counted_below(self) -> int:
        """Exclusive upper bound on the hashes whose frequencies are counted, covering twice a set's prefix fraction."""
        return (min(100, 2 * (100 - self.percent)) << HASH_BITS) // 100

    @property
    def least_overlap(self) -> str:
        """SQL expression for the minimum overlap that a set of `size` shingles needs with any similar set."""
        return f"(({self.percent} * size + 99) DIV 100)"

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.width)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        hashes = span_hashes(
            words.hashes(), starts, starts + np.repeat(widths, shingle_counts)
        )
        hashes = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
        sorted_hashes = (
            np.sort(hashes[start:stop])
            for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist())
        )
        return [values[change_mask(values)] for values in sorted_hashes]

    @releasing_memory
    def fingerprints(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = self.sets(batch["text"])
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in sets
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": [len(hashes) for hashes in sets],
                    "fingerprint": digests,
                }
            )

    def split_sets(self, texts: DataFrame, with_uncounted: bool) -> DataFrame:
        """Split each text's shingles into `counted` and `uncounted`, leaving the latter empty unless requested."""

        @releasing_memory
        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                sets = self.sets(batch["text"])
                counted = [
                    hashes[: hashes.searchsorted(self.counted_below)] for hashes in sets
                ]
                uncounted = [
                    hashes[len(head) if with_uncounted else len(hashes) :]
                    for hashes, head in zip(sets, counted)
                ]
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "counted": _to_list_array(counted),
                        "uncounted": _to_list_array(uncounted),
                    }
                )

        return texts.mapInArrow(
            split_batches, "id bigint, counted array<bigint>, uncounted array<bigint>"
        )

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Join the two sides of a tile and summarise the links whose first common shingle belongs to its group."""
        ordered = tile["ordered"].combine_chunks()
        shingles, codes, frequencies = np.unique(
            ordered.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        shared_codes = np.cumsum(is_shared) - 1
        sizes = tile["size"].to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(ordered).to_numpy())
        paths = [
            shared_codes[row_codes[is_shared[row_codes]]]
            for row_codes in np.split(codes, offsets[1:-1])
        ]
        is_group_shingle = np.isin(
            shingles[is_shared], pc.list_flatten(tile["openers"]).to_numpy()
        )

        is_candidate = (
            100 * np.array([len(path) for path in paths]) >= self.percent * sizes
        )
        build_rows, probe_rows = (
            side[is_candidate[side]] for side in tile_block_indices(tile)
        )
        tree = PrefixTree(self.percent)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        for row in build_rows.tolist():
            tree.insert(row, paths[row], int(sizes[row]))
        for chunk in iter_slices(
            len(probe_rows), max(1, PROBE_CELLS // max(1, len(is_group_shingle)))
        ):
            rows = probe_rows[chunk]
            for row, matches in tree.similar(
                [paths[row] for row in rows], sizes[rows], is_group_shingle
            ):
                adjacency[row, rows[matches]] = True
        return summarise_links(tile, adjacency)


def jaccard_classes(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`, and find connected components.

    A document's set holds its distinct n-grams of `width` words, with A-Z lowercased. A shorter text forms a single
    shingle. A text that is null or has no words has an empty set and no links. Rows are deduplicated by `doc_id`,
    rows with a null `doc_id` are dropped, and other columns are ignored.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the lowest doc_id in its component) and
    `n_links` (the number of other documents linked directly). The result is exact, barring 56-bit hash collisions.

    Counting links takes quadratic time in the number of distinct near-duplicates. If `count_links` is false,
    `n_links` is omitted and documents already known to be connected are not compared.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    config = ShingleConfig(width, percent)
    texts = get_document_texts(documents).withColumnRenamed("doc_id", "id")
    fingerprints = texts.mapInArrow(
        config.fingerprints, "id bigint, size bigint, fingerprint binary"
    )
    members = with_representatives(checkpoint_table(fingerprints))
    sets = _build_ordered_shingle_sets(
        texts, members.filter("id = leader AND size > 0").drop("leader"), config
    )

    def assign_blocks(df: DataFrame, connected_sql: str = "false") -> DataFrame:
        return with_blocks(
            df,
            F.col("size") + block_shingles // MAX_BLOCK_SETS,
            block_shingles,
            connected_sql,
        )

    def compute_links(blocks: DataFrame, block_pairing: str) -> DataFrame:
        tiles = in_tiles(blocks.drop("size").join(sets, "id"), block_pairing)
        by_tile = tiles.repartition(
            get_shuffle_partitions(sets.sparkSession), "tile"
        ).groupBy("tile")
        summaries = by_tile.applyInArrow(
            lambda tile: config.join_tile(tile), LINK_SUMMARY_SCHEMA
        )
        return checkpoint_small_table(summaries, after_heavy_work=True)

    groups = assign_blocks(_assign_prefix_groups(sets, config))
    links = compute_links(groups, ALL_BLOCKS if count_links else ADJACENT_BLOCKS)
    multi_block_groups = groups.filter("blocks > 1").drop("block", "blocks")
    if not count_links and not multi_block_groups.isEmpty():
        flagged = _with_main_component(multi_block_groups, component_ids(links))
        links = links.union(
            compute_links(assign_blocks(flagged, connected_sql="in_main"), ALL_BLOCKS)
        )
    classes = propagate_components(members, component_ids(links), links)
    return classes.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", *["n_links"] * count_links
    )


def _build_ordered_shingle_sets(
    texts: DataFrame, representatives: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return the representatives that may have a match, with globally `ordered` shingles, omitting some unique ones."""
    postings = config.split_sets(texts, with_uncounted=False).selectExpr(
        "id", "explode(counted) AS shingle"
    )
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("id").alias("id")
    )
    # Most shingles occur in a single document. For those, keep only a count per document.
    shingle_stats = checkpoint_table(
        counts.groupBy(
            "id", "holders", F.expr("IF(holders > 1, shingle, NULL) AS shingle")
        ).count()
    )

    unique_counts = shingle_stats.groupBy("id", F.col("holders").alias("copies")).agg(
        F.sum("count").alias("own")
    )
    candidates = representatives.join(unique_counts, ["id", "copies"], "left").filter(
        f"size - coalesce(own, 0) >= {config.least_overlap}"
    )
    candidates = broadcast_if_small(candidates.drop("own"))
    sets = checkpoint_table(
        config.split_sets(
            texts.join(candidates, "id", "left_semi"), with_uncounted=True
        )
    )

    frequencies = shingle_stats.filter("shingle IS NOT NULL").select(
        "shingle", "holders"
    )
    shared = salted_join(
        sets.selectExpr("id", "explode(counted) AS shingle"),
        frequencies,
        ["shingle"],
        "id",
        "inner",
    )
    sort_key = f"shiftleft(least(bigint(round(4 * log2(holders))), {UNCOUNTED_CLASS - 1}), {HASH_BITS}) + shingle"
    heads = shared.groupBy("id").agg(
        F.expr(f"sort_array(collect_list({sort_key})) AS head")
    )
    tail = f"transform(uncounted, shingle -> {UNCOUNTED_CLASS << HASH_BITS}L + shingle)"
    joined = sets.drop("counted").join(heads, "id", "left").join(candidates, "id")
    ordered = joined.selectExpr(
        "id", "size", "copies", f"concat(coalesce(head, array()), {tail}) AS ordered"
    )
    return checkpoint_table(ordered)


def _assign_prefix_groups(sets: DataFrame, config: ShingleConfig) -> DataFrame:
    """Return one row per set and assigned `group`, with the prefix shingles that map to that group in `openers`."""
    prefix = f"slice(ordered, 1, int(size(ordered) - {config.least_overlap} + 1))"
    postings = sets.selectExpr("id", "size", f"explode({prefix}) AS shingle")
    shingle_groups = postings.groupBy("shingle").agg(
        F.min("id").alias("group"), F.count("*").alias("holders")
    )
    shared = checkpoint_small_table(
        shingle_groups.filter("holders > 1").drop("holders")
    )
    assigned = salted_join(postings, shared, ["shingle"], "id", "inner")
    return checkpoint_small_table(
        assigned.groupBy("id", "size", "group").agg(
            F.collect_list("shingle").alias("openers")
        )
    )


def _with_main_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add an `in_main` flag for members of the largest component within each group."""
    members = checkpoint_table(members.join(components, "id", "left"))
    sizes = (
        members.filter("component_id IS NOT NULL")
        .groupBy("group", "component_id")
        .count()
    )
    largest_components = sizes.groupBy("group").agg(
        F.expr("max(struct(count, component_id)).component_id AS main")
    )
    joined = lookup_join(members, largest_components, ["group"], "id", "left")
    return joined.withColumn("in_main", F.expr("(component_id = main) IS TRUE")).drop(
        "component_id", "main"
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.array([len(array) for array in arrays]))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(arrays))
