"""Positional inverted index with exact phrase and proximity search, using only built-in DataFrame functions."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import fits_broadcast, lookup_join, broadcast_if_small
from holdfast.sources.scratch import checkpoint_small_table, create_scratch_folder

# Terms are delimited by runs of non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every document ends with an empty sentinel term, so the sentinel's position is the document length.
END_SENTINEL = ""
MAX_ARRAY_LENGTH = 2**31 - 16


def extract_raw_terms(text: Column) -> Column:
    """Split text into terms, preserving case, with `END_SENTINEL` as the last element."""
    # Padding guarantees exactly one leading and one trailing empty element after the split.
    parts = F.split(F.concat(F.lit(" "), text, F.lit(" ")), SEPARATORS)
    return F.slice(parts, 2, MAX_ARRAY_LENGTH)


def folded(term: Column) -> Column:
    """Lowercase only the letters A-Z in a term. `lower` is much faster, but is only correct for all-ASCII terms."""
    is_ascii = F.octet_length(term) == F.length(term)
    return F.when(is_ascii, F.lower(term)).otherwise(
        F.translate(term, ascii_uppercase, ascii_lowercase)
    )


def extract_index_terms(text: Column) -> Column:
    """Split text into normalized terms as stored in the index. Returns null for null text."""
    return F.transform(F.array_remove(extract_raw_terms(text), END_SENTINEL), folded)


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index backed by Parquet `postings` with `term`, `doc_id` and zero-based `position` columns.

    The index is partitioned by document and sorted by term within each partition. Building it therefore needs no
    shuffle, and even the most frequent term's posting list is distributed across all partitions.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, texts: DataFrame, path: str | None = None, terms: DataFrame | None = None
    ) -> "PositionalIndex":
        """Build an index at `path` (default: a scratch folder) from rows with a unique `doc_id` and non-null `text`.

        Pass `terms` if all search terms are known up front. If they fit in a broadcast, other terms are not indexed.
        """
        spark = texts.sparkSession
        exploded = texts.select(
            "doc_id",
            F.posexplode_outer(extract_raw_terms(F.col("text"))).alias(
                "position", "term"
            ),
        )
        postings = exploded.select(
            folded(F.col("term")).alias("term"), "doc_id", "position"
        )
        if terms is not None:
            postings = _prefilter_postings(
                postings,
                terms.select("term").union(spark.range(1).select(F.lit(END_SENTINEL))),
            )
        path = path or create_scratch_folder(spark, "postings").path
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(
            spark.read.schema("term string, doc_id bigint, position int").parquet(path)
        )

    def lengths(self) -> DataFrame:
        """Return `doc_id` and `n_words` for each document."""
        return self.postings.filter(F.col("term") == END_SENTINEL).selectExpr(
            "doc_id", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return `phrase_id`, `doc_id`, `start` and `stop` for every occurrence of each phrase.

        `phrases` must be materialized, with a unique `phrase_id` and a `terms` array. Candidate start positions come
        from the rarest term's postings, minus that term's offset in the phrase. Intersecting them with the second
        rarest term's postings prunes most candidates before the remaining terms are checked.

        With `slack`, each term may be up to that many positions from its expected position relative to the rarest
        term (the earliest one on ties). `start` and the exclusive `stop` then span all matched terms.
        """
        plans = self._rarest_first(phrases)
        rarest_terms = plans.selectExpr(
            "phrase_id", "plan[0].term AS term", "plan[0].offset AS offset"
        )
        candidates = lookup_join(
            self.postings, rarest_terms, ["term"], "doc_id", "inner"
        )
        matches = candidates.selectExpr(
            "phrase_id",
            "doc_id",
            "position - offset AS origin",
            "position AS start",
            "position + 1 AS stop",
        )
        for steps_sql in ("slice(plan, 2, 1)", "slice(plan, 3, size(plan))"):
            matches = self._intersect(
                checkpoint_small_table(matches),
                plans.selectExpr("phrase_id", f"{steps_sql} AS steps"),
                slack,
            )
        return matches.select("phrase_id", "doc_id", "start", "stop")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Build each phrase's `plan` of terms and offsets by ascending frequency. Drop phrases with unindexed terms."""
        query_terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        frequencies = (
            _prefilter_postings(self.postings, query_terms.select("term"))
            .groupBy("term")
            .count()
        )
        with_counts = lookup_join(
            query_terms, frequencies, ["term"], "phrase_id", "left"
        ).fillna({"count": 0})
        plan = F.expr("sort_array(collect_list(struct(count, offset, term))) AS plan")
        return checkpoint_small_table(
            with_counts.groupBy("phrase_id").agg(plan).filter("plan[0].count > 0")
        )

    def _intersect(self, matches: DataFrame, steps: DataFrame, slack: int) -> DataFrame:
        """Keep matches where every term in the phrase's `steps` occurs within `slack` of its expected position."""
        with_steps = lookup_join(matches, steps, ["phrase_id"], "doc_id", "inner")
        expected_terms = with_steps.selectExpr(
            *matches.columns, "size(steps) AS needed", "inline(steps)"
        )
        positions = F.explode(
            F.expr(f"sequence(origin + offset - {slack}, origin + offset + {slack})")
        )
        postings = _prefilter_postings(
            self.postings, steps.selectExpr("explode(steps.term) AS term")
        )
        postings = postings.join(
            broadcast_if_small(matches.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        term_hits = expected_terms.withColumn("position", positions).join(
            postings, ["doc_id", "position", "term"]
        )
        hit_counts = term_hits.groupBy("phrase_id", "doc_id", "origin", "needed").agg(
            F.expr("min(least(start, position)) AS start"),
            F.expr("max(greatest(stop, position + 1)) AS stop"),
            (F.count_distinct("offset") if slack else F.count("*")).alias("present"),
        )
        full_matches = hit_counts.filter("present = needed").select(matches.columns)
        return full_matches.union(
            with_steps.filter("size(steps) = 0").select(matches.columns)
        )


def _prefilter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter postings to `terms` if they fit in a broadcast. Otherwise return all postings to avoid a shuffle."""
    terms = checkpoint_small_table(terms.distinct())
    return (
        postings.join(F.broadcast(terms), "term", "left_semi")
        if fits_broadcast(terms)
        else postings
    )
