"""Licence detection by TF-IDF cosine similarity to templates, falling back to the nearest directory's licence file.

Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import deduplicate_by_id, valid_text_sql
from holdfast.llm.licence_templates import ALL_RIGHTS_RESERVED, SPDX_TAGS, TEMPLATES
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import checkpoint_table, checkpoint_small_table

MIN_COSINE = 0.7
# At or above this similarity, a passage counts as quoting a template. Below it, it may only mention the licence.
QUOTING_COSINE = 0.9
# Maximum number of paragraphs that a notice can span, e.g. when each condition is a separate paragraph.
NOTICE_PARAGRAPHS = 4

# Match names such as LICENSE, COPYING.md and MIT-LICENSE, but not source files that handle licences.
SOURCE_CODE_EXTENSIONS = (
    "c|cc|cpp|cs|go|h|java|js|json|kt|php|py|rb|rs|scala|sh|ts|ya?ml"
)
LICENCE_FILE = rf"(?i)(^|[/_-])(un)?(licen[cs]e|copying)([-._][^/]*)?$(?<!\.({SOURCE_CODE_EXTENSIONS}))"
# Every built-in template contains one of these, so text without any is skipped. Custom templates need their own keywords.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc0",
)
TERM = r"\p{L}+|\p{N}+(?:\.\p{N}+)*"
# Paragraphs are delimited by lines without a letter or digit, such as blank comment lines.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
# A sentence ends at a newline, a comment delimiter, or a full stop unless a number follows (as in "v. 2.0").
SENTENCE_BREAK = r"\n|[.!?]\s++(?!\p{N})|/\*|\*/|<!--|-->"


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return `licence` and `template` rows for over thirty common licences."""
    rows = [
        F.struct(F.lit(name).alias("licence"), F.lit(text).alias("template"))
        for name, text in TEMPLATES + SPDX_TAGS
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licences(
    files: DataFrame,
    templates: DataFrame,
    min_cosine: float = MIN_COSINE,
    keywords: tuple[str, ...] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect the licence of each file, given its `doc_id`, `repository`, slash-separated `path` and `text`.

    A notice anywhere in a file's own text takes precedence. Other files inherit from the nearest recognised licence
    file, such as LICENSE or COPYING.md, in their directory or an ancestor within the same repository. If a directory
    has several, the highest cosine is used, then the lowest doc_id. A null text has no notice. A file with a null
    repository or path neither inherits nor propagates a licence. Rows are deduplicated by `doc_id`, rows with a null
    `doc_id` are dropped, and other columns are ignored.

    Returns one row per file: `doc_id`, `repository`, `path`, `licence`, `cosine`, `declared_in` (the doc_id of the
    file with the notice; all three null if there is none) and `origin`: header, licence_file, inherited or none.
    """
    files = deduplicate_by_id(
        files.select("doc_id", "repository", "path", "text"), "doc_id"
    )
    notices = match_notices(
        files.selectExpr("doc_id", f"{valid_text_sql('text')} AS text"),
        templates,
        min_cosine,
        keywords,
    )
    folders_sql = "array_remove(array_remove(split(regexp_replace(path, '[^/]*$', ''), '/'), ''), '.') AS folders"
    annotated = files.selectExpr("doc_id", "repository", "path", folders_sql).join(
        notices, "doc_id", "left"
    )
    annotated = checkpoint_small_table(
        annotated.withColumn("is_licence_file", F.col("path").rlike(LICENCE_FILE))
    )

    resolved = lookup_join(
        annotated,
        _find_nearest_licence_files(annotated),
        ["repository", "folders"],
        "doc_id",
        "left",
    )
    return resolved.selectExpr(
        "doc_id",
        "repository",
        "path",
        "coalesce(licence, nearest.licence) AS licence",
        "coalesce(cosine, nearest.cosine) AS cosine",
        "IF(licence IS NULL, nearest.doc_id, doc_id) AS declared_in",
        """CASE WHEN licence IS NULL THEN IF(nearest IS NULL, 'none', 'inherited')
                ELSE IF(is_licence_file, 'licence_file', 'header') END AS origin""",
    )


def match_notices(
    texts: DataFrame, templates: DataFrame, min_cosine: float, keywords: tuple[str, ...]
) -> DataFrame:
    """Return `doc_id`, `licence` and `cosine` for texts with a passage scoring at least `min_cosine` against a template.

    Most headers recur in many files, so passages are deduplicated before scoring. Overlapping passages are ranked by
    matched weight times cosine, with ties broken by licence name. The first notice in a text is used, since licence
    files go on to list the licences of bundled code. However, a notice that quotes a template outranks one that only
    resembles it, and "All rights reserved", which often accompanies a licence grant, is used only if there is no grant.
    A keyword window extracted from running text counts only if it quotes a template.
    """
    passages = checkpoint_table(
        _extract_candidate_passages(texts, templates, keywords).withColumn(
            "passage", F.unhex(F.md5("text"))
        )
    )
    similarities = _compute_cosine_similarities(
        passages.select("passage", "text").distinct(), templates
    ).filter(F.col("cosine") >= min_cosine)
    best_match = F.expr(
        f"min(struct(licence = '{ALL_RIGHTS_RESERVED}' AS no_grant, -evidence * cosine, licence, cosine)) AS best"
    )
    matched = lookup_join(
        passages.drop("text"),
        similarities.groupBy("passage").agg(best_match),
        ["passage"],
        "doc_id",
        "inner",
    )
    matched = matched.filter(f"NOT is_window OR best.cosine >= {QUOTING_COSINE}")
    first_notice = F.expr(
        f"min_by(best, struct(best.no_grant, closest < {QUOTING_COSINE}, start)) AS best"
    )
    return (
        _select_best_notices(matched)
        .groupBy("doc_id")
        .agg(first_notice)
        .select("doc_id", "best.licence", "best.cosine")
    )


def _select_best_notices(matched: DataFrame) -> DataFrame:
    """Keep passages that rank first in every paragraph they span, with the top licence-grant cosine there as `closest`."""
    exploded = matched.repartition("doc_id").selectExpr(
        "*", "explode(sequence(start, stop - 1)) AS paragraph"
    )
    best_per_paragraph = exploded.groupBy("doc_id", "paragraph").agg(
        F.expr("min(struct(best, start, stop)) AS winner"),
        F.expr("max(IF(best.no_grant, 0, best.cosine)) AS closest"),
    )
    top_passages = best_per_paragraph.groupBy("doc_id", "winner").agg(
        F.count("*").alias("won"), F.max("closest").alias("closest")
    )
    return top_passages.select("doc_id", "winner.*", "won", "closest").filter(
        "won = stop - start"
    )


def _compute_cosine_similarities(
    passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return `licence`, `cosine` and `evidence` (matched weight) for each `passage` and template that share a term.

    Terms are weighted by sublinear term frequency, 1 + log(count), times IDF over the templates. The vectors stay
    sparse: term rows are joined to the templates that contain them.
    """
    templates = (
        templates.filter("licence IS NOT NULL").select("licence", "template").distinct()
    )
    templates = checkpoint_small_table(
        templates.withColumn("template_id", F.xxhash64("licence", "template"))
    )
    template_terms = _term_weights(templates, ["licence", "template_id"], "template")
    n_templates = templates.count()

    def compute_idf(document_frequency: Column) -> Column:
        return 1 + F.log((1 + n_templates) / (1 + document_frequency))

    term_idfs = template_terms.groupBy("term").agg(
        compute_idf(F.count("*")).alias("rarity")
    )
    weighted = template_terms.join(term_idfs, "term").withColumn(
        "weight", F.col("weight") * F.col("rarity")
    )
    template_norms = weighted.groupBy("template_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    vectors = weighted.join(template_norms, "template_id").selectExpr(
        "term", "licence", "template_id", "weight / norm AS unit"
    )

    terms = checkpoint_small_table(_term_weights(passages, ["passage"], "text"))
    # An out-of-vocabulary term, such as an author's name, gets the IDF of a term found in a quarter of the templates.
    tf_idf = F.col("weight") * F.coalesce("rarity", compute_idf(F.lit(n_templates / 4)))
    terms = lookup_join(terms, term_idfs, ["term"], "passage", "left").withColumn(
        "weight", tf_idf
    )
    passage_norms = terms.groupBy("passage").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    by_pair = lookup_join(terms, vectors, ["term"], "passage", "inner").groupBy(
        "passage", "licence", "template_id"
    )
    scored = by_pair.agg(F.expr("round(sum(weight * unit), 9) AS evidence")).join(
        passage_norms, "passage"
    )
    return scored.withColumn("cosine", F.expr("round(evidence / norm, 6)"))


def _extract_candidate_passages(
    texts: DataFrame, templates: DataFrame, keywords: tuple[str, ...]
) -> DataFrame:
    """Extract candidate notices: lines, sentences, windows and short runs of paragraphs that contain a keyword.

    `start` and the exclusive `stop` index only the paragraphs that contain a keyword.
    """

    def contains_keyword(text: Column) -> Column:
        return F.greatest(
            F.lit(False), *(text.contains(keyword) for keyword in keywords)
        )

    candidates = texts.select("doc_id", F.lower("text").alias("text")).filter(
        contains_keyword(F.col("text"))
    )
    paragraphs = candidates.select(
        "doc_id",
        F.filter(F.split("text", PARAGRAPH_BREAK), contains_keyword).alias(
            "paragraphs"
        ),
    )
    following_sql = f"transform(paragraphs, (paragraph, start) -> slice(paragraphs, start + 1, {NOTICE_PARAGRAPHS}))"
    run_starts = paragraphs.selectExpr(
        "doc_id", f"posexplode_outer({following_sql}) AS (start, following)"
    )
    runs = run_starts.selectExpr(
        "*", "explode(sequence(1, array_size(following))) AS length"
    )
    run_text = F.expr("array(array_join(slice(following, 1, length), ' '))")
    paragraph = F.when(F.col("length") == 1, F.col("following")[0]).otherwise("")
    lines, sentences = (
        F.filter(F.split(paragraph, delimiter), contains_keyword)
        for delimiter in ("\n", SENTENCE_BREAK)
    )
    delimited = F.array_distinct(F.concat(run_text, lines, sentences)).alias(
        "delimited"
    )
    runs = runs.select(
        "doc_id",
        "start",
        F.expr("start + length AS stop"),
        delimited,
        _extract_terms(paragraph).alias("terms"),
    )

    def tag_passages(passages: Column, is_window: bool) -> Column:
        return F.transform(
            passages,
            lambda text: F.struct(
                text.alias("text"), F.lit(is_window).alias("is_window")
            ),
        )

    passages = F.concat(
        tag_passages(F.col("delimited"), False),
        tag_passages(_extract_keyword_windows(F.col("terms"), F.col("shapes")), True),
    )
    runs_with_offsets = runs.crossJoin(
        F.broadcast(_template_window_offsets(templates, keywords))
    )
    return runs_with_offsets.select("doc_id", "start", "stop", F.inline(passages))


def _template_window_offsets(
    templates: DataFrame, keywords: tuple[str, ...]
) -> DataFrame:
    """Return one row whose `shapes` maps each template's first keyword term to relative `first` and `last` term offsets."""

    def starts_keyword(term: Column) -> Column:
        return F.greatest(
            F.lit(False),
            *(
                term.contains(F.regexp_extract(F.lit(keyword), TERM, 0))
                for keyword in keywords
            ),
        )

    tokenised = templates.select(_extract_terms(F.col("template")).alias("terms"))
    anchored = tokenised.withColumn(
        "anchor", F.get(F.filter("terms", starts_keyword), 0)
    ).filter("anchor IS NOT NULL")
    offsets = anchored.selectExpr(
        "anchor",
        "int(1 - array_position(terms, anchor)) AS first",
        "size(terms) AS length",
    )
    offsets_by_anchor = offsets.groupBy("anchor").agg(
        F.expr("collect_set(struct(first, first + length - 1 AS last)) AS shapes")
    )
    return offsets_by_anchor.agg(
        F.expr("map_from_entries(collect_list(struct(anchor, shapes))) AS shapes")
    )


def _extract_keyword_windows(terms: Column, offsets_by_anchor: Column) -> Column:
    """Extract the exact windows that quoted templates would occupy around each keyword in `terms`."""

    def extract_windows_at(term: Column, position: Column) -> Column:
        def extract_window(offsets: Column) -> Column:
            # Unlike `slice`, this does not copy all the terms for each window.
            indices = F.sequence(
                position + offsets["first"], position + offsets["last"]
            )
            return F.array_join(
                F.transform(indices, lambda index: F.get(terms, index)), " "
            )

        return F.transform(F.try_element_at(offsets_by_anchor, term), extract_window)

    return F.array_distinct(
        F.flatten(F.array_compact(F.transform(terms, extract_windows_at)))
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def _term_weights(df: DataFrame, keys: list[str], text_column: str) -> DataFrame:
    terms = df.select(
        *keys, F.explode(_extract_terms(F.col(text_column))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("weight"))


def _find_nearest_licence_files(files: DataFrame) -> DataFrame:
    """For each directory with files, find the `nearest` recognised licence file in it or an ancestor."""
    directory_keys = ["repository", "folders"]
    licence_files = files.filter("is_licence_file AND licence IS NOT NULL").groupBy(
        directory_keys
    )
    declarations = licence_files.agg(
        F.expr("min(struct(-cosine, doc_id, licence, cosine)) AS declaration")
    )
    depths = (
        files.select(directory_keys)
        .distinct()
        .selectExpr("*", "explode(sequence(0, size(folders))) AS depth")
    )
    ancestors = depths.selectExpr(
        "repository", "folders AS own", "slice(folders, 1, depth) AS folders", "depth"
    )
    matches = lookup_join(
        ancestors, declarations, directory_keys, "own", "inner"
    ).groupBy("repository", "own")
    return matches.agg(
        F.max_by("declaration", "depth").alias("nearest")
    ).withColumnRenamed("own", "folders")
