"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

An article's paragraphs share a tag path from the root, and that path has long, well-punctuated text per node.
Pages are processed independently, so extraction is a single pass with no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import valid_text_sql
from holdfast.llm.html_blocks import (
    HEADINGS,
    TABLE_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    parse_blocks,
)
from holdfast.llm.html_names import (
    ARTICLE_NAMES,
    ARTICLE_TAGS,
    ARTICLE_WORDS,
    BOILERPLATE_TAGS,
    LAYOUT_WORDS,
    LEAD_WORDS,
    NOISE_WORDS,
    split_name_words,
)
from holdfast.llm.words import size_bounded_slices

# A path counts as content if its smoothed score is at least this fraction of the page's highest score.
THRESHOLD = 0.45
# The fraction of a score that propagates across one layout element. Text elements propagate the full score.
LAYOUT_DECAY = 0.4
# The weight of paths outside the article, on pages with explicit article markup.
OUTSIDE_ARTICLE_WEIGHT = 0.02
# The weight of paths next to a headline that is a prefix or suffix of the page title.
HEADLINE_PROXIMITY_BOOST = 4.0
# A path's score is divided by the number of containers holding its blocks, raised to this power.
SCATTER_PENALTY = 0.5
# The non-link characters that an element with a boilerplate name needs to count as a page wrapper, unless it contains
# an article element.
MIN_FRAME_CHARS = 200
# Paths with at least this fraction of their text in links are treated as navigation, regardless of position.
MAX_LINK_DENSITY = 0.5

# Pages often wrap these elements in a div purely for styling.
INSET_TAGS = {"pre", "table", "figure", "blockquote"}
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？।؟،]")


@dataclass(eq=False)
class TagPath:
    """Statistics for the blocks directly inside elements that share the same path of tags and names."""

    parent: "TagPath | None"
    decay: float
    in_article: bool
    # An article's body propagates its full score up to the article, regardless of its names.
    is_body: bool = False
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    containers: set[Element | None] = field(default_factory=set)
    score: float = 0.0

    def add(self, block: Block, container: Element | None) -> None:
        self.nodes += 1
        self.containers.add(container)
        self.chars += len(block.text)
        self.link_chars += 0 if block.element.tag == "h1" else block.link_chars
        self.punctuation += len(PUNCTUATION.findall(block.text))

    @property
    def is_prose(self) -> bool:
        return self.link_chars < MAX_LINK_DENSITY * self.chars

    def fused_ratios(self) -> float:
        """Return the geometric mean of text length and punctuation count, each in total and per node.

        The score is penalised by the number of containers: an article's blocks are grouped together, while comments
        and teasers are spread over many similar containers.
        """
        if not self.is_prose:
            return 0.0
        text_chars = self.chars - self.link_chars
        punctuation = self.punctuation + 1
        geometric_mean = (
            text_chars
            * (text_chars / self.nodes)
            * punctuation
            * (punctuation / self.nodes)
        ) ** 0.25
        return geometric_mean / len(self.containers) ** SCATTER_PENALTY


def main_text(html: str) -> str:
    """Return a page's content blocks in document order, separated by blank lines."""
    title, elements, blocks = parse_blocks(html)
    outline = _Outline(title, elements, blocks)
    path_by_element = _tag_paths(elements, outline)
    paths, blocks = list(dict.fromkeys(path_by_element.values())), [
        block for block in blocks if block.element in path_by_element
    ]
    for block in blocks:
        path_by_element[block.element].add(block, outline.containers[block.element])
    _score_paths(
        paths,
        {
            path_by_element[heading].parent
            for heading in outline.titled
            if heading in path_by_element
        },
    )
    _smooth_scores(paths)

    min_score = THRESHOLD * max(path.score for path in paths)
    content_paths = {
        path for path in paths if path.is_prose and path.score >= min_score
    }
    selected_indices = [
        index
        for index, block in enumerate(blocks)
        if path_by_element[block.element] in content_paths
    ]
    return "\n\n".join(
        block.text
        for block in _adjust_selected_headings(blocks, selected_indices, outline)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the article's `text` and `n_chars`, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed; the headline
    is kept. Character references are decoded and whitespace within a block is collapsed. A null page, or one with no
    article, yields an empty string. Each input row produces one output row, including duplicates. Other columns are
    preserved, but an existing `text` or `n_chars` is overwritten.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = (
                batch[row_slice].to_pylist() for row_slice in size_bounded_slices(batch)
            )
            yield pa.concat_arrays(
                [pa.array(map(main_text, chunk), pa.string()) for chunk in chunks]
            )

    extracted = pages.withColumn("text", extract(F.expr(valid_text_sql("html")))).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _score_paths(paths: list[TagPath], headline_paths: set[TagPath]) -> None:
    """Score each path by its ratios and position.

    `headline_paths` starts as the paths that directly contain the headline, and is extended in place with the
    descendants reached without decay.
    """
    outside_weight = (
        OUTSIDE_ARTICLE_WEIGHT
        if any(path.in_article and path.is_prose for path in paths)
        else 1.0
    )
    for path in paths:
        if path.parent in headline_paths and path.decay == 1:
            headline_paths.add(path)
        weight = (1.0 if path.in_article else outside_weight) * (
            HEADLINE_PROXIMITY_BOOST if path in headline_paths else 1.0
        )
        path.score = weight * path.fused_ratios()


def _smooth_scores(paths: list[TagPath]) -> None:
    """Propagate scores up and then down the tree to boost headings, lists and short lines between paragraphs."""
    for path in paths[:0:-1]:
        path.parent.score = max(
            path.parent.score, path.score * (1.0 if path.is_body else path.decay)
        )
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * path.decay)


class _Outline:
    """Subtree statistics for each element, which help classify elements even on pages without class or id names."""

    def __init__(self, title: str, elements: list[Element], blocks: list[Block]):
        self.page = elements[0]
        self.prose = Counter()
        self.links = Counter()
        self.blocks = Counter()
        self.titled = _find_title_headings(title, blocks)
        self.headlines = Counter(
            element
            for element in elements
            if element.tag == "h1" or element in self.titled
        )
        self.articles = Counter(
            element for element in elements if element.tag in ARTICLE_TAGS
        )
        for block in blocks:
            self.prose[block.element] += len(block.text) - block.link_chars
            self.links[block.element] += block.link_chars
            self.blocks[block.element] += 1
        for totals in (
            self.prose,
            self.links,
            self.blocks,
            self.headlines,
            self.articles,
        ):
            for element in elements[:0:-1]:
                totals[element.parent] += totals[element]
        # An element's container is its nearest ancestor that is an article or contains another block.
        self.containers = {self.page: None}
        self.inset_wrappers = set()
        for element in elements[1:]:
            is_wrapped = (
                self.is_alone(element) and element.parent.tag not in ARTICLE_TAGS
            )
            self.containers[element] = (
                self.containers[element.parent] if is_wrapped else element.parent
            )
        for element in elements[:0:-1]:
            if (
                element.tag in INSET_TAGS or element in self.inset_wrappers
            ) and self.is_alone(element):
                self.inset_wrappers.add(element.parent)

    def is_alone(self, element: Element) -> bool:
        return self.blocks[element] == self.blocks[element.parent]

    def is_whole_page(self, element: Element) -> bool:
        return self.blocks[element] == self.blocks[self.page]

    def is_bulk(self, element: Element) -> bool:
        return (
            self.blocks[element] > 1 and 2 * self.prose[element] > self.prose[self.page]
        )

    def is_menu(self, element: Element) -> bool:
        return self.blocks[element] > 1 and self.links[element] > self.prose[element]

    def is_furniture(self, element: Element, name_words: set[str]) -> bool:
        """Return whether an element's tag or names mark it as boilerplate, and it is not just an article wrapper."""
        may_wrap_article = self.is_bulk(element) and (
            self.prose[element] >= MIN_FRAME_CHARS or self.articles[element] > 0
        )
        if element.tag in BOILERPLATE_TAGS or "hidden" in name_words:
            return True
        if may_wrap_article and self.headlines[element]:
            return False
        is_layout = (
            element.tag == "form"
            or element.tag not in HEADINGS
            and bool(name_words & LAYOUT_WORDS)
        )
        return (
            bool(name_words & NOISE_WORDS)
            or is_layout
            and not (may_wrap_article and self.is_whole_page(element))
        )

    def is_own_header(
        self, element: Element, name_words: set[str], in_article: bool
    ) -> bool:
        """Return whether an element is the article header, as opposed to the site header."""
        if (
            element.tag != "header"
            and "header" not in name_words
            or name_words & NOISE_WORDS
        ):
            return False
        in_main_content = self.is_bulk(element.parent) and not self.is_whole_page(
            element.parent
        )
        has_only_headline = (
            self.headlines[element] == self.headlines[self.page]
            and not self.links[element]
        )
        return (
            in_article
            or bool(name_words & ARTICLE_WORDS)
            or in_main_content
            and has_only_headline
        )


def _find_title_headings(title: str, blocks: list[Block]) -> set[Element]:
    """Return the longest headings that are a prefix or suffix of the title. Shorter ones usually name the site."""
    headings = (block for block in blocks if block.element.tag in HEADINGS)
    matches = [
        block
        for block in headings
        if title.startswith(block.text) or title.endswith(block.text)
    ]
    max_length = max((len(block.text) for block in matches), default=0)
    return {block.element for block in matches if len(block.text) == max_length}


def _tag_paths(elements: list[Element], outline: _Outline) -> dict[Element, TagPath]:
    """Map each non-boilerplate element to its tag path, parents first.

    Only headings are kept from the article header, and they are attached to the header's parent path.
    """
    path_by_element = {elements[0]: TagPath(None, LAYOUT_DECAY, False)}
    path_by_key = {}
    header_parent_paths = {}
    for element in elements[1:]:
        tag = element.tag
        names = element.names
        parent = path_by_element.get(element.parent) or header_parent_paths.get(
            element.parent
        )
        if parent is None:
            continue
        if outline.is_furniture(element, name_words := split_name_words(names)):
            if outline.is_own_header(element, name_words, parent.in_article):
                header_parent_paths[element] = parent
            continue
        if element.parent in header_parent_paths and tag not in HEADINGS:
            header_parent_paths[element] = parent
            continue
        features = (
            outline.is_bulk(element),
            outline.is_menu(element),
            outline.headlines[element] > 0,
        )
        if (
            key := (parent, tag, "" if tag in TEXT_TAGS else names, features)
        ) not in path_by_key:
            is_inset = tag in TABLE_TAGS or element in outline.inset_wrappers
            is_text = (
                tag in TEXT_TAGS
                or is_inset
                and (parent.in_article or not any(features))
            )
            is_article = tag in ARTICLE_TAGS or bool(
                ARTICLE_NAMES.search(names.lower())
            )
            # Within an article, the lead, sections and unnamed divs only group paragraphs, so they get no decay.
            is_article_part = (
                is_article
                or tag == "section"
                or not names
                or bool(name_words & LEAD_WORDS)
            )
            is_paragraph_group = (
                parent.in_article and tag not in ARTICLE_TAGS and is_article_part
            )
            decay = 1.0 if is_text or is_paragraph_group else LAYOUT_DECAY
            is_body = element.parent.tag == "article" and outline.is_bulk(element)
            path_by_key[key] = TagPath(
                parent, decay, is_article or parent.in_article, is_body
            )
        path_by_element[element] = path_by_key[key]
    return path_by_element


def _adjust_selected_headings(
    blocks: list[Block], selected_indices: list[int], outline: _Outline
) -> list[Block]:
    """Return the selected blocks, adding or dropping headings by context, since their own ratios are a weak signal.

    The headline is prepended if it is missing. A trailing heading is dropped if nothing else in its container was
    selected.
    """
    article = [blocks[index] for index in selected_indices]
    if not article:
        return article
    last_element = article[-1].element
    container = outline.containers[article[-1].element]
    if (
        len(article) > 1
        and last_element.tag in HEADINGS
        and not _is_within(article[-2].element, container)
    ):
        article.pop()
    if any(
        block.element.tag == "h1" or block.element in outline.titled
        for block in article
    ):
        return article
    preceding_headings = [
        block
        for block in blocks[: selected_indices[0]]
        if block.element.tag in HEADINGS
    ]
    title_headings = [
        block for block in preceding_headings if block.element in outline.titled
    ]
    nearest_h1 = [block for block in preceding_headings if block.element.tag == "h1"][
        -1:
    ]
    return (
        nearest_h1
        if nearest_h1 and _is_heading_for(nearest_h1[0], article[0], outline)
        else title_headings[-1:]
    ) + article


def _is_heading_for(heading: Block, block: Block, outline: _Outline) -> bool:
    """Return whether `block` is inside the heading's container, and that container is not the page root."""
    container = outline.containers[heading.element]
    return (
        bool(container)
        and _is_within(block.element, container)
        and container is not outline.page
    )


def _is_within(element: Element | None, container: Element | None) -> bool:
    while element is not None and element is not container:
        element = element.parent
    return element is container
