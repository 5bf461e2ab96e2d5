"""HTML tags and class, id and role keywords that distinguish article content from boilerplate."""

import re

BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside"}
LAYOUT_WORDS = set(
    "header masthead footer sidebar side aside nav navbar navigation menu widget widgets form".split()
)
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
NOISE_WORDS = ADVERT_WORDS | set(
    "banner cookie cookies consent gdpr notice alert disclaimer popup modal dialog newsletter subscribe signup login "
    "search share sharing social related recommended breadcrumb breadcrumbs pagination pager toolbar tags byline "
    "copyright contentinfo complementary hidden comment comments commentlist reply replies respond responses "
    "discussion".split()
)

ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = {"article", "post", "entry", "story"}
ARTICLE_NAMES = re.compile(
    r"\b(main|article|story|(article|post|entry|story|main)[-_]?(body|content|text))(?![-\w])"
)
LEAD_WORDS = {"lead", "lede", "intro", "standfirst", "abstract"}

# Names such as "has-sidebar" or "tag-social" describe a page's state or topic, not the element.
STATE_NAME = re.compile(
    r"(?<!\S)(has|no|is|tag|category)[-_]\S*|(?<!\S)\S*\bwith(out)?[-_]\S*"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def strip_state_names(names: str) -> str:
    """Remove state and topic names, keeping those that describe the element itself."""
    return STATE_NAME.sub("", names).strip()


def split_name_words(names: str) -> set[str]:
    """Split names such as `siteHeader` and `cookie-notice` into a set of lowercase words."""
    return {word.lower() for word in NAME_WORD.findall(names)}
