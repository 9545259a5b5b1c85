"""Classify HTML elements by their class, id and role attributes. The result is a hint and is never decisive on its own."""

import re
from collections.abc import Iterable
from enum import IntEnum

# Keywords for reader comments and ads. These elements never wrap an article.
NON_CONTENT_WORDS = {
    "ad",
    "ads",
    "adsbygoogle",
    "adsense",
    "advert",
    "advertisement",
    "adverts",
    "comment",
    "comments",
    "disqus",
    "promo",
    "replies",
    "sponsored",
}
# Keywords for layout elements. They also appear on wrappers that reserve space for those elements.
LAYOUT_WORDS = {
    "breadcrumb",
    "breadcrumbs",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "footer",
    "masthead",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "pagination",
    "popup",
    "sidebar",
    "subscribe",
}
# Keywords that indicate layout only alone or with generic words: `share-buttons`, but not `share-price`.
AMBIGUOUS_WORDS = {
    "alert",
    "banner",
    "dialog",
    "menu",
    "notice",
    "related",
    "reply",
    "share",
    "social",
    "sponsor",
}
# Keywords for an article or one of its sections.
CONTENT_PART_WORDS = {
    "abstract",
    "body",
    "conclusion",
    "content",
    "intro",
    "lead",
    "lede",
    "outro",
    "standfirst",
    "text",
}
GENERIC_WORDS = CONTENT_PART_WORDS | {
    "area",
    "article",
    "articles",
    "bar",
    "block",
    "bottom",
    "box",
    "button",
    "buttons",
    "container",
    "entry",
    "form",
    "icons",
    "inner",
    "item",
    "items",
    "left",
    "link",
    "links",
    "list",
    "main",
    "media",
    "mobile",
    "page",
    "panel",
    "post",
    "posts",
    "primary",
    "right",
    "section",
    "site",
    "slot",
    "stories",
    "this",
    "tools",
    "top",
    "unit",
    "widget",
    "wrap",
    "wrapper",
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_COMPOUND_WORD_PATTERN = re.compile(
    f"({'|'.join(sorted(NON_CONTENT_WORDS | LAYOUT_WORDS | AMBIGUOUS_WORDS))})({'|'.join(sorted(GENERIC_WORDS))})"
)


class ElementRole(IntEnum):
    """The inferred role of an element. `LAYOUT` and higher values indicate likely boilerplate."""

    PLAIN = 0
    PART = 1
    LAYOUT = 2
    INTRUSION = 3


def _split_name(name: str) -> set[str]:
    words = set()
    for word in map(str.lower, _NAME_WORD_PATTERN.findall(name)):
        words.update(
            match.groups()
            if (match := _COMPOUND_WORD_PATTERN.fullmatch(word))
            else [word]
        )
    return words


def _classify_name(name: str) -> ElementRole:
    words = _split_name(name)
    if words & NON_CONTENT_WORDS:
        return ElementRole.INTRUSION
    if (
        words & LAYOUT_WORDS
        or words & AMBIGUOUS_WORDS
        and words <= AMBIGUOUS_WORDS | GENERIC_WORDS
    ):
        return ElementRole.LAYOUT
    return (
        ElementRole.PART
        if words & CONTENT_PART_WORDS and words <= GENERIC_WORDS
        else ElementRole.PLAIN
    )


def classify_element(names: Iterable[str]) -> ElementRole:
    """Return the highest (most boilerplate-like) role indicated by any of an element's class, id or role names."""
    return max(map(_classify_name, names), default=ElementRole.PLAIN)
