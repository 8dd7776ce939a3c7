"""Heuristics for detecting boilerplate from HTML attributes and headings."""

import re
from itertools import product

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = """
    ad ads adsbygoogle adsense advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus foot footer gdpr masthead menu modal nav navigation newsletter notice pager pagination
    popup promo related replies reply respond share sharing side sidebar social sponsor sponsored
    subscribe toolbar topbar widget
""".split()

# Generic keywords that only describe an element's position or contents.
_LAYOUT_KEYWORDS = """
    area articles bar block bottom box buttons container form left links list main page panel post
    posts reader right section site slot stories top user wrap wrapper
""".split()

_BOILERPLATE_NAMES = {
    compound
    for keyword, layout in product(_BOILERPLATE_KEYWORDS, ["", *_LAYOUT_KEYWORDS])
    for compound in (keyword + layout, layout + keyword)
}

# A paper's discussion section is real content, so these only match as the class of a <div>.
_COMMENT_THREAD_CLASSES = {"discussion", "feedback", "responses"}

_ANCHOR_TARGET_TAGS = set("h1 h2 h3 h4 h5 h6 section".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TOPIC_OR_STATE_PATTERN = re.compile(
    r"(?:category|has|no|tag|with|without)[-_]|.*[-_]free$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d++|no|one|readers?'?|user) )?(?:comments?|kommentare|commentaires|comentarios)"
    r"(?: \(\d++\))?:?|\d++ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def parse_attributes(source: str) -> dict[str, str]:
    """Parse tag attributes into a dict keyed by lowercase name, keeping the first of duplicates."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def is_invisible(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )


def has_boilerplate_hint(
    tag: str, attributes: dict[str, str], in_content: bool
) -> bool:
    """Return whether an element's class, id or role indicates boilerplate, such as a menu or ad.

    Classes like ``tag-social`` or ``has-comments`` describe the article and are ignored. Heading
    and section ids are often slugs of their text, like ``side-effects``, so they only count if
    they consist entirely of boilerplate and layout keywords.
    """
    if attributes.keys().isdisjoint(("class", "id", "role")):
        return False
    classes = attributes.get("class", "").split()
    id_words = _words(attributes.get("id", ""))
    structural_classes = [
        name for name in classes if not _TOPIC_OR_STATE_PATTERN.match(name)
    ]
    words = _words(" ".join([*structural_classes, attributes.get("role", "")]))
    if (
        tag not in _ANCHOR_TARGET_TAGS
        or id_words.difference(_LAYOUT_KEYWORDS) <= _BOILERPLATE_NAMES
    ):
        words |= id_words
    return (
        not words.isdisjoint(_BOILERPLATE_NAMES)
        or (tag == "div" and not _COMMENT_THREAD_CLASSES.isdisjoint(classes))
        or (not in_content and words - {"site", "page"} == {"header"})
    )


def is_comments_heading(heading: str) -> bool:
    return bool(_COMMENTS_HEADING_PATTERN.fullmatch(heading))


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
