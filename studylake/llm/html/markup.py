"""Strip HTML markup, producing one line per block of text.

Lines are split at block tags rather than source line breaks, so minified and pretty-printed pages
give the same result. Parsing tolerates unclosed, unmatched and truncated tags, in linear time.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Self

from studylake.llm.html import hints

# Tag categories: containers that group blocks, other block elements, void elements, raw text
# elements (whose content is not HTML), and boilerplate elements that never contain the article.
_CONTAINER_TAGS = set("article center div form main section td th".split())
_BLOCK_TAGS = _CONTAINER_TAGS | set("""
    address aside blockquote body caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li menu nav ol p pre summary table tbody tfoot
    thead tr ul
    """.split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_BOILERPLATE_TAGS = set(
    "aside button canvas dialog footer menu nav object select svg template".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

_MAX_LINK_DENSITY = 0.7
_BYLINE_LENGTH = 60

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|/?\Z"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with the state it inherits from its ancestors.

    ``style`` is a hash of the container tags and classes on the path from the root.
    ``mark`` is the nearest ancestor, or this element itself, that is flagged as boilerplate.
    ``rank`` is the level of the enclosing heading, or 0 if there is none.
    """

    tag: str
    box: Self | None = None
    outer_box: Self | None = None
    article: Self | None = None
    style: int = 0
    has_class: bool = False
    mark: Self | None = None
    rank: int = 0
    in_content: bool = False
    in_code: bool = False
    is_hidden: bool = False
    is_link: bool = False
    is_title: bool = False

    @property
    def is_root(self) -> bool:
        return not self.tag

    def is_twin_of(self, other: Self) -> bool:
        """Return whether the two elements are sibling containers with the same ``style``."""
        return self.style == other.style != 0 and self.outer_box is other.outer_box

    def child(self, tag: str, attributes: dict[str, str]) -> Self:
        is_main = tag == "main" or attributes.get("role") == "main"
        use_hints = not (self.in_code or is_main or tag in ("html", "body"))
        is_boilerplate = (
            tag == "form"
            or (tag == "header" and not self.in_content)
            or (
                use_hints
                and hints.has_boilerplate_hint(tag, attributes, self.in_content)
            )
        )
        href = attributes.get("href") if tag == "a" else None
        is_nav_link = href is not None and not (self.rank and href.startswith("#"))
        is_logo = href == "/" and not self.in_content
        child = Element(
            tag,
            self.box,
            article=self.article,
            mark=None if is_main else self.mark,
            rank=_HEADING_LEVELS.get(tag, self.rank),
            in_content=self.in_content or is_main or tag in ("article", "section"),
            in_code=self.in_code or tag in ("code", "pre"),
            is_hidden=self.is_hidden
            or tag in _BOILERPLATE_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS)
            or hints.is_invisible(attributes),
            is_link=self.is_link or is_nav_link,
            is_title=(self.is_title or tag == "h1") and not is_logo,
        )
        if tag in _CONTAINER_TAGS:
            child.box, child.outer_box, child.has_class = (
                child,
                self.box,
                "class" in attributes,
            )
            child.style = hash(
                (self.box.style, tag.replace("th", "td"), attributes.get("class"))
            )
        if tag == "article":
            child.article = child
        if is_boilerplate:
            child.mark = child
        return child


class Line(NamedTuple):
    """A text block and its element. ``length`` is 0 for link-heavy blocks such as link lists."""

    text: str
    length: int
    element: Element


def strip_markup(page: str) -> list[Line]:
    """Return the page's text blocks in order, with HTML entities decoded and whitespace collapsed.
    Scripts, styles, comments, menus, sidebars, footers, controls and hidden elements are dropped,
    as is content under a heading such as "3 comments" once the body text has started.
    """
    parser, pos, page_title = _MarkupParser(), 0, ""
    while match := _MARKUP_PATTERN.search(page, pos):
        parser.add_text(page[pos : match.start()])
        pos, tag = match.end(), (match[2] or "").lower()
        if match[1]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not match[3].endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
            pos = end_match.start() if end_match else len(page)
            if tag == "title" and not page_title:
                page_title = " ".join(_unescape_html(page[match.end() : pos]).split())
        elif tag:
            parser.open(tag, match[3])
    parser.add_text(page[pos:])
    parser.end_line()
    return _mark_title_heading(parser.lines, page_title)


def _unescape_html(source: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", source))
        if "&" in source
        else source
    )


def _mark_title_heading(lines: list[Line], page_title: str) -> list[Line]:
    """Flag the article's title. Many sites use ``<h1>`` for the site name, so a longer heading is
    preferred if it makes up at least a third of the page title."""

    def is_candidate(line: Line) -> bool:
        is_heading = line.element.rank > 1 and not line.element.mark
        matches_title = (
            is_heading
            and 3 * len(line.text) >= len(page_title)
            and line.text in page_title
        )
        return matches_title or line.element.is_title

    candidates = [*filter(is_candidate, lines)]
    title = max(
        candidates,
        key=lambda line: (len(line.text), line.element.is_title),
        default=None,
    )
    if title is None or title.element.is_title:
        return lines
    for line in candidates:
        line.element.is_title = line is title
    return [
        line._replace(length=len(line.text)) if line is title else line
        for line in lines
    ]


class _MarkupParser:
    def __init__(self) -> None:
        root = Element("")
        root.box = root
        self.lines: list[Line] = []
        self._open = [root]
        self._open_tags = Counter()
        self._block = root
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False
        self._has_prose = False
        self._comments_heading: Element | None = None

    def add_text(self, source: str) -> None:
        if not source or self._open[-1].is_hidden or self._comments_heading:
            return
        text = _unescape_html(source)
        self._pieces.append(text)
        if not text.isspace():
            self._block, self._after_break = self._open[-1], False
            self._linked += len(" ".join(text.split())) if self._block.is_link else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add_line(text, self._block)
        self._pieces, self._linked, self._after_break = [], 0, False

    def _add_line(self, text: str, element: Element) -> None:
        is_sentence = (
            not element.is_link
            and text.endswith((".", "!", "?"))
            and text[-3:] != "..."
        )
        if not (
            element.is_title
            or is_sentence
            or self._linked <= _MAX_LINK_DENSITY * len(text)
        ):
            self.lines.append(Line(text, 0, element))
        elif element.rank > 1 and hints.is_comments_heading(text):
            self._comments_heading = (
                element if self._has_prose and element.tag != "a" else None
            )
        else:
            self.lines.append(Line(text, len(text), element))
            self._has_prose = not element.is_title and (
                self._has_prose or len(text) > _BYLINE_LENGTH
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_line()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self.close("p")
        if (
            self._comments_heading
            and _HEADING_LEVELS.get(tag, 7) <= self._comments_heading.rank
        ):
            self._comments_heading = None
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._open[-1].tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._open.append(
                self._open[-1].child(tag, hints.parse_attributes(attributes))
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if self._comments_heading and closed is self._comments_heading.box:
                self._comments_heading = None
