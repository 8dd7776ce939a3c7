"""Main content extraction using the line-block distribution method (Chen, 2010).

Once markup is stripped, an article is a run of long lines, while boilerplate leaves short or empty
ones. Text density is the sum of line lengths over a sliding window. A text *region* starts where
the density reaches a threshold and ends where it drops to zero. The article consists of the
highest-scoring region and the regions that continue it.

Link-heavy lines count as empty, and the markup between two containers produces empty lines, as it
would in pretty-printed HTML.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studylake.functions.columns import quoted
from studylake.llm.html.markup import Element, Line, strip_markup
from studylake.llm.tasks import add_columns

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80

# Length multipliers for scoring a region that is inside an <article> element or has the title.
_ARTICLE_WEIGHT = 10
_TITLE_WEIGHT = 8


class TextRegion(NamedTuple):
    """A contiguous range of text-dense lines and its peak density."""

    start: int
    stop: int
    peak: int


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    output: str = "text",
    window: int = WINDOW_LINES,
    threshold: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Replace the ``html`` column with ``output``, the :func:`extract_page_text` of each full page.

    A page that is null or has no article gives an empty string. Rows are processed independently,
    so duplicate rows get identical text and empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless ``output`` overwrites them.
    """
    if window < 2:
        raise ValueError("a window needs two lines or more")

    def extract_batch(html_batch: pa.Array) -> list:
        return [
            [
                extract_page_text(page, window, threshold)
                for page in html_batch.to_pylist()
            ]
        ]

    return add_columns(
        pages, html, extract_batch, f"{quoted(output)} string", keep_source=False
    )


def extract_page_text(
    page: str, window: int = WINDOW_LINES, threshold: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    lines = _remove_boilerplate(strip_markup(page))
    if not any(line.length for line in lines):
        return ""
    regions = _select_article_regions(
        lines, list(_find_dense_regions(lines, window, threshold))
    )
    content_lines = (
        line for start, stop, _ in regions for line in lines[start:stop] if line.length
    )
    return "\n\n".join(line.text for line in content_lines)


def _remove_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop lines flagged as boilerplate, such as ads, notices and forms.

    If no title or article element remains, a flag may be a false positive. A flagged element is
    kept if it contains a title along with its article element, or with far more text than remains,
    such as a form wrapping the whole page. Otherwise, the title of a header inside a container is
    kept.
    """
    content_lines = [line for line in lines if not line.element.mark]
    titles = [line for line in lines if line.element.is_title]
    if not titles or any(
        line.element.is_title or line.element.article for line in content_lines
    ):
        return content_lines
    lengths = Counter()
    for line in lines:
        lengths[line.element.mark] += line.length
    title = max(reversed(titles), key=lambda line: lengths[line.element.mark])
    flagged = title.element.mark
    article = title.element.article
    wraps_article = article is not None and article.mark is flagged
    if flagged.tag != "header" and (
        wraps_article or lengths[flagged] > 4 * lengths[None]
    ):
        return [line for line in lines if line.element.mark in (None, flagged)]
    is_container_header = flagged.tag == "header" and not flagged.box.is_root
    return [
        line
        for line in lines
        if not line.element.mark or (line is title and is_container_header)
    ]


def _find_dense_regions(
    lines: list[Line], window: int, threshold: int
) -> Iterator[TextRegion]:
    """Yield the text-dense regions. A title or article element can start a region regardless of
    its length, as can the densest text on a page where nothing reaches the threshold.
    """
    gaps = (
        _count_gap_lines(prev.element, curr.element, window)
        for prev, curr in pairwise(lines)
    )
    positions = np.cumsum([0, *gaps]) + np.arange(len(lines))
    lengths = np.zeros(positions[-1] + 1, np.int64)
    lengths[positions] = [line.length for line in lines]
    density = np.convolve(lengths, np.ones(window, np.int64))[window - 1 :]

    has_content_hint = [
        line.element.is_title or line.element.article is not None for line in lines
    ]
    is_dense = (density[positions] >= min(threshold, density.max())) | has_content_hint
    segment_ids = np.cumsum(density == 0)[positions]
    for _, segment in groupby(
        np.flatnonzero(lengths[positions]), key=segment_ids.__getitem__
    ):
        text_indices = [*segment]
        if dense_indices := [index for index in text_indices if is_dense[index]]:
            yield TextRegion(
                dense_indices[0],
                text_indices[-1] + 1,
                density[positions[dense_indices]].max(),
            )


def _count_gap_lines(prev: Element, curr: Element, window: int) -> int:
    """Return the number of empty lines to insert between two text lines. The gap is too small to
    end a region when entering or leaving a nested container, or between containers used as
    paragraphs."""
    if prev.article or curr.article:
        return 0 if prev.article is curr.article else window
    if prev.box is curr.box:
        return 0
    pairs = ((prev.box, curr.box), (curr.box, prev.box))
    is_nested = any(
        inner.outer_box is outer and not outer.is_root for outer, inner in pairs
    )
    are_paragraphs = prev.is_twin_of(curr) and not prev.outer_box.is_root
    return 1 if is_nested or are_paragraphs else window


def _select_article_regions(
    lines: list[Line], regions: list[TextRegion]
) -> list[TextRegion]:
    """Select the top-scoring region, its title, and any regions split off by an ad or gallery."""

    def find_title(region: TextRegion) -> Line | None:
        nearby = lines[max(region.start - 1, 0) : region.stop]
        return next((line for line in reversed(nearby) if line.element.is_title), None)

    def score_region(region: TextRegion) -> int:
        score = sum(line.length for line in lines[region.start : region.stop])
        score *= _ARTICLE_WEIGHT if lines[region.start].element.article else 1
        return score * (_TITLE_WEIGHT if find_title(region) else 1)

    main_region = max(regions, key=score_region)
    container_lengths = Counter()
    for line in lines[main_region.start : main_region.stop]:
        container_lengths[line.element.box] += line.length
    main_container, title = container_lengths.most_common(1)[0][0], find_title(
        main_region
    )
    if title and main_container.article and not title.element.in_content:
        title = None
    title_containers = {line.element.box for line in lines if line.element.is_title}

    def is_continuation(container: Element, is_dense: bool) -> bool:
        if main_container.article or container.article:
            return container.article is main_container.article
        if container is main_container:
            return is_dense or not main_container.is_root
        if main_container in title_containers:
            return False
        if (
            main_container.outer_box in title_containers
            and not main_container.outer_box.is_root
        ):
            return container is main_container.outer_box or container.is_twin_of(
                main_container
            )
        return container.style == main_container.style and (
            is_dense or main_container.has_class
        )

    def is_article_region(region: TextRegion) -> bool:
        is_dense = 2 * region.peak >= main_region.peak
        return any(
            line is title or is_continuation(line.element.box, is_dense)
            for line in lines[region.start : region.stop]
        )

    return [
        region
        for region in regions
        if region is main_region or is_article_region(region)
    ]
