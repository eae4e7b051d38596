"""Layout analysis: use a page's markup to weight its lines and group them by text container.

No lines are removed here. Boilerplate, link lists and reader comments get a low weight, and lines in the same text
container get nearby positions. Content is selected later, from text-to-tag ratios that are weighted and smoothed over
these positions.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridframe.llm.html_lines import (
    HEADING_TAGS,
    ROOT_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Line,
)

# Weights for likely boilerplate, and for plain prose outside the element that encloses the title and main container.
BOILERPLATE_WEIGHT = 1e-3
UNCERTAIN_WEIGHT = 1 / 3

# Distance between the start positions of consecutive text containers. Each spans one unit, whatever its length.
_FLOW_SPACING = 6
# A container's score is multiplied by this for each of: having a title, being in an article, being in the main element.
_PREFERENCE_FACTOR = 3
# A container absorbs its nested containers if its own paragraphs hold more than this fraction of its text.
_OWN_TEXT_FRACTION = 1 / 4

_SENTENCE_END_PATTERN = re.compile(r"[.!?:…。！？][\"'’”»)]*$")
_DATE_PATTERN = re.compile(
    r"\b(today|yesterday|ago|says|said|wrote|(19|20)\d\d|\d\d?:\d\d)\b", re.IGNORECASE
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*(reader comments|comments?|replies|leave a (comment|reply)|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)


class Layout(NamedTuple):
    """Per-line weights, positions, and masks for the main container (``in_core``) and content region (``in_home``)."""

    weights: np.ndarray
    positions: np.ndarray
    in_core: np.ndarray
    in_home: np.ndarray


def analyze_layout(lines: list[Line]) -> Layout:
    """Compute the layout of a page. ``lines`` must not be empty."""
    weights = np.where(_is_likely_boilerplate(lines), BOILERPLATE_WEIGHT, 1.0)
    weighted_chars = weights * [line.chars for line in lines]
    title_indices = [
        i for i, line in enumerate(lines) if line.block.tag == "h1" and weights[i] == 1
    ]
    containers = _find_text_containers(lines, weighted_chars, title_indices)
    main_container = _select_main_container(containers, weighted_chars, title_indices)
    title_index = _find_title_line(main_container, title_indices, weights)
    mixed_containers = {
        container
        for container, line, weight in zip(containers, lines, weights)
        if weight < 1 or line.block.tag not in PROSE_TAGS
    }
    is_plain_prose = np.array(
        [container not in mixed_containers for container in containers]
    )
    in_content_region = _enclosing_element_lines(
        lines, main_container, title_index
    ) | _similar_sibling_lines(containers, main_container, is_plain_prose)

    content_range = _main_content_range(lines, main_container, title_index)
    group_keys: list[Element | Line] = [
        main_container if i in content_range and in_content_region[i] else container
        for i, container in enumerate(containers)
    ]
    for i in _find_label_lines(lines, group_keys, weighted_chars):
        group_keys[i] = lines[i]
    positions = _compute_line_positions(group_keys)
    for i in reversed(range(len(lines) - 1)):
        if (
            lines[i].block.tag in HEADING_TAGS
            and group_keys[i] is not main_container
            and in_content_region[i]
        ):
            positions[i] = positions[i + 1]
    weights *= np.where(
        in_content_region,
        1,
        np.where(
            is_plain_prose & (main_container.article is None),
            UNCERTAIN_WEIGHT,
            BOILERPLATE_WEIGHT,
        ),
    )
    return Layout(
        weights,
        positions,
        np.array([container is main_container for container in containers]),
        in_content_region,
    )


def _is_likely_boilerplate(lines: list[Line]) -> np.ndarray:
    """Return a mask of boilerplate blocks, link lists, reader comments, and headings followed only by such lines."""
    cumulative_links = np.cumsum([0, *(line.is_link for line in lines)])
    is_boilerplate = np.array([line.block.furniture for line in lines])
    for i, line in enumerate(lines):
        if line.is_link and line.block.tag != "h1":
            group = line.block.group
            in_link_list = (
                2 * (cumulative_links[group.end] - cumulative_links[group.first])
                > group.size
            )
            is_boilerplate[i] |= (
                in_link_list or line.block.tag not in PROSE_TAGS | TABLE_TAGS
            )
    for start, end in _find_comment_ranges(lines):
        is_boilerplate[start:end] = True
    for i, line in reversed(list(enumerate(lines))):
        if line.block.tag in HEADING_TAGS and line.block.tag != "h1":
            following_flags = is_boilerplate[i + 1 : line.block.container.end]
            is_boilerplate[i] |= len(following_flags) > 0 and following_flags.all()
    return is_boilerplate


def _find_comment_ranges(lines: list[Line]) -> Iterator[tuple[int, int]]:
    """Yield the line ranges of sections with a comments heading, and of blocks with a byline that end their parent.

    A byline is a first line with a link or a date. A single such block counts only if it is all that follows a heading.
    """
    byline_blocks_by_parent = defaultdict(list)
    for i, line in enumerate(lines):
        block = line.block if line.block.size > 1 else line.block.parent
        if line.block.tag in HEADING_TAGS:
            if line.block.tag != "h1" and _COMMENT_HEADING_PATTERN.fullmatch(line.text):
                following_indices = range(i + 1, line.block.container.end)
                section_boundaries = (
                    j
                    for j in following_indices
                    if lines[j].block.tag in HEADING_TAGS
                    and lines[j].block.tag <= line.block.tag
                )
                yield i, next(section_boundaries, following_indices.stop)
        elif (
            block
            and block.parent
            and block.first == i
            and block.size > 1
            and block.tag in ("div", "li")
        ):
            if (
                line.link_chars or _DATE_PATTERN.search(line.text)
            ) and not line.text.endswith((".", "?", "!")):
                byline_blocks_by_parent[block.parent].append(block)
    for parent, blocks in byline_blocks_by_parent.items():
        first_tag = lines[parent.first].block.tag
        follows_heading = (
            first_tag in HEADING_TAGS
            and first_tag != "h1"
            and blocks[0].first == parent.first + 1
        )
        is_article_list = parent.article and parent.tag in PROSE_TAGS
        if (
            blocks[-1].end == parent.end
            and (len(blocks) > 1 or follows_heading)
            and not is_article_list
        ):
            yield from ((block.first, block.end) for block in blocks)


def _find_text_containers(
    lines: list[Line], weighted_chars: np.ndarray, title_indices: list[int]
) -> list[Element]:
    """Return each line's text container: its outermost ancestor with direct text, up to its article or titled element."""
    cumulative_chars = np.cumsum([0, *weighted_chars])
    direct_chars = Counter()
    for line, chars in zip(lines, weighted_chars):
        direct_chars[line.block.container] += chars * (
            line.block.tag in PROSE_TAGS or line.block is line.block.container
        )
    titled_containers = {lines[i].block.container for i in title_indices}
    container_by_element: dict[Element | None, Element | None] = {None: None}
    for line in lines:
        unresolved, element = [], line.block.container
        while element not in container_by_element:
            unresolved.append(element)
            element = element.parent
        for element in reversed(unresolved):
            subtree_chars = (
                cumulative_chars[element.end] - cumulative_chars[element.first]
            )
            is_text_container = (
                element.tag == "article"
                or direct_chars[element] > _OWN_TEXT_FRACTION * subtree_chars
            )
            is_standalone = is_text_container and (
                element.tag == "article"
                or element in titled_containers
                and not element.article
            )
            container_by_element[element] = (
                element
                if is_standalone
                else container_by_element[element.parent]
                or (element if is_text_container else None)
            )
    return [
        container_by_element[line.block.container] or line.block.container
        for line in lines
    ]


def _select_main_container(
    containers: list[Element], weighted_chars: np.ndarray, title_indices: list[int]
) -> Element:
    scores = Counter()
    titled_containers = {
        container for i in title_indices for container in containers[i : i + 2]
    }
    for container, chars in zip(containers, weighted_chars):
        scores[container] += chars * _PREFERENCE_FACTOR ** (
            bool(container.article)
            + container.in_main
            + (container in titled_containers)
        )
    return max(scores, key=scores.get)


def _find_title_line(
    main_container: Element, title_indices: list[int], weights: np.ndarray
) -> int:
    """Return the index of the first ``h1`` in the main container, else the last one before it, else its first line.

    A preceding ``h1`` followed by boilerplate is skipped as the site name. An article's title must be inside the
    article or immediately before it.
    """
    titles_inside = [
        i for i in title_indices if main_container.first <= i < main_container.end
    ]
    titles_before = [
        i for i in title_indices if i < main_container.first and weights[i + 1] == 1
    ]
    return (
        titles_inside
        or [
            i
            for i in titles_before[-1:]
            if not main_container.article or i + 1 == main_container.first
        ]
        or [main_container.first]
    )[0]


def _find_enclosing_element(main_container: Element, title_index: int) -> Element:
    enclosing = main_container
    while enclosing.first > title_index and not main_container.article:
        enclosing = enclosing.parent
    return enclosing


def _main_content_range(
    lines: list[Line], main_container: Element, title_index: int
) -> range:
    """Return the line range covering the title, the main container, and any enclosing element that the title starts."""
    enclosing = _find_enclosing_element(main_container, title_index)
    include_enclosing = (
        enclosing.first == title_index
        and enclosing.tag not in ROOT_TAGS
        and enclosing.size < len(lines)
    )
    return range(
        min(title_index, main_container.first),
        enclosing.end if include_enclosing else main_container.end,
    )


def _enclosing_element_lines(
    lines: list[Line], main_container: Element, title_index: int
) -> np.ndarray:
    """Return a mask of the element enclosing the title and main container, from the title on, minus nested articles."""
    mask = np.zeros(len(lines), bool)
    mask[
        min(title_index, main_container.first) : _find_enclosing_element(
            main_container, title_index
        ).end
    ] = True
    mask[main_container.first : main_container.end] = [
        line.block.article is main_container.article
        for line in lines[main_container.first : main_container.end]
    ]
    return mask


def _similar_sibling_lines(
    containers: list[Element], main_container: Element, is_plain_prose: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in siblings of the main container that have the same tag and classes.

    A ``div`` without a class counts only if it is plain prose and its parent does not span the whole page.
    """
    is_similar = np.array(
        [
            container.parent is main_container.parent
            and container.make == main_container.make
            and not container.article
            for container in containers
        ]
    )
    if main_container.classes or main_container.tag == "section":
        return is_similar
    return (
        is_similar
        & is_plain_prose
        & (
            main_container.tag == "div"
            and main_container.parent.tag not in ROOT_TAGS
            and main_container.parent.size < len(containers)
        )
    )


def _find_label_lines(
    lines: list[Line], group_keys: list, weighted_chars: np.ndarray
) -> list[int]:
    """Return the indices of labels: one-line ``div``s among prose that neither end a sentence nor start a container."""
    net_prose_chars = Counter()
    for line, key, chars in zip(lines, group_keys, weighted_chars):
        net_prose_chars[key] += chars if line.block.tag in PROSE_TAGS else -chars
    return [
        i
        for i, line in enumerate(lines)
        if line.block.tag == "div"
        and line.block.size == 1
        and net_prose_chars[group_keys[i]] > 0
        if i > line.block.container.first
        and not _SENTENCE_END_PATTERN.search(line.text[-8:])
    ]


def _compute_line_positions(group_keys: list) -> np.ndarray:
    indices_by_group = defaultdict(list)
    for i, key in enumerate(group_keys):
        indices_by_group[key].append(i)
    positions = np.zeros(len(group_keys))
    for group_index, line_indices in enumerate(indices_by_group.values()):
        positions[line_indices] = _FLOW_SPACING * group_index + np.arange(
            len(line_indices)
        ) / len(line_indices)
    return positions
