"""Extract CRF features from each block's ancestors, text and position in the page."""

import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

from ordersieve.llm.main_text.dom import TextBlock, Element, Page

# Keywords in tags, classes, ids and roles, grouped by the page section they indicate.
_CUE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc",
    "header": "header masthead topbar hdr logo brand",
    "footer": "footer foot ftr contentinfo colophon copyright legal imprint",
    "sidebar": "aside sidebar side complementary rail widget related recommended popular trending",
    "advert": "ad ads adv advert adverts advertisement adsbygoogle banner promo sponsor sponsored",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay disclaimer",
    "form": "form fieldset label newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "extras": "share sharing social tags byline meta",
    "content": "article main content post entry story prose",
}
_CUE_BY_WORD = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}
_BOILERPLATE_CUES = frozenset(f"cue:{cue}" for cue in _CUE_WORDS if cue != "content")
_STRUCTURAL_TAGS = frozenset(
    "article main ul ol dl table blockquote pre figure".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_NAME_WORD_PATTERN = re.compile(
    r"(?<![0-9])(?:[A-Z]?[a-z]++|[A-Z]++)(?![0-9]++[A-Za-z])"
)
_LAYOUT_FLAG_PATTERN = re.compile(r"\b(?:has|with|no|without)[-_]\S+")
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    "©|all rights reserved|cookies|subscribe|sign up|log in|advertisement|sponsored|read more"
    "|share this|comments|reply|says:|wrote:"
)
_BOILERPLATE_PHRASE_MAX_CHARS = 300
_BOILERPLATE_WEIGHT = 0.01

# A transition type encodes the DOM path between consecutive blocks; 0 marks the start of a page.
NUM_TRANSITION_TYPES = 10


class _Ancestry(NamedTuple):
    marks: frozenset[str]
    nearest_cue: str

    @property
    def is_furniture(self) -> bool:
        return not self.marks.isdisjoint(_BOILERPLATE_CUES)


def get_transition_types(page: Page) -> list[int]:
    """Return each block's transition type, from the DOM levels exited and entered to reach it."""

    def count_levels(block: TextBlock, shared_depth: int) -> int:
        return min(max(block.element.block.depth - shared_depth - 1, 0), 2)

    transition_types = (
        1
        + 3 * count_levels(prev_block, block.shared_depth)
        + count_levels(block, block.shared_depth)
        for prev_block, block in pairwise(page.blocks)
    )
    return [0, *transition_types] if page.blocks else []


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block."""
    if not page.blocks:
        return []
    non_link_chars = [
        max(len(block.text) - block.link_chars, 0) for block in page.blocks
    ]
    cumulative_chars = [0, *accumulate(non_link_chars)]
    ancestries = _compute_ancestries(page, cumulative_chars)
    title_idx = _find_title(page, ancestries)
    title_container = (
        _find_title_container(page.blocks[title_idx].element, cumulative_chars)
        if title_idx is not None
        else None
    )
    core = _find_densest_element(page, non_link_chars, ancestries, title_container)
    sibling_counts = Counter(map(_get_sibling_key, page.elements))
    siblings = {other for other in page.elements if other.parent is core.parent} - {
        core
    }
    matching_siblings = (
        other for other in siblings if _get_sibling_key(other) == _get_sibling_key(core)
    )
    sibling_block_indices = {
        i for other in matching_siblings for i in range(other.first, other.last)
    }

    features = []
    for i, block in enumerate(page.blocks):
        element = block.element.block
        text = block.text
        ancestry = ancestries[block.element]
        parent = element.parent or element
        tag = (
            "heading"
            if element.tag in _HEADING_TAGS and i != title_idx
            else element.tag
        )
        shape = _get_shape_feature(block)
        core_pos = f"core:{_get_relative_position(i, core)}:{core in (element, parent)}"
        title_pos = "title:none"
        if title_container:
            title_pos = f"title:{_get_relative_position(i, title_container)}:{(i > title_idx) - (i < title_idx)}"
        boilerplate = f"furniture:{ancestry.is_furniture}"
        names = [
            *ancestry.marks,
            ancestry.nearest_cue,
            boilerplate,
            shape,
            core_pos,
            title_pos,
            f"tag:{tag}",
        ]
        names += (
            f"{core_pos}:{tag}",
            f"{core_pos}:{boilerplate}",
            f"{title_pos}:{boilerplate}",
            f"{core_pos}:{title_pos}",
        )
        names += (
            [f"{ancestry.nearest_cue}:{tag}"] if element.tag in _HEADING_TAGS else []
        )
        if (
            parent is not core
            and parent.last - parent.first > 1
            and sibling_counts[_get_sibling_key(parent)] > 1
        ):
            names.append(f"repeated:{parent.tag}")
        if non_link_chars[i] == cumulative_chars[-1] > 0:
            names.append(f"only_text:{boilerplate}:{tag}")
        if i in sibling_block_indices:
            names.append(f"beside_core:{boilerplate}:{bool(core.names)}")
        if len(
            text
        ) < _BOILERPLATE_PHRASE_MAX_CHARS and _BOILERPLATE_PHRASE_PATTERN.search(
            text.lower()
        ):
            names.append("stock_phrase")
        features.append(names)
    return features


def _get_shape_feature(block: TextBlock) -> str:
    """Encode the block's length, link density and whether it ends with sentence punctuation."""
    length = len(block.text)
    link_bucket = (block.link_chars > 0.4 * length) + (block.link_chars > 0.9 * length)
    return f"text:{min(length.bit_length() // 2, 4)}:{link_bucket}:{block.text[-1] in '.!?。'}"


def _get_relative_position(block_idx: int, element: Element) -> str:
    return (
        "before"
        if block_idx < element.first
        else "inside" if block_idx < element.last else "after"
    )


def _get_sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, element.names.partition(" ")[0]


@lru_cache(maxsize=2**14)
def _get_element_markers(tag: str, names: str) -> frozenset[str]:
    words = map(
        str.lower,
        _NAME_WORD_PATTERN.findall(_LAYOUT_FLAG_PATTERN.sub("", f"{tag} {names}")),
    )
    cues = {f"cue:{_CUE_BY_WORD[word]}" for word in words if word in _CUE_BY_WORD}
    return frozenset(cues | {f"under:{tag}"} if tag in _STRUCTURAL_TAGS else cues)


def _compute_ancestries(
    page: Page, cumulative_chars: list[int]
) -> dict[Element, _Ancestry]:
    """Collect the cues and structural tags of each element and its ancestors.

    A non-header element containing an `<h1>` and most of the non-link text is a layout wrapper,
    such as `<form id=page>` or `<div class=sidebar-left>`. Its boilerplate cues do not describe
    its content, so they are ignored.
    """
    cumulative_h1s = [
        0,
        *accumulate(block.element.block.tag == "h1" for block in page.blocks),
    ]
    ancestries = {None: _Ancestry(frozenset(), "nearest:none")}
    for element in page.elements:
        inherited = ancestries[element.parent]
        markers = _get_element_markers(element.tag, element.names)
        if markers and cumulative_h1s[element.last] > cumulative_h1s[element.first]:
            element_chars = (
                cumulative_chars[element.last] - cumulative_chars[element.first]
            )
            if 2 * element_chars > cumulative_chars[-1] and "cue:header" not in markers:
                markers -= _BOILERPLATE_CUES
        if markers:
            cue = min(
                markers & _BOILERPLATE_CUES or markers & {"cue:content"}, default=None
            )
            nearest_cue = f"nearest:{cue}" if cue else inherited.nearest_cue
            inherited = _Ancestry(inherited.marks | markers, nearest_cue)
        ancestries[element] = inherited
    return ancestries


def _find_title(page: Page, ancestries: dict[Element, _Ancestry]) -> int | None:
    """Return the index of the first `<h1>` block with a content cue, else the first outside boilerplate."""
    headlines = [
        (i, ancestries[block.element])
        for i, block in enumerate(page.blocks)
        if block.element.block.tag == "h1"
    ]
    in_content = [i for i, ancestry in headlines if "cue:content" in ancestry.marks]
    outside_boilerplate = [i for i, ancestry in headlines if not ancestry.is_furniture]
    return min(in_content or outside_boilerplate, default=None)


def _find_title_container(title: Element, cumulative_chars: list[int]) -> Element:
    """Return the title's lowest ancestor that contains the article body, not just a line or two."""
    element = title.block.parent
    while element.parent and element.tag not in ("article", "main"):
        if (
            5 * (cumulative_chars[element.last] - cumulative_chars[title.block.last])
            > cumulative_chars[-1]
        ):
            break
        element = element.parent
    return element


def _find_densest_element(
    page: Page,
    non_link_chars: list[int],
    ancestries: dict[Element, _Ancestry],
    title_container: Element | None,
) -> Element:
    """Return the element with the most non-link text in its children and, at half weight, grandchildren."""
    scores = Counter()
    for i, (block, chars) in enumerate(zip(page.blocks, non_link_chars)):
        weight = chars * (
            _BOILERPLATE_WEIGHT if ancestries[block.element].is_furniture else 1
        )
        if title_container and title_container.first <= i < title_container.last:
            weight *= 3
        element = block.element.block
        container = (
            element if element.last - element.first > 1 else element.parent or element
        )
        scores[container] += weight
        scores[container.parent or container] += weight / 2
    return max(scores, key=scores.get)
