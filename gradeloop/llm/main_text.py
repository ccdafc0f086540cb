"""Main text extraction from web pages by two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second resolves ambiguous blocks from their nearest good or bad neighbours, preferring those in
the same container. Semantic markup is also used: boilerplate regions are labelled bad, and blocks
inside an article are classified more leniently. If no block on a page has enough stop words, as in
a language that the stop list does not cover, only length and link density are used.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from gradeloop.llm.frames import add_computed_columns, sanitize_text
from gradeloop.llm.words import LANGUAGES, load_stop_words

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
NO_PROSE = "no prose"
BAD = "bad"

# HTML tags, grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    _BOILERPLATE_TAGS,
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
)
_CONTAINER_TAGS = frozenset("div section td".split())
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Boilerplate regions that may contain their own h1.
_TITLED_BOILERPLATE = _BOILERPLATE_TAGS | {"banner", "masthead"}
# A class such as "has-sidebar" describes the layout around an element, not the element.
_LAYOUT_CLASS = re.compile(r"\S*(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python treats the control characters U+001C to U+001F as whitespace, but Unicode does not.
_WORD = re.compile(r"[\S\x1c-\x1f]+")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_words: float = 0.10
    high_stop_words: float = 0.15
    max_link_density: float = 0.2
    max_article_link_density: float = 0.6


@dataclass(eq=False)
class _Container:
    """The half-open range of block indices inside a container element."""

    first: int
    end: float = math.inf


class _Scope(NamedTuple):
    """An open element and the text properties that it sets or inherits from its ancestors."""

    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    article: bool = False
    furniture: frozenset[str] = frozenset()
    box: _Container | None = None


class _Block(NamedTuple):
    text: str
    link_density: float
    scope: _Scope


class _Neighbour(NamedTuple):
    """The nearest good or bad block on one side, and whether a near-good block lies in between."""

    label: str
    place: int = -1
    near_good: bool = False


def _build_child_scope(
    parent: _Scope, tag: str, attributes: dict[str, str | None], block_idx: int
) -> _Scope:
    markers = _BOILERPLATE_TAGS & {tag}
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        words = _NAME_WORD.findall(_LAYOUT_CLASS.sub("", names))
        markers |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    is_main = "main" in (tag, attributes.get("role"))
    opens_article = is_main or tag == "article"
    # Only the main element resets boilerplate markers: its ancestors are just layout, whereas an
    # article may be a user comment.
    boilerplate = frozenset() if is_main else parent.furniture | markers
    if opens_article:
        boilerplate -= {"form"}  # Some sites wrap the whole page in a form.
    if parent.article and tag in _HEADING_TAGS:
        boilerplate -= {"header"}  # An article's own header contains its headline.
    style = (attributes.get("style") or "").replace(" ", "")
    return _Scope(
        tag,
        unseen=parent.unseen
        or tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or "display:none" in style,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=parent.heading or tag in _HEADING_TAGS,
        article=parent.article or (opens_article and not boilerplate),
        furniture=boilerplate,
        box=_Container(block_idx) if tag in _CONTAINER_TAGS else parent.box,
    )


class _BlockParser(HTMLParser):
    """Splits a page into blocks of visible text, tolerating unmatched start and end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self._scopes = [_Scope()]
        self._open_tags = Counter()
        self._runs: list[tuple[str, _Scope]] = []

    def handle_starttag(self, tag, attrs):
        current_tag = self._scopes[-1].tag
        if (current_tag == "p" and tag in _BLOCK_TAGS) or (
            current_tag == tag in _SIBLING_CLOSED_TAGS
        ):
            self.handle_endtag(current_tag)
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._scopes.append(
                _build_child_scope(self._scopes[-1], tag, dict(attrs), len(self.blocks))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            closed_scope = self._scopes.pop()
            self._open_tags[closed_scope.tag] -= 1
            if closed_scope.tag in _CONTAINER_TAGS:
                closed_scope.box.end = len(self.blocks)

    def handle_data(self, data):
        scope = self._scopes[-1]
        if not scope.unseen:
            if self._runs and self._runs[-1][1].furniture != scope.furniture:
                self.end_block()
            self._runs.append((data, scope))

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        runs, self._runs = self._runs, []
        if runs and (
            text := " ".join(_WORD.findall("".join(data for data, _ in runs)))
        ):
            link_chars = sum(len(data.strip()) for data, scope in runs if scope.link)
            _, scope = max(runs, key=lambda run: len(run[0].strip()))
            self.blocks.append(_Block(text, link_chars / len(text), scope))


def _classify_block(
    block: _Block,
    rules: BlockRules,
    stop_words: frozenset[str],
    ignored_markers: Iterable[str],
) -> str:
    in_article = block.scope.article
    if block.scope.furniture.difference(ignored_markers):
        return BAD
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split(" ")
    stop_word_density = sum(map(stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= rules.high_stop_words
        and len(block.text) > rules.long_length
    ):
        return GOOD
    return (
        NEAR_GOOD
        if in_article or stop_word_density >= rules.low_stop_words
        else NO_PROSE
    )


def _classify_blocks(
    blocks: Sequence[_Block],
    rules: BlockRules,
    stop_words: frozenset[str],
    ignored_markers: Iterable[str],
) -> list[str]:
    """Label each block good, near good, short or bad.

    A block with too few stop words, such as a listing, is labelled short (ambiguous) if its
    container also holds prose, and bad otherwise.
    """
    labels = [
        _classify_block(block, rules, stop_words, ignored_markers) for block in blocks
    ]
    containers = [block.scope.box for block in blocks]
    prose_containers = {
        container
        for container, label in zip(containers, labels)
        if container and label in (GOOD, NEAR_GOOD)
    }
    return [
        label if label != NO_PROSE else SHORT if container in prose_containers else BAD
        for container, label in zip(containers, labels)
    ]


def _find_previous_neighbours(
    labelled_blocks: Iterable[tuple[int, _Block, str]],
) -> list[_Neighbour]:
    """Return the nearest preceding good or bad block for each block.

    The page boundary counts as bad, and an article boundary as good for the blocks inside it. Bad
    blocks within an article, such as adverts or link lists, are skipped because they are not
    evidence about the surrounding text.
    """
    neighbours = []
    previous = _Neighbour(BAD)
    in_article = False
    for block_idx, block, label in labelled_blocks:
        if block.scope.article != in_article:
            in_article = block.scope.article
            previous = _Neighbour(GOOD if in_article else BAD)
        neighbours.append(previous)
        if label == GOOD or (label == BAD and not in_article):
            previous = _Neighbour(label, block_idx)
        elif label == NEAR_GOOD:
            previous = previous._replace(near_good=True)
    return neighbours


def _select_content_texts(blocks: Sequence[_Block], labels: Sequence[str]) -> list[str]:
    """Return the texts of good blocks and of ambiguous blocks reclassified as good by context."""
    labelled_blocks = list(zip(range(len(blocks)), blocks, labels))
    neighbours = zip(
        _find_previous_neighbours(labelled_blocks),
        reversed(_find_previous_neighbours(reversed(labelled_blocks))),
    )
    texts = []
    for block, label, (before, after) in zip(blocks, labels, neighbours):
        has_good_neighbour = GOOD in (before.label, after.label)
        if label == SHORT:
            container = block.scope.box
            in_container = [
                n
                for n in (before, after)
                if container and container.first <= n.place < container.end
            ]
            is_enclosed = all(
                n.label == GOOD or n.near_good for n in in_container or (before, after)
            )
            is_content = (has_good_neighbour and is_enclosed) or (
                block.scope.heading and after.label == GOOD
            )
        else:
            is_content = label == GOOD or (label == NEAR_GOOD and has_good_neighbour)
        if is_content:
            texts.append(block.text)
    return texts


def _extract_page_text(
    html: str, rules: BlockRules, stop_words: frozenset[str]
) -> tuple[str, int, int]:
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    # If all text looks like boilerplate, treat the markers around the h1 as layout and ignore them.
    h1_markers = {
        marker for b in blocks if b.scope.tag == "h1" for marker in b.scope.furniture
    }
    language_agnostic_rules = replace(rules, low_stop_words=0, high_stop_words=0)
    for active_rules, ignored_markers in product(
        [rules, language_agnostic_rules], [(), h1_markers - _TITLED_BOILERPLATE]
    ):
        labels = _classify_blocks(blocks, active_rules, stop_words, ignored_markers)
        if GOOD in labels or NEAR_GOOD in labels:
            break
    if any(
        b.scope.article and label in (GOOD, NEAR_GOOD)
        for b, label in zip(blocks, labels)
    ):
        labels = [
            label if block.scope.article else BAD
            for block, label in zip(blocks, labels)
        ]
    elif GOOD not in labels:
        # Fall back to the near-good blocks when the page has no long paragraph.
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    texts = _select_content_texts(blocks, labels)
    return " ".join(texts), len(blocks), len(texts)


def extract_main_text(
    pages_df: DataFrame,
    *,
    html_column: str = "html",
    rules: BlockRules = BlockRules(),
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Add `text` (the page's good blocks joined by a space), `n_blocks` and `n_kept_blocks`.

    Character references are decoded and whitespace within a block is collapsed to one space. A null
    or empty page, or one without good blocks, yields an empty string. Each page is parsed in full,
    regardless of length or nesting depth, without deduplication or a shuffle. Existing columns with
    the same names are overwritten.
    """
    stop_words = load_stop_words(languages)
    return add_computed_columns(
        pages_df,
        [sanitize_text(html_column)],
        "text string, n_blocks long, n_kept_blocks long",
        lambda: lambda html: _extract_page_text(html, rules, stop_words),
    )
