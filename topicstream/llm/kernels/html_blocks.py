"""Split HTML pages into text blocks and compute their features. Malformed markup is tolerated."""

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topicstream.llm.kernels.columns import list_column, list_parent_indices
from topicstream.llm.kernels.hashes import run_start_mask

# ``region`` comes from a block's enclosing elements: -1 boilerplate, 0 unspecified, 1 main content,
# 2 article. ``in_densest`` flags the blocks inside the element with the highest text density.
# ``markup`` is 2 for a heading, 1 for a paragraph-like element, and 0 for bare text.
BLOCK_FEATURES = ("words", "link_density", "region", "in_densest", "markup")
NEIGHBOUR_FEATURES = (
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)
FEATURES = BLOCK_FEATURES + NEIGHBOUR_FEATURES
_REGION = BLOCK_FEATURES.index("region")
_IN_DENSEST = BLOCK_FEATURES.index("in_densest")
_COLUMN, _ARTICLE = 1, 2

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|select|style|svg|template|textarea|title)(?=[\s/>])"
    r"(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments?|replies|comentarios|commentaires|kommentare)\W*\d*\W*"
)
# Tokenises a name, skipping layout or topic modifiers such as "has-sidebar" or "tag-ads".
_NAME_TOKEN_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S+|([a-z]+)"
)

# HTML tag groups, and the class, id and role tokens that commonly identify each region.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header menu nav".split()
)
_CONTAINER_TAGS = frozenset(
    "article body center details div main section table td th tr".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies foot footer masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_MAIN_CONTENT_NAMES = frozenset("content main".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_BLOCK_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    region: int
    # The nearest ancestor that is not a paragraph or heading.
    container: "_Element | None"
    first_block: int
    end_block: int | None = None
    prose: float = 0.0
    emphasis: int = 1


class _PageParser:
    """Parses a page's tags and text in order, ending a block at every block-level tag."""

    def __init__(self, source: str) -> None:
        self.texts: list[str] = []
        self.measures: list[list[float]] = []
        self._elements = [_Element("", 0, None, 0)]
        self._open = self._elements.copy()
        self._open_tags = Counter()
        self._pieces, self._linked_words = [], 0
        parts = iter(_MARKUP_PATTERN.split(source.removeprefix("\ufeff") + "<hr>"))
        in_link = after_break = False
        for text, _, closing, tag, attributes in zip(parts, parts, parts, parts, parts):
            if text:
                self._pieces.append(html.unescape(text))
                self._linked_words += len(text.split()) if in_link else 0
                after_break = after_break and text.isspace()
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br" and not after_break:
                self._pieces.append(" ")
                after_break = True
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag in _BLOCK_TAGS:
                self._end_block()
                if closing:
                    in_link = in_link and tag in _HEADING_TAGS
                    self._close(tag)
                else:
                    self._enter(tag, attributes.lower())
        self._end_block()
        self._mark_densest()

    def _mark_densest(self) -> None:
        """Flag the blocks of the densest element.

        If it is in an article, treat other articles as teasers and demote them to main content.
        """
        densest = article = max(
            self._elements, key=lambda elem: elem.prose * elem.emphasis
        )
        for features in self.measures[densest.first_block : densest.end_block]:
            features[_IN_DENSEST] = 1
        if densest.region == _ARTICLE:
            while article.container.region == _ARTICLE:
                article = article.container
            after_article = self.measures[article.end_block or len(self.measures) :]
            for features in self.measures[: article.first_block] + after_article:
                features[_REGION] = min(features[_REGION], _COLUMN)

    def _enter(self, tag: str, attributes: str) -> None:
        self._close("p")
        if tag in _CLOSED_BY_SIBLING and self._open[-1].tag == tag:
            self._close(tag)
        parent = self._open[-1]
        declared = _declared_region(tag, attributes)
        if tag == "body" or (tag == "header" and self._open_tags["article"]):
            declared = 0
        # Boilerplate is inherited, but <main> can override it, as can the children of a <form>,
        # since a form may wrap the whole page.
        can_promote = parent.region >= 0 or tag == "main" or parent.tag == "form"
        overrides = declared < 0 or (can_promote and declared > max(parent.region, 0))
        region = declared if overrides else parent.region
        element = _Element(tag, region, _get_container(parent), len(self.texts))
        element.emphasis += declared > 0
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags.get(tag, 0) - 1
        while 0 <= target_depth < self._open_tags[tag]:
            element = self._open.pop()
            element.end_block = len(self.texts)
            self._open_tags[element.tag] -= 1

    def _end_block(self) -> None:
        words = "".join(self._pieces).split()
        if words:
            element = self._open[-1]
            n_linked = min(self._linked_words, len(words))
            markup = (
                2 if element.tag in _HEADING_TAGS else element.tag in _PARAGRAPH_TAGS
            )
            self.texts.append(" ".join(words))
            container = _get_container(element)
            if (
                markup == 2
                and element.tag != "h1"
                and _COMMENTS_HEADING_PATTERN.fullmatch(self.texts[-1])
            ):
                element.region = container.region = -1
            self.measures.append(
                [len(words), n_linked / len(words), element.region, 0, markup]
            )
            if element.region >= 0:
                container.prose += len(words) - n_linked
                container.emphasis += 2 * (element.tag == "h1")
                if container.container:
                    # A <div> that starts with bare text usually acts as a paragraph.
                    starts_div = (
                        element.tag == "div"
                        and element.first_block + 1 == len(self.texts)
                    )
                    container.container.prose += (len(words) - n_linked) * (
                        0.9 if starts_div else 0.5
                    )
        self._pieces, self._linked_words = [], 0


def split_pages(pages: pa.Array) -> pa.Array:
    """Split each page into a list of blocks with their ``text`` and ``FEATURES``."""
    texts, feature_rows, counts = [], [], []
    for source in pages:
        page = _PageParser(source.as_py() or "")
        texts += page.texts
        feature_rows += page.measures
        counts.append(len(page.texts))
    features = np.array(feature_rows, dtype=float).reshape(-1, len(BLOCK_FEATURES))
    columns = [
        pa.array(texts, pa.string()),
        *add_neighbour_features(features, list_parent_indices(counts)).T,
    ]
    return list_column(pa.StructArray.from_arrays(columns, ["text", *FEATURES]), counts)


def add_neighbour_features(features: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """Extend rows of ``BLOCK_FEATURES`` to ``FEATURES``, zero-padding at page boundaries."""
    is_first = run_start_mask(pages)[:, None]
    previous_features = np.where(is_first, 0, np.roll(features[:, :2], 1, axis=0))
    next_features = np.where(
        np.roll(is_first, -1), 0, np.roll(features[:, :2], -1, axis=0)
    )
    return np.hstack((features, previous_features, next_features))


def _get_container(element: _Element) -> _Element:
    return (
        element.container
        if element.tag in _PARAGRAPH_TAGS or element.tag in _HEADING_TAGS
        else element
    )


def _declared_region(tag: str, attributes: str) -> int:
    names = (
        set(
            _NAME_TOKEN_PATTERN.findall(
                " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
            )
        )
        if attributes
        else set()
    )
    if (
        tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_NAMES
        or _HIDDEN_PATTERN.search(attributes)
    ):
        return -1
    if tag == "article" or names & _ARTICLE_NAMES:
        return _ARTICLE
    return (
        -1
        if "header" in names
        else int(tag == "main" or bool(names & _MAIN_CONTENT_NAMES))
    )
