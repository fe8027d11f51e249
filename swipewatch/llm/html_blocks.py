"""Split a web page into flat text blocks, with features for classifying each as content or boilerplate.

Parsing takes a single pass over the tags and runs in linear time, even with unclosed or badly nested elements.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURES = (
    "in_furniture",
    "article_side",
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
    "is_heading",
)

# HTML elements grouped by their effect on text flow.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS.union(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Keywords in a class, id or role that indicate boilerplate, and values that indicate the main article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAME = re.compile(
    r"(?<![\w-])(?:main|article|story|(?:main|article|entry|post|story)[-_]?(?:body|content))(?![\w-])"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMBER = re.compile(r"&#(\d{8,})")


def _unescape(text: str) -> str:
    """Decode character references. Very long numeric ones are truncated first, as Python cannot parse them."""
    return html.unescape(
        _LONG_NUMBER.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


@dataclass
class _Element:
    tag: str
    role: str | None
    first_block: int
    end_block: int | None = None


class _ParsedPage:
    """A page's text blocks, and the elements marked as boilerplate (role ``furniture``) or as ``article``."""

    def __init__(self, source: str):
        self.texts: list[str] = []
        self.measures: list[tuple[int, float, bool, bool]] = []
        self.regions: list[_Element] = []
        self._stack: list[_Element] = []
        self._tags, self._roles = Counter(), Counter()
        self._runs: list[str] = []
        self._linked_words = 0
        position = 0
        for match in _MARKUP.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._open(match["tag"].lower(), match["attributes"])
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._roles["unseen"]:
            self._runs.append(_unescape(text) if "&" in text else text)
            if self._roles["link"]:
                self._linked_words += len(self._runs[-1].split())

    def _end_block(self) -> None:
        if words := "".join(self._runs).split():
            self.texts.append(" ".join(words))
            link_density = min(self._linked_words / len(words), 1)
            self.measures.append(
                (
                    len(words),
                    link_density,
                    self._roles["heading"] > 0,
                    self._tags["h1"] > 0,
                )
            )
        self._runs, self._linked_words = [], 0

    def _role(self, tag: str, raw_attributes: str) -> str | None:
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or "display:none" in attributes.get("style", "").replace(" ", "")
        ):
            return "unseen"
        if tag not in _BLOCK_TAGS or tag in ("html", "body"):
            return "link" if tag == "a" and "href" in attributes else None
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = {tag, *re.findall("[a-z]+", identifiers)}
        is_page_header = "header" in keywords and not self._roles["article"]
        if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS or is_page_header:
            return "furniture"
        if tag in ("article", "main") or _ARTICLE_NAME.search(identifiers):
            return "article"
        return "heading" if tag in _HEADINGS else None

    def _open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if (
            tag == "a"
            or tag in _CLOSED_BY_SIBLING
            and self._stack
            and self._stack[-1].tag == tag
        ):
            self._close(tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or tag != "a" and raw_attributes.endswith("/"):
            return
        element = _Element(tag, self._role(tag, raw_attributes), len(self.texts))
        self._stack.append(element)
        self._tags[tag] += 1
        self._roles[element.role] += 1
        if element.role in ("furniture", "article"):
            self.regions.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = max(self._tags[tag] - 1, 0)
        while self._tags[tag] > target_depth:
            element = self._stack.pop()
            element.end_block = len(self.texts)
            self._tags[element.tag] -= 1
            self._roles[element.role] -= 1


def extract_text_blocks(source: str | None) -> tuple[list[str], np.ndarray]:
    """Return a page's text blocks in document order, and a matrix with one row of ``FEATURES`` per block.

    ``article_side`` is 1 inside the element marked as the article, -1 outside it, and 0 if the page has none.
    An element containing the headline and most of the words is treated as a page wrapper rather than boilerplate,
    regardless of its tag or attributes.
    """
    page = _ParsedPage(source or "")
    word_counts, link_density, is_heading, is_headline = (
        np.array(page.measures, float).reshape(-1, 4).T
    )
    cum_words = np.append(0, word_counts.cumsum())
    cum_headlines = np.append(0, is_headline.cumsum())
    depth_deltas = {
        role: np.zeros(len(word_counts) + 1) for role in ("furniture", "article")
    }
    for region in page.regions:
        start = region.first_block
        end = len(word_counts) if region.end_block is None else region.end_block
        has_most_words = 2 * (cum_words[end] - cum_words[start]) > cum_words[-1]
        if region.role == "article" or not (
            has_most_words and cum_headlines[end] > cum_headlines[start]
        ):
            depth_deltas[region.role][start] += 1
            depth_deltas[region.role][end] -= 1
    in_boilerplate, in_article = (
        deltas.cumsum()[:-1] > 0 for deltas in depth_deltas.values()
    )
    features = np.zeros((len(word_counts), len(FEATURES)))
    article_side = (2 * in_article - 1) * (in_article & ~in_boilerplate).any()
    features[:, :4] = np.column_stack(
        [in_boilerplate, article_side, link_density, word_counts]
    )
    features[1:, 4:6], features[:-1, 6:8], features[:, 8] = (
        features[:-1, 2:4],
        features[1:, 2:4],
        is_heading,
    )
    return page.texts, features
