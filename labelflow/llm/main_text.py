"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors
with a weight that decays with distance. Element scores are penalised by link density. The
highest-scoring container is selected, along with any siblings that continue the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from labelflow.llm import tasks

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | set(
    "p pre li dt dd blockquote figcaption caption address".split()
)
_LISTS = frozenset("ul ol dl table figure".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
_CONTAINERS = frozenset(
    "html body main article section div center details summary hgroup".split()
)
_ROOTS = ("html", "body")
_WRAPPERS = frozenset("div section form center".split())
_BLOCKS = (
    _PARAGRAPHS
    | _LISTS
    | _BOILERPLATE_TAGS
    | _CONTAINERS
    | set("hr tr td th fieldset".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video "
    "button select textarea".split()
)
# Maps a start tag to the open elements it implicitly closes (those with optional end tags).
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

# Tokens in class names, ids and roles that identify boilerplate or article content.
_COMMENT_NAME = re.compile(
    r".*comment(?!ary).*|reply|replies|responses|discussion|disqus"
)
_PROMO_NAME = re.compile(
    r"ads?(box|slot|unit|bygoogle)?|.*(advert|sponsor).*|promo|share|sharing"
)
_HEADER_NAME = re.compile(r".*header.*")
_BOILERPLATE_NAME = re.compile(
    rf"{_COMMENT_NAME.pattern}|{_PROMO_NAME.pattern}|{_HEADER_NAME.pattern}|nav(bar|igation)?"
    r"|.*nav|.*menu(bar)?|.*(footer|sidebar|banner|breadcrumb|cookie|newsletter|widget).*"
    r"|pagination|pager|toolbar|search|masthead|topbar|foot|contentinfo|copyright|side|aside"
    r"|complementary|related|recommended|social|notices?|consent|gdpr|alert|dialog"
    r"|modal|popup|subscribe|signup|login"
)
_CONTENT_NAMES = frozenset("article content main post entry story body text".split())
_STATE_NAME = re.compile(r"\b(?:has|is|no|with|without|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Whole text blocks that identify reader comments or ads when no attribute does.
_COMMENTS_HEADING = re.compile(
    r"(?i)((readers?'? |user )?comments|kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|\d+ (comments?|responses?|repl(y|ies))( (on|to) [“\"].*)?:?|leave a (comment|reply)"
)
_ADVERT_LABEL = re.compile(
    r"(?i)advertisement|sponsored( content)?|anzeige|publicité|publicidad"
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_POINTS = 15
_CONTENT_POINTS = 5
_TITLED_FACTOR = 4
_MENU_LINK_DENSITY = 0.8
_MENU_PLAIN_CHARS = 100


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    names: frozenset[str] = frozenset()
    id_words: tuple[str, ...] = ()
    in_article: bool = False
    is_unseen: bool = False
    is_dropped: bool = False
    holds_title: bool = False
    holds_heading: bool = False
    holds_content: bool = False
    blocks_under_title: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element is not None:
            yield element
            element = element.parent

    def is_named(self, pattern: re.Pattern) -> bool:
        return any(map(pattern.fullmatch, self.names))

    @property
    def is_content(self) -> bool:
        has_content_name = bool(self.names & _CONTENT_NAMES) and not self.is_named(
            _BOILERPLATE_NAME
        )
        return has_content_name or self.tag in ("article", "main")

    @property
    def is_titled(self) -> bool:
        """A container in which several paragraphs follow a title is most likely the article."""
        return (
            self.holds_title if self.tag == "article" else self.blocks_under_title > 1
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        if not self.points:
            return 0.0
        bonus = (
            _ARTICLE_POINTS
            if self.tag == "article"
            else _CONTENT_POINTS * self.is_content
        )
        factor = _TITLED_FACTOR if self.is_titled else 1
        return (self.points + bonus) * factor * (1 - self.link_density)


_Block = tuple[_Element, str]


def _tokenize_names(names: str) -> tuple[str, ...]:
    return tuple(map(str.lower, _NAME_WORD.findall(names)))


class _Page(HTMLParser):
    """A parsed page: its elements and visible text blocks, both in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element("html")]
        self.blocks: list[_Block] = []
        self._open_blocks = self.elements[:1]
        self._innermost = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        # HTMLParser raises on marked sections and huge character references, which browsers accept.
        html = _OVERSIZED_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-["))
        self.feed(html.removeprefix("\ufeff"))
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self._innermost.tag in _INVISIBLE_TAGS
            and tag not in _INVISIBLE_TAGS
            and tag != "body"
        ):
            return
        if tag in _BLOCKS:
            self.handle_endtag("title")
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag == "br" else "")
            return
        element = _Element(tag, self._innermost, holds_title=tag in ("h1", "main"))
        element.holds_heading = tag in _HEADINGS
        element.in_article = tag == "article" or self._innermost.in_article
        element.is_unseen = tag in _INVISIBLE_TAGS or self._innermost.is_unseen
        if attrs:
            self._describe(element, {name: value or "" for name, value in attrs})
        self.elements.append(element)
        self._innermost = element
        self._open_tags[tag] += 1
        if tag in _BLOCKS:
            self._open_blocks.append(element)

    def _describe(self, element: _Element, attrs: dict[str, str]) -> None:
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        element.names = frozenset(_tokenize_names(_STATE_NAME.sub("", names)))
        element.id_words = _tokenize_names(attrs.get("id", ""))
        element.links = int(element.tag == "a" and "href" in attrs)
        is_inline = element.tag not in _BLOCKS and not self._open_tags["code"]
        is_in_sentence = (
            self._open_blocks[-1].tag == "p" and self._open_blocks[-1].chars
        )
        exclude_pattern = _PROMO_NAME if is_in_sentence else _BOILERPLATE_NAME
        element.is_unseen |= bool(
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
            or (is_inline and element.is_named(exclude_pattern))
        )

    def handle_endtag(self, tag: str) -> None:
        if self._innermost.tag in _INVISIBLE_TAGS and tag in ("p", "div", "span", "a"):
            return
        while self._open_tags[tag]:
            closed, self._innermost = self._innermost, self._innermost.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCKS:
                self._end_block()
                self._open_blocks.pop()
            if closed.tag == tag:
                return
        if tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._innermost.is_unseen:
            self._pieces.append(data)
            self._innermost.chars += len(data.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._open_blocks[-1], text))
        self._pieces.clear()


def _ignore_heading_anchors(blocks: list[_Block]) -> None:
    """Ignore ids that repeat a heading's text, as they describe a section's topic, not its role."""
    for heading, text in blocks:
        if heading.tag in _HEADINGS and len(words := _tokenize_names(text)) > 1:
            in_article_section = heading.parent.tag == "section" and heading.in_article
            for element in (
                (heading, heading.parent) if in_article_section else (heading,)
            ):
                if element.id_words == words:
                    element.names -= set(words)


def _aggregate_subtree_stats(elements: list[_Element]) -> None:
    """Roll up counts and flags from each element to its ancestors."""
    for element in reversed(elements[1:]):
        if element.tag == "a" and element.links:
            element.link_chars = element.chars
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links
        parent.holds_title |= element.holds_title
        parent.holds_heading |= element.holds_heading
        parent.holds_content |= element.holds_content or element.is_content


def _is_section_header(element: _Element) -> bool:
    """Return whether an element has an article heading and no boilerplate marker but "header"."""
    markers = filter(_BOILERPLATE_NAME.fullmatch, element.names)
    if not (element.in_article and element.holds_heading) or element.links > 1:
        return False
    return element.tag not in _BOILERPLATE_TAGS - {"header"} and all(
        map(_HEADER_NAME.fullmatch, markers)
    )


def _is_boilerplate(element: _Element, root: _Element) -> bool:
    """Detect boilerplate by tag, name or link density, exempting page wrappers and article headers."""
    if (
        element.tag in (*_ROOTS, "main")
        or element.tag not in _BLOCKS
        or _is_section_header(element)
    ):
        return False
    if element.holds_title and "article" in (element.tag, element.parent.tag):
        return False
    if element.tag in _WRAPPERS and 2 * element.chars > root.chars:
        if element.holds_title or (
            element.holds_content and not element.is_named(_COMMENT_NAME)
        ):
            return False
    if element.tag in _BOILERPLATE_TAGS or element.is_named(_BOILERPLATE_NAME):
        return True
    is_link_dense = element.links > 1 and element.link_density > _MENU_LINK_DENSITY
    has_prose = (
        element.tag in _PARAGRAPHS
        or element.chars - element.link_chars > _MENU_PLAIN_CHARS
    )
    return is_link_dense and not has_prose and not element.holds_title


def _drop_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate elements as dropped and subtract their text from their ancestors' counts."""
    for element in elements[1:]:
        element.is_dropped = element.parent.is_dropped or _is_boilerplate(
            element, elements[0]
        )
    dropped_chars = Counter()
    dropped_link_chars = Counter()
    for element in reversed(elements):
        chars = element.chars if element.is_dropped else dropped_chars[element]
        link_chars = (
            element.link_chars if element.is_dropped else dropped_link_chars[element]
        )
        element.chars, element.link_chars = (
            element.chars - chars,
            element.link_chars - link_chars,
        )
        dropped_chars[element.parent] += chars
        dropped_link_chars[element.parent] += link_chars


def _drop_ad_labels_and_comments(
    blocks: list[_Block], elements: list[_Element]
) -> list[_Block]:
    """Drop ad labels, and any heading such as "3 Comments" along with the rest of its container.

    If a heading of the same or a higher level follows, the section is treated as article content
    and kept.
    """
    comment_starts: dict[_Element, int] = {}
    later_levels: set[str] = set()
    for index, (block_element, text) in reversed(list(enumerate(blocks))):
        if block_element.tag not in _HEADINGS:
            continue
        if block_element.tag == "h1" or not _COMMENTS_HEADING.fullmatch(text):
            later_levels.add(block_element.tag)
        elif all(level > block_element.tag for level in later_levels):
            comment_starts[block_element.parent] = index
    for element in elements if comment_starts else ():
        if (parent_start := comment_starts.get(element.parent)) is not None:
            comment_starts[element] = min(
                parent_start, comment_starts.get(element, parent_start)
            )
    return [
        (block_element, text)
        for index, (block_element, text) in enumerate(blocks)
        if index < comment_starts.get(block_element, len(blocks))
        and not (block_element.tag in ("div", "p") and _ADVERT_LABEL.fullmatch(text))
    ]


def _is_article_root(element: _Element) -> bool:
    return element.tag in ("article", "main") or element.is_titled


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    if _is_article_root(best):
        return sibling.is_content and sibling.points >= 0.5 * best.points
    is_similar = (sibling.tag, sibling.names) == (best.tag, best.names)
    if sibling.tag in _PARAGRAPHS | _LISTS or (
        is_similar and (best.names or best.tag == "section")
    ):
        return sibling.link_density < 0.25
    return sibling.score >= (0.2 if is_similar else 0.5) * best.score


def main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, joined by single spaces."""
    page = _Page(html)
    _ignore_heading_anchors(page.blocks)
    _aggregate_subtree_stats(page.elements)
    _drop_boilerplate(page.elements)
    blocks = [
        (block_element, text)
        for block_element, text in page.blocks
        if not block_element.is_dropped
    ]
    blocks = _drop_ad_labels_and_comments(blocks, page.elements)
    title_container = None
    for block_element, text in blocks:
        points = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",،，、"))
        )
        container = (
            block_element.parent if block_element.tag in _PARAGRAPHS else block_element
        )
        container.blocks_under_title += (
            container is title_container and container.tag not in _ROOTS
        )
        title_container = container if block_element.tag == "h1" else title_container
        for ancestor, weight in zip(container.lineage(), _ANCESTOR_WEIGHTS):
            ancestor.points += weight * points

    best = max(page.elements, key=lambda element: element.score)
    if not best.score:
        return ""
    best = next(
        (ancestor for ancestor in best.lineage() if ancestor.tag == "article"), best
    )
    while (
        not _is_article_root(best) and best.parent and best.parent.chars == best.chars
    ):
        best = best.parent
    selected = {best}
    for element in page.elements:
        if element.parent in selected or (
            element.parent is best.parent and _is_article_continuation(element, best)
        ):
            selected.add(element)
    return " ".join(text for block_element, text in blocks if block_element in selected)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and reader
    comments are removed. Null or boilerplate-only pages yield an empty string. Malformed markup is
    parsed on a best-effort basis, with no length or depth limit. Score ties resolve to the first
    container. Null and duplicate ids and URLs pass through.
    """
    html = coalesce(col("html").cast("string"), lit("")).alias("html")
    return tasks.derive_columns(
        pages.select("page_id", "url", html),
        "html",
        lambda batch: [[main_text(page) for page in batch.to_pylist()]],
        "text string",
    )
