"""Tokenize possibly malformed HTML into text and tag tokens annotated with structural context."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML elements grouped by structural role. Any other element is treated as a container.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_PARAGRAPHS = frozenset(
    """blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre
    ul""".split()
)
_TABLE_PARTS = frozenset("col colgroup table tbody td tfoot th thead tr".split())
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_LEVEL_ELEMENTS = frozenset("body html main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())

# Elements, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion foot footer gdpr header login masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget widgets

    anzeige kommentar kommentare werbung
    commentaire commentaires publicite
    comentario comentarios publicidad""".split()
)
# Headings that mark a container as boilerplate when they are its first text, e.g. '3 Comments'.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments|leave a (?:comment|reply)|advertisement"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|comentarios)[\W\d]*+",
    re.IGNORECASE,
)
# Ids and roles treated as equivalent to <main>.
_MAIN_NAMES = frozenset("content main main-content".split())
_MIN_MAIN_WORDS = 10
# Class/id keywords treated as equivalent to <article>.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Elements and keywords that indicate main content, and boilerplate keywords also used for layouts.
_LANDMARK_ELEMENTS = frozenset("article h1 main".split())
_LANDMARK_WORDS = _ARTICLE_WORDS | {"content", "main"}
_LAYOUT_WORDS = frozenset("side sidebar".split())

_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]){_TAG_REST}(?<!/)>
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<end>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>?
      | [!?][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as 'has-sidebar' describe an element's neighbours or topic, not the element.
_IGNORED_CLASS_NAMES = re.compile(
    r"(?<![a-z])(?:(?:category|has|no|tag|with|without)[-_]\S*|comments[-_](?:open|closed))"
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Token:
    """A tag or a span of decoded text, starting at character `offset` in the page source."""

    offset: int
    kind: str
    text: str = ""
    count: int = 1
    ends_block: bool = False


@dataclass(frozen=True)
class Page:
    """A tokenized page, with each boilerplate element collapsed into a single tag token.

    `article` is the offset range of the element marked as the article by its tag or attributes.
    `main` is the range of the declared main element, or of the whole page if there is none. `core`
    is the range of the container within `main` that directly holds the most paragraph text.
    """

    tokens: list[Token]
    article: range | None
    main: range
    core: range


@dataclass(slots=True)
class _Element:
    """A parsed HTML element and its content statistics.

    `words` counts all non-link words in the subtree, and `prose` those in its own paragraphs.
    `landmarks` counts the innermost landmark descendants, excluding those inside boilerplate that
    cannot be a page wrapper.
    """

    name: str
    start: int
    tags: list[Token]
    stop: int = 0
    words: int = 0
    prose: float = 0
    blocks: int = 0
    landmarks: int = 0
    has_loose_text: bool = False
    has_heading: bool = False
    has_headline: bool = False
    in_article: bool = False
    is_landmark: bool = False
    is_main: bool = False
    looks_like_furniture: bool = False
    may_wrap_page: bool = False
    named_like_article: bool = False

    @property
    def inside(self) -> range:
        """The offset range between the element's start and end tags."""
        return range(
            self.start + 1, self.tags[1].offset if self.has_end_tag else self.stop
        )

    @property
    def has_end_tag(self) -> bool:
        return len(self.tags) == 2

    def holds(self, other: "_Element") -> bool:
        return self.start <= other.start < self.stop


def tokenize_page(source: str) -> Page:
    """Tokenize a page in linear time, skipping comments, scripts, styles and the title."""
    parser = _PageParser(source)
    root = parser.elements[0]
    boilerplate, content = [], []
    for element in parser.elements:
        if not boilerplate or element.start >= boilerplate[-1].stop:
            (boilerplate if _is_boilerplate(element, root) else content).append(element)
    tokens = _collapse_boilerplate(parser.tokens, boilerplate)

    def score(word_count: float, element: _Element) -> float:
        return word_count * (4 if element.has_headline else 1)

    containers = [
        e for e in content if e.name not in _INLINE and e.name not in _PARAGRAPHS
    ]
    main_candidates = (
        e for e in containers if e.is_main and e.words >= _MIN_MAIN_WORDS
    )
    main = max(main_candidates, key=lambda element: element.words, default=root)
    core = max(
        filter(main.holds, containers),
        key=lambda element: score(element.prose, element),
    )
    article_candidates = (element for element in content if element.name == "article")
    article = max(
        article_candidates,
        key=lambda element: score(element.words, element),
        default=None,
    )
    if article is None or score(article.words, article) < score(core.prose, core) / 2:
        article = next(
            (e for e in content if e.named_like_article and e.holds(core)), None
        )
    return Page(tokens, article and article.inside, main.inside, core.inside)


def _is_boilerplate(element: _Element, root: _Element) -> bool:
    """Check for boilerplate, exempting article headers and page-wide form or layout wrappers."""
    has_title = element.has_headline or (
        element.name == "header" and element.has_heading
    )
    if not element.looks_like_furniture or (has_title and element.in_article):
        return False
    has_all_landmarks = (
        element.may_wrap_page and element.landmarks == root.landmarks > 0
    )
    return 2 * element.words <= root.words or not (
        element.has_headline or has_all_landmarks
    )


def _collapse_boilerplate(
    tokens: list[Token], boilerplate: list[_Element]
) -> list[Token]:
    collapsed, pending = [], boilerplate[::-1]
    for token in tokens:
        while pending and pending[-1].stop <= token.offset:
            pending.pop()
        if not pending or token.offset < pending[-1].start:
            collapsed.append(token)
        elif token.offset == pending[-1].start:
            collapsed.append(
                Token(token.offset, "furniture tag", ends_block=token.ends_block)
            )
    return collapsed


def _extract_attribute_keywords(tag_name: str, attributes: str) -> set[str]:
    """Return the keywords in an element's class, id and role, plus markers from its attributes.

    The markers are '<hidden>' for a hidden element, '<main>' for the page's main content, and
    '<article>' for an article element that also has an article class name.
    """
    # Skip a heading's id, which only repeats its text, e.g. 'related-work'.
    keyword_attributes = (
        ("class", "role") if tag_name in _HEADINGS else ("class", "id", "role")
    )
    keywords = set()
    for name, quoted_value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        value = quoted_value.strip("\"'")
        if name in keyword_attributes:
            keywords.update(
                map(str.lower, _NAME_WORD.findall(_IGNORED_CLASS_NAMES.sub("", value)))
            )
            if name != "class" and value.lower() in _MAIN_NAMES:
                keywords.add("<main>")
            if (
                tag_name == "article"
                and name == "class"
                and _ARTICLE_WORDS & set(value.split())
            ):
                keywords.add("<article>")
        elif _is_hiding_attribute(name, value):
            keywords.add("<hidden>")
    return keywords


def _is_hiding_attribute(attribute: str, value: str) -> bool:
    if attribute == "style":
        return _INVISIBLE_STYLE.search(value) is not None
    return attribute == "hidden" or (attribute, value.lower()) == (
        "aria-hidden",
        "true",
    )


def _tag_kind(name: str) -> str:
    if name in _INLINE:
        return "inline tag"
    if name in _PARAGRAPHS:
        return "paragraph tag"
    return "table tag" if name in _TABLE_PARTS else "container tag"


class _PageParser:
    """Single-pass parser that collects a page's tokens and elements in document order."""

    def __init__(self, source: str) -> None:
        self.tokens: list[Token] = []
        self.elements = [_Element("", -1, [])]
        self._stack = self.elements.copy()
        self._open: Counter[str] = Counter()
        position = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > position:
                self._text(source[position : markup.start()], position)
            if markup["name"]:
                self._tag(markup["name"].lower(), markup)
            position = markup.end()
        if position < len(source):
            self._text(source[position:], position)
        while len(self._stack) > 1:
            self._close_innermost(len(source))
        self.elements[0].stop = len(source)

    def _text(self, raw_text: str, offset: int) -> None:
        text = _unescape_html(raw_text)
        word_count = len(text.split())
        kind = (
            "headline word"
            if self._open["h1"]
            else "link word" if self._open["a"] else "word"
        )
        self.tokens.append(Token(offset, kind, text, word_count))
        self._stack[-1].has_loose_text |= word_count > 0
        if kind != "link word":
            self._stack[-1].words += word_count
            self._stack[-1].prose += word_count
        if kind == "word" and self._stack[-1].name in _HEADINGS:
            self._judge_by_heading(self._stack[-2], text)

    @staticmethod
    def _judge_by_heading(container: _Element, heading: str) -> None:
        is_leading_heading = (
            container.name in ("div", "section") and not container.words
        )
        if is_leading_heading and _BOILERPLATE_HEADING.fullmatch(heading):
            container.looks_like_furniture, container.may_wrap_page = True, False

    def _tag(self, name: str, markup: re.Match) -> None:
        offset = markup.start()
        is_block = name not in _INLINE
        self.tokens.append(Token(offset, _tag_kind(name), ends_block=is_block))
        if markup["end"]:
            self._close(name, offset, with_end_tag=True)
            return
        if is_block and name != "br":
            self._close("p", offset)
        if name in _CLOSED_BY_SIBLING and self._stack[-1].name == name:
            self._close(name, offset)
            # Count the implied end tag the same as an explicit one.
            self.tokens[-1].count = 2
        self._stack[-1].blocks += is_block
        is_self_closing = markup["attributes"].endswith("/") and name != "a"
        if name not in _VOID_ELEMENTS and not is_self_closing:
            self._start_element(name, offset, markup["attributes"])

    def _start_element(self, name: str, offset: int, attributes: str) -> None:
        element = _Element(
            name, offset, self.tokens[-1:], has_headline=name in ("h1", "main")
        )
        element.has_heading, element.is_main = name in _HEADINGS, name == "main"
        element.in_article = self._open["article"] > 0
        is_nested_article = name == "article" and element.in_article
        boilerplate_signals = (
            {name} if name in _BOILERPLATE_ELEMENTS or is_nested_article else set()
        )
        element.is_landmark = name in _LANDMARK_ELEMENTS
        # Classes inside <pre> are only used for syntax highlighting.
        if attributes and name not in _PAGE_LEVEL_ELEMENTS and not self._open["pre"]:
            keywords = _extract_attribute_keywords(name, attributes)
            boilerplate_signals.update(keywords & {"<hidden>"})
            # An article's other class names describe its topic, e.g. 'post social-media'.
            if "<article>" not in keywords:
                boilerplate_signals.update(keywords & _BOILERPLATE_WORDS)
            element.is_main = "<main>" in keywords
            element.named_like_article = bool(keywords & _ARTICLE_WORDS)
            element.is_landmark |= bool(keywords & _LANDMARK_WORDS)
        element.looks_like_furniture = bool(boilerplate_signals)
        element.may_wrap_page = (
            boilerplate_signals == {"form"} or boilerplate_signals <= _LAYOUT_WORDS
        )
        self.elements.append(element)
        self._stack.append(element)
        self._open[name] += 1

    def _close(self, name: str, offset: int, with_end_tag: bool = False) -> None:
        """Close the innermost open element with this name, and any unclosed descendants."""
        if self._open[name]:
            while self._stack[-1].name != name:
                self._close_innermost(offset)
            if with_end_tag:
                self._stack[-1].tags.append(self.tokens[-1])
            self._close_innermost(offset + with_end_tag)

    def _close_innermost(self, stop: int) -> None:
        element = self._stack.pop()
        element.stop = stop
        self._open[element.name] -= 1
        parent = self._stack[-1]
        parent.words += element.words
        parent.has_heading |= element.has_heading
        parent.has_headline |= element.has_headline
        # An unclosed <header> or <nav> ends up containing everything that follows it.
        element.may_wrap_page |= (
            element.name in ("header", "nav") and not element.has_end_tag
        )
        if element.may_wrap_page:
            parent.landmarks += element.landmarks
        if element.looks_like_furniture:
            return
        parent.landmarks += element.is_landmark and not element.landmarks
        parent.has_loose_text |= element.has_loose_text and element.name in _INLINE
        if element.name in _INLINE or element.name in _PARAGRAPHS:
            parent.prose += element.prose
        elif element.name == "section" or element.blocks + element.has_loose_text == 1:
            # Sibling wrappers add up in the parent; the discount lets a lone wrapper outscore it.
            parent.prose += 0.7 * element.prose
            for tag in element.tags:
                tag.kind = "box tag"


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
