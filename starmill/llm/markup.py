"""Extract text blocks and their container paths from an HTML page, tolerating malformed markup."""

import html
import re
import string
from collections import Counter
from typing import NamedTuple

ROOT_PATH = "body"

# Container tags group blocks and appear in paths. Other block tags only start a block; non-nesting tags get no content.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption figcaption p pre th".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _PROSE_TAGS
    | frozenset("address dd details dl dt figure hr li ol summary table tr ul".split())
)
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Tags and class, id or role keywords that indicate boilerplate rather than content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article entry main post story".split())
# Prefixes of classes such as "has-sidebar" that describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# To keep paths short, deeper elements reuse the path of their ancestor at this depth.
_MAX_PATH_DEPTH = 48
_MENU_LINK_DENSITY = 0.8

# Boilerplate confidence levels. Keyword matches and forms are weak signals, since they may wrap the whole page.
_CONTENT, _SUSPECTED, _CERTAIN = range(3)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(?P<raw>iframe|noscript|script|style|template|textarea|title)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Overlong numeric references are not valid characters, and Python rejects very long integer strings.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_PATTERN = re.compile(r"[\w-]+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")


class TextBlock(NamedTuple):
    """Whitespace-normalised text with its container path, enclosing block tag and link character count."""

    path: str
    tag: str
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    block: str
    path: str
    furniture: int = _CONTENT
    in_header: bool = False
    in_content: bool = False
    in_link: bool = False


class Page:
    """A parsed page: its non-boilerplate `blocks` in document order and its container `paths`, including empty ones."""

    def __init__(self, source: str):
        self.blocks: list[TextBlock] = []
        self.paths = {ROOT_PATH}
        self._open = [_Element(ROOT_PATH, ROOT_PATH, ROOT_PATH)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._has_headline = False
        offset = 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._text(source[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._text(source[offset:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._open[-1].furniture:
            self._pieces.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open[-1].in_link else 0
            )

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        link_chars = self._link_chars
        element = self._open[-1]
        self._pieces, self._link_chars = [], 0
        is_menu = (
            element.block not in _PROSE_TAGS
            and link_chars
            > _MENU_LINK_DENSITY * sum(map(len, _NAME_PATTERN.findall(text)))
        )
        is_headline = element.in_content and element.block in _HEADING_TAGS
        if text and not is_menu and (is_headline or not element.in_header):
            self.blocks.append(TextBlock(element.path, element.block, text, link_chars))
            self._has_headline |= element.block == "h1"

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block)
        if (
            tag == "h1"
            and self._open[-1].furniture == _SUSPECTED
            and not self._has_headline
        ):
            self._clear_suspects()
        if tag == "br":
            self._text(" ")
        elif tag not in _NON_NESTING_TAGS and not (
            attributes.endswith("/") and tag != "a"
        ):
            element = _create_child_element(self._open[-1], tag, attributes)
            self._open.append(element)
            self._open_tags[tag] += 1
            if not element.furniture:
                self.paths.add(element.path)

    def _clear_suspects(self) -> None:
        """Reclassify the first headline's ancestors as content, even those with names like "content-sidebar-wrap"."""
        self._open = [element._replace(furniture=_CONTENT) for element in self._open]
        self.paths.update(element.path for element in self._open)
        self._has_headline = True

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _create_child_element(parent: _Element, tag: str, source: str) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    names = _NAME_PATTERN.findall(
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    names = sorted({name for name in names if not name.startswith(_MODIFIER_PREFIXES)})
    words = {
        word.lower().rstrip(string.digits)
        for name in names
        for word in _NAME_WORD_PATTERN.findall(name)
    }

    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_main = tag == "main" or attributes.get("role") == "main"
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        boilerplate_level = _CERTAIN
    elif is_main:
        boilerplate_level = _CONTENT
    elif tag == "form" or (
        tag not in _HEADING_TAGS and not words.isdisjoint(_BOILERPLATE_WORDS)
    ):
        boilerplate_level = max(parent.furniture, _SUSPECTED)
    else:
        boilerplate_level = parent.furniture
    extends_path = tag in _CONTAINER_TAGS and parent.path.count(">") < _MAX_PATH_DEPTH
    return _Element(
        tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        path=(
            f"{parent.path}>{'.'.join([tag, *names])}" if extends_path else parent.path
        ),
        furniture=boilerplate_level,
        in_header=not is_main
        and (parent.in_header or tag == "header" or "header" in words),
        in_content=parent.in_content
        or tag in _CONTENT_WORDS
        or not words.isdisjoint(_CONTENT_WORDS),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
    )
