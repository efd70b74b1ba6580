"""Parse real-world HTML into text blocks, each with its tag path.

The parser is single-pass and never fails on malformed markup: it closes unclosed elements and
ignores unmatched end tags.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for prose rather than page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset("""
    article aside center details dialog div fieldset footer form header hr legend main menu nav
    section table tbody td tfoot th thead tr
    """.split())
_REPEATING_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())
# Elements whose content is not rendered as text. Raw tag content is not parsed as markup either.
_RAW_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?P<raw>{_RAW_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Taxonomy and modifier classes, which describe a page rather than identify a section of it.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|tag|has|with|no)-\S*")
_LONG_CHARACTER_CODE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class TagPath:
    """A path of block-level tags from the document root.

    Elements with the same parent path, tag and class names share a path. Articles and unnamed
    containers are distinguished by position, since all bare `div`s would otherwise be merged.
    """

    def __init__(self, parent: "TagPath | None", tag: str, labels: frozenset[str]):
        self.parent = parent
        self.tag = tag
        self.labels = labels
        self.elements = 1


class Block(NamedTuple):
    """The text between two block-level tags, with the number of characters inside links."""

    path: TagPath
    text: str
    link_length: int


def parse_blocks(page: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths (parents first) and its visible blocks in document order."""
    parser, pos = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > pos:
            parser.add_text(page[pos : markup.start()])
        pos = markup.end()
        _, end_slash, tag, attributes = markup.groups()
        if tag and end_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.paths, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    unseen: bool
    in_link: bool
    # Stack index of the nearest block-level element, which may be this one.
    block: int


class _BlockParser:
    def __init__(self):
        self.paths = [TagPath(None, "body", frozenset())]
        self.blocks = []
        self._stack = [_OpenElement("body", self.paths[0], False, False, 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_length = 0
        self._last_paths = {}

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if current.unseen:
            return
        if "&" in text:
            # Truncate long numeric character references to stay within Python's int digit limit.
            text = html.unescape(_LONG_CHARACTER_CODE.sub(r"&#\1", text))
        self._pieces.append(text)
        if current.in_link:
            self._link_length += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._stack[-1].path, text, self._link_length))
        self._pieces, self._link_length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == self._stack[-1].tag == "a":
            self.close(tag)
        is_self_closing = attributes.endswith(("'/", '"/', " /")) or attributes == "/"
        if tag in _VOID_TAGS or tag in _PAGE_TAGS or is_self_closing:
            return

        names, hidden = (
            _parse_attributes(tag, attributes) if attributes else ((), False)
        )
        if self._open_tags["pre"] or self._open_tags["code"]:
            # Classes in code blocks are for syntax highlighting, so "comment" is not boilerplate.
            names = ()
        labels = _BOILERPLATE_WORDS.intersection(
            names
        ) | _BOILERPLATE_TAGS.intersection([tag])
        _, path, parent_hidden, in_link, block_idx = self._stack[-1]
        if tag in _BLOCK_TAGS:
            path = self._enter(path, tag, names, labels)
            block_idx = len(self._stack)
        elif labels or tag in _NON_CONTENT_TAGS:
            hidden = True
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(
            _OpenElement(tag, path, parent_hidden or hidden, in_link, block_idx)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _enter(
        self, parent: TagPath, tag: str, names: tuple[str, ...], labels: frozenset[str]
    ) -> TagPath:
        key = (parent, tag, labels if tag in _REPEATING_TAGS else names)
        if key in self._last_paths and (
            tag in _REPEATING_TAGS or (names and tag != "article")
        ):
            self._last_paths[key].elements += 1
        else:
            effective_tag = "main" if "role=main" in names else tag
            self._last_paths[key] = TagPath(parent, effective_tag, labels)
            self.paths.append(self._last_paths[key])
        return self._last_paths[key]

    def _close_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while True:
            block_tag = self._stack[self._stack[-1].block].tag
            if (
                block_tag != "p"
                and block_tag not in tags_to_close
                and block_tag not in HEADINGS
            ):
                return
            self.close(block_tag)

    def _pop(self) -> str:
        if self._pieces and self._stack[-1].tag in _BLOCK_TAGS:
            self.end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _parse_attributes(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id and role tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", values.get("class", "")))
    # Skip heading ids and long ids: they are title slugs and may contain arbitrary words.
    if (
        tag not in HEADINGS
        and len(id_words := _NAME_WORD.findall(values.get("id", ""))) <= 3
    ):
        names += id_words
    if role := values.get("role"):
        names += [role, f"role={role}"]
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(values.get("style", "")))
    )
    lowercase_names = (name.lower() for name in names)
    return (
        tuple(
            name for name in lowercase_names if name != "header" or tag not in HEADINGS
        ),
        hidden,
    )
