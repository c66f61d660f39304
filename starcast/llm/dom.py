"""A lenient HTML parser that builds a tree of block-level elements and the text blocks they contain."""

import html
import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

# Block-level tags, split into text structure and page layout. All other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | frozenset(
    "p hgroup ul ol li dl dt dd blockquote pre address figure figcaption details summary "
    "table caption thead tbody tfoot tr th".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main td center header footer nav aside menu dialog form fieldset".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither parsed as markup nor extracted as text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noframes noembed".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog button select datalist template svg canvas audio video object".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar dialog alert alertdialog".split()
)
# Class or id tokens that indicate ads and user comments, whose text differs on every page.
NON_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies respond disqus".split()
)
# Tokens that indicate anything other than the main content.
BOILERPLATE_WORDS = NON_CONTENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer foot copyright "
    "sidebar side aside widget related recommended share sharing social cookie cookies consent gdpr notice banner "
    "popup modal newsletter subscribe signup login".split()
)
# Generic layout tokens. Combined with any other token, a boilerplate token may name a topic, as in "side-effects".
LAYOUT_WORDS = frozenset(
    "area bar block body box button buttons col column container content form icons inline inner item items left "
    "link links list main outer page panel post posts article articles stories reader right section site slot "
    "thread title top bottom unit user wrap wrapper".split()
)
# Prefixes that mark a class as describing a state or a topic, as in "has-sidebar" and "tag-social".
QUALIFIER_WORDS = frozenset("has with without no is tag category".split())
# Maps a start tag to the open tags it implicitly closes and the ancestor tags that limit the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, set()),
}

_LINE_BREAK = "\N{LINE SEPARATOR}"
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                              # a comment
           | (/?) ([A-Za-z][^\s/>]*+)                                       # a tag
             ((?: =\s*"[^"]*" | =\s*'[^']*' | [^>=]++ | = )*+) >?           # and its attributes
           | [!?/][^>]*+>? )                                                # a declaration""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(
    r"(?<![0-9])(?:[A-Z][a-z]++|(?<![A-Za-z])[a-z]++|[A-Z]++)(?![0-9]++[A-Za-z])"
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}


class Role(IntEnum):
    """An element's classification, based only on its own tag and attributes.

    ``SUSPECT`` means the class or id could indicate either boilerplate or a topic, and ``NAMED_FURNITURE`` that
    it almost certainly indicates boilerplate. ``INTRUDER`` is a form, or is unambiguously named as an ad or comment.
    """

    PLAIN = 0
    ARTICLE = 1
    MAIN = 2
    HEADER = 3
    SUSPECT = 4
    NAMED_FURNITURE = 5
    INTRUDER = 6
    FURNITURE = 7


class Page(NamedTuple):
    """A parsed page in columnar form: elements (the body is element 0) and text blocks, both in document order.

    Each element has a parent, a tag, a style (``classes#id``, or empty), a role, and counts of the
    links and link characters it directly contains. Each text block has an owner element and its text.
    """

    parents: list[int]
    tags: list[str]
    styles: list[str]
    roles: list[int]
    links: list[int]
    link_chars: list[int]
    owners: list[int]
    texts: list[str]


def parse_page(source: str) -> Page:
    """Parse any string as HTML. Unclosed elements are closed with their parent, and unmatched end tags are ignored."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag in RAW_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_END[tag].search(source, position).start()
            )
        elif tag not in ("", "html", "head", "body"):
            builder.open(tag, attributes)
    builder.add_text(source[position:])
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    """A parser stack entry: the tag, the block element that owns its text, and whether that text is hidden or a link."""

    tag: str
    owner: int
    is_hidden: bool
    is_link: bool


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page([0], ["body"], [""], [Role.PLAIN], [0], [0], [], [])
        self._stack = [_OpenElement("body", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.is_hidden:
            self._pending.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            if current.is_link:
                self.page.link_chars[current.owner] += len(
                    _collapse_whitespace(self._pending[-1])
                )

    def end_block(self) -> None:
        if self._pending and (text := _collapse_whitespace("".join(self._pending))):
            self.page.owners.append(self._stack[-1].owner)
            self.page.texts.append(text)
        self._pending.clear()

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in FLOW_TAGS or tag in LAYOUT_TAGS
        if is_block or tag == "hr":
            self.end_block()
            self.close("p")
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0) for tags in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag == "br":
            self._break_line()
        if tag in VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return

        _, owner, is_hidden, is_link = self._stack[-1]
        has_relevant_attribute = attributes and _RELEVANT_ATTRIBUTE.search(attributes)
        style, role = (
            _get_style_and_role(tag, attributes)
            if has_relevant_attribute
            else ("", _ROLE_BY_TAG.get(tag, Role.PLAIN))
        )
        if is_block:
            for column, value in zip(self.page, (owner, tag, style, role, 0, 0)):
                column.append(value)
            owner = len(self.page.tags) - 1
        elif role >= Role.NAMED_FURNITURE and role >= self._least_hidden_role(owner):
            is_hidden = True
        elif tag == "a" and "href" in attributes.lower():
            is_link = True
            self.page.links[owner] += 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, owner, is_hidden, is_link))

    def close(self, tag: str) -> None:
        if depth := self._depth(tag):
            self._close_from(depth)

    def _least_hidden_role(self, owner: int) -> Role:
        """Return the minimum role at which an inline element is hidden.

        Inline elements are not added to the tree, so in running text only unambiguous names may hide them.
        """
        if self._depth("pre") or self._depth("code"):
            return Role.FURNITURE
        return (
            Role.INTRUDER
            if self.page.tags[owner] in FLOW_TAGS | {"td"}
            else Role.NAMED_FURNITURE
        )

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and two consecutive ones as the end of a text block."""
        if (
            next(
                (
                    text
                    for text in reversed(self._pending)
                    if text == _LINE_BREAK or text.strip()
                ),
                "",
            )
            == _LINE_BREAK
        ):
            self.end_block()
        self.add_text(_LINE_BREAK)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        if self._stack[-1].owner != self._stack[depth - 1].owner:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _collapse_whitespace(text: str) -> str:
    # Fast path: space is the only printable whitespace character, so most blocks can skip the split and join.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _get_style_and_role(tag: str, attributes: str) -> tuple[str, Role]:
    """Return an element's style and role."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    class_tokens = list(map(_tokenize_name, attrs.get("class", "").split()))
    id_tokens = _tokenize_name(attrs.get("id", ""))
    tokens = id_tokens.union(*class_tokens)
    name_role = max(
        [_classify_name(id_tokens, anchor_of=tag), *map(_classify_name, class_tokens)]
    )
    aria_role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))

    if tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ROLES or is_hidden:
        role = Role.FURNITURE
    elif tag == "main" or aria_role == "main":
        role = Role.MAIN
    elif tag == "form":
        role = Role.INTRUDER
    elif name_role > Role.SUSPECT:
        role = name_role
    elif tag == "article" or aria_role == "article":
        role = Role.ARTICLE
    elif (tag == "header" or "header" in tokens) and tokens.isdisjoint(
        {"article", "entry", "post", "story"}
    ):
        role = Role.HEADER
    else:
        role = name_role
    return (
        f"{' '.join(sorted(attrs.get('class', '').split()))}#{attrs.get('id', '')}".removesuffix(
            "#"
        ),
        role,
    )


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> frozenset[str]:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return frozenset(words if QUALIFIER_WORDS.isdisjoint(words[:-1]) else ())


def _classify_name(words: frozenset[str], anchor_of: str = "") -> Role:
    """Classify a class name, or the id of an element with the tag ``anchor_of``. Heading and section ids often name a topic."""
    if words.isdisjoint(BOILERPLATE_WORDS):
        return Role.PLAIN
    is_unambiguous = words - BOILERPLATE_WORDS <= LAYOUT_WORDS
    is_ad_or_comment = not words.isdisjoint(NON_CONTENT_WORDS)
    if is_unambiguous and is_ad_or_comment:
        return Role.INTRUDER
    if anchor_of in HEADING_TAGS or not (
        is_unambiguous or (is_ad_or_comment and anchor_of != "section")
    ):
        return Role.SUSPECT
    return Role.NAMED_FURNITURE


_ROLE_BY_TAG = {
    tag: _get_style_and_role(tag, "")[1] for tag in LAYOUT_TAGS | BOILERPLATE_TAGS
}
