"""Parse possibly malformed HTML into a flat sequence of tag and text tokens."""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Character references far outside the Unicode range, which may exceed Python's int parsing limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML element categories: raw text (content is not page text), void (no content), inline (does
# not end a block), and implicitly closed (by the next tag of the same type).
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript template iframe".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a p li dd dt td th tr option".split())

# Boilerplate is identified by tag and by keywords in the class, id and role attributes.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager"
    " header masthead banner footer contentinfo copyright sidebar aside complementary widget"
    " related recommended share sharing social cookie cookies consent gdpr notice alert dialog"
    " modal popup newsletter subscribe signup login search ad ads advert adverts advertisement"
    " advertising sponsor sponsored promo comment comments replies reply respond discussion".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's purpose.
_MODIFIERS = frozenset(
    "has with without no is tag category layout open closed enabled disabled".split()
)
# The id of a heading or section is usually a slug of its title, such as "social-housing".
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TITLED_TAGS = _HEADING_TAGS | {"section", "article", "p", "a"}
# Remaining block-level elements. Tags in none of these sets are normalised to "other".
_BLOCK_TAGS = frozenset(
    "html head body main div hgroup ul ol dl table thead tbody tfoot caption blockquote pre figure"
    " figcaption address center details summary fieldset label".split()
)
_KNOWN_TAGS = (
    _RAW_TEXT_TAGS
    | _VOID_TAGS
    | _INLINE_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | _BOILERPLATE_TAGS
    | _TITLED_TAGS
    | _BLOCK_TAGS
)
_LABEL_BUCKETS = 4_096
_CONTENT_NAMES = frozenset("article post entry story content main".split())

# Markup hints that an element is the main content, from weakest to strongest.
UNDECLARED, BY_NAME, AS_MAIN, AS_ARTICLE = range(4)


class Token(NamedTuple):
    """A tag, such as ``<p`` or ``</p``, or a run of ``text`` named after its containing element.

    Tokens in the same paragraph share a ``block`` number; ``depth`` counts the open elements. For
    text tokens, ``label`` is a hash of the nearest enclosing class or id, and ``named`` is the
    offset of the nearest ancestor with a boilerplate class, id or role, or 0 if there is none.
    """

    name: str
    text: str
    words: int
    block: int
    depth: int
    declared: int
    label: int = 0
    named: int = 0

    @property
    def prose(self) -> int:
        """The word count, or 0 for link text."""
        return 0 if self.name == "a" else self.words


class _Element(NamedTuple):
    tag: str
    holder: str
    declared: int
    furniture: str | None
    label: int = 0
    named: int = 0
    is_code: bool = False


def _extract_name_parts(tag: str, attrs: dict[str, str]) -> set[str]:
    """Extract keywords from an element's class, id and role, skipping modifiers and title slugs."""
    names = set()
    for attribute in ("class", "id", "role"):
        for label in attrs.get(attribute, "").split():
            parts = {part.lower() for part in _NAME_PART.findall(label)}
            is_title = (
                tag in _HEADING_TAGS
                or tag in _TITLED_TAGS
                and not parts <= _BOILERPLATE_NAMES
            )
            names |= (
                set() if parts & _MODIFIERS or attribute == "id" and is_title else parts
            )
    return names


def _open_element(
    tag: str, raw_attrs: str, parent: _Element, position: int
) -> _Element:
    """Classify a newly opened element from its own markup and its ancestors' state."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    # Classes inside code blocks are only used for syntax highlighting.
    is_code = parent.is_code or tag in ("pre", "code")
    names = (
        _extract_name_parts(tag, attrs)
        if attrs and not is_code and tag not in ("html", "body")
        else set()
    )

    content_hint = UNDECLARED
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        content_hint = AS_ARTICLE
    elif tag == "main" or attrs.get("role") == "main":
        content_hint = AS_MAIN
    elif names & _CONTENT_NAMES:
        content_hint = BY_NAME

    boilerplate_types = {tag} & _BOILERPLATE_TAGS
    boilerplate_names = set() if content_hint == AS_MAIN else names & _BOILERPLATE_NAMES
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        boilerplate_types.add("hidden")
    if parent.declared == AS_ARTICLE or names & _CONTENT_NAMES - {"main"}:
        # Keep an article's own header, since it contains the headline.
        boilerplate_types = boilerplate_types - {"header"}
        boilerplate_names = boilerplate_names - {"header"}
    # Some sites wrap the whole page in a form or forget to close a menu.
    resets_boilerplate = (
        content_hint == AS_MAIN
        or parent.furniture == "form"
        and (content_hint or tag == "h1")
    )
    inherited_type = None if resets_boilerplate else parent.furniture
    container_tag = parent.holder if tag in _INLINE_TAGS else _normalise_tag(tag)
    return _Element(
        tag,
        "a" if "a" in (tag, parent.holder) else container_tag,
        max(content_hint, parent.declared),
        inherited_type or min(boilerplate_types, default=None),
        (
            1 + zlib.crc32(" ".join(sorted(names)).encode()) % _LABEL_BUCKETS
            if names
            else parent.label
        ),
        (
            position
            if boilerplate_names
            else 0 if content_hint == AS_MAIN else parent.named
        ),
        is_code,
    )


def _normalise_tag(tag: str) -> str:
    return tag if tag in _KNOWN_TAGS else "other"


def tokenize(html: str) -> list[Token]:
    """Return a page's tag and text tokens in order, excluding script and boilerplate text.

    An element with a boilerplate name such as "content-sidebar-wrap" is kept if it wraps the
    article: it has more non-link text than the rest of the page, and either a headline or the
    page's only main-content hint.
    """
    tokens = list(_scan_tokens(html))
    word_counts = Counter()
    with_headline = set()
    with_content_hint = set()
    for token in tokens:
        if token.words:
            word_counts[token.named] += token.prose
            if token.name == "h1":
                with_headline.add(token.named)
            if token.declared:
                with_content_hint.add(token.named)
    candidates = (
        with_headline
        if 0 in with_headline | with_content_hint
        else with_headline | with_content_hint
    )
    wrapper = max([0, *sorted(candidates)], key=word_counts.__getitem__)
    return [token for token in tokens if token.named in (0, wrapper)]


def _scan_tokens(html: str) -> Iterator[Token]:
    stack = [_Element("", "body", UNDECLARED, None)]
    open_tags = Counter()
    position = block = 0

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    while position < len(html):
        markup = _MARKUP.search(html, position)
        text = html[position : markup.start() if markup else None]
        parent = stack[-1]
        if text and not parent.furniture:
            text = unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
            inherited_fields = parent.declared, parent.label, parent.named
            yield Token(
                parent.holder,
                text,
                len(text.split()),
                block,
                len(stack),
                *inherited_fields,
            )
        position = markup.end() if markup else len(html)
        if not markup or not markup[2]:
            continue

        closing, tag, raw_attrs = markup[1], markup[2].lower(), markup[3]
        if (
            closing
            or tag in _IMPLICITLY_CLOSED_TAGS
            and (parent.tag == tag or tag == parent.holder == "p")
        ):
            close_element(tag)
        block += tag not in _INLINE_TAGS
        yield Token(
            f"<{closing}{_normalise_tag(tag)}",
            "",
            0,
            block,
            len(stack),
            stack[-1].declared,
        )
        if closing or tag in _VOID_TAGS or tag == "svg" and raw_attrs.endswith("/"):
            continue
        if tag in _RAW_TEXT_TAGS:
            end = re.compile(rf"</{tag}\b|\Z", re.IGNORECASE).search(html, position)
            position = position if raw_attrs.endswith("/") else end.start()
        else:
            stack.append(_open_element(tag, raw_attrs, stack[-1], position))
            open_tags[tag] += 1


def is_inline(tag_token: str) -> bool:
    return tag_token.lstrip("</") in _INLINE_TAGS
