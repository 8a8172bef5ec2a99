"""Extraction of a page's visible text as one line per block, classified by its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg "
    "template video".split()
)
PAGE_TAGS = frozenset({"html", "body", "main"})
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Words in a class, id or role that indicate boilerplate, and those that only describe a layout.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
LAYOUT_WORDS = frozenset({"and", "category", "has", "no", "tag", "with", "without"})
ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)|article|main"
)

FURNITURE, ARTICLE, PROSE, LINK, FORM = (1 << bit for bit in range(5))

_TOKEN_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    ) | (?P<text>.[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A line of text. `vouched` is true for prose (e.g. paragraphs, headings) inside an article."""

    text: str
    vouched: bool


def extract_content_lines(html: str | None) -> list[Line]:
    """Return the lines that may be main text, based on markup alone.

    Hidden and boilerplate elements are always dropped. If the page marks up an article, everything
    outside it is dropped too. Otherwise, lines that are mostly links are dropped, as are forms
    unless they contain most of the page's text.
    """
    lines = list(_iter_visible_lines(html or ""))
    if any(state & ARTICLE for _, state in lines):
        article_lines = [
            (text, state)
            for text, state in lines
            if state & (ARTICLE | FORM) == ARTICLE
        ]
        return [Line(text, bool(state & PROSE)) for text, state in article_lines]
    form_score = sum(len(text) if state & FORM else -len(text) for text, state in lines)
    excluded_flags = LINK if form_score > 0 else LINK | FORM
    return [Line(text, False) for text, state in lines if not state & excluded_flags]


def _iter_visible_lines(html: str) -> Iterator[tuple[str, int]]:
    """Yield (text, state) per line in one pass, tolerating unclosed and stray tags as browsers do."""
    stack, open_tags, state = [], Counter(), 0
    fragments, line_state, link_score = [], 0, 0
    for _, slash, tag, attributes, text in [
        *_TOKEN_PATTERN.findall(html),
        ("", "", "br", "", ""),
    ]:
        if text and not state & FURNITURE:
            fragments.append(text)
            line_state |= state
            link_score += len(text.strip()) * (1 if state & LINK else -4)
        if not tag:
            continue
        tag = tag.lower()
        if fragments and tag in BLOCK_TAGS:
            if line := " ".join("".join(map(unescape, fragments)).split()):
                yield line, line_state & ~LINK | (LINK if link_score > 0 else 0)
            fragments, line_state, link_score = [], 0, 0
        if slash:
            depth = open_tags[tag]
            while depth and open_tags[tag] == depth:
                closed_tag, state = stack.pop()
                open_tags[closed_tag] -= 1
        elif tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            while stack and _implicitly_closes(tag, stack[-1][0]):
                closed_tag, state = stack.pop()
                open_tags[closed_tag] -= 1
            stack.append((tag, state))
            open_tags[tag] += 1
            state = _get_element_state(tag, attributes, state)


def _implicitly_closes(start_tag: str, open_tag: str) -> bool:
    return (
        start_tag in BLOCK_TAGS
        if open_tag == "p"
        else open_tag in IMPLICITLY_CLOSED_BY.get(start_tag, ())
    )


@lru_cache(maxsize=1024)
def _get_element_state(tag: str, attributes: str, state: int) -> int:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = re.sub("(?<=[a-z])(?=[A-Z])", "-", labels).lower().split()
    word_sets = [set(re.findall("[a-z]+", name)) for name in names]
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    has_boilerplate_name = any(
        words & BOILERPLATE_WORDS and not words & LAYOUT_WORDS for words in word_sets
    )
    is_page_header = not state & ARTICLE and (tag == "header" or "header" in names)
    if (
        is_hidden
        or is_page_header
        or tag in BOILERPLATE_TAGS
        or (has_boilerplate_name and tag not in PAGE_TAGS)
    ):
        return state | FURNITURE
    if tag in ("article", "main") or any(map(ARTICLE_NAME_PATTERN.fullmatch, names)):
        return state & ~(PROSE | FORM) | ARTICLE
    if tag in PROSE_TAGS:
        return state | PROSE
    return state | {"a": LINK if "href" in attrs else 0, "form": FORM}.get(tag, 0)
