"""Heuristics for classifying page text from HTML tags and common class names."""

from __future__ import annotations

import re

# Element roles. A header is boilerplate unless it is nested inside content.
HEADER = -2
BOILERPLATE = -1
NEUTRAL = 0
CONTENT = 1

# Tags grouped by browser handling: raw text, void (no end tag), block-level and non-prose.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps elements with an optional end tag to the start tags that close them. Any block closes a `p`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_TAG_ROLES = {
    **dict.fromkeys(["article", "main"], CONTENT),
    **dict.fromkeys(
        ["aside", "dialog", "footer", "form", "menu", "nav", "search"], BOILERPLATE
    ),
    "header": HEADER,
}

# Words that sites commonly use in an element's class, id or role.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright
    disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popular popup promo promotion recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar topnav trending widget widgets""".split()
)
_HEADER_WORDS = frozenset("head header".split())
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

# Common phrases in legal and consent notices.
_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)"
    r"|our newsletter|^advertisement|^sponsored",
    re.IGNORECASE,
)
_MAX_NOTICE_CHARS = 300

# Headings of the sections that follow an article.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|responses|commentaires|comentarios|kommentare)"
    r"[\W\d]*|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)

SENTENCE_ENDS = '.!?…。！？"”'

_ROLE_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_IGNORED_CLASS_NAMES = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]+"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_FLAG = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)


def get_element_role(tag: str, attributes: str) -> int:
    """Infer an element's role from its own tag, class, id and ARIA role."""
    tag_role = _TAG_ROLES.get(tag, NEUTRAL)
    if tag_role < NEUTRAL or tag == "body" or not attributes and "-" not in tag:
        return tag_role
    names = _IGNORED_CLASS_NAMES.sub(
        "", " ".join([tag, *_ROLE_ATTRIBUTES.findall(attributes)])
    )
    words = {word.lower() for word in _NAME_PART.findall(names)}
    if words & _BOILERPLATE_WORDS:
        return BOILERPLATE
    if words & _HEADER_WORDS and not words & (_CONTENT_WORDS - {"main", "content"}):
        return HEADER
    return CONTENT if words & _CONTENT_WORDS else NEUTRAL


def is_hidden(tag: str, attributes: str) -> bool:
    """Return whether the element is hidden or does not render as prose."""
    if tag in _SKIPPED_TAGS or _HIDDEN_STYLE.search(attributes):
        return True
    return bool(attributes and _HIDDEN_FLAG.search(_QUOTED.sub("", attributes)))


def is_implicitly_closed_by(open_tag: str, block_tag: str) -> bool:
    """Return whether opening `block_tag` implicitly closes `open_tag`."""
    return open_tag == "p" or block_tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())


def is_legal_notice(text: str) -> bool:
    """Return whether `text` is short and contains a legal or consent notice phrase."""
    return len(text) <= _MAX_NOTICE_CHARS and bool(_NOTICE.search(text))


def is_appendix_heading(text: str) -> bool:
    """Return whether `text` is a typical heading for a comments or related-articles section."""
    return bool(_APPENDIX_HEADING.fullmatch(text))
