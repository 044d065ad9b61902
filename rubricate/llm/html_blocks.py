"""Parse HTML into visible text blocks and a tag layout, and locate the main content.

No visible text is removed here. Markup hints are only recorded, to cover boilerplate that
cross-page repetition cannot detect: a standalone page, reader comments or a one-off ad.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Placeholder for a text block in a page's layout.
SLOT = "#"

# HTML elements grouped by their effect on text extraction, following the HTML standard.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE = frozenset(
    """a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark
    nobr q ruby s samp select small span strike strong sub sup svg time tt u var wbr""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset("blockquote figcaption p pre".split())
_WITHIN_TEXT = _PROSE | frozenset("dd dl dt figure li ol section ul".split())
_WITHOUT_TEXT = frozenset(
    "audio button canvas object select svg template video".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_FURNITURE_TAGS = frozenset("aside dialog footer menu nav".split())
_FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Common class and id keywords for reader comments, other boilerplate and generic layout elements.
_COMMENT_NAMES = frozenset("comment comments replies reply".split())
_FURNITURE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie
    cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_LAYOUT_NAMES = frozenset(
    """area articles bar block body bottom box buttons container form header icons inner item items
    left links list main page panel post posts primary reader right secondary section site slot
    stories thread top unit user wrap wrapper""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Character references far outside the Unicode range, which may exceed Python's int parsing limit.
_ENDLESS_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Upper bound on the length of a one-line ad or notice, in characters.
_LINE = 200

# Element categories inferred from markup. _FURNITURE is boilerplate, and _SUSPECT is treated as
# boilerplate unless it contains the article.
_PLAIN, _MAIN, _ARTICLE, _HEADER, _SUSPECT, _FURNITURE, _HIDDEN = range(7)


class Page(NamedTuple):
    """A parsed page, stored as parallel lists of blocks and of elements. Element 0 is the root.

    Each block has its text, its count of non-link characters and its enclosing element in
    ``owners``. Each element has its tag, its parent and its category in ``claims``. ``layout``
    lists the block-level tags, with a ``SLOT`` placeholder for each block.
    """

    texts: list[str]
    unlinked: list[int]
    owners: list[int]
    tags: list[str]
    parents: list[int]
    claims: list[int]
    layout: list[str]

    def within(self, elements: Iterable[int]) -> list[bool]:
        """Return a mask of the blocks contained in any of the given elements."""
        is_inside = [False] * len(self.parents)
        for element in elements:
            is_inside[element] = True
        for element, parent in enumerate(self.parents):
            is_inside[element] |= is_inside[parent]
        return [is_inside[owner] for owner in self.owners]

    def totals(self, values: Iterable[int]) -> list[int]:
        """Sum per-block values over each element's subtree."""
        totals = [0] * len(self.parents)
        for owner, value in zip(self.owners, values):
            totals[owner] += value
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals

    def claiming(self, *categories: int) -> list[int]:
        """Return the indices of the elements in any of the given categories."""
        return [
            element
            for element, category in enumerate(self.claims)
            if category in categories
        ]


class Roles(NamedTuple):
    """Per-block flags: main content (``central``), template ``slot`` and boilerplate (``marked``).

    A slot is a short, non-prose block before the title or after the article.
    """

    central: list[bool]
    slot: list[bool]
    marked: list[bool]


class PageReader:
    """Parses HTML into a ``Page``, decoding entities and collapsing whitespace.

    Malformed markup never raises: unclosed elements end with their parent and unmatched end tags
    are ignored. If ``use_markup`` is false, element categories and links are ignored.
    """

    def __init__(self, use_markup: bool = True):
        self.use_markup = use_markup
        self.describe = lru_cache(maxsize=4096)(_describe)

    def read(self, html: str) -> Page:
        self.page = Page([], [], [], ["body"], [0], [_PLAIN], [])
        self.open, self.open_names = [_Open("", 0, False, False)], Counter()
        self.parts, self.linked = [], 0
        leading_text, *tokens = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add(leading_text)
        for closing, name, attributes, text in zip(
            *(tokens[i::5] for i in range(1, 5))
        ):
            if name:
                name = name.lower()
                if self.parts and name not in _INLINE:
                    self._flush()
                if closing:
                    self._close(name)
                else:
                    self._open(name, attributes)
            if text:
                self._add(text)
        self._flush()
        return self.page

    def _add(self, text: str) -> None:
        innermost = self.open[-1]
        if not innermost.hidden:
            if "&" in text:
                text = unescape(_ENDLESS_REFERENCE.sub("\ufffd", text))
            self.parts.append(text)
            self.linked += len(text) * innermost.link

    def _flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.page.texts.append(text)
            self.page.unlinked.append(max(len(text) - self.linked, 0))
            self.page.owners.append(self.open[-1].element)
            self.page.layout.append(SLOT)
        self.parts, self.linked = [], 0

    def _close(self, name: str) -> None:
        while self.open_names[name]:
            closed_tag = self.open[-1].name
            if closed_tag not in _INLINE:
                self._flush()
                self.page.layout.append(f"</{closed_tag}>")
            self.open.pop()
            self.open_names[closed_tag] -= 1
            if closed_tag == name:
                return

    def _open(self, name: str, attributes: str) -> None:
        page, is_inline = self.page, name in _INLINE
        if not is_inline and page.tags[self.open[-1].element] == "p":
            self._close("p")
        if name in _CLOSED_BY_SIBLING and page.tags[self.open[-1].element] == name:
            self._close(name)
        if name == "br":
            self._add(" ")
        if (
            name in _VOID
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        _, element, is_hidden, in_link = self.open[-1]
        token, category = self.describe(name, attributes)
        if not is_inline:
            page.tags.append(name)
            page.parents.append(element)
            page.claims.append(category if self.use_markup else _PLAIN)
            page.layout.append(token)
            element = len(page.tags) - 1
        in_link = in_link or (name == "a" and self.use_markup)
        self.open.append(
            _Open(name, element, is_hidden or category == _HIDDEN, in_link)
        )
        self.open_names[name] += 1


class _Open(NamedTuple):
    name: str
    element: int
    hidden: bool
    link: bool


def find_roles(
    page: Page, max_slot_words: int = 30, repeated: Sequence[bool] = ()
) -> Roles:
    """Assign block roles, locating the article by its amount of non-link, non-``repeated`` text.

    An ``article`` or ``main`` element is trusted if it contains the title or a substantial share
    of the text, and everything outside it is marked as boilerplate. Otherwise the main content is
    the container with the most text plus any with at least half as much, so ties keep both. In
    that case link lists are marked as boilerplate.
    """
    tags = [page.tags[owner] for owner in page.owners]
    is_title = [tag == "h1" for tag in tags]
    boilerplate = _furniture(page, is_title)
    weights = _without(page.unlinked, boilerplate)
    articles = _declared_articles(page, weights, _without(is_title, boilerplate))
    deduped = _without(weights, repeated)
    content = page.within(
        articles or _fullest(page, deduped if any(deduped) else weights)
    )

    is_link = [
        2 * unlinked < len(text) for text, unlinked in zip(page.texts, page.unlinked)
    ]
    body = [
        i for i, is_content in enumerate(content) if is_content and not is_link[i]
    ] or [0]
    headings = [
        i for i, is_h1 in enumerate(is_title[: body[-1] + 1]) if is_h1 > boilerplate[i]
    ]
    # Treat an h1 outside the article as the site title only if the article has its own heading.
    if headings and not content[headings[-1]] and tags[body[0]] not in _HEADINGS:
        content[headings[-1]] = weights[headings[-1]] > 0
    start = min(headings[-1], body[0]) if headings else 0

    slots, marked = [], []
    for i, text in enumerate(page.texts):
        is_prose = tags[i] in _PROSE
        slots.append(
            not (
                is_prose or start <= i <= body[-1] or text.count(" ") >= max_slot_words
            )
        )
        in_body = content[i] and (is_prose or body[0] < i < body[-1])
        is_extraneous = not content[i] if articles else is_link[i] and not in_body
        marked.append(boilerplate[i] or is_extraneous)
    return Roles(
        [keep and not drop for keep, drop in zip(content, boilerplate)], slots, marked
    )


def _furniture(page: Page, is_title: list[bool]) -> list[bool]:
    """Return a mask of the blocks in boilerplate elements, exempting wrappers of the article."""
    has_main, in_article = (
        [c == target for c in page.claims] for target in (_MAIN, _ARTICLE)
    )
    for element, parent in enumerate(page.parents):
        in_article[element] |= in_article[parent] or page.claims[parent] == _MAIN
    for element in range(len(has_main) - 1, 0, -1):
        has_main[page.parents[element]] |= has_main[element]
    confirmed = [
        element for element in page.claiming(_FURNITURE) if not has_main[element]
    ]
    # A header inside an article contains its title, whereas a page-level header is boilerplate.
    headers = [element for element in page.claiming(_HEADER) if not in_article[element]]
    candidates = [
        element
        for element in page.claiming(_SUSPECT) + headers
        if not has_main[element]
    ]

    excluded = page.within(confirmed)
    weights = _without(page.unlinked, excluded)
    is_title = _without(is_title, excluded)
    if articles := _declared_articles(page, weights, is_title):
        sizes = page.totals(page.within(articles))
        return page.within(confirmed + [i for i in candidates if sizes[i] < sizes[0]])
    sizes, n_blocks = page.totals(weights), page.totals(map(bool, weights))
    is_wrapper = [
        2 * size > sizes[0] and (n > 1 or size > _LINE)
        for size, n in zip(sizes, n_blocks)
    ]
    return page.within(
        confirmed + [element for element in candidates if not is_wrapper[element]]
    )


def _declared_articles(
    page: Page, weights: list[int], is_title: list[int]
) -> list[int]:
    """Return the non-teaser article elements, or the main elements if they have far more text."""
    sizes = page.totals(weights)
    has_title = page.totals(is_title)
    non_article_size = sum(_without(weights, page.within(page.claiming(_ARTICLE))))
    max_size = max(
        [non_article_size, *(sizes[element] for element in page.claiming(_ARTICLE))]
    )
    articles = [
        i for i in page.claiming(_ARTICLE) if has_title[i] or 4 * sizes[i] > max_size
    ]
    mains = [element for element in page.claiming(_MAIN) if sizes[element]]
    article_size, main_size = (
        sum(sizes[i] for i in elements) for elements in (articles, mains)
    )
    return articles if 2 * article_size >= main_size else mains


def _fullest(page: Page, weights: list[int]) -> list[int]:
    containers, sizes = [], Counter()
    for element, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        containers.append(containers[parent] if tag in _WITHIN_TEXT else element)
    for owner, weight in zip(page.owners, weights):
        sizes[containers[owner]] += weight
    max_size = max(sizes.values(), default=0)
    return [container for container, size in sizes.items() if 2 * size >= max_size]


def _without(values: Sequence[int], excluded: Sequence[bool]) -> list[int]:
    return [0 if is_excluded else value for value, is_excluded in zip(values, excluded)]


def _describe(name: str, attributes: str) -> tuple[str, int]:
    """Return an element's layout token and category."""
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = re.sub("[0-9]+", "", attrs.get("class", "")).split()
    return f"<{'.'.join([name, *classes[:1]])}>", _claim(name, attrs, classes)


def _claim(name: str, attrs: dict[str, str], classes: list[str]) -> int:
    role = attrs.get("role")
    if name in ("html", "body"):
        return _PLAIN
    if (
        name in _WITHOUT_TEXT
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return _HIDDEN
    if "main" in (name, role):
        return _MAIN
    by_class = _furniture_words(classes)
    by_id = _furniture_words([attrs.get("id", "")])
    if (
        name in _FURNITURE_TAGS
        or role in _FURNITURE_ROLES
        or (by_class | by_id) & _COMMENT_NAMES
    ):
        return _FURNITURE
    if "article" in (name, role) or attrs.get("itemprop") == "articlebody":
        return _ARTICLE
    # Ignore the id of a section or heading, since it is an anchor named after the topic.
    keywords = by_class if name in _WITHIN_TEXT else by_class | by_id
    if "form" in (name, role) or keywords & _FURNITURE_NAMES:
        return _SUSPECT
    return _HEADER if name == "header" or "header" in keywords else _PLAIN


def _furniture_words(labels: list[str]) -> set[str]:
    """Return the words of labels made only of known keywords: ``ad-slot``, not ``related-work``."""
    word_sets = (set(re.findall("[a-z]+", label)) for label in labels)
    keywords = _COMMENT_NAMES | _FURNITURE_NAMES | _LAYOUT_NAMES
    return set().union(*(words for words in word_sets if words <= keywords))
