"""A lenient HTML parser that turns a page, even a malformed one, into nested containers and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements that group blocks, block-level elements, and elements whose content is not page text.
CONTAINER_TAGS = frozenset(
    "article aside body button center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section select table td ul".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary th tr".split()
)
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|svg|iframe|object|canvas|video|audio"
)
# Elements that have no end tag, and elements implicitly closed by the next start tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())

# Tags, and words in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies respond search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED_TAGS_PATTERN})(?=[\s>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^<>=]++|=)*+)(?:>|\Z)|<[!?][^<>]*+>""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises an error on integers with thousands of digits. Eight digits are enough to exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)
# Keep only the last path segments, so paths stay short in deeply nested pages and tolerate changes near the root.
_MAX_PATH_DEPTH = 6


@dataclass(slots=True)
class Element:
    """An HTML element, or the page root.

    Attributes:
        parent: The index of the parent element. Elements are indexed in document order.
        path: The tags and class names of the containers leading to this element. Class names containing digits
            are omitted because they tend to vary between pages.
        furniture: Whether the element's own markup identifies it as boilerplate.
    """

    tag: str
    parent: int
    path: tuple[str, ...]
    furniture: bool = False


@dataclass(slots=True)
class Page:
    """A parsed page: its `elements` and its text `runs` as (element index, text). Each block ends with a space."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", 0, ())])
    runs: list[tuple[int, str]] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse a page in one pass. An end tag also closes all open descendants; an unmatched one closes nothing."""
    page = Page()
    stack = [0]
    open_tag_counts = Counter()
    position = 0
    source = _OVERLONG_CHAR_REF.sub(r"&#\1", source)

    def close_tag(tag: str) -> None:
        while open_tag_counts[tag]:
            innermost = page.elements[stack.pop()].tag
            open_tag_counts[innermost] -= 1
            if innermost == tag:
                return

    for match in _MARKUP.finditer(source):
        if match.start() > position:
            page.runs.append(
                (stack[-1], html.unescape(source[position : match.start()]))
            )
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS or tag in CONTAINER_TAGS
        if (
            is_end_tag
            or tag == "a"
            or tag in _OPTIONAL_END_TAGS
            and page.elements[stack[-1]].tag == tag
        ):
            close_tag(tag)
        elif is_block and tag != "br":
            close_tag("p")
        if is_block:
            page.runs.append((stack[-1], " "))
        if (
            tag
            and not is_end_tag
            and tag not in _VOID_TAGS
            and (is_block or not attributes.endswith(("'/", '"/', " /")))
        ):
            # Classes inside code blocks are for syntax highlighting, so "comment" there is not a user comment.
            attributes = (
                "" if open_tag_counts["pre"] or open_tag_counts["code"] else attributes
            )
            page.elements.append(
                _build_element(
                    tag, attributes, stack[-1], page.elements[stack[-1]].path
                )
            )
            stack.append(len(page.elements) - 1)
            open_tag_counts[tag] += 1
    page.runs.append((stack[-1], html.unescape(source[position:])))
    return page


def _build_element(
    tag: str, attributes: str, parent: int, parent_path: tuple[str, ...]
) -> Element:
    is_boilerplate = tag in _BOILERPLATE_TAGS
    segment = tag
    if attributes and tag != "a":
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        identifiers = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role")
        )
        matched_words = _BOILERPLATE_WORDS.intersection(
            map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers))
        )
        matched_words -= {"header"} if tag in _BLOCK_TAGS else set()
        is_hidden = "hidden" in attr_values or _INVISIBLE_STYLE.search(
            attr_values.get("style", "")
        )
        is_boilerplate = tag not in ("html", "body", "main") and bool(
            is_boilerplate or is_hidden or matched_words
        )
        classes = {
            name
            for name in attr_values.get("class", "").split()
            if not re.search(r"\d", name)
        }
        segment = ".".join([tag, *sorted(classes)])
    return Element(
        tag,
        parent,
        (
            (*parent_path, segment)[-_MAX_PATH_DEPTH:]
            if tag in CONTAINER_TAGS
            else parent_path
        ),
        is_boilerplate,
    )
