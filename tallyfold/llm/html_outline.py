"""A lenient, linear-time HTML parser that splits a page into block elements and text blocks."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?
      | (?P<text><?[^<]*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Numeric references this long are not valid code points, and Python refuses to convert very long digit strings.
OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,}")

VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Prose elements vary in number, so siblings with the same label share a tree node; other blocks are keyed by position.
PROSE_TAGS = HEADING_TAGS | set("p ul ol li dl dt dd blockquote pre".split())
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside caption center details dialog div fieldset figcaption figure footer form header hr main "
    "menu nav section summary table td th tr".split()
)
# For each element with an optional end tag, the start tags that implicitly close it.
CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, and keywords in an id, class or role, that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer header label menu nav select svg".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Words ignored when matching boilerplate names, as in "ad-slot". Any other word ("share-price") makes it only suspect.
LAYOUT_WORDS = set(
    "area articles bar block body bottom box buttons container content form global icons inner item items layout left "
    "link links list main page panel post posts primary right section signup site slot thread top unit user wrap "
    "wrapper".split()
)
CONTENT_NAMES = set("article content entry main post story".split())
# A reader comment's byline (author or date) is a short first block that contains these tags or matches this pattern.
BYLINE_TAGS, BYLINE_CHARS = {"cite", "time"}, 80
BYLINE_PATTERN = re.compile(r"\b(?:ago|says|wrote)\b|\d[./-]\d\d?[./-]\d\d")
# Modifier classes describe an element's features or topic rather than its role.
MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)-\S*")


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element.

    ``node`` is shared by elements at the same layout position across pages. ``is_furniture`` flags boilerplate.
    """

    tag: str
    node: int
    parent: "Element | None" = None
    is_prose: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    in_article: bool = False
    child_labels: Counter = field(default_factory=Counter)
    link_chars: int = 0


def parse_outline(page: str | None) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Parse a page into its elements, parents first, and its non-empty ``(element, text)`` blocks in document order.

    Inline markup is only counted in its block's ``child_labels``. Text in inline boilerplate, such as a button, is
    dropped.
    """
    elements = [Element("", 0)]
    stack, open_tags, blocks, parts, in_link = elements[:], Counter(), [], None, False
    for _, closing, tag, attributes, text in MARKUP.findall(page or ""):
        current, tag = stack[-1], tag.lower()
        if (text or tag == "br") and (
            current.tag in BLOCK_TAGS or current.parent is None
        ):
            if parts is None:
                blocks.append((current, parts := []))
            parts.append(html.unescape(OVERLONG_NUMBER.sub("&#0", text)) or " ")
            current.link_chars += in_link and len(parts[-1].strip())
        if not tag:
            continue
        if tag == "a" or (closing and tag in BLOCK_TAGS):
            in_link = not closing
        if tag in BLOCK_TAGS:
            parts = None
        if closing:
            while open_tags[tag] and (closed_tag := stack.pop().tag):
                open_tags[closed_tag] -= 1
                if closed_tag == tag:
                    break
            continue
        while tag in CLOSED_BY.get(stack[-1].tag, ()):
            open_tags[stack.pop().tag] -= 1
        element = _add_child(stack[-1], tag, attributes)
        if (
            element
            and tag not in VOID_TAGS
            and (tag in BLOCK_TAGS or not attributes.endswith("/"))
        ):
            elements.append(element)
            stack.append(element)
            open_tags[tag] += 1
    blocks = [
        (owner, text)
        for owner, parts in blocks
        if (text := " ".join("".join(parts).split()))
    ]
    _mark_comments(elements, blocks)
    return elements, blocks


def digest(text: str) -> int:
    """Return a hash that fits a Spark bigint and is stable across processes."""
    return xxh3_64_intdigest(text.encode()) >> 1


def _add_child(parent: Element, tag: str, raw_attrs: str) -> Element | None:
    """Record a start tag in its parent's ``child_labels`` and return its element, or None for plain inline markup."""
    attrs = {
        name: value.strip("\"'") for name, value in ATTRIBUTE.findall(raw_attrs.lower())
    }
    names = _tokenize_names(tag, attrs) if attrs and parent.tag != "pre" else []
    label = ".".join([tag, *(word for name in names for word in name)])
    parent.child_labels[label] += 1
    is_boilerplate = _is_boilerplate(tag, names, attrs, parent.in_article)
    if tag not in BLOCK_TAGS and not is_boilerplate:
        return None
    position = 0 if tag in PROSE_TAGS else parent.child_labels[label]
    is_suspect = not all(map(BOILERPLATE_WORDS.isdisjoint, names))
    in_article = (
        parent.in_article or tag in ("article", "main") or attrs.get("role") == "main"
    )
    node = digest(f"{parent.node}/{label}/{position}")
    return Element(
        tag,
        node,
        parent,
        tag in PROSE_TAGS and not is_boilerplate,
        is_boilerplate,
        is_suspect,
        in_article,
    )


def _tokenize_names(tag: str, attrs: dict[str, str]) -> list[list[str]]:
    """Split each id, class and role into words, skipping modifiers and heading ids, which only repeat the heading."""
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("id", "class", "role")
    names = MODIFIER.sub("", " ".join(attrs.get(name, "") for name in name_attrs))
    return [re.findall("[a-z]+", name) for name in names.split()]


def _is_boilerplate(
    tag: str, names: list[list[str]], attrs: dict[str, str], in_article: bool
) -> bool:
    """Return whether an element is hidden or has a boilerplate tag, id, class or role.

    Outside an article, a name in ``CONTENT_NAMES`` overrides a boilerplate name on the same element.
    """
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    keyword_sets = [words for name in names if (words := set(name) - LAYOUT_WORDS)]
    if any(words <= BOILERPLATE_WORDS for words in keyword_sets):
        return in_article or CONTENT_NAMES.isdisjoint(map("-".join, names))
    if tag == "header" or any("header" in words for words in keyword_sets):
        return not in_article
    return tag in BOILERPLATE_TAGS or tag == "form"


def _mark_comments(elements: list[Element], blocks: list[tuple[Element, str]]) -> None:
    """Mark comment threads as boilerplate, regardless of their id or class.

    A thread is two or more sibling records that each start with a byline and that come at the end of a longer text.
    """
    byline_indices = {index for index, block in enumerate(blocks) if _is_byline(*block)}
    if len(byline_indices) < 2:
        return
    first = defaultdict(lambda: len(blocks))
    last = defaultdict(int)
    records_by_parent = defaultdict(list)
    for index, (owner, _) in enumerate(blocks):
        first[owner], last[owner] = min(first[owner], index), index
    for element in reversed(elements):
        parent = element.parent
        if not element.is_furniture:
            first[parent], last[parent] = min(first[parent], first[element]), max(
                last[parent], last[element]
            )
        if (
            element.tag in ("article", "div", "li")
            and first[element] in byline_indices
            and last[element] > first[element]
        ):
            records_by_parent[parent].append(element)
    for thread in (
        siblings for siblings in records_by_parent.values() if len(siblings) > 1
    ):
        start, end = first[thread[-1]], last[thread[0]]
        start -= start > 0 and blocks[start - 1][0].tag in HEADING_TAGS
        while (
            (container := thread[0].parent)
            and first[container] >= start
            and last[container] == end
        ):
            thread = [container]
        if container and last[container] == end:
            for element in thread:
                element.is_furniture, element.is_prose = True, False


def _is_byline(element: Element, text: str) -> bool:
    if len(text) > BYLINE_CHARS or element.tag in HEADING_TAGS:
        return False
    return bool(BYLINE_PATTERN.search(text)) or any(
        label.split(".")[0] in BYLINE_TAGS for label in element.child_labels
    )
