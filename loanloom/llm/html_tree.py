"""Parse an HTML page into a tree of its visible content, inferring omitted optional tags."""

import re
from collections import Counter
from dataclasses import dataclass, field

from loanloom.llm.html_styles import StyleSheets
from loanloom.llm.html_tokens import Tag, tokens

# Deeper elements become siblings, as in browsers, which keeps recursion and indentation bounded.
MAX_DEPTH = 100

# Element categories from the parsing and rendering sections of the HTML standard.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"dir", "menu", "ol", "ul"}
CELLS = {"td", "th"}
ROW_GROUPS = {"tbody", "tfoot", "thead"}
PREFORMATTED = {"listing", "plaintext", "pre", "textarea", "xmp"}
_TABLE_PARTS = {"caption", "tr"} | CELLS | ROW_GROUPS
BLOCKS = HEADINGS | LISTS | _TABLE_PARTS | PREFORMATTED
BLOCKS |= set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li main nav option p search section summary table".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
_FOREIGN_TAGS = {"math", "svg"}

# Scope boundaries: an explicit or implied end tag does not close elements outside these.
_SCOPES = {"caption", "object", "table", "template"} | CELLS
_TABLE_SCOPES = {"table", "template"}

# Maps a start tag to the open elements it implicitly closes and the boundaries of that search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS),
    "li": ({"li"}, LISTS | _SCOPES),
    "option": ({"option"}, {"select"} | _SCOPES),
    "tr": ({"caption", "tr"}, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"} | _SCOPES)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"} | _SCOPES)),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS)),
    **dict.fromkeys(CELLS, ({"caption"} | CELLS, _TABLE_SCOPES)),
    **dict.fromkeys(
        ROW_GROUPS | {"caption"}, ({"caption"} | ROW_GROUPS, _TABLE_SCOPES)
    ),
}

_DECLARATION = re.compile(r"(?:^|;)\s*([a-z-]+)\s*:\s*([a-z-]+)")


@dataclass
class Element:
    """An HTML element. `style` holds its inherited, stylesheet and inline CSS keyword values."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def _is_rendered(element: Element, parent: Element) -> bool:
    return not (
        element.tag in _NON_RENDERED_TAGS
        or element.style.get(
            "display", "none" if "hidden" in element.attributes else ""
        )
        == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
        or (_is_collapsed(parent) and element.tag != "summary")
    )


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


class _TreeBuilder:
    """Builds the tree. Non-rendered elements are opened and closed as usual but never attached."""

    def __init__(self, stylesheets: StyleSheets) -> None:
        self.root = Element("body")
        self._sheets = stylesheets
        self._open = [self.root]
        self._open_tags = Counter()

    def add(self, token: Tag | str) -> None:
        if isinstance(token, str):
            self._add_text(token)
        elif token.is_end:
            self._end(token.name)
        else:
            self._start(token.name, token.attributes)
            if token.is_self_closing and self._may_close_itself(token.name):
                self._end(token.name)

    def _may_close_itself(self, tag: str) -> bool:
        return tag not in _VOID_TAGS and (
            tag in _NON_RENDERED_TAGS or any(map(self._open_tags.get, _FOREIGN_TAGS))
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _close(self, tags: set[str], boundaries: set[str]) -> None:
        """Close the innermost element in `tags` and its descendants, stopping at any boundary."""
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in reversed(range(1, len(self._open))):
            if self._open[depth].tag in tags:
                return self._close_from(depth)
            if self._open[depth].tag in boundaries:
                return

    def _insert(self, tag: str, attributes: dict[str, str]) -> None:
        if len(self._open) > MAX_DEPTH and _is_rendered(*self._open[:-3:-1]):
            self._close_from(len(self._open) - 1)
        parent = self._open[-1]
        style = {
            k: v for k, v in parent.style.items() if k in ("visibility", "white-space")
        }
        if tag in PREFORMATTED:
            style["white-space"] = "pre"
        style.update(self._sheets.style_of(tag, attributes))
        style.update(_DECLARATION.findall(attributes.get("style", "").lower()))

        element = Element(tag, attributes, style)
        if _is_rendered(element, parent):
            parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        # Elements that belong in the head are never rendered, so these wrapper tags can be ignored.
        if tag in ("body", "colgroup", "head", "html"):
            return
        if tag in _TABLE_PARTS and not self._open_tags["table"]:
            return
        if tag in BLOCKS and tag not in ("option", "textarea"):
            self._close({"p"}, _SCOPES)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _TABLE_PARTS:
            self._open_table_parents(tag)
        self._insert(tag, attributes)

    def _open_table_parents(self, tag: str) -> None:
        """Close misplaced elements inside a table, and insert any missing `tbody` and `tr`."""
        while self._open[-1].tag not in {"tr"} | ROW_GROUPS | _TABLE_SCOPES:
            self._close_from(len(self._open) - 1)
        if self._open[-1].tag == "table" and tag in {"tr"} | CELLS:
            self._insert("tbody", {})
        if self._open[-1].tag in ROW_GROUPS and tag in CELLS:
            self._insert("tr", {})

    def _end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._open_tags["p"]):
            self._insert(tag, {})
        if tag in _NON_RENDERED_TAGS:
            self._close({tag}, set())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPES)
        else:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPES)

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.style.get("visibility") not in (
            "collapse",
            "hidden",
        ) and not _is_collapsed(parent):
            strip_newline = parent.tag in PREFORMATTED and not parent.children
            parent.children.append(text.removeprefix("\n") if strip_newline else text)


def parse_visible_tree(html: str) -> Element:
    """Parse any string as a browser would and return the tree of its visible content."""
    page_tokens = list(
        tokens(re.sub("\r\n?", "\n", html.removeprefix("\ufeff")).replace("\0", ""))
    )
    builder = _TreeBuilder(StyleSheets(page_tokens))
    for token in page_tokens:
        builder.add(token)
    return builder.root
