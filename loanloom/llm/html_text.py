"""Render the visible content of HTML pages as plain text.

Block elements start a new line, and paragraphs are separated by a blank line. List items get a
marker and a hanging indent, and table cells are padded to align columns. Lines are never wrapped.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, count
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.columns import sanitize_utf8, with_arrow_columns
from loanloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_visible_tree,
)

# Longer lines overflow their column instead of widening it, which limits the padding.
MAX_COLUMN_WIDTH = 80

# Spans are ignored beyond this many columns, and alignment beyond this many characters. Otherwise a
# few bytes of markup could produce unbounded padding. Neither limit drops any text.
_MAX_SPANNED_COLUMNS = 256
_MAX_ALIGNED_WIDTH = 1024

_COLUMN_GAP = 2
_PARAGRAPH_TAGS = HEADINGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
_INDENTED_TAGS = {"blockquote", "dd"}
_GRID_CHILDREN = {"table": ROW_GROUPS, "tr": CELLS}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# Roman numerals for each digit in the thousands, hundreds, tens and ones places.
_ROMAN_DIGITS = (
    ("", "m", "mm", "mmm"),
    ("", "c", "cc", "ccc", "cd", "d", "dc", "dcc", "dccc", "cm"),
    ("", "x", "xx", "xxx", "xl", "l", "lx", "lxx", "lxxx", "xc"),
    ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"),
)


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    alignment: str | None


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    spacing_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF") for char in spacing_chars
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per the list's `type`, or else as decimal."""
    if list_type in ("A", "I"):
        return _format_list_number(number, list_type.lower()).upper()
    if list_type == "a" and number > 0:
        quotient, remainder = divmod(number - 1, len(ascii_lowercase))
        return (
            _format_list_number(quotient, list_type) if quotient else ""
        ) + ascii_lowercase[remainder]
    if list_type == "i" and 0 < number < 4000:
        return "".join(
            numerals[int(digit)]
            for numerals, digit in zip(_ROMAN_DIGITS, f"{number:04d}")
        )
    return str(number)


def _get_children(element: Element, tags: set[str]) -> list[Element]:
    return [child for child in element.children if getattr(child, "tag", None) in tags]


def _place_cells(rows: list[Element]) -> list[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by rowspans from earlier rows."""
    grid, next_free_row = [], defaultdict(int)
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in _get_children(row, CELLS):
            column = next(i for i in count(column) if next_free_row[i] <= row_index)
            span_end = min(
                column + max(_get_int_attribute(cell, "colspan", 1), 1),
                _MAX_SPANNED_COLUMNS,
            )
            end_row = row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows))
            next_free_row.update(dict.fromkeys(range(column, span_end), end_row))
            end_column = max(span_end, column + 1)
            alignment = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            grid[-1].append(
                _Cell(column, end_column, _FlowLayout(cell).lines(), alignment)
            )
            column = end_column
    return [[cell for cell in row if cell.lines] for row in grid]


def _render_table_lines(grid: list[list[_Cell]]) -> Iterable[str]:
    cells = [cell for row in grid for cell in row]
    # Each width includes the gap after the column. A spanning cell widens its last column.
    widths = [0] * max((cell.end_column for cell in cells), default=0)
    for first, end, lines, _ in sorted(
        cells, key=lambda cell: cell.end_column - cell.first_column
    ):
        required_width = min(max(map(_width, lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        widths[end - 1] += max(required_width - sum(widths[first:end]), 0)
    offsets = [0, *accumulate(widths)]

    for row in grid:
        line_parts = [
            [] for _ in range(max((len(cell.lines) for cell in row), default=0))
        ]
        line_widths = [0] * len(line_parts)
        for first, end, lines, alignment in row:
            for i, line in enumerate(lines):
                slack = max(
                    offsets[end] - offsets[first] - _COLUMN_GAP - _width(line), 0
                )
                start = offsets[first] + {"right": slack, "center": slack // 2}.get(
                    alignment, 0
                )
                min_gap = _COLUMN_GAP if line_widths[i] else 0
                padding = max(min(start, _MAX_ALIGNED_WIDTH) - line_widths[i], min_gap)
                line_parts[i] += [" " * padding, line]
                line_widths[i] += padding + _width(line)
        yield from ("".join(parts).rstrip(" ") for parts in line_parts)


class _FlowLayout:
    """Lays out an element's content as lines of text, from top to bottom."""

    def __init__(self, container: Element) -> None:
        self._lines: list[str] = []
        self._current: list[str] = []
        self._wants_gap = False
        self._in_item = container.tag == "li"
        # (next number, step, type) of the innermost list, or None if it is unordered.
        self._numbering: tuple[int, int, str] | None = None
        self._add_content(container)

    def lines(self) -> list[str]:
        self._end_line()
        text = "\n".join(self._lines).strip("\n")
        return text.split("\n") if text else []

    def _add_lines(self, lines: Iterable[str]) -> None:
        for line in lines:
            if self._wants_gap and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append(line)
            self._wants_gap = False

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self._current or even_if_empty:
            self._add_lines(["".join(self._current).rstrip(" ")])
            self._current = []

    def _add_text(self, text: str, white_space: str) -> None:
        preserve_newlines = white_space.startswith("pre")
        for i, part in enumerate(text.split("\n") if preserve_newlines else [text]):
            if i:
                self._end_line(even_if_empty=True)
            if not preserve_newlines or white_space == "pre-line":
                part = _COLLAPSIBLE_WHITESPACE.sub(" ", part)
                if not self._current or self._current[-1].endswith(" "):
                    part = part.lstrip(" ")
            if part:
                self._current.append(part)

    def _add_content(self, element: Element, skipped: set[str] = frozenset()) -> None:
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child, element.style.get("white-space", ""))
            elif child.tag == "br":
                self._end_line(even_if_empty=True)
            elif child.tag not in skipped:
                display = child.style.get(
                    "display", "block" if child.tag in BLOCKS else "inline"
                )
                is_inline = (
                    display.startswith(("inline", "contents")) and child.tag != "table"
                )
                self._add_content(child) if is_inline else self._add_block(child)

    def _add_block(self, element: Element) -> None:
        has_margin = element.tag in _PARAGRAPH_TAGS or (
            element.tag in LISTS and not self._in_item
        )
        self._end_line()
        self._wants_gap |= has_margin
        if element.tag == "table":
            self._add_table(element)
        elif element.tag in LISTS:
            self._add_list(element)
        elif element.tag == "li":
            self._add_indented(element, self._next_marker(element))
        elif element.tag in _INDENTED_TAGS:
            self._add_indented(element, "  ")
        else:
            self._add_content(element)
        self._end_line()
        self._wants_gap |= has_margin

    def _add_indented(self, element: Element, marker: str) -> None:
        lines = _FlowLayout(element).lines()
        indent = " " * len(marker)
        self._add_lines(
            line and (indent if i else marker) + line for i, line in enumerate(lines)
        )

    def _add_list(self, element: Element) -> None:
        outer_numbering, self._numbering = self._numbering, None
        if element.tag == "ol":
            is_reversed = "reversed" in element.attributes
            start = _get_int_attribute(
                element,
                "start",
                len(_get_children(element, {"li"})) if is_reversed else 1,
            )
            self._numbering = (
                start,
                -1 if is_reversed else 1,
                element.attributes.get("type", "1"),
            )
        self._add_content(element)
        self._numbering = outer_numbering

    def _next_marker(self, item: Element) -> str:
        if self._numbering is None:
            return "* "
        next_number, step, list_type = self._numbering
        number = _get_int_attribute(item, "value", next_number)
        self._numbering = number + step, step, list_type
        return f"{_format_list_number(number, list_type)}. "

    def _add_table(self, table: Element) -> None:
        groups = [
            group
            for tag in ("thead", "tbody", "tfoot")
            for group in _get_children(table, {tag})
        ]
        rows_by_group = [_get_children(group, {"tr"}) for group in groups]
        # Render the caption and any content outside the cells above the table.
        for part in (table, *groups, *(row for rows in rows_by_group for row in rows)):
            self._add_content(part, skipped=_GRID_CHILDREN.get(part.tag, {"tr"}))
        self._end_line()
        self._add_lines(
            _render_table_lines(
                [row for rows in rows_by_group for row in _place_cells(rows)]
            )
        )


def render_text(html: str) -> str:
    """Return the visible text of an HTML page."""
    return "\n".join(_FlowLayout(parse_visible_tree(html)).lines())


def with_visible_text(pages_df: DataFrame) -> DataFrame:
    """Add a `text` column with the visible text of the full `html`, replacing any existing one.

    Excludes scripts, styles, the title, comments, templates, closed dialogs and details, and
    anything hidden by the `hidden` attribute, an inline style or an embedded stylesheet (see
    `html_styles`). Menus and footers are visible, so they are kept. Null input returns null, and a
    page with no visible content returns an empty string. Malformed markup is parsed as leniently as
    in a browser, in linear time. Rows, including duplicates, are rendered independently and keep
    their other columns. Does not shuffle.
    """

    def render_batch(pages: pa.Array) -> list[list[str | None]]:
        return [[html and render_text(html) for html in pages.to_pylist()]]

    return with_arrow_columns(
        pages_df, render_batch, [sanitize_utf8("html")], "text string"
    )
