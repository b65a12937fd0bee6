"""Extract the visible text of web pages, formatted as in a text browser.

Block elements start a new line and paragraphs are separated by a blank line. List items get bullets
or numbers with a hanging indent, table cells are aligned in columns, and preformatted text keeps its
whitespace. All visible text is included, even navigation and footers.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.functions.values import named
from offblock.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    PARAGRAPH_TAGS,
    ROW_GROUPS,
    SVG_TEXT_TAGS,
    Element,
    parse_html,
)
from offblock.llm.workers import make_chunked_udf

PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
LIST_TAGS = frozenset({"menu", "ol", "ul"})
INDENTED_TAGS = frozenset({"blockquote", "dd"})
COLUMN_GAP = "  "

# Upper bounds on colspan and rowspan from the HTML standard.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534

MAX_GROWTH_FACTOR = 64
MIN_PAGE_CHARS = 2**16

_INTEGER_PATTERN = re.compile(r"\s*+([-+]?)0*([0-9]{1,18})")
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]+")
_VISIBILITY_VALUES = {
    "visible": True,
    "initial": True,
    "hidden": False,
    "collapse": False,
}
_STYLE_CHANGING_TAGS = (
    PREFORMATTED_TAGS | SVG_TEXT_TAGS | INDENTED_TAGS | CELLS | {"li", "svg"}
)

# Rendering is trampolined: each element's generator yields the generators that render its content.
_Work = Iterator["_Work"]


def extract_text(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    max_growth: float = MAX_GROWTH_FACTOR,
) -> DataFrame:
    """Add a column with each page's full visible text, in one pass without a shuffle.

    Null, empty and fully hidden pages produce an empty string, and malformed markup is repaired rather
    than rejected. Only inline `style` attributes are applied, not style sheets. All rows are preserved,
    including duplicates, an existing `text_column` is overwritten, and empty input returns an empty
    DataFrame. See `render_page` for `max_growth`.
    """

    def render_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            (render_page(page or "", max_growth) for page in chunk.to_pylist()),
            pa.string(),
        )

    render_udf = make_chunked_udf(pages.sparkSession, render_chunk, "string", 2**18)
    return pages.withColumn(text_column, render_udf(named(html_column)))


def render_page(page: str, max_growth: float = MAX_GROWTH_FACTOR) -> str:
    """Return the visible text of one page, with no limit on nesting depth or column width.

    Padding can grow quadratically with page size, so tables and indentation share a budget of
    `max_growth * max(len(page), MIN_PAGE_CHARS)` characters. Tables that exceed the budget have their
    cells stacked vertically, and lines that exceed it are not indented; no text is lost. Pass infinity
    to disable the limit.
    """
    box = _TextBox(_LayoutBudget(max_growth * max(len(page), MIN_PAGE_CHARS)))
    stack = [_render_children(parse_html(page), box, _Style())]
    while stack:
        if child_work := next(stack[-1], None):
            stack.append(child_work)
        else:
            stack.pop()
    return "\n".join(box.finish()).strip("\n")


@dataclass
class _LayoutBudget:
    """The remaining character budget for a page's layout."""

    left: float

    def take(self, size: int) -> bool:
        if fits := size <= self.left:
            self.left -= size
        return fits


class _Style(NamedTuple):
    """Style inherited by an element's content. Inside an SVG, only text elements are rendered."""

    preformatted: bool = False
    in_item: bool = False
    visible: bool = True
    in_drawing: bool = False

    def inside(self, element: Element) -> "_Style":
        name = element.name
        if name not in _STYLE_CHANGING_TAGS and "style" not in element.attributes:
            return self
        return _Style(
            self.preformatted or name in PREFORMATTED_TAGS,
            name == "li"
            or (self.in_item and name not in INDENTED_TAGS and name not in CELLS),
            _VISIBILITY_VALUES.get(element.style("visibility"), self.visible),
            name == "svg" or (self.in_drawing and name not in SVG_TEXT_TAGS),
        )


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


class _TextBox:
    """A line buffer that tracks pending blank lines and list markers to emit before the next text."""

    def __init__(self, budget: _LayoutBudget):
        self.room = budget
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.markers: list[str] = []
        self.owes_blank = False
        self.indent = self.item_top = 0

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.parts.append(line)
                self.end_line(even_if_empty=True)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            if not self.parts or self.parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def end_line(self, even_if_empty: bool = False, then_blank: bool = False) -> None:
        line, self.parts = "".join(self.parts).replace("\xa0", " ").rstrip(" "), []
        if line or (
            even_if_empty and len(self.lines) > self.item_top and not self.owes_blank
        ):
            self.add([line])
        self.owes_blank |= then_blank and len(self.lines) > self.item_top

    def add(self, lines: list[str]) -> None:
        for line in lines:
            if self.owes_blank and self.lines[-1]:
                self.lines.append("")
            if line and self.indent:
                markers, self.markers = "".join(self.markers), []
                line = (
                    markers.rjust(self.indent)
                    if self.room.take(self.indent)
                    else markers
                ) + line
            self.lines.append(line)
            self.owes_blank = False

    def hang(self, marker: str, content: _Work) -> _Work:
        """Render `content` with a hanging indent, prefixing its first line with `marker`."""
        outer_top, self.item_top = self.item_top, len(self.lines)
        self.markers.append(marker)
        self.indent += len(marker)
        yield content
        self.finish()
        del self.markers[-1:]
        self.indent, self.item_top = self.indent - len(marker), outer_top

    def finish(self) -> list[str]:
        """Flush the innermost item, or the whole box, and strip its trailing blank lines."""
        self.end_line()
        self.owes_blank &= len(self.lines) == self.item_top
        while len(self.lines) > self.item_top and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _render_children(parent: Element, box: _TextBox, inherited_style: _Style) -> _Work:
    style = inherited_style.inside(parent)
    children = parent.displayed_children()
    number, step = _list_numbering(parent, children) if parent.name == "ol" else (0, 0)
    for child in children:
        if isinstance(child, str):
            if style.visible and not style.in_drawing:
                box.write(child, style.preformatted)
        elif child.name == "br":
            box.end_line(even_if_empty=True)
        elif child.name in BLOCK_TAGS or (
            style.in_drawing and child.name in SVG_TEXT_TAGS
        ):
            is_paragraph = child.name in PARAGRAPH_TAGS and not (
                style.in_item and child.name in LIST_TAGS
            )
            box.end_line(then_blank=is_paragraph)
            if child.name == "li":
                number = _parse_int_attribute(child, "value", number)
                yield box.hang(
                    f"{number}. " if step else "* ", _render_children(child, box, style)
                )
                number += step
            elif child.name in INDENTED_TAGS:
                yield box.hang("  ", _render_children(child, box, style))
            elif child.name == "table" and box.room.take(child.end - child.start):
                yield _render_table(child, box, style.inside(child))
            else:
                yield _render_children(child, box, style)
            box.end_line(then_blank=is_paragraph)
        else:
            yield _render_children(child, box, style)


def _list_numbering(
    ordered_list: Element, children: list[Element | str]
) -> tuple[int, int]:
    """Return the start number and step of an ordered list."""
    if "reversed" not in ordered_list.attributes:
        return _parse_int_attribute(ordered_list, "start", 1), 1
    n_items = sum(
        not isinstance(child, str) and child.name == "li" for child in children
    )
    return _parse_int_attribute(ordered_list, "start", n_items), -1


def _render_table(table: Element, box: _TextBox, style: _Style) -> _Work:
    """Render the caption and any other non-cell content, then the rows with their columns aligned."""
    non_cell_content, rows = Element("div"), []
    for group, row_style, cells in _iter_table_rows(
        table, table, style, non_cell_content
    ):
        cell_boxes = [_TextBox(box.room) for _ in cells]
        for cell, cell_box in zip(cells, cell_boxes):
            yield _render_children(cell, cell_box, row_style)
        rows.append(
            (
                group,
                [
                    (cell, cell_box.finish())
                    for cell, cell_box in zip(cells, cell_boxes)
                ],
            )
        )
    yield box.hang("", _render_children(non_cell_content, box, style))
    aligned_lines = _align_grid(_build_grid(rows, box.room), box.room)
    box.add(
        aligned_lines
        or [line for _, cells in rows for _, lines in cells for line in lines]
    )


def _iter_table_rows(
    parent: Element, group: Element, style: _Style, non_cell_content: Element
) -> Iterator[tuple[Element, _Style, list[Element]]]:
    """Yield each row's group, style and cells.

    Cells outside a `tr` form an implicit row. All other nodes are appended to `non_cell_content`.
    """
    cells = []
    for child in parent.displayed_children():
        name = None if isinstance(child, str) else child.name
        if name in CELLS:
            cells.append(child)
        elif name == "tr" or name in ROW_GROUPS:
            if cells:
                yield group, style, cells
            yield from _iter_table_rows(
                child,
                group if name == "tr" else child,
                style.inside(child),
                non_cell_content,
            )
            cells = []
        else:
            non_cell_content.children.append(child)
    if cells or parent.name == "tr":
        yield group, style, cells


def _build_grid(
    rows: list[tuple[Element, list[tuple[Element, list[str]]]]], budget: _LayoutBudget
) -> list[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by rowspans. Return `[]` if over budget."""
    grid, spans = [], []
    for row_number, (group, cells) in enumerate(rows):
        spans = (
            [span for span in spans if span[2] >= row_number]
            if group is rows[row_number - 1][0]
            else []
        )
        if not budget.take(len(spans)):
            return []
        pending_spans = sorted(spans, reverse=True)
        column = 0
        grid.append([])
        for cell, lines in cells:
            while pending_spans and pending_spans[-1][0] <= column:
                column = max(column, pending_spans.pop()[1])
            end = column + min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLSPAN
            )
            if (
                n_rows := min(_parse_int_attribute(cell, "rowspan", 1), MAX_ROWSPAN)
                or math.inf
            ) > 1:
                spans.append((column, end, row_number + n_rows - 1))
            grid[-1].append(_Cell(column, end, lines))
            column = end
    return grid


def _align_grid(grid: list[list[_Cell]], budget: _LayoutBudget) -> list[str]:
    """Return the grid's lines, padded to align the columns, or `[]` if they would exceed the budget."""
    offsets, max_offset = {0: 0}, 0
    for start, end, lines in sorted(
        (cell for cells in grid for cell in cells), key=lambda cell: cell.end_column
    ):
        offsets[end] = max_offset = max(
            max_offset,
            offsets[start]
            + max(map(_display_width, lines), default=0)
            + len(COLUMN_GAP),
        )

    positioned_lines: list[list[tuple[int, str]]] = []
    for cells in grid:
        row_lines = [
            [] for _ in range(max((len(cell.lines) for cell in cells), default=0))
        ]
        for start, _, lines in cells:
            for texts, text in zip(row_lines, lines):
                if text:
                    texts.append((offsets[start], text))
        positioned_lines += row_lines
    if not budget.take(
        sum(texts[-1][0] + len(texts[-1][1]) for texts in positioned_lines if texts)
    ):
        return []
    return list(map(_pad_line, positioned_lines))


def _pad_line(texts: list[tuple[int, str]]) -> str:
    parts, line_width = [], 0
    for offset, text in texts:
        parts += " " * (offset - line_width), text
        line_width = offset + _display_width(text)
    return "".join(parts)


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if text.isascii():
        return len(text)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1] + match[2]) if match else default
