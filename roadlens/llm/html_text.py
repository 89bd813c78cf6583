"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes the elements whose end tags HTML lets authors omit. The renderer
walks the tree: hidden elements are left out, blocks start new lines, paragraphs and
headings stand apart, list items get their mark or number and table cells are aligned in
columns. Nothing visible is judged or dropped. Elements may be nested to any depth: what
walks the tree yields the walks below it, and ``finished`` runs them without recursion.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Generator, Iterator
from itertools import accumulate
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object canvas audio video datalist defs desc metadata".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset("address article aside body dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main nav section summary tr caption".split())
#: A start tag closes the named open elements, up to the elements that bound the search.
IMPLIED_ENDS = (
    {t: ({"p"}, {"td", "th", "li", "div", "section", "article", "body"}) for t in BLOCKS - {"html", "body", "li", "tr", "dd", "dt", "caption"}}
    | {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
    | {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "body": ({"head"}, set())}
    | {t: ({"thead", "tbody", "tfoot"}, {"table"}) for t in ("thead", "tbody", "tfoot")}
    | {"option": ({"option"}, {"select"})}
)
#: What may stand in the head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: A wider cell does not widen its column; the cells to its right go below it.
WIDEST_COLUMN = 40
#: The largest spans of a table cell, as HTML bounds them.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


def finished(walk: Generator):
    """The result of a walk that yields other walks where it needs their results."""
    waiting, result = [walk], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    @property
    def visible(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or "hidden" in a or a.get("type") == "hidden" or _INVISIBLE_STYLE.search(a.get("style") or ""))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("html", {})]
        self.tags: Counter[str] = Counter()  # of the open elements, to look only for those that are open

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        ended, bounds = IMPLIED_ENDS.get(tag, (set(), set()))
        if any(self.tags[t] for t in ended):
            self.end(ended, bounds)
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            self.end({tag}, set())

    def end(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost open element with one of the tags, unless a bound comes first."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.tags.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in bounds:
                return

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.end({"head"}, set())

    def handle_data(self, data: str) -> None:
        if _SPACE.sub("", data):
            self.end_head()
        self.open[-1].children.append(data)


def display_width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Layout:
    """Lines of text that are filled while the tree is walked."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.gap = "", False

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        self.line += text.lstrip(" ") if not self.line or self.line.endswith(" ") else text

    def end_line(self) -> None:
        if self.line.strip():
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip())
            self.gap = False
        self.line = ""

    def block(self, lines: list[str]) -> None:
        """Add lines that are laid out already."""
        self.end_line()
        if self.gap and self.lines and lines:
            self.lines.append("")
            self.gap = False
        self.lines += lines

    def walk(self, element: Element) -> Generator:
        for child in element.children:
            if isinstance(child, str):
                self.text(child)
            elif child.visible:
                yield self.element(child)

    def element(self, element: Element) -> Generator:
        tag = element.tag
        if tag == "br":
            if self.line.strip():
                self.end_line()
            else:
                self.lines.append("")
        elif tag == "img":
            self.text(element.attributes.get("alt") or "")
        elif tag == "select":
            for option in shown_options(element):
                self.text(" ")
                yield self.walk(option)
            self.text(" ")
        elif tag == "text":  # labels of a drawing stand apart
            self.text(" ")
            yield self.walk(element)
            self.text(" ")
        elif tag not in BLOCKS:
            yield self.walk(element)
        else:
            self.end_line()
            self.gap |= tag in SPACED
            if tag == "table":
                self.block((yield table_lines(element)))
            elif tag in ("ul", "ol"):
                self.block((yield list_lines(element)))
            elif tag == "pre":
                self.block("".join(strings(element)).strip("\n").split("\n"))
            else:
                yield self.walk(element)
            self.end_line()
            self.gap |= tag in SPACED


def strings(element: Element) -> Iterator[str]:
    """The visible text below an element, as it is written."""
    ahead = element.children[::-1]
    while ahead:
        child = ahead.pop()
        if isinstance(child, str):
            yield child
        elif child.tag == "br":
            yield "\n"
        elif child.visible:
            ahead += child.children[::-1]


def shown_options(select: Element) -> list[Element]:
    """The options that a closed menu or an open list shows."""
    groups = [select, *(c for c in select.children if isinstance(c, Element) and c.tag == "optgroup" and c.visible)]
    options = [c for g in groups for c in g.children if isinstance(c, Element) and c.tag == "option" and c.visible]
    if "multiple" in select.attributes:
        return options
    return [o for o in options if "selected" in o.attributes][-1:] or options[:1]


def laid_out(element: Element) -> Generator:
    layout = Layout()
    yield layout.walk(element)
    layout.end_line()
    return layout.lines


def list_lines(element: Element) -> Generator:
    """Items with their mark or number; what belongs to an item is indented below it."""
    start = element.attributes.get("start") or ""
    number, out = int(start) if start.isdecimal() and len(start) < 10 else 1, []
    loose = Element("div", {})  # text that stands in the list but in no item
    for child in [*element.children, Element("li", {})]:
        if isinstance(child, Element) and child.tag == "li":
            out += yield laid_out(loose)
            loose.children = []
            if child.visible and (lines := (yield laid_out(child))):
                mark = f"{number}. " if element.tag == "ol" else "- "
                out += [mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])]
                number += 1
        else:
            loose.children.append(child)
    return out


def span(cell: Element, name: str, most: int) -> int:
    value = (cell.attributes.get(name) or "").strip()
    return min(max(int(value), 1), most) if value.isdecimal() and len(value) < 10 else 1


def aligned(rows: list[list[tuple[int, int, str]]]) -> Iterator[str]:
    """Lines of a table from the first column, the columns spanned and the text of each cell."""
    # Nothing stands to the right of the last cell, so it needs no room.
    cells = sorted({(n, column, min(display_width(text), WIDEST_COLUMN)) for row in rows for column, n, text in row[:-1]})
    last = max((column + n for row in rows for column, n, _ in row), default=0)
    widths = [0] * last  # with the gap after the column
    for n, column, width in cells:
        widths[column + n - 1] += max(0, width + 2 - sum(widths[column : column + n]))
    starts = [0, *accumulate(widths)]
    for row in rows:
        line, at = "", 0
        for column, _, text in row:
            if text:
                if at and at + 2 > starts[column]:
                    yield line
                    line, at = "", 0
                line += " " * (starts[column] - at) + text
                at = starts[column] + display_width(text)
        if line:
            yield line


def table_lines(table: Element) -> Generator:
    """A caption and other loose text first, then the rows with their cells in columns.

    A column is as wide as its widest cell, up to a bound. What stands to the right of a
    wider cell follows on the next line, in its own column.
    """
    rows: list[list[tuple[int, int, str]]] = []
    loose = Element("div", {})
    below: dict[int, int] = {}  # columns that cells of earlier rows reach down into, and for how many rows
    ahead = table.children[::-1]
    while ahead:
        child = ahead.pop()
        if isinstance(child, str):
            loose.children.append(child)
        elif not child.visible:
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            ahead += child.children[::-1]
        elif child.tag == "tr":
            row, column, reach = [], 0, {c: n - 1 for c, n in below.items() if n > 1}
            for cell in child.children:
                if isinstance(cell, str) or cell.tag not in ("td", "th"):
                    loose.children.append(cell)
                elif cell.visible:
                    while column in below:
                        column += 1
                    n, down = span(cell, "colspan", MOST_COLUMNS), span(cell, "rowspan", MOST_ROWS)
                    row.append((column, n, " ".join(filter(None, map(str.strip, (yield laid_out(cell)))))))
                    if down > 1:
                        reach |= dict.fromkeys(range(column, column + n), down - 1)
                    column += n
            rows.append(row)
            below = reach
        else:
            loose.children.append(child)
    return (yield laid_out(loose)) + list(aligned(rows))


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for a missing or empty one."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(finished(laid_out(builder.open[0]))).strip("\n")


def render_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the HTML of each row by its visible text; other columns stay as they are.

    NULL, empty and wholly hidden pages give an empty text. Broken markup is read as
    browsers do where end tags are missing; stray end tags are ignored. An empty table
    gives no rows.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(h.as_py()) for h in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([texts, *batch.columns[1:]], ["text", *batch.schema.names[1:]])

    others = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(F.col(html_col).cast("string").alias("html"), F.struct(F.lit(0).alias("_"), *others).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(render, f"text string, row {kind}").select(*(F.col("row")[c].alias(c) for c in others), F.col("text").alias(text_col))
