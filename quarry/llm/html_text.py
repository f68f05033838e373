"""Visible text of web pages, laid out in lines as a reader sees them.

A tree builder with implied end tags follows the open elements. Whatever an element leaves
when it closes goes to its parent, so blocks, lists and tables are laid out from the inside
out and deep nesting needs no recursion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import packed, unpacked

# A value may be quoted only right after the equals sign. Whatever begins with a tag's name matches, up to
# its end or the end of the page, and nothing is read twice, so broken markup takes no longer.
VALUE = r"""(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+|(?=>)|\Z)"""
NAMED = r"[^\s/>][^\s/>=]*+"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{NAMED}(?:\s*+=\s*+{VALUE})?+)*+)(?:>|\Z)",
                    re.DOTALL)
ATTRIBUTE = re.compile(rf"({NAMED})(?:\s*+=\s*+({VALUE}))?+")
MAYBE_HIDDEN = re.compile(r"hidden|display", re.I)
HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
RAW = {"script", "style", "textarea", "title", "noembed", "noframes", "iframe", "xmp"}
HIDDEN = {"head", "script", "style", "template", "noembed", "noframes", "iframe", "datalist", "object",
          "audio", "video", "canvas", "title"}
# Parts of drawings and formulas that browsers don't show.
UNDRAWN = {"annotation", "annotation-xml", "defs", "desc", "metadata", "symbol", "clippath", "mask", "marker", "pattern"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = PARAGRAPHS | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "form",
                       "fieldset", "address", "li", "dt", "dd", "tr", "figcaption", "details", "summary", "caption", "center",
                       "option", "select"}
IN_HEAD = {"head", "html", "base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "style", "script",
           "template"}  # any other start tag ends an open head
# An opening tag closes these open elements, up to the nearest of the second set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption", "colgroup"}, {"table"}), "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
IMPLIED |= {t: IMPLIED["tbody"] for t in ("thead", "tfoot")}
WALLS = {"table", "td", "th", "caption"}
WIDEST = 60
DEEPEST = 128  # open elements; those within are laid out side by side, so deep nesting costs no more
MOST_ACROSS, MOST_DOWN = 1000, 65_534  # as browsers read colspan and rowspan


class Block(str):
    """Lines that are laid out already."""


class Cell(str):
    """The text of a table cell, which is ``across`` columns wide and ``down`` rows high."""

    across = down = 1


class Row(list):
    """The cells of a table row."""


def lines_of(parts: list) -> str:
    """Join inline text, finished blocks and breaks (1: new line, 2: blank line)."""
    out: list[str] = []
    gap, inline = 0, []
    def flush():
        nonlocal gap
        text = re.sub(r"[ \t\n\r\f]+", " ", "".join(inline)).strip(" ")
        inline.clear()
        if text:
            put(text)
    def put(text):
        nonlocal gap
        if out:
            out.append("\n" * max(gap, 1))
        out.append(text)
        gap = 0
    for p in parts:
        if isinstance(p, str) and not isinstance(p, Block):
            inline.append(p)
            continue
        flush()
        if isinstance(p, int):
            gap = max(gap, p)
        elif isinstance(p, Row):
            put("  ".join(c for c in p if c))
        elif p:
            put(p)
    flush()
    return "".join(out)


def placed(rows: list[Row]) -> list[list[tuple[int, Cell]]]:
    """Each row's cells with their columns, to the right of cells that reach down into the row."""
    out, busy = [], []  # busy: (first column, column after, row after) of such cells
    for y, row in enumerate(rows):
        x, at, cells, new = 0, 0, [], []
        busy = [b for b in busy if b[2] > y]
        for cell in row:
            while at < len(busy) and busy[at][0] <= x:
                x, at = max(x, busy[at][1]), at + 1
            cells.append((x, cell))
            if cell.down > 1:
                new.append((x, x + cell.across, y + cell.down))
            x += cell.across
        out.append(cells)
        if new:
            busy = sorted(busy + new)
    return out


def table_lines(rows: list[Row]) -> str:
    """Cells in columns; a cell of several lines takes several lines of its row."""
    grid = [[(x, c.split("\n"), c.across) for x, c in r] for r in placed(rows)]
    widths = dict.fromkeys(sorted({x for r in grid for x, _, _ in r}), 0)
    for r in grid:
        for x, lines, across in r:
            if across == 1:
                widths[x] = max(widths[x], min(WIDEST, max(map(len, lines))))
    starts, end = {}, 0
    for x, width in widths.items():
        starts[x], end = end, end + width + 2
    out = []
    for r in grid:
        for k in range(max((len(lines) for _, lines, _ in r), default=0)):
            line = ""
            for x, lines, _ in r:
                if k < len(lines) and lines[k]:
                    line = (line + "  " * bool(line)).ljust(starts[x]) + lines[k]
            out.append(line.rstrip())
    return "\n".join(x for x in out if x)


def values_of(attributes: str) -> dict[str, str]:
    """The first value of each attribute."""
    values: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape(value.strip(value[0]) if value[:1] in ("'", '"') else value))
    return values


def span(value: str | None, most: int) -> int:
    """A number of columns or rows: 1 unless ``value`` begins with a greater one."""
    digits = re.match(r"\s*\+?([0-9]{1,9})", value or "")
    return min(max(int(digits[1]), 1), most) if digits else 1


def hides(attributes: str) -> bool:
    """Whether an element with these attributes is hidden, by ``hidden`` or by its style."""
    if not MAYBE_HIDDEN.search(attributes):
        return False
    values = values_of(attributes)
    return "hidden" in values or bool(HIDING_STYLE.search(values.get("style", "")))


class Page:
    """Open elements, each with what it has gathered so far."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool, list]] = [("", False, [])]
        self.items = [0]  # list items that each open element has so far
        self.spans: list[tuple[int, int]] = [(1, 1)]
        self.count: dict[str, int] = {}
        self.title = ""

    def drawn(self) -> bool:
        """Whether the innermost open element is part of a drawing or formula."""
        return bool((self.count.get("svg") or self.count.get("math")) and not self.count.get("foreignobject"))

    def text(self, text: str) -> None:
        if self.count.get("svg") and not (self.count.get("text") or self.count.get("foreignobject")):
            return
        if self.open[-1][0] == "head" and text.strip(" \t\n\r\f"):
            self.pop()
        if not self.open[-1][1]:
            self.open[-1][2].append(unescape(text))

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.pop()
        if tag in BLOCKS and tag not in ("li", "option") and self.count.get("p"):
            self.close({"p"}, WALLS)
        if tag in IMPLIED:
            self.close(*IMPLIED[tag])
        drawn = tag in ("svg", "math") or self.drawn()
        if drawn and attributes.endswith("/"):
            return
        hidden = self.open[-1][1] or tag in HIDDEN or drawn and tag in UNDRAWN or hides(attributes)
        if tag in VOID:
            if tag in ("br", "hr") and not hidden:
                self.open[-1][2].append(2 if tag == "hr" else 1)
            return
        if len(self.open) > DEEPEST and not self.open[-1][1]:
            self.pop()
        spans = values_of(attributes) if tag in ("td", "th") and "span" in attributes.lower() else {}
        self.open.append((tag, hidden, []))
        self.items.append(0)
        self.spans.append((span(spans.get("colspan"), MOST_ACROSS), span(spans.get("rowspan"), MOST_DOWN)))
        self.count[tag] = self.count.get(tag, 0) + 1

    def close(self, tags: set[str], walls: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all within, if no wall is before it."""
        if not any(self.count.get(t) for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.pop()
                return
            if self.open[i][0] in walls:
                return

    def pop(self) -> None:
        tag, hidden, parts = self.open.pop()
        self.items.pop()
        across, down = self.spans.pop()
        self.count[tag] -= 1
        if hidden:
            return
        up = self.open[-1][2]
        if tag in ("td", "th"):
            cell = Cell(lines_of(parts))
            cell.across, cell.down = across, down
            up.append(Row([cell]))
        elif tag == "tr":
            up += [Row(c for p in parts if isinstance(p, Row) for c in p)]
            up += [p for p in parts if not isinstance(p, Row) and (isinstance(p, Block) or isinstance(p, str) and p.strip())]
        elif tag == "table":
            rest = lines_of([p for p in parts if not isinstance(p, Row)])
            rows = table_lines([p for p in parts if isinstance(p, Row)])
            up += [2, Block("\n".join(x for x in (rest, rows) if x)), 2]
        elif tag == "li":
            ordered = next((t for t, _, _ in reversed(self.open) if t in ("ul", "ol", "menu")), "") == "ol"
            self.items[-1] += 1
            mark = f"{self.items[-1]}. " if ordered else "- "
            if text := lines_of(parts):
                up += [1, Block(mark + re.sub(r"\n(?!\n)", "\n" + " " * len(mark), text)), 1]
        elif tag == "pre":
            up += [2, Block("".join(p if isinstance(p, str) else "\n" * bool(p) for p in parts).strip("\n")), 2]
        elif tag in ("text", "mtd") and self.drawn():
            up += [" ", *parts, " "]
        elif tag in BLOCKS:
            gap = 2 if tag in PARAGRAPHS and not self.count.get("li") else 1
            up += [gap, *parts, gap]
        else:
            up += parts


def page_text(html: str | None) -> tuple[str, str]:
    """(title, visible text) of a page; both are empty for a null or empty page."""
    page, at, html = Page(), 0, html or ""
    lower = None
    while m := MARKUP.search(html, at):
        if m.start() > at:
            page.text(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            page.close({tag}, WALLS - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})
            continue
        page.start(tag, m[3])
        if tag in RAW and page.open[-1][0] == tag:
            lower = lower if lower is not None else html.lower()
            end = lower.find(f"</{tag}", at) if len(lower) == len(html) else -1
            if end < 0:
                found = re.compile(f"</{tag}", re.I).search(html, at)
                end = found.start() if found else len(html)
            if tag == "title" and not page.title and not page.drawn():
                page.title = " ".join(unescape(html[at:end]).split())
            elif not page.open[-1][1]:
                page.open[-1][2].append(unescape(html[at:end]))
            at = end
    page.text(html[at:])
    while len(page.open) > 1:
        page.pop()
    return page.title, lines_of(page.open[0][2])


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and ``text`` (all visible text) of the whole ``html`` to each row.

    Null and empty pages have empty results; broken markup is read as browsers do where tags
    are missing; columns named ``title`` or ``text`` are replaced.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = [page_text(h.as_py()) for h in b.column(b.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], *[pa.array([x[i] for x in out], pa.string()) for i in (0, 1)]],
                [*b.schema.names[:-1], "page_title", "page_text"])
    work = packed(pages, body=F.col("html"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in work.schema.fields[:-1])
    return unpacked(work.mapInArrow(each, f"{kinds}, page_title string, page_text string"), pages,
                    title=F.col("page_title"), text=F.col("page_text"))
