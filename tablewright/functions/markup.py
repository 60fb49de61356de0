"""Per-page helper that finds table rows in one HTML document.

It runs inside ``mapInPandas`` tasks (see ``operators.pages``) and returns plain
lists; every later step is a Spark expression.  One pass over the document yields
both views the jobs need:

* the ranking container: the first ``div`` whose parent is ``body`` and whose class
  tokens include ``row`` and ``justify-content-center``; every ``tr`` below it, in
  document order, with the texts of its ``td`` descendants;
* the third ``table`` of the document (nested tables count): its ``th`` texts and
  the ``td`` texts of each of its ``tr`` descendants.

Rules that differ from a browser and are relied on downstream:

* an unclosed ``td``/``th`` ends at the next ``td``, ``th`` or ``tr`` of the same
  table; an unclosed ``tr`` ends at the next ``tr`` or at the end of its table;
* ``script`` and ``style`` bodies are text, never markup, and are not cell text;
* comments are dropped, entities decoded;
* a cell's fragments are kept raw so both text modes can be derived: ``outer``
  (join, then strip) and ``each`` (strip every fragment, then join).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

# Elements that never have content or an end tag (HTML void elements).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound frame keygen command menuitem".split()
)
_RAW_TEXT = frozenset(("script", "style"))
_SECTIONS = frozenset(("thead", "tbody", "tfoot"))

# A text and the plain tag or comment after it.  Elements whose content isn't markup, and
# attributes with entities or without double quotes, are left to the parser.
_PLAIN = re.compile(
    r"([^<]*)<(?:/([a-zA-Z][a-zA-Z0-9]*)>"
    r"|(?!(?i:script|style|title|textarea|iframe|noembed|noframes|noscript|xmp|plaintext)[^a-zA-Z0-9])"
    r"""([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n]+[a-z-]+="[^"<>&]*")*)>"""
    r"|!--[^<>-]*-->)"
)
_ATTRIBUTE = re.compile(r'([a-z-]+)="([^"]*)"')
_WHOLE_ELEMENT = re.compile(r"[^<]*<(script|style|title)[ >]")


@dataclass(frozen=True)
class Selector:
    """The first element matching ``parent > tag.class1.class2`` (class tokens in any
    order, others allowed) is the container; its ``row_tag`` descendants are rows and
    their ``cell_tag`` descendants are cells."""

    tag: str
    classes: frozenset[str] = frozenset()
    parent: str | None = None
    row_tag: str = "tr"
    cell_tag: str = "td"

    @classmethod
    def parse(cls, selector: str, row_tag: str = "tr", cell_tag: str = "td") -> "Selector":
        """Read 'tag.class...' or 'parent > tag.class...'."""
        parts = [p.strip() for p in selector.split(">")]
        if len(parts) > 2 or not all(parts):
            raise ValueError(f"unsupported selector {selector!r}: use 'tag.class' or 'parent > tag.class'")
        tag, *classes = parts[-1].split(".")
        return cls(tag.lower(), frozenset(classes), parts[0].lower() if len(parts) == 2 else None,
                   row_tag.lower(), cell_tag.lower())


# The ranking container of a top20 page: rows are tr, cells td.
RANKING_CONTAINER = Selector("div", frozenset(("row", "justify-content-center")), "body")


class _Cell:
    __slots__ = ("parts",)

    def __init__(self) -> None:
        self.parts: list[str] = []


class _Open:
    """An open element on the stack and what it collects."""

    __slots__ = ("tag", "cell", "header", "row", "table_row", "container", "target")

    def __init__(self, tag: str) -> None:
        self.tag = tag
        self.cell: _Cell | None = None       # an open cell collects text here
        self.header: _Cell | None = None     # an open th of the third table
        self.row: list[_Cell] | None = None  # an open container row collects its cells
        self.table_row: list[_Cell] | None = None  # an open tr of the third table
        self.container = False
        self.target = False                  # the third table


class _PageScan(HTMLParser):
    def __init__(self, selector: Selector) -> None:
        super().__init__(convert_charrefs=True)
        self.selector = selector
        self.in_text = False  # the parser may hand over one text node in pieces
        self.stack: list[_Open] = []
        self.found_container = False
        self.in_container = 0
        self.container_rows: list[list[_Cell]] = []
        self.n_tables = 0
        self.in_target = 0
        self.target_headers: list[_Cell] = []
        self.target_rows: list[list[_Cell]] = []
        # What the open elements collect, in stack order; a popped element's entries
        # are always the last ones, so these stay in step with the stack.
        self.open_cells: list[_Cell] = []
        self.open_headers: list[_Cell] = []
        self.open_rows: list[list[_Cell]] = []
        self.open_table_rows: list[list[_Cell]] = []

    # -- stack discipline -------------------------------------------------
    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            node = self.stack.pop()
            if node.container:
                self.in_container -= 1
            if node.target:
                self.in_target -= 1
            if node.cell is not None:
                self.open_cells.pop()
            if node.header is not None:
                self.open_headers.pop()
            if node.row is not None:
                self.open_rows.pop()
            if node.table_row is not None:
                self.open_table_rows.pop()

    def _close_in_table(self, names: frozenset[str] | set[str]) -> None:
        """Close the nearest open element named in ``names`` without leaving the
        innermost open table."""
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in names:
                self._pop_to(i)
                return
            if tag == "table":
                return

    def read(self, html: str) -> None:
        """The whole document, with the events of ``feed`` and ``close``.

        Nearly all of a page is plain markup, which one expression splits several times faster
        than the parser does.  The parser gets the pieces between, and from a piece that it
        can't finish on everything.
        """
        at = 0
        while not (self.rawdata or self.cdata_elem):
            while plain := _PLAIN.match(html, at):
                text, end, start, attrs = plain.groups()
                if text:
                    self.handle_data(unescape(text))
                if end:
                    self.handle_endtag(end.lower())
                elif start:
                    self.handle_starttag(start.lower(), _ATTRIBUTE.findall(attrs))
                else:
                    self.handle_comment("")
                at = plain.end()
            whole = _WHOLE_ELEMENT.match(html, at)
            last = f"</{whole[1]}>" if whole else ">"
            opened = html.find("<", at)
            found = html.find(last, opened) if opened >= 0 else -1
            if found < 0:
                break
            self.feed(html[at : found + len(last)])
            at = found + len(last)
        self.feed(html[at:])
        self.close()

    # -- events ------------------------------------------------------------
    def handle_comment(self, data: str) -> None:
        self.in_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.in_text = False
        if tag in ("td", "th"):
            self._close_in_table({"td", "th"})
        elif tag == "tr":
            self._close_in_table({"td", "th"})
            self._close_in_table({"tr"})
        elif tag in _SECTIONS:
            self._close_in_table({"td", "th"})
            self._close_in_table({"tr"})
            self._close_in_table(_SECTIONS)
        if tag in VOID_ELEMENTS:
            return
        node = _Open(tag)
        sel = self.selector
        if (
            tag == sel.tag and not self.found_container
            and (sel.parent is None or (self.stack and self.stack[-1].tag == sel.parent))
        ):
            classes = set()
            for name, value in attrs:
                if name == "class" and value:
                    classes.update(value.split())
            if sel.classes <= classes:
                node.container = True
                self.found_container = True
                self.in_container += 1
        if tag == "table":
            self.n_tables += 1
            if self.n_tables == 3:
                node.target = True
                self.in_target += 1
        if tag == sel.cell_tag or tag == "td":
            cell = _Cell()
            node.cell = cell
            if tag == sel.cell_tag:
                for row in self.open_rows:
                    row.append(cell)
            if tag == "td":
                for row in self.open_table_rows:
                    row.append(cell)
            self.open_cells.append(cell)
        if tag == sel.row_tag and self.in_container:
            node.row = []
            self.container_rows.append(node.row)
            self.open_rows.append(node.row)
        if tag == "tr" and self.in_target:
            node.table_row = []
            self.target_rows.append(node.table_row)
            self.open_table_rows.append(node.table_row)
        if tag == "th" and self.in_target:
            node.header = _Cell()
            self.target_headers.append(node.header)
            self.open_headers.append(node.header)
        self.stack.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.in_text = False
        if tag in ("td", "th", "tr") or tag in _SECTIONS:
            self._close_in_table({tag})
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.stack or self.stack[-1].tag in _RAW_TEXT:
            return
        for cell in (*self.open_cells, *self.open_headers):
            if self.in_text and cell.parts:
                cell.parts[-1] += data
            else:
                cell.parts.append(data)
        self.in_text = True


def outer_text(cell: _Cell) -> str:
    """All text fragments joined, then stripped of Unicode whitespace at both ends."""
    return "".join(cell.parts).strip()


def each_text(cell: _Cell) -> str:
    """Every fragment stripped of Unicode whitespace, then joined with no separator."""
    return "".join(part.strip() for part in cell.parts)


def scan_page(html: str, selector: Selector = RANKING_CONTAINER) -> dict:
    """Rows of the container and of the third table of one document.

    Returns a dict with ``has_container``, ``container_rows`` (list of lists of
    ``outer`` texts), ``n_tables``, ``third_headers`` and ``third_rows`` (``each``
    texts; both None when the document has fewer than three tables).
    """
    scan = _PageScan(selector)
    scan.read(html)
    third = scan.n_tables >= 3
    return {
        "has_container": scan.found_container,
        "container_rows": [[outer_text(c) for c in row] for row in scan.container_rows],
        "n_tables": scan.n_tables,
        "third_headers": [each_text(c) for c in scan.target_headers] if third else None,
        "third_rows": [[each_text(c) for c in row] for row in scan.target_rows] if third else None,
    }
