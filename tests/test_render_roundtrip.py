"""Rendering a table into a page and extracting it returns the table."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.functions.markup import scan_page

# Cell texts are generated, so they are made up for the test; whitespace inside a
# cell is kept, whitespace at its ends is what extraction strips.
_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zs", "Zl", "Zp")), min_size=0, max_size=12)
_CELL = st.lists(_TEXT, min_size=1, max_size=3).map(" ".join)
_PAD = st.sampled_from(["", " ", "\n\t", " ", "&nbsp;", "&#32;"])


@st.composite
def rendered(draw):
    rows = draw(st.lists(st.lists(_CELL, min_size=3, max_size=3), min_size=0, max_size=6))
    parts = []
    for row in rows:
        cells = []
        for text in row:
            left, right = draw(_PAD), draw(_PAD)
            body = html.escape(text)
            if draw(st.booleans()) and " " in text:
                head, tail = body.split(" ", 1)
                body = f"{head} <b>{tail}</b><!-- note -->"
            cells.append(f"<td>{left}{body}{right}</td>")
        parts.append("<tr>" + "".join(cells) + "</tr>")
    page = ("<html><head><script>var x = '<tr><td>no</td></tr>';</script></head><body>"
            "<div class='justify-content-center row'><table><tr><th>#</th><th>Model</th><th>Sales</th></tr>"
            + "".join(parts) + "</table></div></body></html>")
    return page, rows


@settings(max_examples=200, deadline=None)
@given(rendered())
def test_extracting_a_rendered_table_returns_it(case):
    page, rows = case
    found = scan_page(page)
    assert found["has_container"]
    assert found["container_rows"] == [[]] + [[text.strip() for text in row] for row in rows]
