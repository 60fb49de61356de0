"""The per-page HTML helper on small made-up documents."""

# Every document below is made up for the tests.

import pytest

from tablewright.functions.markup import RANKING_CONTAINER, _PageScan, scan_page


def test_outer_and_each_text_modes():
    page = "<body><div class='row justify-content-center'><table><tr><th>a</th></tr>" \
           "<tr><td> Alpha <b>One</b> </td></tr></table></div><table></table><table>" \
           "<tr><th>h</th></tr><tr><td> Alpha <b>One</b> </td></tr></table></body>"
    found = scan_page(page)
    assert found["container_rows"] == [[], ["Alpha One"]]
    assert found["third_rows"] == [[], ["AlphaOne"]]
    assert found["third_headers"] == ["h"]


def test_entities_comments_and_unicode_whitespace():
    page = "<body><div class='row justify-content-center'><table><tr><td>&nbsp;A&#32;B\t </td>" \
           "<td><span>7</span><!-- note --></td><td>　x&amp;y\n</td></tr></table></div></body>"
    assert scan_page(page)["container_rows"] == [["A B", "7", "x&y"]]


def test_header_rows_of_later_tables_stay_as_empty_rows():
    tables = "".join(f"<table><tr><th>#</th></tr><tr><td>{i}</td></tr></table>" for i in range(3))
    rows = scan_page(f"<body><div class='row justify-content-center'>{tables}</div></body>")["container_rows"]
    assert rows == [[], ["0"], [], ["1"], [], ["2"]]


def test_container_must_be_a_direct_child_of_body_with_both_classes():
    inner = "<table><tr><td>x</td></tr></table>"
    assert not scan_page(f"<body><div><div class='row justify-content-center'>{inner}</div></div></body>")["has_container"]
    assert not scan_page(f"<body><div class='row'>{inner}</div></body>")["has_container"]
    # a decoy container before the real one, and classes in another order
    page = f"<body><div class='row'>{inner}</div><div class='x justify-content-center row'>" \
           "<table><tr><td>real</td></tr></table></div></body>"
    found = scan_page(page)
    assert found["has_container"] and found["container_rows"] == [["real"]]


def test_unclosed_cells_and_rows():
    page = "<body><div class='row justify-content-center'><table><tr><td>a<td>b<tr><td>c</table>" \
           "</div></body>"
    assert scan_page(page)["container_rows"] == [["a", "b"], ["c"]]


def test_script_and_style_are_text_not_rows():
    page = "<body><div class='row justify-content-center'><script>'<tr><td>no</td></tr>'</script>" \
           "<style>td{}</style><table><tr><td>yes</td></tr></table></div></body>"
    assert scan_page(page)["container_rows"] == [["yes"]]


def test_nested_tables_count_in_document_order():
    page = "<body><table><tr><td><table><tr><td>n</td></tr></table></td></tr></table>" \
           "<table><tr><th>H1</th><th>H2</th></tr><tr><td>v</td></tr></table></body>"
    found = scan_page(page)
    assert found["n_tables"] == 3
    assert found["third_headers"] == ["H1", "H2"]


def test_fewer_than_three_tables():
    found = scan_page("<body><table></table><table></table></body>")
    assert found["n_tables"] == 2 and found["third_headers"] is None and found["third_rows"] is None


def test_plain_markup_is_not_left_to_the_slow_parser(monkeypatch):
    fed, feed = [], _PageScan.feed
    monkeypatch.setattr(_PageScan, "feed", lambda scan, text: fed.append(text) or feed(scan, text))
    rows = '<tr><td class="v"> A&amp;B </td><!-- note --><td>1</td></tr>' * 50
    page = f'<!DOCTYPE html><title>t</title><body><div class="row justify-content-center"><table>{rows}</table></div></body>'
    assert scan_page(page)["container_rows"] == [["A&B", "1"]] * 50
    assert "".join(fed) == "<!DOCTYPE html><title>t</title>"


@pytest.mark.parametrize("odd", [
    "a < b <b> c </b>", "<script>'</td>'</script>x", "<SCRIPT><td></SCRIPT>", "<script><td>", "<title><td></title>", "<!-- a-b > -->", "<!--<td>",
    "<br/>1<td/>2", "<a title='>'>x</a>", '<a title="</td>">x</a>', "&lt;&ampx<b>&#32</b>&", "<1>", "</ td>", "<textarea><td></textarea>", "<![CDATA[ <td> ]]>",
])
def test_unusual_markup_is_read_as_the_parser_reads_it(monkeypatch, odd):
    tables = f"<table><tr><th>h{odd}</th></tr><tr><td>1{odd}</td><td>2</td></tr></table>" * 3
    page = f'<body><div class="row justify-content-center">{tables}</div></body>'
    found = scan_page(page, RANKING_CONTAINER)
    monkeypatch.setattr(_PageScan, "read", lambda scan, text: (scan.feed(text), scan.close()))
    assert found == scan_page(page, RANKING_CONTAINER)
