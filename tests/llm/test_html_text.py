"""Tests for HTML-to-text rendering, using synthetic markup and the sample pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm.html_text import render_text, with_visible_text
from loanloom.llm.queries import page_texts
from loanloom.sources.literal import create_local_dataframe
from tests.llm.support import read_sample_rows, with_extra_columns
from tests.support import row_multiset

LAYOUT_CASES = {
    "<h1>Title</h1><p>One<p>Two<div>Three</div>Four": "Title\n\nOne\n\nTwo\n\nThree\nFour",
    "a <b> b</b>c\n\t<i>d </i> e<br>f<br><br>g": "a bc d e\nf\n\ng",
    "<p><b>open<br><p>next": "open\n\nnext",
    "a</p>b</br>c</div>d": "a\n\nb\ncd",
    "<h1>one<h2>two</h1>three": "one\n\ntwo\n\nthree",
    "&lt;&amp;&#65;&copy 1 < 2&nbsp;&nbsp;x": "<&A© 1 < 2\u00a0\u00a0x",
    "<A title='1 > 0' HREF=/x/>a</A ><?pi?><!-->b<!--->c<!-- > --!>d</>e</": "abcde</",
    "<textarea><b>&lt;</TEXTAREA ><xmp><i>&lt;</xmp><plaintext></p>": "<b><\n<i>&lt;\n</p>",
    "<ol start=3 START=5><li>a<li value='&#55;'>b": "3. a\n7. b",
    "<pre>\n a  b\r\n\n  <b>c</b></pre>d": " a  b\n\n  c\n\nd",
    "<div style='white-space: pre-line'>a  b\n c</div>": "a b\nc",
    "a<span style='display:block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "x<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>y": (
        "x\n\n* a\n* b\n  9. c\n  10. d\n      e\n* f\n\ny"
    ),
    "<ol reversed><li>a<li>b<li value=7>c<li>d</ol>": "4. a\n3. b\n7. c\n6. d",
    "<ol type=a start=26><li>x<ol type=I start=1994><li>y</ol><li>z<li value=0>w": (
        "z. x\n   MCMXCIV. y\naa. z\n0. w"
    ),
    "<ol type=i start=3999><li>a<li>b": "mmmcmxcix. a\n4000. b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said": "term\n  meaning\nnext\n\n  said",
    "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Red apples<td align=right>7</table>": (
        "Stock\nItem        Count\nRed apples      7"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<br>d<tr><td><td>e": (
        "a  wide cell\n   b  c\n      d\n   e"
    ),
    "<table><tr><td>東京<td>x<tr><td>Rom<td>y": "東京  x\nRom   y",
    "<table><tfoot><td>last<tbody><td>mid<thead><td>first</table>": "first\nmid\nlast",
    "<table><tr><td>a</td>loose<td><table><td>b<td>c<tr><td>d</table><td>e": (
        "loose\na  b  c  e\n   d"
    ),
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><meta charset=utf-8><style>p {}</style>yes",
    "<script>if (a < b) write('</p>no')</script>yes<!-- no --><![if no]>",
    "<div hidden>no<p>no</div>yes",
    "<p style='color: red; DISPLAY: none !important'>no<p>yes",
    "<div style='visibility:hidden'>no<b>no</b><b style='visibility:visible'>yes</b></div>",
    "<details>no<summary>yes</summary><p>no</details><dialog>no</dialog>",
    "<template><table><td>no</template><noscript>no</noscript><svg><title>no</title><g/></svg>yes",
    "<script src=/a/>no</scripts><!--</SCRIPT>yes<a title='no>no",
    "<title><!--</title><iframe><script></iframe>yes<!-- no <p>no",
    "<style>p{visibility:hidden} b{visibility:visible}</style><p>no<i>no</i><b>yes</b>",
    "<style>p{display:none}</style><p>no<p style='display:block'>yes",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template>"
    "<p>yes",
    "<div>" * 500 + "<div hidden><p>no</p></div>yes",
]
# Maps each stylesheet to whether it hides <p id=i class="a b md:c">.
STYLESHEET_CASES = {
    ".a { color: red; DISPLAY : none }": True,
    "h1, P.b { visibility: hidden": True,
    "@import 'x;{'; /* } */ <!-- #i{display:none} -->": True,
    "#i{display:none} p.a{display:block}": True,
    "p{display:none!important} #i{display:block}": True,
    ".a{display:none} .a::after{display:block} nav .other{display:block}": True,
    "@media print { p{color:red} } .a{display:none}": True,
    ".A, div.a, #a, .i {display:none}": False,
    ".b{display:none} .a{display:flex}": False,
    "p{display:none; display:block}": False,
    "nav .a, .a.other, .a:hover, [x='1,p,2'], .a:before {display:none}": False,
    "p:not(:is(.x), .a, .b) {display:none}": False,
    "@media print { .a{display:none} }": False,
    r"#i{display:none} @media (min-width: 40em) { .md\:c{display:block} }": False,
    "#i{display:none} .open > p:first-child{display:block}": False,
    "/* .a{display:none} */ p{content:';display:none'}": False,
}
TAGS = "a b blockquote caption dd div dl h1 li ol option p pre table tbody td thead tr ul".split()


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_layout(markup):
    assert render_text(markup) == LAYOUT_CASES[markup]


@pytest.mark.parametrize(
    "markup", HIDDEN_CONTENT_CASES, ids=range(len(HIDDEN_CONTENT_CASES))
)
def test_omits_hidden_content(markup):
    assert render_text(markup) == "yes"


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheet_omits_only_unambiguously_hidden_elements(sheet):
    style = f"<style>{sheet}</style>"
    body = "<p id=i class='a b md:c'>text</p>"
    expected = "" if STYLESHEET_CASES[sheet] else "text"
    assert render_text(style + body) == render_text(body + style) == expected


@given(
    st.lists(st.sampled_from([*"{}()[]@,;:.#*>'\\/ a", "display:none"])).map("".join)
)
def test_arbitrary_stylesheet_preserves_bare_text(sheet):
    assert render_text(f"<style>{sheet}</style>yes") == "yes"


@pytest.mark.parametrize(
    "part", ["{", "(", "/*", "'", " ", ";", "a,", "a ", "a{display:none}"]
)
def test_large_stylesheet_is_parsed_in_linear_time(part):
    sheet = part * 100_000 + "b{" + "display:none;" * 100_000
    assert render_text(f"<style>{sheet}</style>" + "<p></p>" * 10_000 + "yes") == "yes"


@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=30),
    st.sampled_from([1, 40]),
)
def test_arbitrary_tag_nesting_renders_each_word_once(tags, n_repeats):
    markup = "".join(
        f"<{slash}{tag}> w{n} " for n, (slash, tag) in enumerate(tags * n_repeats)
    )
    word_indices = sorted(map(int, re.findall(r"w(\d+)", render_text(markup))))
    assert word_indices == list(range(len(tags) * n_repeats))


@given(st.text("<>/!-[]&#;='\" abpx0"))
def test_arbitrary_markup_returns_string(markup):
    assert isinstance(render_text(markup), str)


def test_oversized_cell_does_not_pad_all_rows():
    text = render_text(
        "<table><td>" + "x" * 100_000 + "<td>y" + "<tr><td>a<td>b" * 1000
    )
    assert len(text) < 200_000


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "</a", "<!--", "<![", "<?", "<script>"]
)
def test_unterminated_markup_is_parsed_in_linear_time(opening):
    assert render_text("yes" + opening * 300_000) == "yes"


def test_handles_arbitrarily_long_numeric_character_references():
    assert (
        render_text(f"&#{'0' * 5000}65;<a b='&#{'1' * 5000}'>&#{'9' * 5000};")
        == "A\ufffd"
    )


@pytest.mark.parametrize("columns", [1, 999])
def test_large_cell_spans_preserve_text_with_bounded_padding(columns):
    cell_text = "x" * 80
    first_row = f"<td colspan={columns} rowspan=0>{cell_text}" * 2000
    text = render_text("<table>" + first_row + "<tr><td>y" * 2000)
    assert text.split() == [cell_text] * 2000 + ["y"] * 2000
    assert len(text) < 2_500_000


def test_sample_page_text_matches_body_words(spark, small_dir):
    texts = {row.page_id: row.text for row in page_texts(spark, small_dir).collect()}
    for page in read_sample_rows(small_dir, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        assert (
            texts[page["page_id"]].split()
            == html.unescape(re.sub("<.*?>", " ", body)).split()
        )


def test_with_visible_text_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "<p> </p>"), (None, "<p>a"), (None, "<p>a")]
    rows.append((4, "<p>word" * 50_000))
    pages = with_extra_columns(
        create_local_dataframe(spark, rows, "page_id long, html string"),
        "text",
        "computed",
    )
    expected = [None, "", "", "a", "a", "\n\n".join(["word"] * 50_000)]
    assert row_multiset(
        with_visible_text(pages).select("page_id", "text", "computed")
    ) == row_multiset(
        (page_id, text, "computed") for (page_id, _), text in zip(rows, expected)
    )
    assert with_visible_text(pages.where("false")).collect() == []
