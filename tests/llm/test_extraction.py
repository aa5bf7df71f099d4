"""Test that extraction returns the full article without boilerplate. All pages are synthetic."""

import pytest

from rosterlake.llm.extraction import extract_main_text, extract_article_text
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string, text string, n_chars string"
FIRST, SECOND, THIRD = (
    f"{generate_text(seed, 20)}, {generate_text(seed + 10, 20)}." for seed in range(3)
)
NOISE_HTML = f"<p>{generate_text(9, 90)}, and, so, on, and, on</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 12)}, more, still more</a>'
    for n in range(30)
)


@pytest.mark.parametrize(
    "layout",
    [
        "<header>{noise}</header><nav>{links}</nav><article>{a}{b}</article><footer>{noise}</footer>",
        "<div><ul>{links}</ul></div><div><div>{a}{b}</div><div>Short teaser</div></div>",
        '<div class="post">{a}<div class="ad-slot">{noise}</div>{b}</div>'
        '<div id="readerComments">{noise}</div>',
        "<article>{a}<aside>{noise}</aside><form>{noise}</form><ul>{links}</ul>{b}</article><div>{c}</div>",
        '<main><article><section>{a}</section><section>{b}</section></article><ol class="comment-list">'
        "<li><article>{noise}{noise}</article></ol></main>",
        '<form><div class="layout sidebar-left"><main>{a}{b}</main>'
        '<div role="complementary">{noise}</div></div></form>',
        '<body class="nav-open"><div class="has-sidebar">'
        '<div class="x"><div>{a}</div></div><div class="x">{b}</div></div>',
        "<div><div>Read, enjoy</div><div><a name=top>{a}{b}</div>"
        "<div>Terms, privacy, imprint</div></div>",
        "<table><tr><td><ul>{links}</ul><td>{a}{b}<tr><td>Imprint</table>",
        '<div>{a}<div hidden>{noise}</div><p style="display: none">x</p><svg><text>y</text></svg>{b}</div>',
        "<title>a < b</title><script>if (a<b) t='</p><p>x'</script>"
        "<!-- <p>no</p> -->{a}<style>p>b{{}}</style>{b}",
    ],
)
def test_removes_boilerplate(layout):
    html = layout.format(
        a=f"<p>{FIRST}</p>",
        b=f"<p>{SECOND}</p>",
        c=THIRD,
        noise=NOISE_HTML,
        links=LINKS_HTML,
    )
    assert extract_article_text(html) == f"{FIRST}\n{SECOND}"


def test_preserves_block_order_and_decodes_entities_once():
    html = (
        "<ARTICLE><header><h1>Fish &amp; chips</h1></header>Lead<p><b>Un<i>closed</i>\n  bold<br>"
        '<p>1 < 2 &amp;lt; &#233;&#x41;<p><a title="a > b" href=/x>A link</a></p>'
        "<ul><li>One<li>Two</ul>Tail<p> </p></article>"
    )
    assert extract_article_text(html).split("\n") == [
        "Fish & chips",
        "Lead",
        "Unclosed bold",
        "1 < 2 &lt; éA",
        "A link",
        "One",
        "Two",
        "Tail",
    ]


def test_treats_divs_as_paragraphs():
    blocks = [f"{FIRST}, {SECOND}, {THIRD}", "Short."]
    html = f"<ul>{LINKS_HTML}</ul><div><div>{blocks[0]}</div><div>{blocks[1]}</div></div><div>Imprint</div>"
    assert extract_article_text(html).split("\n") == blocks


def test_selects_first_container_on_tie():
    template = "<div><h2>x</h2><div><p>{}</p><p>{}</p></div></div>"
    assert (
        extract_article_text(
            template.format(FIRST, SECOND) + template.format(SECOND, FIRST)
        )
        == f"x\n{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "junk", ["<div>", "<b>", "</p>", "<a ", "<!--", '<p a="', "<![x", "&#" + "1" * 9]
)
def test_parses_deeply_nested_or_malformed_html_in_linear_time(junk):
    assert (
        extract_article_text(f"<article><p>{FIRST}</p></article>" + junk * 30_000)
        == FIRST
    )


def test_handles_edge_case_pages(corpus):
    long_text = "\n".join(generate_text(seed, 50) for seed in range(4000))
    rows = [
        (1, None, None, "", ""),
        (2, "u", "", "", ""),
        (3, "u", f"<nav>{LINKS_HTML}</nav>", "", ""),
        (4, "u", "<p>" + long_text.replace("\n", "<p>"), "", ""),
        *[(None, "u", "just 😀 &#" + "1" * 5000, "", "")] * 2,
    ]
    assert collect_sorted_rows(extract_main_text(corpus(rows, PAGES_SCHEMA))) == [
        *[(None, "u", "just 😀 �", 8)] * 2,
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        (4, "u", long_text, len(long_text)),
    ]
    assert extract_main_text(corpus([], PAGES_SCHEMA)).collect() == []
