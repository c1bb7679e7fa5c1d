"""Test main text extraction on synthetic HTML pages with different layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywire.llm.html_extraction import extract_main_text, find_top_content_paths
from tallywire.llm.html_page import Page
from tests.llm.corpus import frame, generate_text
from tests.support import assert_same_rows, collect_tuples

LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About</a></ul>"
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>"
    "{body}<aside>Also read</aside><footer>Tags</footer></article><section id=comments><article>{noise}</article>"
    "</section></main><footer>Imprint</footer>",
    "named": "<div class='page has-sidebar'><div id=topMenu>{links}</div><div class='post post-{number}'><h1>{title}"
    "</h1><div class=entry-content>{body}<div class='ad-slot'>Buy</div></div></div><div class=sidebar>{noise}</div>"
    "<div class=cookie-notice>We use cookies</div></div>",
    "unnamed": "<div class=q1>{links}</div><div class=q2><h2>{title}</h2>{body}</div><div class=q3>{noise}</div>",
    "apart": "<div class=k1><h1>Site</h1>{links}</div><div class=k2><h1>{title}</h1><div class=k3>{body}</div>"
    "<div class=k4>{noise}</div></div>",
    "misnamed": "<div class=ad-free><h1>{title}</h1>{body}</div><div>{noise}</div>",
    "table": "<form><table><tr><td class=l>{links}<td class=m><h1>{title}</h1>{body}<tr><td>Imprint</table></form>",
}


def _extract_main_text(html):
    page = Page(html)
    return page.text_of(page.best_container())


def _make_pages_df(spark, rows):
    return frame(spark, rows, "page_id long, url string, html string")


def _generate_site(host):
    """Yield (page row, expected text) pairs. The last page has far more boilerplate than article text."""
    for page_id in range(5):
        title, *paragraphs = (
            generate_text(f"{host} {page_id} {part}", 4 if page_id == 4 else 40)
            for part in range(3)
        )
        noise = f"<p>{generate_text(page_id, 300 if page_id == 4 else 8)}</p>"
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
        html = LAYOUTS[host].format(
            links=LINKS, title=title, body=body, noise=noise, number=page_id
        )
        url = f"https://user@{host.upper() if page_id % 2 else host}.example:80{page_id}/{page_id}"
        yield (page_id, url, f"<html><body class=p{page_id}>{html}"), "\n".join(
            [title, *paragraphs]
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&#33; &#x1F600;&nbsp;&copy;", "a &lt; b! 😀 ©"),
        (
            "<p> one\n\t<b>tw</b>o <i> three </i></p>\n<p> </p><p>four<br>five",
            "one two three\nfour\nfive",
        ),
        (
            "<title>no</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            "yes",
        ),
        ("<p title='a>b' data-x=\"<p>\">1 < 2 <3", "1 < 2 <3"),
        (
            "<article><p><b>open<p>next</b> on</span></article><footer>no",
            "open\nnext on",
        ),
        (
            "<p>see <a href=x>this</a></p><p><a href=y>a linked line</a></p>",
            "see this\na linked line",
        ),
        (
            "<p>yes<p hidden>no<p style='display: none'>no<form>no<input></form><svg/>too",
            "yes\ntoo",
        ),
        ("<pre>x <span class=comment># kept</span></pre>", "x # kept"),
        (
            "<article><section><p>a</section><section><ul><li>b<li>c</ul></section></article>",
            "a\nb\nc",
        ),
        (
            "<div><div class=story>one</div><div class=x>no</div><div class=story>two</div></div>",
            "one\ntwo",
        ),
        (f"<nav>{LINKS}</nav><footer>only furniture</footer>", ""),
        (
            "<div><div>a far longer paragraph</div><h2>and</h2><div>b</div></div>",
            "a far longer paragraph\nand\nb",
        ),
        ("cut<script>never closed", "cut"),
        ("cut<a href='never closed", "cut"),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert _extract_main_text(html) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='layout sidebar-left'><div class=sidebar>{noise}</div><article><h2>T</h2>{body}</article></div>",
        "<form id=page><div class=content><h2>T</h2>{body}</div></form><div>Imprint</div>",
        "<div class=sidebar-right><article><h1>T</h1>{body}</article><div class=comments>{noise}</div></div>",
        "<div class=a><h1>T</h1>{body}</div><div class=sidebar><div class=content><h3>Teaser</h3>{noise}</div></div>",
        "<div class=a><h2>T</h2>{body}</div><div class=comments><article><h3>Reader</h3>{noise}</article></div>",
        "<article class='post comments-open'><h2>T</h2>{body}</article><div class=x>Imprint</div>",
        "<article><header><h2>T</h2></header>{body}</article>",
        "<article><h1>T</h1>{body}<div class=z><h3>Read more</h3>{links}</div></article>",
        "<article><h1>T</h1>{body}<video><p>No player</video><object>No plug-in</object></article>",
        "<div class=a><h1>T</h1>{body}</div><div itemprop=comment>{noise}</div>",
    ],
)
def test_single_page_extraction_distinguishes_content_wrappers_from_boilerplate(layout):
    body = f"<p>{generate_text(1, 12)}</p><p>{generate_text(2, 12)}</p>"
    noise = f"<p>{generate_text(3, 300)}</p>"
    assert (
        _extract_main_text(layout.format(body=body, noise=noise, links=LINKS))
        == f"T\n{generate_text(1, 12)}\n{generate_text(2, 12)}"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > / p div a li td script <p> </p> <div> </div> <a> </a> <td> = ' & <!-- x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in _extract_main_text("".join(fragments)).splitlines()
    )


def test_host_level_voting_corrects_single_page_extraction_error(spark, either_join):
    cases = [case for host in LAYOUTS for case in _generate_site(host)]
    noisy_row, text = list(_generate_site("unnamed"))[-1]
    assert _extract_main_text(noisy_row[2]) != text
    result_df = extract_main_text(_make_pages_df(spark, [row for row, _ in cases]))
    assert_same_rows(
        collect_tuples(result_df), [(*row[:2], text) for row, text in cases]
    )


def test_content_paths_replace_numeric_ids_with_wildcards(spark):
    paths_df = find_top_content_paths(
        _make_pages_df(spark, [row for row, _ in _generate_site("named")])
    )
    expected_path = "html > body > div.page > div.post.post-* > div.entry-content"
    assert collect_tuples(paths_df.drop("path_hash")) == [
        ("named.example", 1, expected_path, 5)
    ]


def test_handles_edge_case_pages(spark):
    long_text = generate_text(0, 200_000)
    cases = [
        ((1, None, "<p>no url"), "no url"),
        ((2, "not a url", ""), ""),
        ((None, "http://a.example", None), ""),
        ((3, "http://a.example", "<div>" * 20_000 + "deep"), "deep"),
        ((4, "http://a.example", f"<p>{long_text}"), long_text),
    ] * 2
    result_df = extract_main_text(_make_pages_df(spark, [row for row, _ in cases]))
    assert_same_rows(
        collect_tuples(result_df), [(*row[:2], text) for row, text in cases]
    )
    assert collect_tuples(extract_main_text(_make_pages_df(spark, []))) == []
