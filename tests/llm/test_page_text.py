"""Main text of made-up pages whose text is known."""

from __future__ import annotations

import random
from html import escape

import pytest

from adtide.llm.page_text import arrangement, extract_text, main_text

PAGES = "page_id long, url string, html string, host int, template string, menus long"


def extracted(spark, rows):
    pages = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], PAGES).repartition(4)
    return sorted(map(tuple, extract_text(spark, pages).collect()), key=repr)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("  \n", ""), ("plain &lt;text&gt; &amp;amp; more", "plain <text> &amp; more"),
    ("<p>wo<b>rd</b><p>next<br>line\n\t here", "word next line here"),
    ("<head><title>t</title><script>var a='<p>no</p>'</script><style>p{}</style></head><p>yes", "yes"),
    ("<header>h</header><nav>n</nav><article><header><h1>Title</h1></header>a<aside>s</aside><form>f</form>b</article><footer>f", "Title a b"),
    ("<form><div>all<main>inside</main></div></form>", "inside"), ("<form><p>only a form</form>", "only a form"),
    ("<div class='cookie-notice'>c</div><div class=has-sidebar>text</div><div id=comments>c</div>", "text"),
    ("<nav><ul><li>open menu<article>text</article>", "text"), ("<!-- <p>no --> a < b <i hidden>no</i>", "a < b"),
    ("<article class=post>text</article><article class='comment odd'>no</article>", "text"), ("<p title='a>b'>text", "text"),
])
def test_single_pages(html, text):
    assert main_text(html) == text


def test_template_of_a_host_is_dropped(spark):
    """Pages without telling names: menus, and lines that every page repeats, are known only from the other pages."""
    rng = random.Random(4)
    sentence = lambda: " ".join(rng.choice(["ä", "bee", "sea", "&", "deer", "<e>"]) for _ in range(rng.randint(4, 30)))
    rows, want = [], []
    for i in range(60):
        host = f"h{i % 3}.example.com"
        own = [sentence() for _ in range(rng.randint(1, 5))]
        menu = "".join(f"<li><a href=/{j}>{sentence()}</a></li>" for j in range(rng.randint(2, 6)))
        body = "".join(f"<p>{escape(t)}</p>" for t in own)
        rows.append((i, f"https://{host.upper()}:80/{i}?a=b", f"<body><div><ul>{menu}</ul></div><div>{body}<p>Read this on every page of {host}.</p></div>"))
        want.append((*rows[-1][:2], " ".join(own)))
    assert extracted(spark, rows) == sorted(want, key=repr)


def test_copies_of_an_article_are_no_template(spark):
    article = "<body><nav>menu {0}</nav><article><p>The same long article.</p><p>It has two parts.</p></article><footer>{0}</footer>"
    rows = [(i, "http://copies.example.org/", article.format(i)) for i in range(40)] + [(None, None, article), (None, None, article), (50, "no address", None)]
    assert {r[2] for r in extracted(spark, rows)} == {"The same long article. It has two parts.", ""}
    assert len(extracted(spark, rows)) == 43


def test_classes_must_be_ordered_and_nested():
    classes = {1: 10, 2: 10, 3: 20, 4: 20, 5: 30}
    whole = lambda tokens: {c: nested for c, (_, nested) in arrangement(tokens, classes).items()}
    assert whole([1, 3, 4, 3, 4, 2, 9]) == {10: True, 20: True}
    assert whole([1, 3, 2, 4, 5])[20] is False
    assert arrangement([1, 2], classes)[10][0] != arrangement([2, 1], classes)[10][0]


def test_empty_table(spark):
    assert extracted(spark, []) == []
