"""Main texts of made-up sites: what is declared, what only repetition gives away, and broken markup."""

import random

from pyspark.sql import functions as F

from shiftwise.llm.dom import parse_page
from shiftwise.llm.main_text import main_text, text_blocks


def _texts(html):
    return [t for _, t in text_blocks(parse_page(html))[0]]


def test_declared_parts_go_and_markup_is_read_leniently():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
      <header>Site</header><div id="cookie-notice">We use cookies</div><div class="page with-menu"><nav><ul><li><a>Home</a></ul></nav>
      <article class="no-comments"><header><h1>Fish &amp; chips</h1></header><p><b>First<br>line  &lt;b&gt;&nbsp;x<p>Second <i>one</i>.</p>
      <ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>1<td>2</table>loose <aside>More</aside>end<!-- <p>no</p> --></article>
      <div class="CommentList">Nice!</div><section id="comments">Bad!</section></div><form>Search</form><footer>&copy;</footer></body></html>"""
    assert _texts(page) == ["Fish & chips", "First line <b> x", "Second one.", "a", "b", "c", "1", "2", "loose", "end"]
    assert _texts(None) == _texts("") == _texts("<nav>Home</nav><p></p>") == []
    assert _texts("<div class='post no-comments'><div class='post-header'>Title</div>Text<div id=post-comments>Ha</div></div>") == ["Title", "Text"]
    assert _texts("<form><main class=banner><article class='post tag-cookies'>Cake</article><ol class=comments><li><article class=comment>Ha</article></ol>") == ["Cake"]
    assert _texts("<div class=ad>" * 3000 + "deep") == []
    assert _texts("plain &amp text") == ["plain & text"]
    assert len(_texts("<div>" * 5000 + "deep")) == 1


def test_template_parts_without_a_telling_name_are_found_by_repetition(spark):
    # Made-up sites: one has unnamed boilerplate, one has few pages and the same style of teaser.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    teasers = [f"Teaser {i}" for i in range(8)]
    rows, expected = [], {}
    for i in range(150):
        host = "few.example" if i % 50 == 0 else "big.example"
        body = [" ".join(word() for _ in range(12)) for _ in range(rng.randint(2, 9))] + ["The same last line."]
        expected[i] = "\n\n".join([f"Title {i}", "Summary", *body])
        rows.append((i, f"https://{host}/{i}", f"<div class=x7>{rng.choice(teasers)}</div><div class=story><h1>Title {i}</h1><h2>Summary</h2>"
                     + "".join(f"<p>{p}</p>" for p in body) + "</div><div><p>All rights reserved</p></div>"))
    rows += [(500, None, None), (501, "no url", ""), (502, "http://one.example", "<article>Same</article>"), (502, "http://one.example", "<article>Same</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    out = main_text(pages)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    got = sorted(map(tuple, out.select("page_id", "text", "n_chars").collect()))
    expected |= {500: "", 501: ""}
    assert got == sorted([(i, t, len(t)) for i, t in expected.items()] + [(502, "Same", 4)] * 2)
    assert main_text(pages.limit(0)).collect() == []
