import html
import re

import duckdb
import numpy as np
import pytest

from tallyspark.llm import articles as a
from tallyspark.llm.labeller import Labeller
from tallyspark.llm.markup import page_blocks

# All pages below are made up for these tests.
ODD = [
    ("<p>one<p>two &amp; three&nbsp;four &lt;b&gt;<br>five", ["one", "two & three four <b> five"]),
    ("<script>var t='</p>';</script>a <b>b</b>c<!-- <p>no</p> --><style>p{}</style> d", ["a bc d"]),
    ("<ul><li>x<ul><li>y</ul><li>z</ul><td>t<p class='a>b'>u</p \n>v", ["x", "y", "z", "t", "u", "v"]),
    ("1 < 2 & 3 > 2 &am <p x=\"", ["1 < 2 & 3 > 2 &am"]), ("<title>t</title><svg>s</svg><button>open", ["open"]),
    ("<script>never ends <p>x</p>", []), ("", []), ("  \n ", []), ("<p" * 3, []), ("&#x4e2d;&#0;<hr>é", ["中�", "é"]),
]


@pytest.mark.parametrize("page,texts", ODD)
def test_blocks_of_odd_markup(page, texts):
    assert [block.text for block in page_blocks(page)] == texts


def test_paths_close_missing_end_tags():
    blocks = page_blocks("<div class='Ad x1'><p>a<div id=main>b</div></div><table><tr><td>c<td>d<tr><td>e</table>f")
    assert [b.path.split(" in-")[0] for b in blocks] == ["div .ad .x p", "div .ad .x div .main", "table tr td", "table tr td", "table tr td", "in-body short"]


def test_gradients_equal_measured_slopes():
    draw, labeller = np.random.default_rng(1), Labeller(5, 3)
    items, mask = draw.normal(size=(4, 2, 5)).astype(np.float32), np.ones((4, 2, 1), np.float32)
    mask[2:, 1] = 0
    labels = draw.integers(0, 2, (4, 2))
    found, _ = labeller.gradients(items, mask, labels)
    for name, weight in labeller.weights.items():
        at = (0,) * weight.ndim
        own, step, losses = weight[at], 1e-2, []
        for move in (step, -step):
            weight[at] = own + move
            losses.append(labeller.gradients(items, mask, labels)[1])
        weight[at] = own
        assert abs((losses[0] - losses[1]) / (2 * step) - found[name][at]) < 2e-3, name


def by_pattern(page):
    inner = re.search(r"<article>(.*?)</article>", page, re.S)[1]
    blocks = (" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", x))).split()) for x in re.split("</?(?:p|h1)>", inner))
    return "\n\n".join(x for x in blocks if x)


def test_articles_of_the_given_pages_are_whole(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    # Learned from some pages, tried on the others.
    found = a.with_article(pages.where("page_id % 2 = 1"), a.learn_articles(pages.where("page_id % 2 = 0"))).collect()
    truth = dict(duckdb.sql(f"SELECT page_id, html FROM '{sf001}/pages.parquet'").fetchall())
    right = sum(row.text == by_pattern(truth[row.page_id]) for row in found)
    assert len(found) > 100 and right >= 0.98 * len(found)


def test_other_layouts_and_odd_rows(spark, sf001):
    story = "The first paragraph tells how it all began. ", "The second one is longer, it tells what came of it in the end. "
    text = f"A headline\n\n{story[0].strip()}\n\n{(story[1] * 3).strip()}"
    inner = f"<h1>A headline</h1><p>{story[0]}</p><p>{story[1] * 3}</p>"
    layouts = [
        f"<div class='menu'><ul><li><a>Home</a><li><a>News</a></ul></div><div class='post-content'>{inner}</div><div class='footer'>2020</div>",
        f"<div class='cookie-notice'>We use cookies on this site. Do you agree?</div><main>{inner}</main><aside><p>Read also this</p></aside>",
        f"<nav>Home</nav><article>{inner}<div class='comments'><p>I liked it very much!</p></div></article><footer>Imprint</footer>",
        f"<header>My site</header><div id='content'>{inner}</div><form>Search here</form>",
    ]
    odd = [None, "", "<script>x</script>", "<article><p>" + "word " * 60_000 + "</p></article>"]
    rows = [(i, None, page, 1) for i, page in enumerate([*layouts, *odd, layouts[0]])] + [(None, "u", None, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    learned = a.learn_articles(spark.read.parquet(f"{sf001}/pages.parquet"))
    found = {row.page_id: row.text for row in a.with_article(pages, learned).collect()}
    assert len(found) == len(rows) and [found[i] for i in range(4)] == [text] * 4 and found[8] == text
    assert found[4] == found[5] == found[6] == found[None] == "" and found[7].count(" ") == 59_999
    assert a.with_article(pages, a.learn_articles(pages.where("html IS NULL"))).where("text <> ''").count() == 0
    assert a.with_article(pages.limit(0), a.learn_articles(pages.limit(0))).count() == 0


def test_pages_without_marks_teach_too(spark):
    page = "<div class='menu'>Home</div><div class='text'><p>{}</p></div>"
    pages = spark.createDataFrame([(i, "u", page.format(f"word{i} and others " * 12)) for i in range(40)], "page_id long, url string, html string")
    found = a.with_article(pages, a.learn_articles(pages)).collect()
    assert sum(row.text == (f"word{row.page_id} and others " * 12).strip() for row in found) >= 38
