"""Page texts against expected ones, vector operators against brute force. All rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm.near_vectors import _audit, near_duplicate_vectors
from tickflow.llm.pages import extract_main_text, main_text
from tickflow.llm.vector_search import nearest

LONG = "A sentence that is long enough to be the body of an article, with a clause or two. " * 2


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; short", "plain & short"),
        (f"<nav><a>Home</a></nav><article><h1>T</h1><p>{LONG}<p>End.</article><footer>&copy;</footer>", f"T\n{LONG.strip()}\nEnd."),
        (f"<div class='menu'>a</div><div>{LONG}</div><div>b\n <i>c</i></div><div id=comments><p>{LONG}</p></div>", f"{LONG.strip()}\nb c"),
        (f"<script>var t='</p><p>no'</script><p title='a>b'>{LONG}</p><ul><li><a href=x>link</a></ul>", LONG.strip()),
        (f"<h1>T</h1><div class=ad>x</div><p>{LONG}</p><div class=ad>x</div><p>b</p><div class=ad>x</div><p>End.", f"T\n{LONG.strip()}\nb\nEnd."),
        (f"<p>{LONG}</p><div class=sidebar>x</div><p>b</p><p><a>link</a></p><nav>x</nav><p>{LONG}</p>", f"{LONG.strip()}\nb\nlink\n{LONG.strip()}"),
        (f"<p>{LONG}</p><nav>x</nav><article>A teaser.</article>", LONG.strip()),
        (f"<div class='content with-sidebar'><p>{LONG}</p><div class=sidebar>x</div></div><footer>f</footer>", LONG.strip()),
        (f"<div class='layout no-sidebar'><article>{LONG}</article></div>", LONG.strip()),
        (f"<body><form action=x><div class=menu>m</div><p>{LONG}</p><button>Send</button></form></body>", LONG.strip()),
        (f"<div class='menu layout'><div class='promo page'><p>{LONG}</p><div class=ad>x</div></div></div><p>b</p>", f"{LONG.strip()}\nb"),
        (f"<p>Short.</p><div class=comments><form><p>{LONG}</p></form></div>", "Short."),
        (f"<article>{LONG}<aside>advert</aside><p>after<!-- <p>no --></article>", f"{LONG.strip()}\nafter"),
    ],
)
def test_article_of_a_page(html, text):
    assert main_text(html) == text


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "u", "<p>é\U0001f600", 2)], "page_id long, url string, html string, text int")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, None, "", 0), (2, "u", "é\U0001f600", 2)]
    assert extract_main_text(pages.where("false")).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(3)
    rows = chance.standard_normal((1_500, 24)) * chance.uniform(0.5, 2, (1_500, 1))
    rows[1_000:1_300] = rows[0] + 0.02 * chance.standard_normal((300, 24))
    rows[1_300:1_310] = rows[7]
    rows = rows.astype(np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0] * 23 + [None], [float("inf")] * 24, [1.0] * 3]
    table = [*enumerate(rows.tolist()), *enumerate(odd, 2_000)]
    return spark.createDataFrame(table, "vec_id long, embedding array<float>").repartition(4).cache(), rows.astype(float)


def test_neighbours_against_all_vectors(vectors):
    table, rows = vectors
    found = nearest(table, F.col("id") % 20 == 0, k=10).toPandas()
    right = 0
    for asked, group in found.groupby("query_id"):
        score = rows @ rows[asked]
        score[asked] = -np.inf
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, 11)) and np.allclose(group.score, score[group.vec_id], atol=1e-12)
        assert (np.diff(group.score) <= 0).all()
        right += (group.score >= np.sort(score)[-10] - 1e-12).sum()
    assert found.query_id.nunique() == 75 and right / len(found) >= 0.9


def test_near_vectors_equal_all_pairs(vectors):
    table, rows = vectors
    found = near_duplicate_vectors(table, block=128).toPandas().set_index("vec_id")
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.95
    assert (found.n_links[range(1_500)] == near.sum(1) - 1).all()
    group = np.arange(1_500)
    for _ in range(10):
        group = np.array([group[row].min() for row in near])
    assert (found.component_id[range(1_500)] == group).all()
    odd = found.loc[range(2_000, 2_007)]
    assert (odd.n_links == 0).all() and (odd.component_id == odd.index).all()


def test_links_between_tight_groups(spark):
    # Two groups with an inner cosine of 0.9999 and 0.96 across.
    chance = np.random.default_rng(5)
    rows = chance.standard_normal((1_000, 24))
    first, other = np.linalg.qr(chance.standard_normal((24, 2)))[0].T
    rows[:200], rows[200:400] = first, 0.96 * first + 0.28 * other
    rows[:400] += 0.002 * chance.standard_normal((400, 24))
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")
    found = near_duplicate_vectors(table).where("vec_id < 400").toPandas()
    assert (found.n_links == 399).all() and (found.component_id == 0).all()


def test_a_large_group_hides_no_missing_pair(spark):
    # 1,000 links each in one group, and a pair of which one end was put elsewhere.
    rows = [(i, 0, [1.0, i / 1e6], 1) for i in range(1_000)] + [(1_000, 1_000, [-1.0, 0.0], 1), (1_001, 1_001, [-1.0, 0.1], 1)]
    held = spark.createDataFrame(rows, "id long, component_id long, vector array<float>, copies long")
    assert _audit(held, len(rows), 2, 0.95, 8, 2_000) == 0


def test_no_vectors(vectors):
    table = vectors[0].where("vec_id >= 2000 and vec_id < 2006")
    assert nearest(table, F.lit(True)).count() == 0
    assert near_duplicate_vectors(table).count() == 6
