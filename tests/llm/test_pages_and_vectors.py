"""Main text of made-up pages, and vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstar.llm.page_text import extract_pages, main_text
from parcelstar.llm import vector_search
from parcelstar.llm.vector_search import Cell, nearest_vectors, range_bounds, segment_statistics


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain words only, long enough", "plain words only, long enough"),
    ("<body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>4 &lt; 5<script>'</p>'</script></article>"
     "<div class='comments'><p>No!</div><footer>&copy; me</footer>", "A & B\nOne two three\n4 < 5"),
    ("<div id=menu><a href=x>Home</a></div><header>Site</header><div><h2>Title</h2><p>A sentence that is long enough to be text."
     "<p>Short.</div><aside>Buy</aside><form>Name <input></form>", "Title\nA sentence that is long enough to be text.\nShort."),
    ("<article><p>kept<div class=ad>cut</div><!-- <p>gone --><p>too</article>", "kept\ntoo"),
    ("<nav>unclosed <article><p>still there</article>", "still there"),
    ("<div class='page with-sidebar'><article><p>whole</article><div class='sidebar'>cut</div></div>", "whole"),
    ("<form id=login><div class=sidebar><main><p>in a form</main></div></form><p>outside", "in a form"),
    ("<div class=content>" + "<p>The text of this page stands in divs." * 4 + "</div><div class=related><article>Next</article></div>",
     "\n".join(["The text of this page stands in divs."] * 4)),
    ("<article><p>The post.</article><div id=comments><article><p>" + "A long comment. " * 9 + "</article></div>", "The post."),
    ("<div>Hello!</div><div><div><h1>Title</h1></div><div>By me</div><div><p>" + "Some text. " * 20 + "<p>End.</div></div>"
     "<div><a href=x>More</a></div><div>(c) 2020 Someone</div>", "Title\nBy me\n" + " ".join(["Some text."] * 20) + "\nEnd."),
    ("<article><h1>Title</h1><div><p>" + "Some text. " * 20 + "</div><div><p>" + "More text. " * 20 + "<p>End.</div><div>All rights reserved.</div></article>",
     "Title\n" + " ".join(["Some text."] * 20) + "\n" + " ".join(["More text."] * 20) + "\nEnd."),
    # Short, linked and captioned parts of an article belong to it.
    ("<article><p><a href=x>First link.</a></p><div><p>A short lead.</p></div><div><p>" + "Some text. " * 20 + "</p></div><figure><img src=x>"
     "<figcaption>A caption.</figcaption></figure><div><h2>Conclusion</h2><p>Buy local.</p></div><div><ul><li><a href=y>One</a><li><a href=z>Two</a></ul></div>"
     "<div><p><a href=x>Last link.</a></p></div></article><div>Elsewhere.</div>",
     "First link.\nA short lead.\n" + " ".join(["Some text."] * 20) + "\nA caption.\nConclusion\nBuy local.\nOne\nTwo\nLast link."),
    ("<div><h1>Title</h1><p>" + "Some text. " * 20 + "</p></div><div><div><h2>Conclusion</h2><p>Buy local.</p></div></div><div><div>Hello!</div></div>",
     "Title\n" + " ".join(["Some text."] * 20) + "\nConclusion\nBuy local."),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", None, "x"), (2, None, "<p>" + "long " * 30_000, "x"), (2, None, "<p>" + "long " * 30_000, "x")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r["page_id"], r["n_chars"]) for r in found) == [(1, 0), (2, 149_999), (2, 149_999)]


def test_segment_statistics_bound_products():
    x = np.random.default_rng(1).normal(3, 2, (60, 37))
    for segments in (1, 4, 16, 64):
        s = segment_statistics(x, segments)
        assert (s @ s.T >= x @ x.T - 1e-6).all()
        assert (range_bounds(s, s[:20].min(0)[None], s[:20].max(0)[None]) >= (x @ x[:20].T).max(1)[:, None] - 1e-6).all()


def test_bounds_spare_most_products_of_clustered_vectors():
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(0, 40, (30, 8)), 8, axis=1)[rng.integers(0, 30, 3000)] + rng.normal(0, 2, (3000, 64))
    x, ids = np.floor(x), np.arange(3000)
    cell, exact = Cell(x, ids), x[:200] @ x.T
    exact[ids[:200], ids[:200]] = -np.inf
    floors = np.sort(exact, axis=1)[:, -20]
    q, v, score = cell.best(x[:200], ids[:200], floors, 20)
    assert (np.bincount(q) == 20).all() and (score.reshape(200, 20) == -np.sort(-exact, axis=1)[:, :20]).all()
    assert cell.multiplied < 0.2 * exact.size


@pytest.mark.parametrize("rows, held", [(4096, 1 << 22), (50, 400)])  # one cell, and many that are split
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, rows, held):
    monkeypatch.setattr(vector_search, "_CELL_ROWS", rows)
    monkeypatch.setattr(vector_search, "_HELD", held)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=12).round(1) for i in range(0, 900)}
    vectors |= {i: vectors[3] for i in range(900, 960)}  # ties
    odd = [(2000, None), (2020, [1.0, None]), (2040, [float("nan")] * 12), (2060, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in vectors.items()), *odd], "vec_id long, embedding array<float>")
    found = [tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=7).collect()]
    whole = {i: np.floor(64 * v.astype(np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(found) == sorted(expected)
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_different_vectors_of_one_id_all_take_part(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [2.0, 1.0]), (1, [1.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 0, k=1, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2), (0, 1, 1, 3)]
