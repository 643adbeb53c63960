"""WARC archives, page text and neighbour search. All pages are made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweave.llm import main_text, neighbours, warc


def test_archived_pages_read_back_as_written(spark, scratch_dir):
    long = "<p>é " + "x" * 200 + "\r\n\r\n</p>"
    pages = [(5, "http://a/1", long), (3, None, long), (9, "http://a/2\nX: y", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("other"))
    index = warc.index_archives(warc.write_archives(df.repartition(3), scratch_dir + "/archives"))
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if page_id in (5, 9) else ("response", None))
        assert row["payload"] == (None if page_id in (5, 9) else payload)
    some = warc.read_records(index.where("page_id IN (3, 6)")).collect()
    assert {r["page_id"] for r in some} == {3, 6}
    assert warc.read_records(warc.index_archives(warc.write_archives(df.limit(0), scratch_dir + "/none"))).count() == 0


def test_many_archives_are_indexed_and_read_by_many_tasks(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(200)], "page_id long, url string, html string")
    files = warc.write_archives(pages.repartition(40), scratch_dir + "/archives")
    index = warc.index_archives(files)
    assert files.count() > 20 and len(index.select("file").distinct().collect()) == files.count()
    assert len(index.inputFiles()) > 20  # one per indexing task
    tasks = warc.read_records(index).select("page_id", F.spark_partition_id().alias("task"))
    assert tasks.select("task").distinct().count() > 20 and tasks.select("page_id").distinct().count() == 200


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("<nav><a>menu</a></nav><footer>end</footer>", ""),
    ("<body><header>top</header><main><h1>T &amp; x</h1><p>a  b<br>c&nbsp;d <b>e</b>f</p></main><footer>f</footer>", "T & x\na b c d ef"),
    ("<main><article><p>one<p>two<div class='sidebar'>no</div><ul><li>x<li>y</ul></article><p>related</p></main>", "one\ntwo\nx\ny"),
    ("<article><p>text</p><section id=comments><article><p>first!</p></article></section></article>", "text"),
    ("<form><article><p>kept</p><form>search</form></article></form>", "kept"),
    ("<article><script>a<p>b</script><p>unclosed", "unclosed"),
    ("<div class='content-sidebar-wrap'><div class='sidebar'>no</div><main><p>story</p></main><p>no</p></div>", "story"),
    ("<div id='page' class='has-sidebar'><p>" + "long text " * 20 + "</p></div>", ("long text " * 20).strip()),
    ("<main><article><p>post</p></article><div id='comments'><article>a much longer comment</article></div></main>", "post"),
    ("<main><p>" + "story " * 40 + "</p><article><h3>Teaser</h3><p>read on</p></article></main>", ("story " * 40).strip()),
    ("<main><article><p>" + "first " * 40 + "</p></article><article><p>" + "second " * 20 + "</p></article></main>",
     ("first " * 40).strip() + "\n" + ("second " * 20).strip()),
    ("<div><p>" + "x" * 90 + "</p></div><div><h2>Head</h2></div><table><tr><td>a</td></tr><tr><td>b</td></tr></table><div><p>end</p></div>",
     "x" * 90 + "\nHead\na\nb\nend"),
    ("<p>" + "x" * 90 + "</p><nav><ul><li>1</li><li>2</li></ul></nav><p>short</p><nav><ul><li>3</li></ul></nav><p>" + "y" * 90,
     "x" * 90 + "\nshort\n" + "y" * 90),
    ("<div><p>" + "long text " * 20 + "</p></div><div class='related'><article>other</article></div>", ("long text " * 20).strip()),
    ("<article><div class='elementor-widget elementor-widget-text-editor'><p>" + "built " * 30 + "</p></div>"
     "<div class='elementor-widget-nav-menu'>menu</div><div class='elementor-widget'><h2>End</h2></div></article>", ("built " * 30).strip() + "\nEnd"),
    ("<article><p>" + "story " * 30 + "</p><div class='widget'>weather today</div></article>", ("story " * 30).strip()),
    ("<div class='cookie-notice'>" + "we use cookies " * 20 + "</div>", ""),
    ("<div>short</div><div></div><div></div><div></div><div>" + "long text " * 20 + "</div>", ("long text " * 20).strip()),
])
def test_main_text_of_pages(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("surge", [1, 30, 80])
def test_stretches_equal_walking_over_the_lines(surge):
    rng = np.random.default_rng(surge)
    for _ in range(300):
        lengths = [int(n) * int(rng.random() < 0.5) for n in rng.integers(0, 60, rng.integers(0, 25))]
        inside, expected = False, set()
        for i in range(len(lengths)):
            window = lengths[i : i + main_text.WINDOW_LINES]
            inside = any(window) if inside else sum(window) >= surge and lengths[i] > 0
            expected |= {i} if inside else set()
        assert {i for a, b in main_text.dense_stretches(lengths, surge) for i in range(a, b)} == expected


def test_page_texts_of_odd_rows(spark):
    rows = [(1, "u", None), (1, "u", None), (2, None, "<article>é😀</article>")]
    got = main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in got) == [(1, "", 0), (1, "", 0), (2, "é😀", 2)]
    clashing = spark.createDataFrame([(1, "u", "<p>a", "x", 7)], "page_id long, url string, html string, text string, n_chars int")
    assert main_text.page_texts(clashing).first().asDict() == {"page_id": 1, "url": "u", "text": "a", "n_chars": 1}
    assert main_text.page_texts(clashing.limit(0)).count() == 0


def test_rows_that_share_an_id_count_once(spark):
    vectors = [(i, [float(i), 1.0]) for i in range(30)]
    rows = vectors + vectors[:1] * 3 + vectors[1:2] * 20 + [(2, [500.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df.repartition(4), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(i, i, float(i)) for i in range(1, 11)]


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 24))
    vectors = np.concatenate([centres[rng.integers(0, 8, 600)] + rng.normal(size=(600, 24)) * 0.4, np.ones((5, 24))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(df.withColumn("code", F.lit(1)), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(got) == list(range(0, 605, 50))
    exact = vectors.astype(np.float64)
    same = 0
    for query, found in got.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(exact)), distance)) if i != query][:10]
        same += len({v for v, _ in found.values()} & set(order))
        assert all(score == pytest.approx(distance[v]) for v, score in found.values())
        assert [found[i + 1][1] for i in range(10)] == sorted(score for _, score in found.values())
    assert same >= 0.9 * 10 * len(got)
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
