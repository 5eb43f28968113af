"""Page texts and archives, on small invented sites."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from hostelry.llm import page_text
from hostelry.llm.archives import read_archives, write_archives
from hostelry.llm.page_text import extract_text

PAGES = "page_id long, url string, html string, text string, host string, shard int"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", 1) for r in rows], PAGES)


def test_site_template_goes_and_articles_stay(spark):
    same = "<div>Welcome to our site</div>"
    rows = [(i, f"http://a.example/{i}", f"{same}<div><h1>Title {i}</h1><p>Body &amp;\n text {i}<p>more {i}<br>x</div>") for i in range(5)]
    rows += [(10 + i, f"http://b.example/{i}", f"{same}<nav>menu</nav><article><p>Quoted by all</p><aside>ad</aside>"
              "<div class='comments'><p>hi</p></div></article>" + f"<footer>{i}</footer>") for i in range(5)]
    rows += [(20, "http://c.example", same + "<form>q</form><script>var t='</p>'</script><ul><li>a<li><b>b</b>c</ul>")]
    rows += [(21, None, None), (None, "no host", ""), (22, "http://a.example/", "<p"), (20, "http://c.example", "")]
    got = [(r.page_id, r.text, r.n_chars) for r in extract_text(_pages(spark, rows), ["page_id"]).collect()]
    want = [(i, f"Title {i}\nBody & text {i}\nmore {i} x") for i in range(5)] + [(10 + i, "Quoted by all") for i in range(5)]
    want += [(20, "Welcome to our site\na\nbc"), (21, ""), (None, ""), (20, "")]
    assert sorted(((i, t, len(t)) for i, t in want), key=str) == sorted((g for g in got if g[0] != 22), key=str)
    assert extract_text(_pages(spark, []), ["page_id"]).count() == 0


def _texts(spark, rows):
    return {r.page_id: r.text for r in extract_text(_pages(spark, rows), ["page_id"]).collect()}


def test_template_inside_articles_goes(spark):
    box = "<div class='x'><p>Get our weekly letter by mail</div>"
    rows = [(i, f"http://a.example/{i}", f"<article><h1>Title {i}</h1>{box}<p>This is the long body of article {i}</article>") for i in range(4)]
    copy = "<article><h2>A notice for all</h2><p>This whole article is published on many pages</article>"
    rows += [(10 + i, f"http://a.example/{i}/copy", f"<div>{i}{copy}</div>") for i in range(4)]
    want = {i: f"Title {i}\nThis is the long body of article {i}" for i in range(4)}
    assert _texts(spark, rows) == want | {10 + i: "A notice for all\nThis whole article is published on many pages" for i in range(4)}


def test_a_paragraph_that_some_articles_share_stays(spark):
    license_line = "<p>Released under the terms of a public license</p>"
    rows = [(i, f"http://a.example/{i}", f"<article><p>This is the long body of article {i}</p>{license_line if i < 4 else ''}</article>") for i in range(10)]
    want = {i: f"This is the long body of article {i}" + ("\nReleased under the terms of a public license" if i < 4 else "") for i in range(10)}
    assert _texts(spark, rows) == want


def test_pages_are_shuffled_to_many_templates(spark, monkeypatch):
    rows = [(i, f"http://a.example/{i}", f"<div>Winter sale</div><p>Body {i}") for i in range(5)] + [(9, None, "<div>Winter sale</div>"), (8, "x", "é " * 200_000)]
    want = {i: f"Body {i}" for i in range(5)} | {9: "Winter sale", 8: ("é " * 200_000).strip()}
    assert _texts(spark, rows) == want
    monkeypatch.setattr(page_text, "BROADCAST_ELEMENTS", 0)
    assert _texts(spark, rows) == want


def test_template_on_few_pages_of_a_large_host_goes(spark):
    rows = [(i, f"http://a.example/{i}", ("<div>Winter sale</div>" if i < 3 else "") + f"<p>Body {i}") for i in range(200)]
    assert _texts(spark, rows) == {i: f"Body {i}" for i in range(200)}


def test_classes_that_tell_of_the_layout_keep_the_article(spark):
    story = "<article class='post'><p>The story itself</article>"
    aside = "<div class='related'><article><p>Other</article></div>"
    pages = [f"<body class='has-sidebar'>{story}", f"<div class='right-sidebar'>{story}{aside}</div>",
             "<main class='no-sidebar'><p>The story itself</main>", "<body class='has-sidebar'><p>The story itself"]
    assert _texts(spark, [(i, None, h) for i, h in enumerate(pages)]) == dict.fromkeys(range(4), "The story itself")


def test_archives_come_back_and_are_the_same_each_time(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (None, "u", long), (7, "u", ""), (7, "u", "")]
    files = []
    for n in (1, 3):
        folder = f"file://{tmp_path}/{n}"
        files.append(sorted(map(tuple, write_archives(_pages(spark, rows).repartition(n), folder).collect())))
    assert files[0] == files[1]
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(spark, folder).collect()]
    raw = [(i, (h or "").encode()) for i, _, h in rows]
    want = [(i, len(b), hashlib.sha1(b).hexdigest(), *(("revisit", 3) if i in (1, 2) else ("response", None))) for i, b in raw]
    assert sorted(got, key=str) == sorted(want, key=str)
    write_archives(_pages(spark, []), f"file://{tmp_path}/none")
    assert read_archives(spark, f"file://{tmp_path}/none").count() == 0


def test_archives_are_even_and_roll_by_size_whatever_the_ids(spark, tmp_path):
    rng = random.Random(8)
    ids = [*range(300), 10**17, *[None] * 100]
    rows = [(i, f"http://a/{n}", "".join(rng.choices("abcdefgh", k=4000))) for n, i in enumerate(ids)]
    folder = f"file://{tmp_path}/even"
    files = write_archives(_pages(spark, rows), folder, shard_bytes=200_000, file_bytes=30_000).collect()
    shards = Counter()
    for f in files:
        shards[f.path.split("-")[1]] += f.records
        assert f.bytes < 35_000
    assert sum(shards.values()) == 401 and 9 <= len(shards) <= 12 and max(shards.values()) <= 45
    assert len(files) >= 2 * len(shards)
    assert read_archives(spark, folder).where("payload is not null").count() == 401
