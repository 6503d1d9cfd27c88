"""Main text: whole articles of the pages table, made-up odd pages, and cuts against all labellings."""

import html
import itertools
import random
import re
import time

from tidyload.llm.main_text import Block, blocks, costs, extract_main_text, label, main_text, page_texts


def test_query_returns_whole_articles(spark, data_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()}
    rows = page_texts(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)
        want = [" ".join(html.unescape(re.sub(r"</?b>|<br>", " ", p)).split()) for p in re.split(r"</?(?:p|h1)>", article[1])]
        assert re.sub(r"\s+", " ", r.text) == " ".join(p for p in want if p) and r.n_chars == len(r.text)


PAGE = """<body><header class="site-header"><h1>Site</h1><p>The best site of all, read by everyone every day.</p></header>
<div class="cookie-notice"><p>We use cookies to make this site better for you and all others.</p></div>
<div id="wrap"><div class=post-content><h2>A  title &amp; more</h2><p>First <a href="/x">linked</a> para<b>graph</b>&nbsp;here.
<p>Second, <i>short</i>.<ul><li>one<li>two</ul><script>if (a < b) "</p>"</script><form><p>Your name</p><input></form>
<pre>code   x</pre></div><aside><p>Read also these other stories of the week, they are good.</p></aside>
<section id="comments"><p>Great article, I have read it twice and will read it again!</p></section></div>
<footer>&copy; us</footer></body>"""


def test_odd_pages(spark):
    assert main_text(PAGE).split("\n\n") == ["A title & more", "First linked paragraph here.", "Second, short.", "one", "two", "code x"]
    texts = {1: None, 2: "", 3: "just   text", 4: "<p>unclosed <b>bold<br>line", 5: "<nav><a href=x>menu</a></nav>", 6: "<",
             7: "<article><p>" + "long words " * 50_000, 8: "<article><p>a<!-- b", 9: "<div>" * 2000 + "deep text here"}
    pages = spark.createDataFrame([(k, "u", v, 3) for k, v in texts.items()], "page_id long, url string, html string, n_chars int")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {1: "", 2: "", 3: "just text", 4: "unclosed bold line", 5: "", 6: "<", 7: ("long words " * 50_000).strip(), 8: "a",
                   9: "deep text here"}
    assert extract_main_text(pages.limit(0)).count() == 0


LINE = "A sentence of an article that goes on for some time, as sentences in articles do, with commas and all. "


def test_neighbours_decide_about_short_blocks():
    """Made-up pages on which the cut and the blocks' own costs disagree."""
    history = f"<div class='social-history'><h2>The towns</h2><p>{LINE * 3}</p><p>It did not last.</p><p>{LINE * 3}</p></div>"
    page = f"<main><p>{LINE}</p>{history}<div class='social-links'><p>Share it</p></div></main>"
    assert main_text(page) == "\n\n".join([LINE.strip(), "The towns", (LINE * 3).strip(), "It did not last.", (LINE * 3).strip()])
    plain = f"<div><p>{LINE * 3}</p><p><a href=x>See the full table here</a></p><p>{LINE * 3}</p></div>"
    menu = "<div>" + "".join(f"<li><a href=x>Page {i}</a></li>" for i in range(4)) + "<li>More</li><li><a href=y>Last</a></li></div>"
    assert main_text(menu + plain) == "\n\n".join([(LINE * 3).strip(), "See the full table here", (LINE * 3).strip()])
    for html_text, decided in ((page, "It did not last."), (menu + plain, "More"), (menu + plain, "See the full table here")):
        found = blocks(html_text)
        at = [b.text for b in found].index(decided)
        assert label(found)[at] != (costs(found)[at] > 0)


def test_names_of_other_subjects_are_half_a_sign():
    for name, keep in (("social-history", True), ("cookie-recipe", True), ("site-footer", False), ("cookie_bar", False),
                       ("user-comments", False), ("ad", False), ("adhesive", True)):
        assert (LINE.strip() in main_text(f"<article><p>{LINE}</p><div class='{name}'><p>{LINE * 3} {name}</p></div></article>").split("\n\n"))
        assert (name in main_text(f"<article><p>{LINE}</p><div class='{name}'><p>{LINE * 3} {name}</p></div></article>")) == keep, name


def test_time_grows_with_the_length_of_a_page():
    items = [f"item {i}" for i in range(50_000)]
    began = time.process_time()
    assert main_text("<main><ul><li>" + "<li>".join(items) + "</ul></main>") == "\n\n".join(items)
    assert time.process_time() - began < 60  # about 2 seconds; searching all blocks again for each took over 20 minutes


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(60):
        page = [Block("x" * rng.randint(1, 500), rng.randint(0, 2), rng.random() < 0.5, rng.random() < 0.3, False, rng.random())
                for _ in range(9)]
        near, siblings, gain = 2.0, 3.0, costs(page)

        def total(labels, page=page, near=near, siblings=siblings, gain=gain):
            cost = sum(max(-g, 0) if keep else max(g, 0) for g, keep in zip(gain, labels)) + sum(near * (a != b) for a, b in zip(labels, labels[1:]))
            for parent in range(3):
                own = [keep for b, keep in zip(page, labels) if b.parent == parent]
                cost += sum(siblings * (a != b) for a, b in zip(own, own[1:]))
            return cost

        best = min(total(x) for x in itertools.product((False, True), repeat=9))
        assert abs(total(label(page, near, siblings)) - best) < 1e-6
