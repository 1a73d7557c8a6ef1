"""Text extraction: held-out layouts, exact text and odd pages."""

import re

from geomart.llm import pages


def test_articles_of_the_given_pages_are_exact(spark, small_dir):
    rows = {r["page_id"]: r for r in pages.extract_pages(spark, small_dir).collect()}
    given = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    right = 0
    for page in given:
        article = re.search(r"<article>(.*?)</article>", page["html"], re.S)[1]
        inner = re.sub(r"<(?:br|/?p|/?h1)\b[^>]*>", " ", article)
        want = " ".join(pages.html.unescape(re.sub(r"</?b>", "", inner)).split())
        right += rows[page["page_id"]]["text"] == want
        assert rows[page["page_id"]]["n_chars"] == len(rows[page["page_id"]]["text"])
    assert right == len(given) == len(rows)


def test_unseen_layout_and_odd_pages(spark):
    page = ("<html><head><title>T</title></head><body><div class='top-menu'><a href='/'>Home</a> <a href='/b'>News</a></div>"
            "<div class=\"article-content\"><h2>Rain &amp; wind</h2><p>It rained  all day,\nand the <b>wi</b>nd was strong over the hills near the coast.</p>"
            "<script>if (a < b) {}</script><p>More rain will come at night, say those who watch the sky and the sea.</p></div>"
            "<div id='comments'><div class='comment'>I like this very much, thank you for the news.</div></div>"
            "<footer><p>&copy; 2020 News</p></footer></body></html>")
    odd = [None, "", "plain words only, without any tag at all.", "<p>open <b>never closed", "<", "<!-- only", "<div " * 50]
    df = spark.createDataFrame([(i, h, 1) for i, h in enumerate([page, *odd])], "page_id long, html string, text int")
    model = pages.learn(df)
    got = {r["page_id"]: r["text"] for r in pages.extract_text(df, model, keep=("page_id",)).collect()}
    assert got[0] == ("Rain & wind It rained all day, and the wind was strong over the hills near the coast. "
                      "More rain will come at night, say those who watch the sky and the sea.")
    assert got[1] == got[2] == got[6] == "" and len(got) == 8


def test_left_out_end_tags_lose_no_text():
    texts = lambda page: [(b[1], any(p.startswith("head ") for p in b[0])) for b in pages.leaf_blocks(page)]
    article = "<article><p>One</p><p>Two</p></article>"
    want = [("One", False), ("Two", False)]
    head = "<html><head><meta charset=utf-8><title>T</title><link href=x>"
    assert texts(f"{head}<body>{article}") == texts(f"{head}{article}") == texts(f"{head}</head><body>{article}") == want
    for icon in ("<svg class='a>b' />", "<svg width=1>", "<svg><title>i</title><svg><text>x</text></svg><svg/><text>y</text></svg>", "<iframe src=x>",
                 "<select><option>x</select>"):
        assert texts(f"<body>{icon}{article}") == texts(f"<body>{icon}{article}<svg/>") == want
    assert texts("<p>One</p><script>if (a < b) {}<p>Two</p>") == want[:1]


def test_held_out_made_up_layouts():
    made = pages.made_up_pages(seed=2)
    weights, moves = pages.train(pages.made_up_pages(seed=1))
    right = total = 0
    for blocks, labels in made:
        scores = [float(weights[list(pages._path_features(p) + pages._text_features(t, l))].sum()) for p, t, l in blocks]
        assert len(blocks) == len(labels)
        right += sum(a == b for a, b in zip(pages.main_blocks(scores, moves), labels))
        total += len(labels)
    assert right >= 0.97 * total
