import numpy as np

from matchlake.llm.page_text import content_cluster, extract_main_text, main_text

LONG = "A long paragraph of the article with plenty of words in it, as articles tend to have. " * 3


def test_article_without_its_surroundings():
    html = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="</p><p>x";</script></head>
    <body class="has-sidebar"><nav><ul><li><a href="/">Home<li><a href="/n">News</ul></nav><!-- note -->
    <div class="cookie-notice"><p>We use cookies</p></div><article><header><h1>Fish &amp; chips</h1></header>
    <p>{LONG}<br><b>Left&nbsp;open<p>Short.</p><div class="adBox">Buy now</div><p>2 &lt; 3\n\t&eacute;</p>
    <section id="comments"><p>{LONG}</p></section></article><aside>{LONG}</aside>
    <form><p>Your mail</p></form><footer>&copy; Site</footer></body></html>"""
    body = LONG.strip()
    assert main_text(html) == f"Fish & chips\n{body} Left open\nShort.\n2 < 3 é"


def test_pages_without_an_article_element_use_the_cluster():
    links = "".join(f"<p><a href='/{i}'><b>go</b></a></p>" for i in range(12))
    html = f"<body><div>{links}</div><div><h2>Title</h2><p>{LONG}</p><p>No.</p><p>{LONG}</p></div><div>{links}</div></body>"
    assert main_text(html) == f"Title\n{LONG.strip()}\nNo.\n{LONG.strip()}"


def test_one_very_long_paragraph_does_not_cut_the_others():
    paragraphs = ["long " * 400, *(f"{i} " + "word " * 40 for i in range(20)), "The end."]
    html = f"<body><div><a href='/'>Home</a></div><div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div></body>"
    assert main_text(html) == "\n".join(p.strip() for p in paragraphs)


def test_text_outside_articles_outweighs_a_small_one():
    story = [f"{i} {LONG}".strip() for i in range(5)]
    card = f"<div><article><p>{LONG}</p></article></div>"
    html = f"<body><div>{''.join(f'<p>{p}</p>' for p in story)}</div>{card}</body>"
    assert main_text(html).split("\n")[:5] == story


def test_a_story_in_several_articles_stays_whole():
    story = [f"{i} {LONG}".strip() for i in range(3)]
    html = f"<body><div>{''.join(f'<article><p>{p}</p></article>' for p in story)}</div></body>"
    assert main_text(html) == "\n".join(story)


def test_marked_wrappers_keep_their_article():
    body = LONG.strip()
    side = "<div class='sidebar'><p>Other news</p></div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='no-ads'", "form", "div id='no-comments'"):
        end = wrapper.split()[0]
        assert main_text(f"<body><{wrapper}>{side}<article><p>{LONG}</p></article></{end}></body>") == body
        assert main_text(f"<body><{wrapper}>{side}<div><p>{LONG}</p><p>{LONG}</p></div></{end}></body>") == f"{body}\n{body}"
        assert main_text(f"<main><{wrapper}>{side}<p>{LONG}</p></{end}></main>") == body


def test_long_reader_comments_stay_out():
    replies = f"<section id='comments'><article><p>{LONG * 9}</p></article></section>"
    assert main_text(f"<article><p>{LONG}</p>{replies}</article>{replies}") == LONG.strip()


def test_replies_longer_than_the_story_are_not_the_story():
    body, reply = LONG.strip(), f"<article><p>{LONG * 4}</p></article>"
    for story in (f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p></div>"):
        for block in ("div class='replies'", "div class='comments'", "ol class='commentlist'", "section id='user-comments'"):
            assert main_text(f"<body>{story}<{block}>{reply}</{block.split()[0]}></body>") == body
            assert main_text(f"<body><{block}><li>{LONG * 4}</li></{block.split()[0]}>{story}</body>") == body


def test_names_that_only_contain_a_mark_are_content():
    parts = ["section id='binary-search'", "section id='related-work'", "h2 id='comments-on-style'", "p class='share-price'", "h2 id='search'"]
    html = "".join(f"<{part}>Part {i}</{part.split()[0]}>" for i, part in enumerate(parts))
    found = main_text(f"<article><p>{LONG}</p>{html}<div class='share-box'>Share</div><div class='relatedLinks'>More</div></article>")
    assert found == "\n".join([LONG.strip(), *(f"Part {i}" for i in range(len(parts)))])


def test_a_long_advert_beside_a_short_article_stays_out():
    assert main_text(f"<div class='ad'>{LONG}</div><article><p>Short.</p></article>") == "Short."


def test_equal_lines_are_all_content():
    assert content_cluster(np.array([5.0, 5.0, 5.0])).all()
    assert main_text("<p>one</p><p>one</p>") == "one\none"


def test_pages_of_any_kind(spark):
    rows = [(1, "u", "<p>a</p>", "old"), (1, "u", "<p>a</p>", "old"), (None, None, None, None), (2, None, "", None)]
    rows += [(3, "v", "<div>" * 100_000 + "deep", None), (4, "w", "plain < text & more", None), (5, "x", "<script>never closed", None)]
    rows += [(6, "y", f"<article><p>{'word ' * 200_000}", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, HTML string, Text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    texts = sorted((r["page_id"] or 0, r["text"]) for r in found.collect())
    assert [t for _, t in texts[:7]] == ["", "a", "a", "", "deep", "plain < text & more", ""]
    assert len(texts[7][1]) == 999_999
    assert extract_main_text(pages.limit(0)).collect() == []
