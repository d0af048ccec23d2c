import time

import pytest

from callcorpus.llm.main_text import extract_main_text, main_text

# Pages made up for the test.
STORY = "<h1>A &amp; B</h1><p>First <b>long</b>\n paragraph of the story, with words.<p>Second one &copy;<br>with a <a href=/x>link</a>."
TEXT = "A & B\nFirst long paragraph of the story, with words.\nSecond one © with a link."


@pytest.mark.parametrize("page", [
    f"<title>t</title><body><nav><a href=/>Home</a></nav><article>{STORY}</article><footer>foot</footer>",
    f"<div class='site-menu'><ul><li><a href=/a>a</a></ul></div><div><div>{STORY}</div></div><aside>More</aside>",
    f"<body class=has-sidebar><div id=cookieNotice>We use cookies, a long notice that says so.</div><main>{STORY}"
    "<section class=comments><p>A reader's comment that is longer than the story itself, with many words.</section></main>",
    f"<script>var a='</p><p>no';</script><article></span>{STORY}<form><p>Sign up<input></form><!-- no --><style>p{{}}</style></article>",
    f"<article><header>{STORY[:18]}</header>{STORY[18:]}",
    STORY,
])
def test_story_without_its_surroundings(page):
    assert main_text(page) == TEXT


HALF = "<p>" + " ".join(["Some more words of the story."] * 5) + "</p>"
LINKS = "<ul>" + "<li><a href=/x>Another page of this site</a></li>" * 9 + "</ul>"


def test_article_in_several_containers():
    page = f"<body><h1>Top</h1><div>{HALF * 3}</div>{LINKS}<div>{HALF * 2}</div></body>"
    assert main_text(page).split("\n") == ["Top"] + [HALF[3:-4]] * 5
    assert main_text(f"<body><div>{page[6:-7]}</div></body>") == main_text(page)


@pytest.mark.parametrize("page", [
    f"<div class='widget Blog'><div>{STORY}</div><div class=share>Share this</div></div><div class=widget>About</div>",
    f"<div class=elementor-widget><article>{STORY}</article><div class=comments><article>{HALF * 9}</article></div></div>",
    f"<form id=aspnetForm><div class=menu>Menu</div><div>{STORY}</div></form>",
])
def test_article_inside_a_named_element(page):
    assert main_text(page) == TEXT


def test_each_paragraph_in_a_named_element():
    assert main_text("<body>" + f"<div class=elementor-widget>{HALF}</div>" * 4).split("\n") == [HALF[3:-4]] * 4


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep text" + "</div>" * 3000
    pages = {1: None, 2: "", 3: "<p>", 4: "plain text", 5: "<a href=x>only a link</a>", 6: deep, 7: "<p>" + "word " * 200_000, 8: "a < b &amp &bogus; </"}
    df = spark.createDataFrame([(i, None, h, "t") for i, h in pages.items()], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    assert [got[i].text for i in (1, 2, 3, 4, 5, 6)] == ["", "", "", "plain text", "only a link", "deep text"]
    assert got[7].n_chars == 999_999 and got[8].text.startswith("a < b & &bogus;")
    assert extract_main_text(df.limit(0)).collect() == []


@pytest.mark.parametrize("page", ["<span>" * 8000 + "<p>x y z " * 8000, "<span><p>some text " * 8000, "<ul>" + "<span>a" * 8000 + "<li>b" * 8000,
                                  "<b><div>" + "<span>w" * 8000 + "</b>" * 8000])
def test_thousands_of_unclosed_tags(page):
    start = time.process_time()
    assert main_text(page) and time.process_time() - start < 3
