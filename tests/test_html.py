from callcorpus.functions.html import article_text, quote_page_links


def test_inline_tags_split_lines_and_entities_decode():
    html = '<div class="x article-body"><p>a <b>b</b></p><div>c &amp; d</div></div>'
    assert article_text(html) == (True, "a\nb\nc & d")


def test_empty_body_and_missing_body():
    assert article_text('<div class="article-body"></div>') == (True, "")
    assert article_text("<p>no body</p>") == (False, None)
    assert article_text(None) == (False, None)


def test_script_comment_decoy_and_unclosed_paragraphs():
    html = ('<script>var a = "<div class=\'article-body\'>x</div>";</script>'
            '<div class="article-body-ad">ad</div>'
            '<div class=article-body><p>one<p>two<!-- note -->three<br>four&nbsp;'
            '<style>p{}</style></div><div class=article-body>second</div>')
    assert article_text(html) == (True, "one\ntwo\nthree\nfour")


def test_crlf_and_no_break_space_are_normalised():
    assert article_text('<div class="article-body">  a\r\nb  </div>') == (True, "a\nb")


def test_quote_links_need_the_gate_element():
    has_gate, links = quote_page_links('<div id="earnings-transcript-container"><a href="/a">x</a></div>')
    assert not has_gate and links == [("container", 1, "/a")]


def test_quote_links_nested_areas_and_positions():
    html = ('<a href="/nav">n</a><section id="quote-earnings-transcripts">'
            '<div id="earnings-transcript-container"><a href=\'/a?x=1&amp;y=2\'>1</a><a>no href</a></div>'
            '<a href="/b">2</a></section>'
            '<div id="earnings-transcript-container"><a href="/c">3</a></div>')
    has_gate, links = quote_page_links(html)
    assert has_gate
    assert links == [("container", 2, "/a?x=1&y=2"), ("section", 2, "/a?x=1&y=2"), ("section", 3, "/b")]


def test_gate_may_be_any_element_and_only_the_first_section_counts():
    html = ('<div id="quote-earnings-transcripts"><a href="/x">x</a></div>'
            '<div id="earnings-transcript-container"><a href="/y">y</a></div>')
    assert quote_page_links(html) == (True, [("container", 2, "/y")])


def test_block_start_closes_open_paragraph():
    # <div> inside an open <p> becomes its sibling, so a later </p> cannot close it.
    html = '<p>lead<div class="article-body">body<p>x</p>tail</div>after'
    assert article_text(html) == (True, "body\nx\ntail")
