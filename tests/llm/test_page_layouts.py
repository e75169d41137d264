from tidemark.llm.html_extraction import extract_main_text


def _texts(spark, pages):
    rows = [(k, url, html) for k, (url, html) in enumerate(pages)]
    found = extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


# Made-up pages without any element or class that names its purpose.
BLOG = '<body><div class="a"><a>Topic {0}</a> <a>More {0}</a></div><div class="b"><div class="c">Written with care</div><p>Story {0} with <a>a link</a></p></div></body>'
SHOP = '<body><div class="x"><h1>Thing {0}</h1><div class="y">Free delivery</div><p>It costs {0} coins.</p></div></body>'


def test_each_layout_of_a_host_has_its_own_template_and_menus_are_told_by_their_links(spark):
    pages = [("http://one.example/", BLOG.format(k)) for k in range(20)] + [("http://one.example/", SHOP.format(k)) for k in range(9)]
    texts = _texts(spark, pages)
    assert texts[:20] == [f"Story {k} with a link" for k in range(20)]
    assert texts[20:] == [f"Thing {k}\nIt costs {k} coins." for k in range(9)]


def test_small_hosts_share_the_template_of_their_layout(spark):
    pages = [(f"http://h{k}.example/", BLOG.format(k)) for k in range(12)]
    assert _texts(spark, pages) == [f"Story {k} with a link" for k in range(12)]
    # Too few pages altogether: nothing tells template from article, so nothing is dropped.
    assert _texts(spark, pages[:2])[1] == "Topic 1 More 1\nWritten with care\nStory 1 with a link"


def test_copies_of_one_page_keep_their_text(spark):
    assert set(_texts(spark, [("http://one.example/", SHOP.format(1))] * 10)) == {"Thing 1\nFree delivery\nIt costs 1 coins."}
