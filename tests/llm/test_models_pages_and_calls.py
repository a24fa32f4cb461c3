"""Classifiers on held-out rows, page extraction and tool calls, on invented input."""

import json
import random

import pytest

from roadlake.llm import html_text, languages, quality_network, tool_calls

# Made-up syllables stand in for languages.
SYLLABLES = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "ung", "eit", "ber"], "cc": ["èa", "éu", "oux", "ire"]}


def sentence(pick, lang):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(pick.randrange(5, 60)))


def test_languages_of_unseen_texts(spark):
    pick = random.Random(1)
    rows = [(i, lang, sentence(pick, lang)) for i in range(300) for lang in [pick.choice(list(SYLLABLES))]]
    rows += [(900, "aa", None), (901, None, "1234 !!"), (902, "bb", "")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = languages.train(frame.where("doc_id < 150"))
    got = {r["doc_id"]: r for r in languages.identify(frame.drop("lang"), model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, lang, _ in rows[150:300])
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert languages.identify(frame.limit(0), model).count() == 0


def test_quality_network_on_unseen_texts(spark):
    pick = random.Random(2)
    rows = [(i, int(i % 3 > 0), sentence(pick, "aa").replace(" ", " " if i % 3 else "%%% ")) for i in range(400)]
    rows += [(900, None, None), (901, None, ""), (902, None, "lomira " * 5000)]
    frame = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    network = quality_network.train(frame, frame.where("doc_id < 250"))
    got = {r["doc_id"]: r["score"] for r in quality_network.rate(frame, network).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(label) for i, label, _ in rows[250:400]) >= 145


def page(title, body, extra=""):
    return (
        f"<html><head><title>{title}</title><script>var a='<p>no</p>'</script></head><body><div class='top'><a href=/>Home</a> <a href=/x>All</a></div>"
        f"<div id=c><h2>{title}</h2>{body}</div><div class='box'>Call us any time</div>{extra}<footer>&copy; {title}</footer></body></html>"
    )


def test_pages_without_article_elements(spark):
    # Made-up pages of one host: the same box everywhere, changing titles and paragraphs.
    rows = [(i, f"http://h.example/{i}", page(f"Title {i}", f"<p>First   part {i} &amp; more<p>Second {i} " + "text " * 20)) for i in range(8)]
    rows[2] = (2, rows[2][1], rows[2][2].replace("<footer>", "<section class='comments'><p>Nice one</p></section><form><p>Name</p></form><footer>"))
    rows += [(20, "http://h.example/n", None), (21, None, ""), (22, "x", "plain &lt;text&gt;"), (23, "http://deep.example/", "<div>" * 3000 + "deep")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"Title {i}\nFirst part {i} & more\nSecond {i} " + " ".join(["text"] * 20)
    assert (got[20], got[21], got[22], got[23]) == ("", "", "plain <text>", "deep")


def texts_of_host(pages):
    template = html_text.Page(pages[0]).tree()[0]
    for html in pages[1:]:
        template = html_text.merge(template, html_text.Page(html).tree()[0])
    return [html_text.main_text(html, template) for html in pages]


@pytest.mark.parametrize("usual", ["article", "div class=story"])
def test_every_layout_of_a_host_keeps_its_text(usual):
    # Made-up pages: most use one layout, two of them another.
    bodies = [f"Body {i} " + f"word{i} " * 30 for i in range(12)]
    pages = [f"<nav>Home</nav><{usual}><p>{b}</p></{usual.split()[0]}>" for b in bodies[:10]]
    pages += [f"<nav>Home</nav><div id=plain><p>{b}</p></div>" for b in bodies[10:]]
    assert texts_of_host(pages) == [b.strip() for b in bodies]


def test_names_that_only_mention_something_beside_the_article():
    # Made-up pages: the wrapper and the article have names with words such as "sidebar".
    story = [f"Story {i} " + f"word{i} " * 30 for i in range(6)]
    beside = "<div class='site-footer'><p>Late {0}</p></div><div id=comments-area><p>Nice {0}</p></div>"
    for wrapper, article in [("has-sidebar", "no-comments"), ("social-policy", "post"), ("page-sidebar", "promo")]:
        for tag in ("article", "div"):
            pages = [f"<div class='{wrapper}'><{tag} class='{article if tag == 'article' else 'text'}'><p>{s}</p></{tag}></div>{beside.format(i)}" for i, s in enumerate(story)]
            assert texts_of_host(pages) == [s.strip() for s in story]
    # comments may be longer than the text
    pages = [f"<div class=text><p>{s}</p></div><div class=comments>{f'<article><p>Nice {i}</p></article>' * 60}</div>" for i, s in enumerate(story)]
    assert texts_of_host(pages) == [s.strip() for s in story]


def test_end_tags_of_very_deep_elements_close_only_these():
    # Made-up page: 60 nested elements inside the article, then more of its text.
    html = f"<div><article><p>First</p>{'<div>' * 60}<p>Deep{'</div>' * 60}<p>Last</p></article></div><p>Outside</p>"
    assert html_text.main_text(html) == "First\nDeep\nLast"


def test_tree_matching_counts_common_nodes():
    one = html_text.Page("<div><p>a</p><ul><li>b</ul></div>").tree()[0]
    other = html_text.Page("<div><h1>t</h1><p>a</p><ul><li>c</ul></div>").tree()[0]
    assert html_text.match(one, other, {}) == 5


def test_tool_calls(spark):
    # Made-up calls: c2 needs c1, x and y need each other, r has no call, bad breaks its schema.
    calls = [
        ("k", "c2", 1, "add", '{"b": 2.0, "a": {"$result": "c1"}}'),
        ("k", "c1", 3, "add", '{"a": 1, "b": 1}'),
        ("k", "c1", 3, "add", '{"a": 1, "b": 1}'),
        ("k", "bad", 4, "add", '{"a": "é"}'),
        ("k", "x", 5, "other", '{"v": {"$result": "y"}}'),
        ("k", "y", 6, "other", '{"v": {"$result": "x"}}'),
        ("k", "text", 7, "add", "not json"),
        (None, "n", 1, "add", "{}"),
    ]
    number = {"type": "number"}
    schema = json.dumps({"type": "object", "required": ["a", "b"], "properties": {"a": number, "b": number}})
    frame = lambda rows, kind: spark.createDataFrame(rows, kind)
    linked = tool_calls.link_tool_calls(
        frame(calls, "conv_id string, call_id string, turn int, name string, arguments string"),
        frame([("k", "c1", "2"), ("k", "r", "lost")], "conv_id string, call_id string, result string"),
        frame([("add", schema)], "name string, schema string"),
    )
    got = {r["call_id"]: r for r in linked.collect()}
    assert {k: r["level"] for k, r in got.items()} == {"c1": 0, "c2": 1, "bad": 0, "x": None, "y": None, "text": 0, "r": 0}
    assert got["c1"]["messages"] == (
        '[{"role":"assistant","tool_calls":[{"function":{"arguments":{"a":1,"b":1},"name":"add"},"id":"c1","type":"function"}]},'
        '{"content":"2","role":"tool","tool_call_id":"c1"}]'
    )
    assert got["c2"]["errors"] == [] and '"b":2}' in got["c2"]["messages"]
    assert got["bad"]["errors"] == ["$.b: missing", "$.a: not of type number"]
    assert got["x"]["errors"] == ["unknown tool"] and got["r"]["errors"] == ["no call"] and got["text"]["errors"] == ["arguments are not JSON"]


@pytest.mark.parametrize("value, text", [(1.0, "1"), ({"b": [1.5, None], "a": "é"}, '{"a":"é","b":[1.5,null]}')])
def test_canonical_json(value, text):
    assert tool_calls.canonical(value) == text


ARTICLE = "<article><p>The first paragraph tells a story.</p><p>The second one ends it.</p>{}</article>"
STORY = "The first paragraph tells a story.\nThe second one ends it."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        # made-up pages: all in one form, with a small form, with references, and with a very deep aside
        (f"<form action=x><div>{ARTICLE.format('')}</div><input name=q></form>", STORY),
        (f"{ARTICLE.format('')}<form><label>Your address</label><input></form>", STORY),
        (ARTICLE.format("<ul><li><a href=1>Source one</a></li><li><a href=2>Source two</a></li></ul>"), f"{STORY}\nSource one\nSource two"),
        (ARTICLE.format("<div>" * 60 + "deep<aside>beside<br>it</aside>end" + "</div>" * 60), f"{STORY}\ndeep\nend"),
    ],
)
def test_articles_stay_whole(page, text):
    assert html_text.main_text(f"<html><body><nav><a href=/>Home</a></nav>{page}</body></html>") == text
