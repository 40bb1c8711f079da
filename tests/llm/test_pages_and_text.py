"""Page text, personal data and token lengths on small made-up rows."""

from __future__ import annotations

import base64
import random
import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordcast.llm import page_text, personal_data, token_lengths


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


# Pages

def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


@pytest.mark.parametrize("cells", [1 << 28, 10])
@settings(max_examples=100, deadline=None)
@given(a=st.lists(st.integers(0, 4), max_size=20), b=st.lists(st.integers(0, 4), max_size=20))
def test_common_lines_are_a_longest_common_subsequence(cells, a, b):
    with mock.patch.object(page_text, "_CELLS", cells):
        found = page_text.common_lines(a, b)
    assert found == sorted(set(found)) and len(found) == lcs_length(a, b)
    rest = iter(b)
    assert all(a[i] in rest for i in found)


def test_blocks_skip_what_is_not_main_text():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><p>Menu</nav><script>var a='<p>no</p>';</script>"
            "<article class='post'><header><h1>Head &amp; shoulders</h1></header><p>One <b>bold</b>\n word<br>more<p>Two"
            "<div class='share-buttons'><div>Tweet</div></div><!-- <p>hidden</p> --><aside>Side</aside></article>"
            "<section id=comments><p>First!</p></section><footer>End</footer>")
    assert [t for t, _ in page_text.blocks(page)] == ["Head & shoulders", "One bold word more", "Two"]


def test_parts_of_an_article_stay_whatever_their_names():
    page = ("<form id=aspnet><div>Menu</div><article><title-bar>Bar</title-bar><h2 id='related-work'>Related</h2>"
            "<section id=search-algorithms><p>Search</p></section><p class='comment-on-law'>Law</p>"
            "<div class='ad-slot'>Buy</div><div class=related>More</div></article><p>After</p></form>")
    assert [t for t, _ in page_text.blocks(page)] == ["Bar", "Related", "Search", "Law"]
    assert [t for t, _ in page_text.blocks("<title-bar>Bar</title-bar><p>Text<form><p>Name</form>")] == ["Bar", "Text"]


def test_lines_shared_with_the_neighbour_are_deleted(spark):
    def page(own, article=False):
        tag = "article" if article else "div"
        return f"<div>Welcome to our site</div><{tag}><p>{own}</p><p>Quoted passage</p></{tag}><div>All rights reserved</div>"

    rows = [(1, "http://a.example/x/1", page("first")), (2, "http://a.example/x/2", page("second")),
            (3, "http://b.example/x/3", page("alone")), (4, "http://c.example/1", page("kept", True)),
            (5, "http://c.example/2", page("too", True)), (6, "http://d.example/1", page("view")),
            (7, "http://d.example/1?ref=x", page("view")), (8, None, None), (8, None, None), (None, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = page_text.extract_text(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts[1] == "first" and texts[2] == "second"
    assert texts[3] == "Welcome to our site\n\nalone\n\nQuoted passage\n\nAll rights reserved"
    assert texts[4] == "kept\n\nQuoted passage" and texts[5] == "too\n\nQuoted passage"
    assert texts[6] == texts[7] and "view" in texts[6]
    assert texts[8] == "" and texts[None] == ""
    assert page_text.extract_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("tag", ["li", "td", "th", "dt", "dd", "figcaption"])
def test_items_cells_and_captions_of_an_article_stay(spark, tag):
    pages = [(i, f"http://a.example/{i}", f"<article><p>Own {i}</p><{tag}>Same</{tag}><div>Template</div></article>") for i in range(2)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Own {i}\n\nSame" for i in range(2)}


# Personal data, all of it made up

def test_fixed_patterns_find_leftmost_matches():
    text = "mail a.b@x.example, c@d.e_f@g.h @no.pe ip 10.0.0.300 1.2.3.4.5 card 4111 1111 1111 1111 tel +1 (555) 010-9999."
    assert [(k, text[a:b]) for a, k, b in personal_data.fixed_spans(text)] == [
        ("email", "a.b@x.example"), ("email", "c@d.e"), ("email", "_f@g.h"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "+1" * 150_000, "a@" * 150_000, "1." * 150_000):
        personal_data.candidates(text)


@pytest.mark.parametrize("address", ["jane [AT] example [DOT] org", "jane ( at ) example.org", "jane (at) example.org"])
def test_spelled_out_addresses_are_candidates_in_any_case_and_spacing(address):
    found = [(start, kind, end) for start, kind, end, _ in personal_data.candidates(f"Write: {address}")]
    assert found == [(7, "email", 7 + len(address))]


def test_labelers_teach_a_classifier_to_find_more(spark):
    rng = random.Random(1)
    texts = []
    for i in range(400):
        number = f"{rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        texts.append([f"phone: +1 ({number}", f"call ({number}", f"order no {rng.randrange(10**9, 10**10)}", None][i % 4])
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    found = {r.doc_id: [(s.kind, s.fixed) for s in r.spans] for r in rows}
    assert len(rows) == 400
    assert all(found[i] == [("phone", True)] for i in range(0, 400, 4))
    assert all(found[i] == [("phone", False)] for i in range(1, 400, 4))
    assert all(found[i] == [] for i in range(400) if i % 4 > 1)


def test_no_documents_have_no_personal_data(spark):
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []


# Token lengths

@pytest.fixture()
def rank_file(tmp_path):
    """All bytes, and the one merged token "ab"."""
    tokens = [bytes([i]) for i in range(256)] + [b"ab"]
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    return str(path)


def test_every_context_limit_is_exact(spark, rank_file):
    texts = ["ab" * 3, "abc", "", None, "xyz", "x" * 10]
    lengths = [3, 2, 0, 0, 3, 10]
    histogram = token_lengths.length_histogram(documents(spark, texts), rank_file)
    rows = {r.context_limit: r for r in token_lengths.context_limits(histogram).collect()}
    assert sorted(rows) == sorted(set(lengths))
    for limit, r in rows.items():
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths) and r.total_tokens == sum(lengths)
        assert r.docs == lengths.count(limit) and r.docs_over == sum(n > limit for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_lengths.context_limits(histogram.limit(0)).collect() == []


def test_long_runs_are_split_like_short_ones(rank_file, monkeypatch):
    with open(rank_file, "rb") as lines:
        tokenizer = token_lengths.Tokenizer(lines.read())
    assert [tokenizer.count(c * 10_000_000) for c in " \n"] == [10_000_000] * 2
    assert tokenizer.count("ab" * 1_000_000 + " " * 2_000_000 + "ab") == 3_000_001
    texts = ["ab \n\n ab  ab", "  ", " ab\t\tb", "a\u2003\u2003b  1 \x1c\x1c a", "a  's"]
    expected = [tokenizer.count(t) for t in texts]
    monkeypatch.setattr(token_lengths, "_LONG_SPACE", re.compile(token_lengths._LONG_SPACE.pattern.replace("10000", "2")))
    assert [tokenizer.count(t) for t in texts] == expected
