"""The corpus operators against brute force, exact round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shipflow.llm import components, decontamination, html_text, line_dedup, ngram_join, quality, sharding, toxicity, url_filter, vector_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \t\n", "ÉCOLE École école", "word", "a b c d", "x" * 5000, "same line of some length here\n" * 3]


def frame(spark, texts, extra=True):
    """Documents with ids from 0 and columns whose names the operators might use themselves."""
    rows = [(i, t, f"k{i}", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, n int")
    return df if extra else df.select("doc_id", "text")


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = prose(rng, 120).split()
    out = list(ODD_TEXTS)
    for k in range(40):  # near copies at all distances around the threshold
        copy = list(base)
        for at in rng.sample(range(120), k % 6):
            copy[at] = f"new{k}{at}"
        out.append(" ".join(copy[: 120 - k % 9]))
    shared = prose(rng, 30)
    out += [prose(rng, rng.randrange(1, 40)) + " " + shared for _ in range(60)]
    out += [prose(rng, n % 12, 4) for n in range(150)]
    return out + out[:20]


def test_link_similar_equals_brute_force(spark, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_similar(frame(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = ngram_join.keep_one_per_group(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "key", "n"]
    assert {r["doc_id"] for r in kept.collect()} == {i for i in group if group[i] == i}


def test_small_sets_join_by_pairs_too(spark, texts, monkeypatch):
    expected = {tuple(r) for r in ngram_join.link_similar(frame(spark, texts)).collect()}
    monkeypatch.setattr(ngram_join, "_boundary", lambda sets, percent: 60)
    assert {tuple(r) for r in ngram_join.link_similar(frame(spark, texts)).collect()} == expected


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 31), (31, 35), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(21)}, 40: 31, 31: 31, 35: 31}


def test_shared_lines_go_but_for_the_last_document(spark):
    common = "A line that many documents share"
    texts = [*ODD_TEXTS, f"{common}\nown", f"  {common.upper()}\t\n{common}", f"x\n{common}\n", f"é {common}\nÉ {common}", f"É {common}", f"É {common}"]
    held = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(held[key(line)]) >= 3 and i != max(held[key(line)])
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i]["key"] == f"k{i}"


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, texts):
    rows = sharding.assign_shards(frame(spark, texts), 7).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    slots, places, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
        places[data].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in places.values())
    assert set(slots) == set(range(7))


@pytest.mark.parametrize("seed", range(30))
def test_cuts_reach_the_smallest_capacity(seed):
    rng = random.Random(seed)
    sizes, n = [rng.randrange(1, 50) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)

    def best(k, at):
        if k == 1:
            return sum(sizes[at:])
        return min(max(sum(sizes[at:cut]), best(k - 1, cut)) for cut in range(at, len(sizes) + 1))

    cuts = [0, *sharding.cut_points(sizes, n), len(sizes)]
    assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(n, 0)


def test_url_rules_equal_trying_every_rule(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block")]
    urls = [
        None, "", "no scheme", "http://com", "http://COM/", "https://www.example.com/en/a?b#c", "http://a.example.com/en/", "http://xexample.com/en/",
        "http://a.net/fr/x", "http://a.net/FR/x", "http://netx/fr/", "http://a.net/fr", "http://bad-win.org/", "http://com/?a/../", "://x.com#/",
    ]
    made = [url_filter.UrlRule(*r) for r in rules] + [url_filter.UrlRule("bad-*.org", "block", anchored=False)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.filter_urls(df, made).collect():
        host, path = url_filter.split_url(urls[r["page_id"]])
        fits = [x for x, _ in rules if (f".{host}").endswith("." + x.split("/", 1)[0]) and path.startswith("/" + x.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        spam = "block" if host == "bad-win.org" else "allow"
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, dict(rules)[rule] if rule else spam)


def test_top_k_equals_sorting_all(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(150, 8)).round(1)]
    odd = [None, [], [float("nan")] * 8, [1.0, None], [float("inf")] * 8, vectors[0], vectors[0], [1.5, 2.5]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "id long, v array<float>")
    rows = vector_search.whole_vectors(df, "id", "v", 64)
    whole = {r["vec_id"]: r["vector"] for r in rows.collect()}
    assert set(whole) == {*range(150), 151, 155, 156, 157}
    got = [tuple(r) for r in vector_search.top_k(rows.filter("vec_id % 10 = 0 or vec_id > 150"), rows, 5).collect()]
    expected = []
    for q in [i for i in whole if i % 10 == 0 or i > 150]:
        scores = sorted((-int(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(got) == sorted(expected)


def test_leaks_are_found_edited_or_not_and_clean_texts_left_alone(spark):
    rng = random.Random(9)
    items = [prose(rng, n, 5000) for n in (20, 45, 70)]
    edited = items[2].split()
    edited[30] = "other"
    docs = [*ODD_TEXTS, prose(rng, 900, 5000), *(f"{prose(rng, 50)} {i.upper()} {prose(rng, 9)}" for i in items), " ".join(edited), " ".join(items[1].split()[:20])]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(frame(spark, docs), bench).collect()}
    assert set(found) == {(9, 0), (10, 1), (11, 2), (12, 2)}
    assert (found[9, 0]["first_word"], found[9, 0]["n_words"], found[9, 0]["similarity"]) == (50, 20, 1.0)


def clipped_leaks(rng, lengths, share, around):
    """Which of many random items are found after losing as many words as the least similarity allows."""
    items = [prose(rng, n, 10**9).split() for n in lengths]
    texts = []
    for item in items:
        cut = int((len(item) - 4) * share + 1e-9)
        first = rng.randrange(cut + 1)
        texts.append(" ".join([*prose(rng, around, 10**9).split(), *item[first : len(item) - cut + first], *prose(rng, around, 10**9).split()]))
    finder = decontamination.ItemFinder(list(range(len(items))), pa.array([" ".join(i) for i in items]))
    return {text for text, item, *_ in finder.search(pa.array(texts)) if text == item}


def test_documents_shorter_than_an_item_are_compared_too():
    assert clipped_leaks(random.Random(6), [15 + k % 45 for k in range(900)], 0.2, 0) == set(range(900))


def test_passages_clipped_to_the_limit_are_within_the_radius():
    assert clipped_leaks(random.Random(7), [15, 24, 33, 51] * 400, 0.2 / 1.8, 60) == set(range(1600))


def test_hamming_index_loses_none_within_the_radius():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    asked = prints[:200].copy()
    for k in range(200):
        for bit in rng.choice(64, k % 20, replace=False):
            asked[k] ^= np.uint64(1 << int(bit))
    got = set(zip(*(x.tolist() for x in decontamination.HammingIndex(prints).near(asked))))
    assert got == {(a, b) for a in range(200) for b in range(300) if int(asked[a] ^ prints[b]).bit_count() <= decontamination.RADIUS}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x="</p><p>no";</script></head><body><nav><ul><li>Home<li>News</ul></nav>
<div class="ad banner">Buy</div>{0}<div class="comments"><p>First!</p></div><footer>&copy; Us</footer></body></html>"""


def test_main_text_of_pages(spark):
    article = "<article><h1>Head &amp; more</h1><p>One <b>two</b>\n three<p>Four<br>five</p><aside>Related</aside></article>"
    plain = "<div id=story><h2>Head</h2><p>Long text of the story, by far the most on the page.</p><p>More of it &lt;here&gt;.</p></div>"
    pages = [("http://a.org/1", PAGE.format(article)), ("http://a.org/2", PAGE.format(article)[:330]), ("http://b.org/1", PAGE.format(plain)), (None, None), ("x", "")]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in html_text.extract_text(df).collect()}
    assert got[0]["text"] == "Head & more\nOne two three\nFour five"
    assert got[2]["text"] == "Head\nLong text of the story, by far the most on the page.\nMore of it <here>."
    assert [got[i]["text"] for i in (3, 4)] == ["", ""] and all(r["n_chars"] == len(r["text"]) for r in got.values())


def page_texts(spark, pages):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in html_text.extract_text(df).orderBy("page_id").collect()]


def test_text_that_a_host_repeats_is_template_unless_it_fills_a_slot(spark):
    # Pages made up for the test: a notice on all of them, and a section name that most of them share.
    pages, expected = [], []
    for k in range(12):
        section, story = "Sports" if k % 4 == 0 else "Politics", [f"Story {k} part {n}" for n in range(1 + k % 3)]
        notice = "<p>Read us on paper too.</p>"
        body = "".join(f"<p>{s}</p>" for s in story)
        pages.append(("http://a.org/x", f"<article><h2>{section}</h2>{notice + body if k % 2 else body + notice}</article>"))
        expected.append("\n".join([section, *story]))
    assert page_texts(spark, pages) == expected
    copies = [("http://b.org/x", "<article><p>Much copied</p></article>")] * 5
    assert page_texts(spark, copies) == ["Much copied"] * 5


def test_pages_without_an_article_element_keep_all_their_text(spark):
    items, paragraphs = [f"Item {n} of the list" for n in range(6)], [f"Paragraph {n} beside" for n in range(4)]
    mixed = f"<div><ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>{''.join(f'<p>{x}</p>' for x in paragraphs)}</div>"
    pages = [("http://a.org/1", "<article><p>Framed</p></article>"), ("http://a.org/2", "<div><p>Unframed</p></div>"), ("http://b.org/1", mixed)]
    assert page_texts(spark, pages) == ["Framed", "Unframed", "\n".join([*items, *paragraphs])]


@pytest.mark.parametrize("opening", ['<body class="has-sidebar">', '<main class="sidebar">', '<article class="no-comments">', '<div class="with-sidebar wide">'])
def test_classes_that_only_mention_an_aside_keep_the_text(opening):
    page = f'{opening}<p>Story</p><div class="wide cookie-notice">We use cookies</div><div id="sidebar">More</div>'
    assert [text for _, text in html_text.main_blocks(html_text.page_blocks(page))[1]] == ["Story"]


def test_streams_merge_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(html_text, "MERGED_AT_ONCE", 4)
    rows = [("a.org", True, ["h1", *(f"s{k}" for k in range(7) if n >> k & 1), "p"], 1) for n in range(100)] + [("b.org", False, ["p"], 5)]
    merged = html_text.merge_streams(spark.createDataFrame(rows, "host string, framed boolean, stream array<string>, n long"))
    got = {r["host"]: r for r in merged.collect()}
    assert merged.count() == 2 and (got["a.org"]["n"], got["b.org"]["stream"]) == (100, ["p"])
    assert {x.rstrip("+?") for x in got["a.org"]["stream"]} == {"h1", "p", *(f"s{k}" for k in range(7))}


def labelled(spark, texts, column, labels):
    return spark.createDataFrame([(i, x) for i, x in enumerate(labels)], f"doc_id long, {column} int")


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.7) for _ in range(400)]
    # Bad texts made up for the test: symbols stuck to words.
    texts = [prose(rng, 60) if good else prose(rng, 60).replace(" ", "### ") for good in labels]
    docs = frame(spark, [*texts, *ODD_TEXTS])
    weights = quality.train_quality(docs, labelled(spark, texts, "quality", labels))
    rows = quality.score_quality(docs, weights).collect()
    assert len(rows) == 400 + len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["score"] >= 0.5) == labels[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] < 400)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    labels = [int(k % 4 == 0) for k in range(600)]
    # An insult made up for the test, sometimes disguised.
    insults = ["blorgface", "BLORGFACED", "bl0rgf4ce", "blоrgface"]
    texts = [prose(rng, 50, 3000) + (f" {rng.choice(insults)}! {rng.choice(insults)}" if bad else "") for bad in labels]
    docs = frame(spark, [*texts, *ODD_TEXTS])
    lexicon = toxicity.train_lexicon(docs, labelled(spark, texts, "toxic", labels))
    rows = toxicity.score_toxicity(docs, lexicon).collect()
    assert len(rows) == 600 + len(ODD_TEXTS)
    assert all((r["score"] >= toxicity.TOXIC_FROM) == (r["doc_id"] < 600 and labels[r["doc_id"]]) for r in rows if r["held_out"])


def test_exceptions_spare_a_word():
    lexicon = toxicity.Lexicon({" trash ": 3.0}, (" trash can ",), 0.1)
    assert toxicity.density("The trash can", lexicon.automaton()) == 0
    assert toxicity.density("You tr4sh", lexicon.automaton()) == 1.5


def test_empty_tables_give_empty_results(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    results = [
        ngram_join.link_similar(docs), line_dedup.drop_shared_lines(docs), sharding.assign_shards(docs, 4), decontamination.find_leaks(docs, items),
        html_text.extract_text(pages), url_filter.filter_urls(pages, []), vector_search.top_k(vectors, vectors, 3),
        quality.score_quality(docs, quality.train_quality(docs, labels)), toxicity.score_toxicity(docs, toxicity.train_lexicon(docs, labels)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
