"""Main text of pages, source divergence and filter interactions against plain versions, odd rows included."""

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from mintflow.llm import pages
from mintflow.llm.divergence import source_divergence
from mintflow.llm.filters import audit_document_filters
from mintflow.llm.pages import extract_main_text, page_blocks

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
DOCS = "doc_id long, text string, lang string, source string, part string, digest string, value string"
MENU = "<div>one two three four five six seven eight</div>"


def main_texts(spark, *pages):
    df = spark.createDataFrame([(n, url, html) for n, (url, html) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(df).orderBy("page_id").collect()]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html></html>", ""), ("plain  words", "plain words"), ("2 < 3 & 4 &gt; 1", "2 < 3 & 4 > 1"),
    ("<article><h1>T&eacute;</h1><p>a\n b<b>c</b><br>d<p>e</article>", "Té\n\na bc d\n\ne"),
    ("<article><p>kept</p><div class='comments'><p>first!</p></div><form>mail</form><p>too</p></article>", "kept\n\ntoo"),
    ("<article><header><h1>Title</h1></header><footer>tags</footer></article><header>site</header>", "Title"),
    ("<nav>x</nav><p class='no-sidebar'>a</p><div id=\"cookie-notice\">b</div><script>if (a<b) '<p>c</p>'</script><!-- <p>d</p> --><aside>e</aside>", "a"),
    ("<article>a<script>never closed <p>b</p>", "a"), ("<article>a<!-- never closed <p>b</p>", "a"), ("<article>a <p title=\"b>c\">d</p> <p class=\"e", "a\n\nd"),
    ("<title>t</title><body><p>a</p><textarea><p>b</p></textarea>", "a"), ("<p>a</i></div></article></p>b", "a\n\nb"),
])
def test_blocks_of_one_page(spark, html, text):
    assert main_texts(spark, ("http://a.example/", html)) == [text]


def test_text_that_a_host_repeats_goes_unless_it_is_an_article(spark):
    shared = "<article><p>one two three four five six seven eight nine</p></article>"
    found = main_texts(
        spark, ("http://a.example/1", MENU + "<p>first page</p>"), ("https://A.example:80/2?q", "<p>second page</p>" + MENU), ("http://b.example/1", MENU),
        ("http://a.example/3", MENU + shared), ("http://a.example/4", MENU + shared + "<p>4</p>"), (None, MENU + "x"), (None, MENU + "y"))
    menu, article = "one two three four five six seven eight", "one two three four five six seven eight nine"
    assert found == ["first page", "second page", menu, article, f"{article}\n\n4", "x", "y"]
    # copies of one page say nothing about what the host repeats
    assert main_texts(spark, ("http://a.example/1", MENU), ("http://a.example/2", MENU)) == [menu, menu]


def test_a_host_of_any_size_gives_the_same_texts(spark, monkeypatch):
    notes = [" ".join(f"note{n // 2}word{i}" for i in range(9)) for n in range(24)]  # each on two pages
    site = [(f"http://a.example/{n}", f"<p>own {n}</p>{MENU}<article>text {n}</article><p>{note}</p><p>{n} ends</p>") for n, note in enumerate(notes)]
    site += [("http://b.example/", f"<p>{notes[0]}</p>"), ("http://a.example/empty", None)]
    whole = [f"own {n}\n\ntext {n}\n\n{n} ends" for n in range(24)] + [notes[0], ""]
    assert main_texts(spark, *site) == whole
    monkeypatch.setattr(pages, "BUNDLE_BYTES", 100)
    assert main_texts(spark, *site) == whole


def test_long_unclosed_markup_takes_linear_time():
    for start in ("<script>", "<!--", "<!", '<a x="', "<a x='y\" ", "<", "<p", "</", "<b>", "</b>", "<div class=a>"):
        page_blocks(start * (1_000_000 // len(start)))


def plain_divergence(rows):
    text = lambda x: x or ""
    words = [(text(r.lang), text(r.source), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text(r.text)))) for r in rows]
    seen, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, terms in words:
        groups[lang].add(source)
        seen[lang].update(set(terms))
        count[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= 10]

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(-f(p[s][t], q[t]), t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
                out += [(lang, s, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(out)


def test_divergence_equals_a_plain_sum_over_terms(spark, monkeypatch):
    docs = spark.read.parquet(f"{ODD}/documents.parquet")
    want = plain_divergence(docs.collect())
    assert len(want) > 1000
    assert sorted(map(tuple, source_divergence(docs).collect())) == want
    monkeypatch.setattr("mintflow.llm.divergence.TILE_SOURCES", 6)
    monkeypatch.setattr("mintflow.llm.divergence.GROUP_ROWS", 10_000)
    assert sorted(map(tuple, source_divergence(docs).collect())) == want


def test_divergence_of_few_words_and_clashing_columns(spark):
    rows = [(i, "Same same", "en", "a", "x", "y", "z") for i in range(10)] + [(None, None, None, None, None, None, None), (1, "", "en", "b", "", "", ""), (2, "Ärger", "", "c", "", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_divergence(docs.collect())
    assert source_divergence(docs.limit(0)).count() == 0


def plain_audit(docs, labels):
    good, toxic = ({r.doc_id for r in labels if r[c] == 1 and r.doc_id is not None} for c in ("quality", "toxic"))
    first = {}
    for r in docs:
        key = r.text or ""
        first[key] = min(first.get(key, float("inf")), r.doc_id if r.doc_id is not None else float("inf"))
    fails, parts = [], defaultdict(list)
    for n, r in enumerate(docs):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": (r.doc_id if r.doc_id is not None else float("inf")) > first[text]}
        fails.append({k for k, v in own.items() if v})
        parts[r.source or ""].append(n)
    out = []
    for part, rows in parts.items():
        shapley, lines = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = list(rows)
            for step, name in enumerate(order, 1):
                gone = [n for n in left if name in fails[n]]
                left = [n for n in left if name not in fails[n]]
                shapley[name] += len(gone)
                failing = [n for n in rows if name in fails[n]]
                lines.append((part, order, step, len(left), len(gone), len(failing) - len(gone), sum(len(fails[n]) == 1 for n in failing),
                              sum(docs[n].doc_id in good for n in gone), sum(docs[n].doc_id in toxic for n in gone), name))
        out += [(*line[:-1], shapley[line[-1]]) for line in lines]
    return sorted(out)


def test_filter_interactions_equal_running_every_order(spark):
    docs, labels = (spark.read.parquet(f"{ODD}/{t}.parquet") for t in ("documents", "labels"))
    assert sorted(map(tuple, audit_document_filters(docs, labels).collect())) == plain_audit(docs.collect(), labels.collect())


def test_filters_judge_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(i, t, "en", s, "p", "d", "v") for i, t, s in (
        (1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "b"), (None, "x", None), (None, "x", ""), (3, None, "a"), (4, "", "a"), (5, "A" * 100_000, "c"))]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(2, 1, None), (2, None, 1), (None, 1, 1), (3, 0, 1)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_document_filters(docs, labels).collect())) == plain_audit(docs.collect(), labels.collect())
    assert audit_document_filters(docs.limit(0), labels.limit(0)).count() == 0
