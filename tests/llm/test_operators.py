"""Operators on text and embeddings against plain versions over small tables, odd rows included."""

import os
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mintflow.llm import neighbours, vectors
from mintflow.llm.bpe import Encoder, Vocabulary, decode_tokens, encode_texts
from mintflow.llm.components import connected_components
from mintflow.llm.grammar import ALPHABET, INSULT_PATTERNS, THREAT_PATTERNS
from mintflow.llm.licences import GNU_HEADER, LICENCE_TEXTS, scan_licences, visible
from mintflow.llm.mixing import mix_sources
from mintflow.llm.neighbours import nearest_neighbours
from mintflow.llm.quality import isotonic, score_quality
from mintflow.llm.queries import held_out, tokenizer_file, word_count
from mintflow.llm.sharding import shard_by_bytes
from mintflow.llm.simhash import near_fingerprints, simhash_groups
from mintflow.llm.substrings import _met_twice, remove_repeated_passages
from mintflow.llm.toxicity import Lexicon, clause_sums, score_toxicity, text_features, TOKENS
from mintflow.llm.vectors import embedding_groups, near_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
DOCS = "doc_id long, text string, source string"

# Invented texts: nulls, blanks, one long word, a long text, copies and repeated rows.
ODD_TEXTS = [
    (1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, "x" * 70_000, "b"), (5, "one two three " * 20_000, "b"),
    (6, "same text here", "b"), (7, "same text here", "c"), (7, "same text here", "c"), (None, "no id at all", "c"), (8, "é ü 🙂 \x00", ""),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD_TEXTS, DOCS)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{ODD}/documents.parquet")


def least_reachable(ids, linked):
    """The smallest id reachable from each row of a matrix of links."""
    ids = np.asarray(ids)
    found = ids.copy()
    while True:
        new = np.minimum(found, np.where(linked, found[None], np.iinfo(np.int64).max).min(1))
        if (new == found).all():
            return found
        found = new


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 120)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(1, 121)} == {1}
    assert {found[i] for i in range(500, 700)} == {500}
    assert found[900] == 900


def test_embedding_groups_match_all_pairs(spark, monkeypatch):
    for name, value in (("CELL_ROWS", 60), ("TILE_ROWS", 40), ("STRIP_ROWS", 16)):
        monkeypatch.setattr(vectors, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    data = np.concatenate([c + 0.25 * rng.normal(size=(60, 8)) for c in centres]).astype(np.float32)
    data[5] = data[4] = data[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    bad = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [None] + [1.0] * 7), (1005, [1.0])]
    found = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")).collect()}
    exact = data.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    component = least_reachable(np.arange(len(data)), linked)
    assert linked.sum() > 1000
    for i in range(len(data)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), component[i], component[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in bad)


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(documents):
    rows = documents.select("doc_id", "text").orderBy("doc_id").collect()
    marks = np.array([plain_fingerprint(r.text) for r in rows], np.uint64)
    component = least_reachable([r.doc_id for r in rows], np.bitwise_count(marks[:, None] ^ marks[None]) <= 2)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(documents).collect()}
    assert found == {r.doc_id: (int(m), c) for r, m, c in zip(rows, marks, component)}


def test_dense_fingerprints_keep_every_link(spark):
    rng = np.random.default_rng(5)
    near = [0x0F0F ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 63, (800, 3))]
    marks = np.unique(np.array(near + rng.integers(0, 2**62, 500).tolist()))
    links = near_fingerprints(spark.createDataFrame([(int(x),) for x in marks], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = least_reachable(marks, np.bitwise_count(marks[:, None] ^ marks[None]) <= 2)
    assert [found.get(int(x), int(x)) for x in marks] == expected.tolist()


def test_licences_by_notice_and_nearest_directory(spark):
    files = [
        (1, "host/a/LICENSE", "Released under the MIT License."), (2, "host/a/b/code.py", "nothing"),
        (3, "host/a/b/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), (4, "host/a/b/c/d/x", "nothing"),
        (5, "host/a/b/c/own", "<p>Some words.</p><p>Licensed under <b>CC BY-NC 4.0</b>.</p>"), (6, "other/x", ""), (7, None, None),
    ]
    found = {r.id: (r.licence, r.origin) for r in scan_licences(spark.createDataFrame(files, "id long, path string, text string"), "id", "path", "text").collect()}
    assert found == {
        1: ("MIT", "notice"), 2: ("MIT", "directory"), 3: ("Apache-2.0", "notice"), 4: ("Apache-2.0", "directory"),
        5: ("CC-BY-NC-4.0", "notice"), 6: (None, None), 7: (None, None),
    }


def test_hidden_markup():
    assert visible("a<SCRIPT src=x>b</script >c<!-- <style> -->d<style>e<!-- f").split() == ["a", "c", "d", "e<!--", "f"]
    start = time.monotonic()
    for endless in ("<script>", "<!--", "<style>x</style"):
        visible(endless * (1_000_000 // len(endless)))
    assert time.monotonic() - start < 10


def test_full_licence_texts_and_wrapped_headers(spark):
    # made-up files around real licence texts
    texts = {p.stem: p.read_text() for p in LICENCE_TEXTS.glob("*.txt")}
    code = "\n\nint add(int a, int b) { return a + b; }  /* the sum of the two, as one of the callers needs it */" * 30
    by_sa = texts["CC-BY-SA-4.0"]
    files = {f"{name}/LICENSE": (text, name) for name, text in texts.items()} | {
        "h/gpl.c": ("/*\n * " + "\n * ".join(textwrap.wrap(GNU_HEADER.format("General Public License", "3"), 60)) + "\n */" + code, "GPL-3.0"),
        "h/bsd.c": ("/*\n * " + texts["BSD-3-Clause"].replace("\n", "\n * ") + "*/" + code, "BSD-3-Clause"),
        "h/mit.md": ("Adds two numbers, and is the fastest way to do so in the world.\n\n" * 40 + texts["MIT"], "MIT"),
        "h/wrapped": ("# This work is licensed under the GNU\n# General Public License, version 2.\n", "GPL-2.0"),
        "h/by-nc": (by_sa.replace("Attribution-ShareAlike", "Attribution-NonCommercial"), "CC-BY-NC-4.0"),
        "h/none.c": (code, None),
    }
    rows = spark.createDataFrame([(i, path, text) for i, (path, (text, _)) in enumerate(files.items())], "id long, path string, text string")
    found = {r.path: r.licence for r in scan_licences(rows, "id", "path", "text").collect()}
    assert found == {path: name for path, (_, name) in files.items()}


def test_neighbours_reach_nine_tenths_of_exact_ones(spark, monkeypatch):
    for name, value in (("PARTITION_ROWS", 300), ("TILE_ROWS", 150)):
        monkeypatch.setattr(neighbours, name, value)
    data = np.random.default_rng(1).normal(size=(2500, 16)).astype(np.float32)
    data[41] = data[40]
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(9999, None)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(rows.where("vec_id % 20 = 0"), rows, k=10).collect()
    hits = 0
    for i in range(0, len(data), 20):
        own = sorted((r for r in found if r.query_id == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        scores = data.astype(float) @ data[i].astype(float)
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], rtol=1e-12)
        scores[i] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * 125


def plain_passages(rows, window):
    """(words, removed, rest) of each text; only an earlier id or an earlier place in the row counts."""
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, own in words:
        for p in range(len(own) - window + 1):
            key = tuple(own[p : p + window])
            first[key] = min(first.get(key, 1 << 62), 1 << 61 if i is None else i)
    out = []
    for i, own in words:
        cut, seen = [False] * len(own), set()
        for p in range(len(own) - window + 1):
            key = tuple(own[p : p + window])
            if key in seen or first[key] < (1 << 61 if i is None else i):
                cut[p : p + window] = [True] * window
            seen.add(key)
        out.append((i, len(own), sum(cut), " ".join(w for w, c in zip(own, cut) if not c)))
    return Counter(out)


@pytest.mark.parametrize("block, shard", [(1 << 30, 1 << 30), (150_000, 100_000)])
def test_repeated_passages_match_plain_version(documents, odd_docs, block, shard):
    for docs, window in ((documents, 20), (odd_docs, 2)):
        found = remove_repeated_passages(docs, window, block_bytes=block, shard_bytes=shard)
        expected = plain_passages([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], window)
        assert Counter(map(tuple, found.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == expected


def test_clauses_mark_target_negation_and_report():
    lexicon = Lexicon({}, {"vexo": 4.0})

    def kinds(text):
        sums = clause_sums([lexicon[w] for w in TOKENS.findall(text.lower())]).reshape(2, 2, 2, 2)
        return [tuple(map(int, x)) for x in np.argwhere(sums)]

    # (threat, target, negated, reported) of each kind of clause that matched
    assert kinds("You idiot.") == [(0, 1, 0, 0)]
    assert kinds("They are not stupid, fine.") == [(0, 1, 1, 0)]
    assert kinds('He said, "trash".') == [(0, 0, 0, 1)]
    assert kinds("I will hurt you! What a vexofied thing") == [(0, 0, 0, 0), (1, 1, 0, 0)]
    assert kinds("You kill the process with a signal.") == []
    assert kinds("I will make you pay for this.") == kinds("Ich werde dich töten") == kinds("te voy a matar") == [(1, 1, 0, 0)]
    assert kinds("I will not hurt you. She wrote: we kill all of them.") == [(1, 1, 0, 1), (1, 1, 1, 0)]
    assert kinds("What a waste of space") == [(0, 0, 0, 0)]
    assert not text_features(None, lexicon).any() and not text_features("a calm day", lexicon).any()


@given(st.text(ALPHABET, max_size=30))
def test_grammar_agrees_with_plain_search(classes):
    """Each match is sought by regular expressions over the clause and sentence before it."""

    def any_of(patterns):
        return "(?:" + "|".join("".join(f"[{place}]" for place in p) for p in patterns) + r")\Z"

    insults = "".join("i" if re.search(any_of(INSULT_PATTERNS), classes[: n + 1]) else c for n, c in enumerate(classes))
    tape = "".join("T" if re.search(any_of(THREAT_PATTERNS), insults[: n + 1]) else c for n, c in enumerate(insults))
    expected = np.zeros((2, 2, 2, 2))
    for sentence in tape.split("."):
        reported = False
        for clause in sentence.split(","):
            for n, c in enumerate(clause):
                reported |= c == "r"
                if c in "iT":
                    expected[int(c == "T"), int(bool(re.search("[ydvT]", clause))), int("n" in clause[:n]), int(reported)] += 1
    assert clause_sums([(c, 1.0) for c in classes]).tolist() == expected.ravel().tolist()


def held_out_accuracy(scores, documents, label, threshold):
    labels = documents.sparkSession.read.parquet(f"{ODD}/../sf0.1/labels.parquet")
    rows = scores.join(labels, "doc_id").where(held_out()).select(scores.columns[1], label).dropna().collect()
    assert len(rows) > 500
    return sum((r[0] >= threshold) == bool(r[1]) for r in rows) / len(rows)


@pytest.mark.parametrize("score, label, threshold", [(score_quality, "quality", 0.3), (score_toxicity, "toxic", 0.5)])
def test_classifiers_on_held_out_documents(spark, score, label, threshold):
    docs, labels = (spark.read.parquet(f"{ODD}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = score(docs, labels.where(~held_out()).select("doc_id", label))
    assert held_out_accuracy(found, docs, label, threshold) > 0.97


def test_isotonic_pools_violators():
    assert isotonic(np.arange(4.0), np.array([0.0, 2, 1, 3]), np.array([2.0, 2, 2, 3])).tolist() == [0, 0.75, 0.75, 1]


def test_mix_meets_targets(documents):
    rows = mix_sources(documents.select("doc_id", "source", word_count().alias("size")), "size").toPandas()
    sizes = rows.groupby("source", dropna=False)["size"].sum()
    by_point = sorted(sizes.index, key=lambda s: (not isinstance(s, str), str(s).encode()))
    weight, left, target = {s: (5, 2, 1)[i % 3] for i, s in enumerate(by_point)}, float(sizes.sum()), {}
    while True:  # deal the rest by weight until no source exceeds three times its size
        free = [s for s in by_point if s not in target]
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3.0 * sizes[s] for s in full)
    rows["taken"] = rows["size"] * rows["repeats"]
    for source, own in rows.groupby("source", dropna=False):
        wanted = target[source if isinstance(source, str) else next(s for s in by_point if not isinstance(s, str))]
        assert own["target"].iloc[0] == pytest.approx(wanted) and own["source_size"].iloc[0] == own["size"].sum()
        assert abs(own["taken"].sum() - wanted) <= own["size"].max() and own["repeats"].max() <= 3


def test_capped_source_passes_its_excess_on(spark):
    rows = [(i, "a", 1) for i in range(10)] + [(100 + i, "b", 10) for i in range(100)] + [(300, None, 0)]
    found = {r.source: r.target for r in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), "size").collect()}
    assert found == {"a": 30, "b": pytest.approx(980), None: 0}


def test_shards_are_even_and_slots_have_no_gap(documents):
    rows = shard_by_bytes(documents, shards=5).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == documents.count() and len(sizes) == 5
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_tokens_equal_the_tokenizers_library():
    library = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = Encoder(Vocabulary(f.read()))
    rng = np.random.default_rng(2)
    texts = [t or "" for _, t, _ in ODD_TEXTS] + ["aaaaaaaaaaa", " <|endoftext|> x<|endoftext|>", "don't  stop\n\n  now ", "l'été ١٢٣ ²³"]
    texts += ["".join(map(chr, rng.choice([*range(32, 127), *range(160, 900), 0x4E2D, 0x1F600, 10, 32, 32, 32], 30))) for _ in range(500)]
    assert [x.tolist() for x in encoder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_tokens_decode_to_the_text(documents):
    rows = decode_tokens(encode_texts(documents, tokenizer_file()), tokenizer_file())
    assert rows.where("decoded <> coalesce(text, '') or length(tokens) <> 4 * n_tokens").isEmpty()


CALLS = {
    "simhash": lambda docs, labels: simhash_groups(docs),
    "passages": lambda docs, labels: remove_repeated_passages(docs),
    "quality": score_quality,
    "toxicity": score_toxicity,
    "mix": lambda docs, labels: mix_sources(docs.withColumn("words", word_count()), "words"),
    "shards": lambda docs, labels: shard_by_bytes(docs),
    "tokens": lambda docs, labels: decode_tokens(encode_texts(docs, tokenizer_file()), tokenizer_file()),
    "licences": lambda docs, labels: scan_licences(docs, "doc_id", "source", "text"),
}


@pytest.mark.parametrize("name", CALLS)
def test_odd_rows_empty_tables_and_clashing_names(spark, odd_docs, name):
    taken = "size key row shard part slot ticket own target whole repeats tokens kept_text n_words fingerprint id label statistics group node"
    clashing = odd_docs.select("*", *(F.lit("mine").alias(c) for c in taken.split()))
    labels = spark.createDataFrame([(1, 0), (6, 1), (7, None), (None, 1), (6, 1)], "doc_id long, label int")
    assert CALLS[name](clashing, labels).count() == len(ODD_TEXTS)
    assert CALLS[name](odd_docs.limit(0), labels).count() == 0
    assert CALLS[name](odd_docs, labels.limit(0)).count() == len(ODD_TEXTS)


def test_vector_operators_on_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_groups(none).count() == 0 and nearest_neighbours(none, none).count() == 0
    repeated = spark.createDataFrame([(1, [1.0, 0.0])] * 3 + [(None, [1.0, 0.1]), (None, None)], "vec_id long, embedding array<float>")
    assert [r.n_links for r in embedding_groups(repeated).orderBy("n_links").collect()] == [0, 3, 3, 3, 3]
    assert nearest_neighbours(repeated, repeated).count() == 0


def test_passages_of_equal_first_hashes_are_told_apart(spark, monkeypatch):
    # every window has the same first hash, so only the second one can tell them apart
    from mintflow.llm import substrings

    plain = substrings.word_hashes
    monkeypatch.setattr(substrings, "word_hashes", lambda words, which=0: plain(words, which) if which else np.zeros(len(words), np.uint64))
    texts = pa.table({"id": [1, 2, 3], "text": [" ".join(f"{x}{i}" for i in range(20)) for x in "aba"]})
    block = substrings._Block(texts, "id", "text", 20, 0)
    block.candidates(np.ones(len(block.cells), bool))
    assert len(set(block.a)) == 1 and block.new.sum() == 2


def test_counters_met_by_several_blocks():
    rng = np.random.default_rng(0)
    sent = [np.unique(rng.integers(0, 1 << 28, 50_000, np.uint64) & ~np.uint64(0xFFF)) for _ in range(3)] + [np.zeros(0, np.uint64)]
    times = Counter(x for cells in sent for x in cells.tolist())
    assert [list(x) for x in _met_twice(sent)] == [[times[c] > 1 for c in cells.tolist()] for cells in sent]


def test_vectors_near_many_borders_are_copied_in_small_batches(spark, monkeypatch):
    """Random vectors lie near most borders between cells, so each is copied many times."""
    values = np.random.default_rng(1).normal(size=(2000, 8)).astype("f4")
    batch = pa.record_batch({"node": np.arange(2000), "copies": np.ones(2000, np.int64), "vector": pa.array(list(values))})
    frame = spark.createDataFrame(pa.Table.from_batches([batch]))
    tasks, map_in_arrow = {}, type(frame).mapInArrow

    def noted(df, task, schema, *more, **named):
        tasks[schema] = task
        return map_in_arrow(df, task, schema, *more, **named)

    monkeypatch.setattr(type(frame), "mapInArrow", noted)
    monkeypatch.setattr("mintflow.llm.vectors.COPIED_BYTES", 1000 * 8 * 8, raising=False)
    monkeypatch.setattr("mintflow.llm.vectors.CELL_ROWS", 50)
    near_vectors(frame, 0.5)
    tiles = list(next(task for schema, task in tasks.items() if "side" in schema)(iter([batch])))
    assert sum(t.num_rows for t in tiles) > 10_000
    assert max(t.num_rows for t in tiles) <= 1000
