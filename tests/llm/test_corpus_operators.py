"""Corpus operators against brute force, round trips and held-out labels.

All texts, pages, vectors and personal data here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from keyedlog.llm import (decontamination, main_text, mixing, near_duplicates, privacy, quality, repeated_text,
                          search, shared_passages, spelling, toxicity, vector_links, warc)

rng = random.Random(4)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, texts, sources=None):
    """Documents with a null id, a repeated id and columns named like inner ones."""
    rows = [(i, t, (sources or ["s"] * len(texts))[i], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, mix string")


def test_repeated_passages_equal_brute_force(spark):
    passage, whole = prose(60), prose(80)
    texts = [prose(50) + passage + prose(40), passage[:230] + prose(90), whole, whole, "é" * 400, "", None,
             prose(30) + passage[20:260] + "ü" + passage[100:330], "short", prose(40)]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for b in data:
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    expected = []
    for b in data:
        gone = set()
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        expected.append(bytes(c for i, c in enumerate(b) if i not in gone))
    found = repeated_text.repeated_spans(spark, documents(spark, texts))
    got = found.select("doc_id", repeated_text.kept_bytes("text", "repeats").alias("kept")).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == expected
    assert repeated_text.repeated_spans(spark, documents(spark, texts).limit(0)).count() == 0


def test_new_batches_meet_stored_suffix_arrays(spark):
    # (seed, context): 1 stays alone, 2 repeats, 3 has several contexts, 4 does both in one batch
    batches = [[(1, 10), (2, 20), (3, 30)], [(3, 31), (5, 50)], [(2, 20), (3, 32), (4, 40), (4, 40), (4, 41)]]
    index = repeated_text.SuffixIndex(spark)
    for batch in batches:
        index.add(spark.createDataFrame(batch, "seed long, context long"))
    assert [n for n, _ in index.levels] == [2, 1]
    repeated, shared = index.matches()
    assert sorted(r.context for r in repeated.collect()) == [20, 40]
    assert sorted(tuple(r) for r in shared.collect()) == [(3, 3), (4, 2)]


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = []
    for size in (6, 60, 120):
        words = prose(size).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(size)] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), "one", "ONE", "", None, None]
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()} for w in split]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = documents(spark, texts)
    got = near_duplicates.near_duplicate_groups(spark, docs, 3, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), r) for s, r in zip(sets, root)]
    kept = near_duplicates.drop_near_duplicates(spark, docs.unionAll(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns and kept.where("doc_id = 0").count() == 1


def test_archives_round_trip(spark):
    pages = [(2, "http://a\r\nb", "<p>x</p>"), (1, None, "<p>x</p>"), (None, "u", "<p>x</p>"), (3, "v", None),
             (4, "w", "Content-Length: 5\r\n\r\n" + "é" * 70_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.read_records(warc.read_index(spark, warc.normalise_archives(spark, warc.write_archives(spark, df))))
    rows = {r.page_id: r for r in warc.mark_revisits(records).collect()}
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len((h or "").encode()) for i, _, h in pages}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), None: ("revisit", 1), 3: ("response", None), 4: ("response", None)}
    assert rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_mix_targets(spark):
    docs = documents(spark, ["a b c"] * 300 + [None, ""], ["x"] * 10 + ["y"] * 140 + ["z"] * 150 + [None, "z"])
    targets = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    assert targets["x"] == 90 and targets[None] == 0  # three times its size
    assert abs(targets["y"] / 2 - targets["z"] / 3) < 1e-6 and abs(sum(targets.values()) - 900) < 1e-6
    mixed = mixing.mix_sources(spark, docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'x'").count() == 30
    assert abs(mixed.where("source = 'z'").count() * 3 - targets["z"]) < 100
    assert mixed.where("source is null").count() == 0


def test_mix_thins_sources_above_their_target(spark):
    docs = documents(spark, ["a b c"] * 3000, ["x"] * 2400 + ["y"] * 600)
    targets = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    mixed = mixing.mix_sources(spark, docs)
    assert targets["x"] < 0.6 * 7200 and mixed.where("source = 'x'").groupBy("doc_id").count().where("count > 1").count() == 0
    assert abs(mixed.where("source = 'x'").count() * 3 - targets["x"]) < 0.1 * targets["x"]


def test_contained_items(spark):
    item = prose(30)
    docs = documents(spark, [prose(500) + " " + item.upper() + " " + prose(500), prose(40), None, "", item[:60]])
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_contained(spark, docs, items).collect()
    assert [(r.doc_id, r.item_id, r.matched) for r in found] == [(0, 7, 26)]
    assert decontamination.drop_contaminated(spark, docs, items).count() == 4


def test_personal_data(spark):
    text = "a@b é x.y@mail.example.com 10.0.0.300 010.1.2.3 or 4111 1111 1111 1111 +1 (212) 555-0100."
    assert [(k, text[a:b]) for k, a, b in privacy.base_spans(text)] == [
        ("email", "x.y@mail.example.com"), ("ip", "010.1.2.3"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100")]
    texts = [f"{prose(3)} zorblatt {prose(1)} x@y.example {prose(4)}" for _ in range(6)] + [prose(20) for _ in range(60)]
    clean = privacy.sanitise_documents(spark, documents(spark, texts + [None, ""]))
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert "zorblatt" not in rows[0] and "[EMAIL]" in rows[0]
    assert rows[20] == texts[20] and rows[66] is None and rows[67] == ""


def test_names_in_a_fixed_phrase_and_words_of_copies(spark):
    # names, addresses and texts are made up for the test
    phrase = [f"{prose(30)} Jana Dorvik jd@x.example {prose(30)}" for _ in range(40)]
    words = f"{prose(40)} quorvex {prose(2)} info@y.example {prose(40)}".split()
    copies = []
    for i in range(40):
        copy = list(words)
        copy[rng.randrange(30)] = f"changed{rng.choice('abcdefgh')}"
        copies.append(" ".join(copy))
    docs = documents(spark, phrase + copies + [prose(60) for _ in range(200)])
    terms = {r.term for r in privacy.disclosing_terms(spark, docs).collect()}
    assert {"jana", "dorvik"} <= terms and "quorvex" not in terms


def test_quality_separates_unseen_junk(spark):
    good = documents(spark, [prose(rng.randint(30, 200)) + "." for _ in range(300)])
    junk = [" ".join([rng.choice(WORDS)] * 80) for _ in range(60)]
    web = documents(spark, [prose(rng.randint(30, 200)) + "." for _ in range(300)] + junk + [None])
    kept = quality.drop_low_quality(good, web)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids & set(range(300))) >= 295 and len(ids & set(range(300, 360))) <= 3


def test_toxicity_learns_unknown_words(spark):
    def row(i, toxic):
        return i, prose(40) + (" qwxzing qwxzer" if toxic else ""), float(toxic), i % 5
    labelled = spark.createDataFrame([row(i, i % 3 == 0) for i in range(300)], "doc_id long, text string, label double, part long")
    docs = documents(spark, [prose(50), prose(50) + " qwxzed qwxzing", None, ""])
    scores = [r.score for r in toxicity.score_toxicity(spark, labelled, docs).orderBy("doc_id").collect()]
    assert scores[1] > 0.5 > max(scores[0], scores[2], scores[3])
    alike = toxicity.score_toxicity(spark, labelled.where("label = 0"), docs)
    assert {r.score for r in alike.collect()} == {0.0}


def test_main_text():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header>
      <nav><a href=/>home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>
      <p>First, a  long
      paragraph, with commas.<p>Second<br>line <b>bold</b><form><input>Sign up</form><aside>more</aside>
      <ul><li>one<li>two</ul><div class="comments"><p>Nice, nice, nice article!</p></div></article>
      <div id="sidebar">links</div><footer>&copy; x</footer></body>"""
    assert main_text.main_text(page) == "A & B\nFirst, a long paragraph, with commas.\nSecond line bold\none\ntwo"
    assert [main_text.main_text(p) for p in (None, "", "<", "<p", "<script>x")] == ["", "", "<", "", ""]


def test_main_text_of_pages_that_mark_no_article():
    many = "".join(f"<p>Paragraph {i}, which is long enough, as text goes, to earn its section some points.</p>" for i in range(40))
    page = f"""<body><div class="menu"><a href=/>home</a></div><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>
      <h1>Title</h1>By <a href=/jo>Jo</a>, who writes here<div><h2>Part</h2><div>{many}</div><p>Short.</p>
      <section><p>Few words, but they count.</p></section><ul><li>item</ul><table><tr><td>cell</table></div>
      <div>Last line</div><a href=/c>Next page</a></body>"""
    lines = main_text.main_text(page).split("\n")
    assert lines[:3] == ["Title", "By Jo, who writes here", "Part"] and len(lines) == 48
    assert lines[43:] == ["Short.", "Few words, but they count.", "item", "cell", "Last line"]


def test_vector_links_equal_brute_force(spark):
    gen = np.random.default_rng(1)
    x = gen.normal(size=(300, 16))
    x[100:160] = x[0] + gen.normal(size=(60, 16)) * 0.25
    x[160:170] = x[5] * 3
    x = x.astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    root = np.arange(300)
    for _ in range(300):
        root = np.where(near, root, 300).min(1)
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    got = vector_links.near_duplicate_vectors(spark, df).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == [
        *zip((near.sum(1) - 1).tolist(), root.tolist()), *((0, i) for i, _ in odd)]
    assert vector_links.near_duplicate_vectors(spark, df.limit(0)).count() == 0


def near_copies(sizes, dims=32, noise=0.05, seed=3):
    """Groups of distinct vectors that all link within their group, made up for the tests."""
    gen = np.random.default_rng(seed)
    return np.vstack([gen.normal(size=dims) + gen.normal(size=(n, dims)) * noise for n in sizes])


def vector_table(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")


def test_links_of_a_group_larger_than_its_shards(spark, monkeypatch):
    # shards of 20 rows stand for a corpus whose group exceeds what its members' shards hold
    monkeypatch.setattr(vector_links, "SHARD_ROWS", 20)
    monkeypatch.setattr(vector_links, "LEAST_BLOCK", 100, raising=False)
    sizes = [900, 5, 4, 3]
    got = vector_links.near_duplicate_vectors(spark, vector_table(spark, near_copies(sizes))).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [n - 1 for n in sizes for _ in range(n)]
    assert sum(r.kept for r in got) == len(sizes)


def test_vectors_are_all_compared_if_the_search_finds_too_little(spark, monkeypatch):
    lost = lambda spark, nodes, count, overlap: nodes.select("node", F.col("node").alias("root"))
    monkeypatch.setattr(vector_links, "find_groups", lost, raising=False)
    monkeypatch.setattr(vector_links, "OVERLAP", 24, raising=False)
    got = vector_links.near_duplicate_vectors(spark, vector_table(spark, near_copies([40, 3]))).collect()
    assert sorted(r.n_links for r in got) == [2] * 3 + [39] * 40 and sum(r.kept for r in got) == 2


def test_audit_sees_lost_links_of_small_groups(spark):
    nodes = vector_table(spark, near_copies([200] + [2] * 50)).selectExpr("vec_id node", "1L copies", "embedding vector")
    found = nodes.selectExpr("node", "if(node < 200, 199L, 0L) links")
    assert abs(vector_links.audit_recall(nodes, found) - 2 / 3) < 1e-9


def test_passages_of_earlier_documents_equal_brute_force(spark, monkeypatch):
    passage, other = prose(70).split(), prose(120).split()
    changed = other[:60] + ["changed"] + other[61:]
    texts = [prose(20).split() + passage, other, passage[:49] + ["x"], other + passage + other, changed, passage + passage,
             changed[:90], ["one"], passage[5:60], ["a"] * 130, ["a"] * 60]
    rows = [(i, "\n ".join(t)) for i, t in enumerate(texts)] + [(20, ""), (21, None), (None, " ".join(other)), (1, " ".join(changed))]
    docs = spark.createDataFrame([(*r, "x") for r in rows + rows[:2]], "doc_id long, text string, spans string")
    last = 1 << 62
    split = [(last if i is None else i, (t or "").split()) for i, t in rows + rows[:2]]
    first = {}
    for i, words in split:
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            first[window] = min(first.get(window, last), i)
    expected = []
    for i, words in split:
        gone = {k for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for k in range(at, at + 50)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    # once with automata, once with the comparison that takes over for common seeds
    for most in (shared_passages.PASSAGES, 1):
        monkeypatch.setattr(shared_passages, "PASSAGES", most)
        got = shared_passages.drop_known_passages(spark, docs).collect()
        assert sorted((last if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got) \
            == sorted(expected)
    assert shared_passages.drop_known_passages(spark, docs.limit(0)).count() == 0


def test_passages_of_very_long_documents(spark):
    long = [str(rng.randrange(10 ** 6)) for _ in range(400_000)]
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(["new"] * 7 + long[:300_000] + ["new"]))], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in shared_passages.drop_known_passages(spark, docs).collect()}
    assert got == {1: 0, 2: 300_000}


def test_ranked_search_equals_brute_force(spark):
    texts = [prose(rng.randint(1, 60)) for _ in range(80)] + ["Ärger, 1st! 1ST", "", None, "...", "\x00ab\x7fAB"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[3])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int").repartition(5)
    queries = {(1, texts[0] + " " + texts[1]), (1, "1st ärger Ärger"), (None, texts[5]), (2, None), (3, "unheard"), (4, "AB ab ab")}
    items = spark.createDataFrame([*queries, *queries], "item_id long, text string")

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                  re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))

    counts = [(i, terms(t)) for i, t in rows]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    expected = []
    for item_id, text in queries:
        scored = []
        for i, c in counts:
            score = 0
            for term, times in terms(text).items():
                if term in c:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for _, d in counts) + 1)))
                    m = 100 - 25 + (25 * c.total() * n_docs) // total
                    score += times * weight * (10 ** 9 * c[term] // (1000 * c[term] + 12 * m))
            scored += [(-score, i is None, i)] if score else []
        expected += [(item_id, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:20])]
    for postings in (search.POSTINGS, 3):
        got = search.rank_documents(spark, docs, items, postings=postings).collect()
        assert Counter(map(tuple, got)) == Counter(expected)
    assert search.rank_documents(spark, docs.limit(0), items).count() == 0
    assert search.rank_documents(spark, docs, items.limit(0)).count() == 0


def test_near_words_of_a_list_equal_brute_force():
    def edits(word):
        letters = "abé"
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
                | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}

    for _ in range(200):
        words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 60))})
        got = sorted((words[a], words[b]) for a, b in spelling.near_in_list(words))
        assert got == sorted((a, b) for a in words for b in words if b in edits(a))


def test_spelling_forms(spark):
    times = {"government": 200, "goverment": 30, "govermnt": 5, "governments": 10, "naïvely": 30, "naïvly": 6, "Naively": 5,
             "letter": 30, "better": 29, "setter": 5, "rarely": 4, "short": 90}
    texts = [f"{word}, " * n for word, n in times.items()] + ["", None]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(spark, docs).collect()}
    assert got == {
        "government": (None, "government", 200, 2, None), "goverment": ("government", "government", 30, 2, 200),
        "govermnt": ("goverment", "government", 5, 1, 30),
        "governments": ("government", "government", 10, 1, 200), "naïvely": (None, "naïvely", 30, 2, None),
        "naïvly": ("naïvely", "naïvely", 6, 1, 30), "naively": ("naïvely", "naïvely", 5, 1, 30),
        "letter": (None, "letter", 30, 2, None), "better": (None, "better", 29, 2, None), "setter": ("letter", "letter", 5, 2, 30)}
    assert spelling.spelling_forms(spark, docs.limit(0)).count() == 0


def test_short_items_and_items_that_share_an_id(spark):
    first, second = prose(30), prose(25)
    docs = documents(spark, [prose(60), f"{prose(40)} {first} {prose(9)}", f"{prose(5)} {second}", "Say Open sesame now", "open", None])
    items = spark.createDataFrame([(1, first), (1, second), (2, "open  SESAME"), (None, "no such words"), (3, ""), (4, None)],
                                  "item_id long, text string")
    found = decontamination.find_contained(spark, docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.matched, r.item_size) for r in found) == [(1, 1, 26, 26), (2, 1, 21, 21), (3, 2, 1, 1)]
    assert decontamination.find_contained(spark, docs, items.limit(0)).count() == 0


def test_prior_counts_copies_of_a_text(spark):
    good = documents(spark, [prose(rng.randint(30, 200)) + "." for _ in range(300)])
    junk = " ".join(["word"] * 90)
    web = documents(spark, [prose(rng.randint(30, 200)) + "." for _ in range(200)] + [junk] * 600)
    kept = {r.doc_id for r in quality.drop_low_quality(good, web).select("doc_id").collect()}
    assert len(kept & set(range(200))) >= 190 and not kept & set(range(200, 800))


def test_main_text_keeps_ordinary_markup():
    body = "One, two, three words here. " * 12
    line, text = f"<p>{body}</p>", body.strip()
    kept = {
        f'<div class="content no-sidebar">{line}</div>': text,
        f'<div class="post has-comments">{line}</div>': text,
        f'<article data-title="The hidden cost of X" style="overflow: hidden ">{line}</article>': text,
        f'<article>{line}<p data-id="share">Last</p></article>': text + "\nLast",
        f"<article><p title=it's>First</p>{line}<p>It's</p></article>": f"First\n{text}\nIt's",
        f"<main><h1>Title</h1><article>{line}</article><p>Short</p><article><p>Second</article></main>": f"Title\n{text}\nShort\nSecond",
        f'<div id="comments">No</div><div hidden>No</div><div role="banner">No</div>{line}': text,
    }
    assert {page: main_text.main_text(page) for page in kept} == kept
    assert main_text.main_text("<div>" * 20_000 + "x") == "x"


def test_vectors_link_within_their_length(spark):
    rows = [(i, [1.0, 0.01 * i, 0.0]) for i in range(5)] + [(5, [1.0, 0.5]), (6, [1.0, 0.51]), (7, [0.0, 0.0]), (8, None), (9, [])]
    got = vector_links.near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        **{i: (4, 0) for i in range(5)}, 5: (1, 5), 6: (1, 5), 7: (0, 7), 8: (0, 8), 9: (0, 9)}


def test_archives_keep_large_ids(spark):
    ids = [2 ** 60 + 1, None, 2 ** 60 + 3]
    pages = spark.createDataFrame([(i, "u", f"<p>{i}</p>") for i in ids], "page_id long, url string, html string").coalesce(1)
    archives = warc.normalise_archives(spark, warc.write_archives(spark, pages))
    assert {r.page_id for r in warc.read_records(warc.read_index(spark, archives)).collect()} == set(ids)


def test_terms_near_an_entity_however_long():
    # the address and the words around it are made up for the test
    text = f"secretname {'x' * 900} me@mail.example {'y' * 900} othername"
    assert {"secretname", "othername"} <= {term for _, term, _ in privacy.nearby_terms(text)}


def test_mix_of_documents_with_columns_named_like_targets(spark):
    docs = documents(spark, [prose(10) for _ in range(20)], ["a", "b"] * 10).withColumn("target", F.lit(1)).withColumn("source_size", F.lit(2))
    mixed = mixing.mix_sources(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_pipeline_stages_follow_each_other(spark, odd):
    import corpus_pipeline
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality", "near_duplicates", "decontamination", "personal_data", "source_mix"]
    columns = spark.read.parquet(f"{odd}/documents.parquet").columns
    assert corpus_pipeline.run(spark, odd).columns == columns
