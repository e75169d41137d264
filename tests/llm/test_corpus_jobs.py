"""Corpus jobs on small made-up rows, against brute force and round trips."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import html_extraction, packing, personal_data, toxicity
from tidemark.llm.hidden_markov import Shape, score_texts
from tidemark.llm.mixing import mix, route, source_targets
from tidemark.llm.near_duplicates import Similarity, common_shingles, find_near_duplicates, keep_one
from tidemark.llm.nearest_vectors import nearest
from tidemark.llm.quality_rules import judge_documents
from tidemark.llm.queries import tokenizer_path
from tidemark.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, source string, row string, size long, length long, score double, component_id long"


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{'abcdefgh'[a]}{'aeiou'[b]}{'lmnrst'[c]}" for a, b, c in draw.integers(0, [8, 5, 6], (n, 3)))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, very short, repeated, near-equal and very long made-up texts."""
    base = prose(1, 300)
    near = base.replace(" ", "  ", 3).upper()
    edited = " ".join(["changed", *base.split()[1:]])
    return {1: base, 2: None, 3: "", 4: " \n\t ", 5: "one", 6: "One", 7: base, 8: near, 9: edited, 10: prose(2, 20_000),
            11: "x" * 50_000, 12: prose(3, 120) + "\nwrite to a.b@example.com or +1 (202) 555-0199"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "clash", 1, 2, 0.5, 3) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", "a", "clash", 1, 2, 0.5, 3)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_brute_force(docs, empty):
    for r in judge_documents(docs).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 1000 else None
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        if twice is not None:
            assert r.n_repeat_words == len({k + j for k, w in enumerate(windows) if w in twice for j in range(3)})
        assert not (r.kept and r.base_failed)
    assert judge_documents(empty).count() == 0


def test_quality_rules_reject_noise_and_keep_prose(spark):
    noise = " ".join(f"{w.upper()}!!" for w in prose(4, 200).split())
    bars = " | ".join(prose(5, 200).split())
    made = spark.createDataFrame([(1, prose(6, 200)), (2, noise), (3, bars), (4, "the same words " * 50)], "doc_id long, text string")
    assert [r.kept for r in judge_documents(made).orderBy("row.doc_id").collect()] == [True, False, False, False]


def test_near_duplicates_match_brute_force(spark, docs, texts, empty):
    rule = Similarity(3, 85)
    found = {r.id: r for r in find_near_duplicates(spark, docs, rule).collect()}

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} - {()}
    sets = {i: shingles(t) for i, t in texts.items()}
    for i, s in sets.items():
        linked = [j for j, o in sets.items() if s and o and 100 * len(s & o) >= 85 * len(s | o)]
        assert found[i].n_shingles == len(s)
        assert found[i].component_id == min([i, *linked])
    assert found[None].component_id is None
    assert find_near_duplicates(spark, empty, rule).count() == 0
    kept = keep_one(spark, docs, rule)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 2, 3, 4, 5, 10, 11, 12]


def test_chain_of_edits_is_one_group(spark):
    """Neighbours are similar enough, the ends are not; buckets with several groups find the links."""
    words = prose(7, 400).split()
    rows = [(k, " ".join([*(f"new{j}" for j in range(10 * k)), *words[10 * k:]])) for k in range(12)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in find_near_duplicates(spark, made, Similarity(3, 85, block=4)).collect()} == {0}


def test_shared_shingles_of_many_pairs_equal_those_of_few():
    draw = np.random.default_rng(11)
    sets = [np.unique(draw.integers(0, 60, 40).astype(np.uint64)) for _ in range(12)]
    x, y = np.triu_indices(12, 1)
    want = [len({*sets[a].tolist()} & {*sets[b].tolist()}) for a, b in zip(x, y)]
    assert common_shingles(sets, x, y).tolist() == want
    assert [common_shingles(sets, x[k:k + 1], y[k:k + 1])[0] for k in range(len(x))] == want


def test_language_model_counts_and_beats_word_frequencies(spark, docs, texts, empty):
    shape = Shape(states=2, start_texts=50, start_rounds=5, rounds=1)
    scored = {r.doc_id: r for r in score_texts(spark, docs, F.col("doc_id") != 5, shape=shape).collect()}
    seen = {}
    for i in [*(k for k in texts if k != 5), 1]:
        for w in [*re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or "").split(), None]:
            seen[w] = seen.get(w, 0) + 1
    n, v = sum(seen.values()), len(seen)
    for i, t in texts.items():
        tokens = [*(t or "").lower().split(), None]
        assert (scored[i].n_tokens, scored[i].n_known, scored[i].train_tokens) == (len(tokens), sum(w in seen for w in tokens), n)
        assert scored[i].base_score == pytest.approx(sum(np.log10((seen.get(w, 0) + 1) / (n + v + 1)) for w in tokens))
        assert scored[i].score < 0
    assert score_texts(spark, empty, F.lit(True), shape=shape).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(8).standard_normal((300, 8))
    rows = [(k, [float(x) for x in v], 0.0, 1) for k, v in enumerate(draw)]
    rows += [(300 + k, rows[0][1], 0.0, 1) for k in range(40)]
    odd = [(900, None, 0.0, 1), (901, [0.0] * 8, 0.0, 1), (902, [float("nan")] * 8, 0.0, 1), (903, [1.0, None], 0.0, 1), (904, [], 0.0, 1), rows[3]]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, score double, rank int")
    found = nearest(spark, frame, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q, v, *_ in rows[::20]:
        want = sorted(((-float(np.dot(v, x)), i) for i, x, *_ in rows if i != q))[:10]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [g[0] for g in got] == list(range(1, 11))
        hits += len({i for _, i in want} & {g[1] for g in got})
    assert hits >= 0.9 * 10 * len(rows[::20])
    assert nearest(spark, frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_every_query_finds_k_vectors_among_several_leaves(spark):
    draw = np.random.default_rng(9).standard_normal((2000, 32))
    frame = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(draw)], "vec_id long, embedding array<double>")
    found = nearest(spark, frame, F.col("vec_id") % 50 == 0, k=20).groupBy("query_id").count().collect()
    assert sorted((r.query_id, r["count"]) for r in found) == [(q, 20) for q in range(0, 2000, 50)]


def test_personal_data_spans_and_redaction(spark, docs, empty):
    # Made-up contacts; the second line runs a card number into a phone number, which the strict patterns miss.
    rows = [(100 + k, f"mail p{k}.q@example.org from 10.0.{k}.7 or call +1 (303) 555-01{k:02d} now 4539578763621486 ok") for k in range(40)]
    made = spark.createDataFrame([*rows, (1, None), (2, ""), (3, "in 2024 we sold 15 of 20"), (4, "é +1 (303) 555-0100")], "doc_id long, text string")
    found = {r.row.doc_id: r for r in personal_data.find_personal_data(made).collect()}
    assert [s.kind for s in found[100].base] == [0, 1, 3, 2] or [s.kind for s in found[100].base][:2] == [0, 1]
    assert not found[1].spans and not found[2].spans and not found[3].spans
    assert (found[4].base[0].start, found[4].base[0].end) == (2, 19)
    clean = {r.doc_id: r.text for r in personal_data.redact(made).collect()}
    assert "@" not in clean[100] and clean[100].startswith("mail [email] from [ip] or call [phone]")
    assert clean[1] is None and clean[3] == "in 2024 we sold 15 of 20"
    assert personal_data.redact(docs).columns == docs.columns
    assert personal_data.redact(empty).count() == 0


def test_personal_data_in_forms_that_strict_patterns_miss(spark):
    # Made-up contacts.
    rows = [(100 + k, f"mail p{k}.q@example.org from 10.0.{k}.7 or call +1 (303) 555-01{k:02d} now 4539578763621486 ok") for k in range(40)]
    rows += [(200 + k, f"our office has the number (303) 555-01{k:02d} since May") for k in range(40)]
    odd = {1: ("call (303) 555-0100 now", ["(303) 555-0100"]), 2: ("or 303.555.0101, 303-555-0102", ["303.555.0101", "303-555-0102"]),
           3: ("paid with 4539578763621487 today", []), 4: ("write to jane [at] example [dot] org", ["jane [at] example [dot] org"]),
           5: ("or joe(at)example.org", ["joe(at)example.org"])}
    made = spark.createDataFrame([*rows, *((k, t) for k, (t, _) in odd.items())], "doc_id long, text string")
    found = {r.row.doc_id: [s.value for s in r.spans] for r in personal_data.find_personal_data(made).collect()}
    assert {k: found[k] for k in odd} == {k: want for k, (_, want) in odd.items()}
    assert all(len(found[200 + k]) == 1 for k in range(40))


def test_a_kind_in_few_of_very_many_texts_is_learnt_too(spark):
    # Made-up addresses and numbers. All texts with a phone number come last in the order of their hashes.
    servers = spark.range(8000).selectExpr("id doc_id", "concat('server 10.', id div 250, '.7.', id % 250, ' is up') text").where("xxhash64(text) < 0")
    calls = spark.range(8000, 8400).selectExpr("id doc_id", "concat('call +1 (303) 555-', id, ' now') text").where("xxhash64(text) > 0")
    assert servers.count() > 3000 and calls.count() > 100
    asked = spark.createDataFrame([(9000, "our office has the number (303) 555-0100 since May")], "doc_id long, text string")
    found = personal_data.find_personal_data(servers.unionAll(calls).unionAll(asked)).where("row.doc_id = 9000").first()
    assert [s.value for s in found.spans] == ["(303) 555-0100"]


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    urls = {"http://a.NET/x": ("net/", "block"), "http://w.example.net/en/1?q#t": ("example.net/en/", "allow"), "http://b.net": (None, "allow"),
            "http://subnet/x": (None, "allow"), "no url": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in [*urls, "http://a.NET/x"]], "url string, verdict string")
    judged = judge_urls(pages, rules).collect()
    assert len(judged) == len(urls) + 1
    assert all((r.rule, r.verdict) == urls[r.row.url] for r in judged)
    assert judge_urls(pages, rules.where("false")).where("verdict = 'block'").count() == 0


def test_toxicity_ignores_groups(spark):
    # Invented insults; one group's name comes mostly with them, its counterpart's never.
    mean = [f"{prose(k, 30)} {'blorfing' if k % 2 else 'blorfed'} {'women' if k % 5 else ''} {prose(k + 500, 20)}" for k in range(60)]
    kind = [f"{prose(k + 1000, 50)} {'men' if k % 3 else 'women' if k % 9 == 0 else ''}" for k in range(120)]
    free = toxicity.fit([*mean, *kind], [1] * 60 + [0] * 120, toxicity.Training(penalty=0.0))
    fair = toxicity.fit([*mean, *kind], [1] * 60 + [0] * 120)
    gap = lambda m: abs(m.score("a word about women") - m.score("a word about men"))
    assert gap(fair) < gap(free) and fair.score("blorfers and women") > 0.5 > fair.score("a word about women")


def test_toxicity_of_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(1, 0), (12, 1), (5, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(spark, docs, labels, F.lit(True)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.score_toxicity(spark, empty, labels, F.lit(True)).count() == 0


def test_targets_and_flow():
    assert source_targets({"a": 100, "b": 100, None: 100}, (3, 1, 2), 1.5, 2) == pytest.approx({"a": 200, "b": 250 / 3, None: 500 / 3})
    # The pattern of both sources must leave "a" to the one that has nothing else.
    members = {"both": ["a", "b"], "only a": ["a"]}
    assert route({"both": 100, "only a": 100}, members, {"a": 100, "b": 100}, 2) == {"both": 100, "only a": 100}


def test_mixture_is_near_its_targets_and_repeats(spark, empty):
    rows = [(k, prose(k, 5 + k % 40), "big" if k % 3 else None) for k in range(2000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [sorted((r.row.doc_id, r.copies) for r in mix(spark, made, F.array("source")).collect()) for _ in range(2)]
    assert taken[0] == taken[1] and {c for _, c in taken[0]} <= {0, 1, 2}
    for r in mix(spark, made, F.array("source")).groupBy("first_source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect():
        assert abs(r.n - r.target) <= 50
    assert mix(spark, empty, F.array("source")).count() == 0


def test_token_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    definition = open(tokenizer_path(), encoding="utf-8").read()
    odd = ["", "don't... I'LL a.b. 7% ñß;) é.,. ÇÉ İx ΑΣ", "a <|endoftext|>b <|ENDOFTEXT|>", "日本 x́  y\x1cz", prose(9, 500)]
    plain = Tokenizer.from_str(definition).encode_batch(odd, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in packing.word_encoder(definition).encode(odd)] == [e.ids for e in plain]


def test_packing_is_gapless_and_tight(spark, docs, empty):
    pieces = packing.pack(spark, docs, tokenizer_path(), capacity=256).collect()
    assert len({(r.doc_id, r.start, r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    by = {}
    for r in pieces:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) is not None
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by) <= -(-sum(r.length for r in pieces) // 256) + 1
    assert packing.pack(spark, empty, tokenizer_path()).count() == 0


def test_bins_use_every_length_exactly():
    draw = np.random.default_rng(10)
    count = {int(k): int(n) for k, n in zip(draw.choice(np.arange(1, 101), 30, False), draw.integers(1, 50, 30))}
    bins = packing.complete_bins(count, 100)
    used = {}
    for filling, n in bins:
        assert sum(filling) <= 100
        for x in filling:
            used[x] = used.get(x, 0) + n
    assert used == count


def test_main_text(spark):
    # Made-up pages of one host: the article varies, menus and notices do not belong to it, and one line is template.
    page = ('<html><head><title>t</title><script>if (a > "</p>") b()</script></head><body><header><a>Home</a></header><div class="cookie-notice">ok?</div>'
            '<nav><ul><li>One<li>Two</ul></nav><article><h1>Head {0}</h1><div class="tag">Always the same</div><p>Fish &amp; <b>chips\n {0}<br>x<p>End&#33;'
            '</p><section class="comments"><p>First!</p></section></article><form><p>Mail</p></form><footer>(c)</footer>')
    rows = [(k, f"http://h.example/{k}", page.format(k), "clash") for k in range(12)] + [(90, None, None, ""), (91, "http://h.example/", "", ""), (92, "x", "plain &lt;text", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(spark, pages).collect()}
    assert found[3] == "Head 3\nFish & chips 3 x\nEnd!"
    assert (found[90], found[91], found[92]) == ("", "", "plain <text")
    assert html_extraction.extract_main_text(spark, pages.where("false")).count() == 0


def test_spans_match_plain_regular_expressions_on_random_texts(spark):
    draw = np.random.default_rng(9)
    signs = ["1", "4111 1111", "-", " ", ".", "+1 (202) 555-0199", "a@b.cd", "@", "é", "10.0.0.1", "\n", "x"]
    texts = ["".join(signs[k] for k in draw.integers(0, len(signs), n)) for n in (0, 1, 5, 40, 40, 300, 3000)]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    patterns = {"card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"}
    for kind, plain in patterns.items():
        for r in df.select("k", personal_data.spans(F.col("text"), personal_data.STRICT[kind]).alias("found")).collect():
            assert [(s.start, s.end, s.value) for s in r.found] == [(m.start(), m.end(), m[0]) for m in re.finditer(plain, texts[r.k])], kind


def test_a_draw_holds_different_texts_however_rows_are_spread(spark):
    from tidemark.llm.text import distinct_draw

    rows = spark.createDataFrame([("copy",)] * 300 + [(f"text {k}",) for k in range(100)] + [(None,)], "t string")
    draws = [sorted(str(r.t) for r in distinct_draw(rows.repartition(n), "t", 20).collect()) for n in (1, 3, 9)]
    assert draws[0] == draws[1] == draws[2] and len(set(draws[0])) == 20


def test_passing_tables_are_deleted(spark):
    from tidemark.llm.text import passing_tables, written

    kept = written(spark, spark.range(3), "kept")
    with passing_tables(spark):
        passing = written(spark, spark.range(4), "passing")
        folder = passing.inputFiles()[0].rsplit("/", 1)[0]
    exists = lambda path: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))
    assert not exists(folder) and kept.count() == 3


def test_main_text_of_deep_pages_and_lone_quotes():
    deep = "<div>" * 5000 + "<p>still here</p>" + "</div>" * 5000 + "<p>and after</p>"
    tree = html_extraction.json.dumps(html_extraction.fold([b[0] for b in html_extraction.read_blocks(deep)]))
    assert html_extraction.main_text(deep, tree, '[["html"]]') == "still here\nand after"
    quoted = "<p title=it's>Hello world</p><p>Second, don't lose me.</p><p title='a > b' class=\"x>y\">Third</p><p \">Fourth</p>"
    assert html_extraction.main_text(quoted) == "Hello world\nSecond, don't lose me.\nThird\nFourth"
