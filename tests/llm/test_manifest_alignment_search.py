"""Manifest, token alignment and exact vector search on small made-up rows, against brute force."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import queries
from tidemark.llm.merkle_manifest import dataset_manifest, fold, siblings_of
from tidemark.llm.segment_search import Blocks, exact_nearest
from tidemark.llm.token_alignment import ByteLevelTokens, Limits, PieceTokens, align_tokenizers

FIELDS = ["doc_id", "source", "text"]
# Further columns clash with the names that the jobs use themselves.
DOCS = "doc_id long, source string, text string, tree string, place long, row string, key string, pairs long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes, and each one's siblings from the bottom up."""
    proofs = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), 16):
            family = nodes[at:at + 16]
            for k in range(len(family)):
                for leaf in below[at + k]:
                    proofs[leaf].append(("".join(family[:k]), "".join(family[k + 1:])))
            parents.append(sha(*family))
            members.append([leaf for b in below[at:at + 16] for leaf in b])
        nodes, below = parents, members
    return nodes[0], proofs


def manifest_by_hand(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = [climb([leaf_of(r) for r in sorted(groups[n])]) for n in names]
    root, above = climb([t[0] for t in tops])
    out = {}
    for name, (subroot, proofs), upper in zip(names, tops, above):
        for r, proof in zip(sorted(groups[name]), proofs):
            out[r[0]] = (leaf_of(r), subroot, root, "".join(a + b for a, b in [*proof, *upper]))
    return out


@pytest.mark.parametrize("sizes", [{"a": 600, None: 17, "": 1, "é": 16, "z": 33}, {"a": 1}, {f"s{k}": 1 for k in range(40)}])
def test_manifest_matches_a_tree_built_by_hand(spark, sizes):
    rows, at = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            at += 1
            rows.append((at * 7919 % 10_007, source, None if at % 11 == 0 else "" if at % 13 == 0 else f"tëxt {at % 50}"))
    df = spark.createDataFrame([(*r, "clash", 1, "r", "k", 2) for r in rows], DOCS).repartition(5)
    found = dataset_manifest(spark, df, FIELDS, carry={"spoilt": F.sha2("text", 256)})
    out = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).withColumn("other", fold(F.coalesce("spoilt", F.lit("x")), F.col("proof"))).withColumn(
        "siblings", siblings_of(F.col("proof"))).collect()
    expect = manifest_by_hand(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings) for r in out} == expect and len(out) == len(rows)
    assert all(r.folded == r.root != r.other for r in out)


def test_manifest_of_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, "a", "y"), (1, "a", "z"), (1, "a", "y")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = dataset_manifest(spark, df, FIELDS).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    leaves = [leaf_of(r) for r in rows[:2]] + sorted(leaf_of(r) for r in rows[2:])
    assert len(out) == 5 and {r.root for r in out} == {r.folded for r in out} == {sha(*leaves)}
    assert dataset_manifest(spark, df.limit(0), FIELDS).count() == 0


def test_manifest_query_finds_every_altered_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.verified_manifest(spark, folder).collect():
        altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text[r.doc_id] or "")
        assert r.verified == (not altered) == (r.folded_root == r.root)


# ------------------------------------------------------------------- token alignment


def paths():
    return queries.tokenizer_path(name="byte_bpe_50k.json"), queries.tokenizer_path(name="piece_bpe_32k.model")


TEXTS = ["the quick brown fox", "The quick brown fox, the end", None, "", " ", "  two  spaces ", "line\nbreak\n\n and\ttab \n", "ünï 日本語 👩‍👩‍👧 don't",
         "<|endoftext|> <s> </s> <0x41>", "▁ looks like a space", "x" * 3000, "a b 　 c", "the quick brown fox", "12,345.67 " * 400, "ab" * 2000]


def align_by_hand(texts):
    """Tokens, groups and links straight from the tokenizers, one text after another."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = paths()
    a_model = Tokenizer.from_file(first)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=second)
    letters = ByteLevelTokens(open(first, encoding="utf-8").read())
    spell_b = PieceTokens(open(second, "rb").read(), 10).bytes
    out = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(spell_b[k] for k in b) != (" " + text).encode() if text else True:
            a, b = [], []
        ends_a, ends_b = np.cumsum([letters.width[k] for k in a]), np.cumsum([len(spell_b[k]) for k in b])
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            n, m = int((ends_a <= cut).sum()), int((ends_b <= cut).sum())
            groups.append((a[i:n], b[j:m]))
            i, j = n, m
        out.append((a, b, groups))
    return out


@pytest.mark.parametrize("limits", [Limits(), Limits(looked_up=3, batch_chars=40, cached_words=5, group_links=2), Limits(looked_up=0)])
def test_alignment_matches_brute_force(spark, limits):
    df = spark.createDataFrame([(k, "s", t, "clash", 1, "r", "k", 2) for k, t in enumerate(TEXTS)], DOCS).repartition(3)
    out = {r.doc_id: r for r in align_tokenizers(spark, df, *paths(), limits=limits).collect()}
    by_hand = align_by_hand(TEXTS)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, _, groups in by_hand]
    texts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in texts.items():
        best[x] = max(best[x], n)
    assert len(out) == len(TEXTS) and sum(1 for a, _, _ in by_hand if a) >= 10
    for k, (a, b, groups) in enumerate(by_hand):
        r = out[k]
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), sum(links[k].values())), TEXTS[k]
        assert r.groups_sha256 == (sha(said) if a else "")
        assert r.count_sum == sum(n * texts[p] for p, n in links[k].items())
        assert r.n_best == sum(n for p, n in links[k].items() if texts[p] == best[p[0]])


def test_alignment_of_no_rows(spark):
    df = spark.createDataFrame([], DOCS)
    assert align_tokenizers(spark, df, *paths()).count() == 0


# ------------------------------------------------------------------- exact vector search


def products_by_hand(rows, k, wanted):
    usable = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = {}
    for q, x in usable:
        if wanted(q):
            best = out.setdefault(q, {})
            for i, y in usable:
                if i != q and len(x) == len(y):
                    best[i] = max(best.get(i, -10**18), int(x @ y))
    return {q: sorted(((-s, i) for i, s in best.items()))[:k] for q, best in out.items() if best}


@pytest.mark.parametrize("how", [Blocks(), Blocks(vectors=150, queries=7, first=10, together=3)])
def test_exact_search_matches_brute_force(spark, how):
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 0.3, (6, 24))
    rows = [(k, (centres[k % 6] + draw.normal(0, 0.02 if k % 2 else 0.2, 24)).tolist()) for k in range(900)]
    # Copies, ties, repeated ids, odd components, other lengths.
    rows += [(1000 + k, rows[0][1]) for k in range(60)] + [rows[5], rows[5], (5, rows[7][1]), (50, rows[8][1])]
    rows += [(2000, None), (2050, []), (2100, [0.0] * 24), (2150, [None] * 24), (2200, [float("nan")] * 24), (2250, [float("inf")] * 24),
             (None, rows[3][1]), (2300, [1.0, 2.0]), (2350, [3.0, -2.0]), (2400, [7.0])]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, embedding array<double>, id string, i long").repartition(4)
    out = defaultdict(list)
    for r in sorted(exact_nearest(spark, df, F.col("vec_id") % 50 == 0, how=how).collect(), key=lambda r: (r.query_id, r.rank)):
        out[r.query_id].append((-r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    assert dict(out) == products_by_hand(rows, 5, lambda i: i % 50 == 0)
    assert exact_nearest(spark, df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_exact_search_with_large_components(spark):
    rows = [(0, [1e6, -1e6]), (1, [1e6 + 0.004, -1e6]), (2, [1e6, -1e6 - 0.004]), (3, [-1e6, 1e6]), (4, [1e30, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = {r.vec_id: r.score for r in exact_nearest(spark, df, F.col("vec_id") == 0).collect()}
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows}
    assert out == {i: whole[0][0] * whole[i][0] + whole[0][1] * whole[i][1] for i in (1, 2, 3)}
