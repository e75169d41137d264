"""The five stages on made-up documents: each one's decisions show in what the next one gets."""

import corpus_pipeline
import numpy as np


def prose(seed: int, n: int = 200) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{'abcdefgh'[a]}{'aeiou'[b]}{'lmnrst'[c]}" for a, b, c in draw.integers(0, [8, 5, 6], (n, 3)))


def test_stages_take_effect_and_keep_the_columns(spark, scratch):
    # Made-up documents: 40 clean ones, one of them with an address, a copy, a near copy, noise and texts without words.
    texts = {k: prose(k) for k in range(40)}
    texts[5] += " write to some.body@example.org today"
    texts |= {40: texts[1], 41: texts[2] + " more", 42: " ".join(f"{w.upper()}!!" for w in prose(99).split()), 43: "", 44: None}
    docs = spark.createDataFrame([(k, t, "ab"[k % 2], len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == {*range(42)}
    assert set(kept["near duplicates"]) == set(kept["personal data"]) == {*range(40)}
    assert "some.body" in kept["near duplicates"][5].text and "some.body" not in kept["personal data"][5].text
    assert all(r.n_chars == len(r.text) for r in kept["personal data"].values())

    packed = corpus_pipeline.run(spark, scratch).collect()
    mixed = docs.groupBy("doc_id").count().collect()
    firsts = [r.doc_id for r in packed if r.piece == 0]
    assert {r["doc_id"]: r["count"] for r in mixed} == {k: firsts.count(k) for k in set(firsts)}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
