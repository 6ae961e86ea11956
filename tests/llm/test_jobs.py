"""The corpus jobs over stored tables: columns, labels and digests; and the stages of the pipeline that change documents."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from pagewise.llm import jobs

# Made-up texts: names of licences, personal data, a benchmark passage, odd and empty ones.
PASSAGE = "which river runs past the old stone mill before it meets the northern sea"
TEXTS = {
    1: "Released under the MIT License; not the Apache license, nor the MIT license again.",
    2: "Write to ann@mail.example or +49 (30) 1234 5678, host 10.0.0.1, card 4111 1111 1111 1111.",
    3: f"Intro words. {PASSAGE}? And more.",
    4: None, 5: "", 6: "plain words only",
}


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    items = [(10, PASSAGE), (9, PASSAGE.upper()), (3, "plain words"), (4, None), (5, "nowhere to be found")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_doc(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_license_labels(spark, folder):
    rows = by_doc(jobs.licenses(spark, folder))
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (3, 3, 11, "apache,mit")
    assert {"apache", "mit"} <= set(rows[1].labels.split(",")) and 0.5 <= rows[1].score <= 1
    assert all((rows[i].n_base, rows[i].first_word, rows[i].base_labels, rows[i].score) == (0, None, "", 0) for i in (4, 5, 6))


def test_private_data_digest(spark, folder):
    rows, text = by_doc(jobs.private_spans(spark, folder)), TEXTS[2]
    parts = {"email": "ann@mail.example", "phone": "+49 (30) 1234 5678", "ip": "10.0.0.1", "card": "4111 1111 1111 1111"}
    spans = ",".join(f"{kind}:{text.index(p)}:{text.index(p) + len(p)}" for kind, p in parts.items())
    assert rows[2].base_sha256 == sha(spans) and rows[2].n_email == rows[2].n_ip == rows[2].n_card == rows[2].n_phone == 1
    assert all(rows[i].base_sha256 == sha("") and rows[i].spans == "" for i in (4, 5, 6))


def test_benchmark_digest(spark, folder):
    rows = by_doc(jobs.benchmark_overlap(spark, folder))
    n = len(PASSAGE.split())
    assert (rows[3].n_words, rows[3].n_hit, rows[3].n_items, rows[3].items_sha256, rows[3].contaminated) == (n + 4, n, 2, sha("10,9"), True)
    assert (rows[6].n_hit, rows[6].items_sha256) == (2, sha("3"))
    assert all((rows[i].n_words, rows[i].n_hit, rows[i].items_sha256, rows[i].contaminated) == (0, 0, sha(""), False) for i in (4, 5))


def test_shard_columns(spark, folder):
    rows = by_doc(jobs.shards(spark, folder))
    assert rows.keys() == TEXTS.keys() and {r.law for r in rows.values()} == {"key"}
    slots = {(r.shard, r.slot) for r in rows.values()}
    assert slots == {(s, k) for s, count in Counter(r.shard for r in rows.values()).items() for k in range(count)}
    for i, r in rows.items():
        data = (TEXTS[i] or "").encode()
        assert r.size == len(data) + 16 and 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        assert TEXTS[i] is None or r.text_crc32 == zlib.crc32(data)


def test_stages_keep_clean_documents(spark, folder):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("dor", "fen", "gal", "hin", "jur", "kol", "mit", "nos")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clean = {i: text(120) for i in range(10)}
    near = clean[0].split(" ")
    near[60] = "changed"
    shared = text(60)
    texts = clean | {20: clean[1], 21: " ".join(near), 22: f"{text(80)}\n{shared}", 23: f"{text(80)}\n{shared}",
                     24: f"{text(50)} {PASSAGE} {text(50)}"}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id bigint, text string, lang string")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality classifier", "line dedup", "near duplicates", "benchmark decontamination", "encoding"]
    for _, stage in corpus_pipeline.STAGES[1:4]:
        columns = docs.columns
        docs = jobs.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
    left = {r.doc_id: r.text for r in docs.collect()}
    assert all(left.get(i) == t for i, t in clean.items())
    assert 20 not in left
    # Line removal comes first and leaves a near copy only the words around its change.
    assert "changed" in left[21] and len(left[21].split()) < 12
    assert shared in left[22] and shared not in left[23]
    assert PASSAGE not in left[24]
