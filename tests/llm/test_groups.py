"""Similarity join, components, line de-duplication, shards and archives against plain restatements."""

from __future__ import annotations

import random
import re
import zipfile
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from pagewise.llm import jaccard_join, line_dedup, sharding, web_archives
from pagewise.llm.components import connected_components, stored
from tests.llm.made_texts import made_documents, made_texts


def smallest_reachable(nodes, edges) -> dict:
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for node in sorted(nodes):
        if node not in out:
            open_ = [node]
            while open_:
                at = open_.pop()
                if at not in out:
                    out[at] = node
                    open_ += near[at]
    return out


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100 + rng.randrange(60), 100 + rng.randrange(60)) for _ in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {n: c for n, c in smallest_reachable({x for e in edges for x in e}, edges).items() if n in found}
    assert {x for e in edges for x in e if e[0] != e[1]} == set(found)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent, group", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 60, 200), (1, 50, 60)])
def test_near_duplicates_equal_brute_force(spark, width, percent, group):
    texts = made_texts(4, 40)[:-1]
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    for _ in range(60):  # a family of near copies
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(120)] = f"v{rng.randrange(9)}"
        texts.append(" ".join(copy))
    sets = [shingles(t, width) for t in texts]
    edges = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), edges)
    rows = jaccard_join.near_duplicates(made_documents(spark, texts), width, percent, group).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in want}


def ties_of(spark, texts: list[str], percent: int, **options) -> set:
    docs = made_documents(spark, texts)
    sets, ties = stored(jaccard_join.summarise(docs, 5), "sets"), stored(jaccard_join.tie_blocks(docs, 5, percent), "ties")
    assert ties.limit(1).count()
    found = jaccard_join.plausible_ties(ties, sets, percent, **options)
    return {(r.node, r.component) for r in connected_components(found).collect()}


def test_long_unlike_texts_with_common_phrases_are_not_tied(spark):
    rng = random.Random(3)
    phrases = [" ".join(f"p{i}_{k}" for k in range(5)) for i in range(400)]
    texts = [" ".join(rng.choice(phrases) if rng.random() < 0.05 else f"w{rng.randrange(10**6)}" for _ in range(6000)) for _ in range(30)]
    assert ties_of(spark, texts, 80) == set()


def test_near_duplicates_with_sketches_of_unlike_width(spark):
    words = [f"w{i}" for i in range(2100)]
    texts = [" ".join(words), " ".join(words[:2000]), " ".join(reversed(words))]
    rows = jaccard_join.near_duplicates(made_documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0: 0, 1: 0, 2: 2}


def test_wide_blocks_are_tied_alike_in_lots(spark):
    rng = random.Random(5)
    texts = []
    for family in range(12):  # all texts have the same widespread words, so families of near copies share blocks
        base = [f"c{i}" for i in range(20)] + [f"f{family}_{i}" for i in range(20)]
        texts += [" ".join(base[:k] + [f"v{rng.randrange(9)}"] + base[k:]) for k in range(22, 40, 3)]
    whole = ties_of(spark, texts, 50)
    assert len({component for _, component in whole}) > 1
    assert ties_of(spark, texts, 50, block_nodes=5) == whole


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e f g", None, "a b  c d e f G", "", "other words are here today friend", None, "a b c d e f g"]
    kept = jaccard_join.drop_near_duplicates(made_documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4, 5]
    assert kept.columns == made_documents(spark, texts).columns


def test_one_document_stays_if_ids_are_shared_or_missing(spark):
    words = [f"w{i}" for i in range(200)]
    near = [" ".join(words[:k] + ["new"] + words[k:]) for k in (50, 100, 150)]
    other = [x.replace("w", "v") for x in near]
    rows = [(7, x) for x in near] + [(None, x) for x in other] + [(7, "stands alone"), (None, "this one too")]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text[:2] for r in kept) == ["st", "th", "v0", "w0"]


def lines_of(text: str | None) -> list[str]:
    return [x for x in re.split(r"\n|(?<=[.!?]) ", text or "") if x]


@cache
def word_hash(word: str) -> int:
    x = sum((b + 1) * pow(0x9E3779B97F4A7C15, k, 1 << 64) for k, b in enumerate(word.encode())) % (1 << 64)
    for _ in range(2):
        x = (x ^ x >> 32) * 0xD6E8FEB86659FD93 % (1 << 64)
    return x ^ x >> 32


WORD = re.compile(r"[\u3000-\u9fff\u0e00-\u0eff][^\x20\x09-\x0D\u3000-\u9fff\u0e00-\u0eff]*|[^\x20\x09-\x0D\u3000-\u9fff\u0e00-\u0eff]+")


def pieces_of(line: str) -> list[str]:
    """The line, divided before each word that has the least hash of any eight in a row, the first word left out."""
    words = list(WORD.finditer(line))
    hashes = [word_hash(w[0]) for w in words]
    picked = sorted({j for k in range(1, len(words) - 7) for j in range(k, k + 8) if hashes[j] == min(hashes[k:k + 8])})
    ends = [words[j - 1].end() for j in picked] + [len(line)]
    return [line[a:b] for a, b in zip([0] + [words[j].start() for j in picked], ends)]


def test_repeated_lines_equal_brute_force(spark):
    texts = made_texts(7, 80)
    seen, want = {}, {}
    for i, text in enumerate(texts):
        lines = lines_of(text)
        pieces = [(k, x) for k, line in enumerate(lines) for x in pieces_of(line)]
        n_words = [len(WORD.findall(x)) for _, x in pieces]
        heads = [k for k in range(len(pieces)) if not k or pieces[k][0] != pieces[k - 1][0]] + [len(pieces)]
        spans = {(a, heads[min(k + 3, len(lines))]) for k, a in enumerate(heads[:max(1, len(lines) - 2)]) if lines}
        total = [0, *accumulate(n_words)]
        runs = ((a, bisect_left(total, total[a] + 20)) for a in range(len(pieces)))
        spans |= {(a, b) for a, b in runs if b <= len(pieces)}
        gone = set()
        for a, b in sorted(spans):
            doc, end, at = seen.setdefault(tuple(x for _, x in pieces[a:b]), (i, b, a))
            if (doc, at) != (i, a):
                gone |= set(range(max(a, end) if doc == i else a, b))
        want[i] = (len(lines), len({pieces[k][0] for k in gone}), "".join("".join(x for k, (_, x) in enumerate(pieces) if k not in gone).split()))
    docs = made_documents(spark, texts)
    found = {r.doc_id: r for r in line_dedup.report_repeated_lines(docs).collect()}
    assert sum(n for _, n, _ in want.values()) > 30
    for i, (n_lines, n_gone, left) in want.items():
        assert (found[i].n_lines, found[i].n_removed, "".join((found[i].text or "").split())) == (n_lines, n_gone, left)
        assert (found[i].text is None) == (texts[i] is None)
        assert n_gone or found[i].text == texts[i]
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert set(kept) == {i for i, (_, n, left) in want.items() if left or not n}
    assert all(r.text == found[i].text and r.n_chars == len(r.text or "") for i, r in kept.items())


def test_passages_of_fifty_words_go_wherever_they_start(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n))
    passages = [text(50) for _ in range(60)] + ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(50))]
    texts = [f"{text(12)} {p} {text(12)}" for p in passages * 2]
    found = {r.doc_id: r for r in line_dedup.report_repeated_lines(made_documents(spark, texts)).collect()}
    for i, passage in enumerate(passages):
        assert found[i].text == texts[i]
        left = found[i + len(passages)].text
        assert len(left) < len(texts[i + len(passages)]) - len(passage) * 0.3
        assert left.startswith(texts[i + len(passages)][:60]) and left.endswith(texts[i + len(passages)][-60:])


def test_short_lines_go_if_three_repeat(spark):
    menu = "Home\nNews\nContact"
    texts = [f"first text\n{menu}", f"{menu}\nsecond text", "Home\nNews", "Home\nNews", "第一行\n第二行\n第三行", "第一行\n第二行\n第三行\n其他"]
    found = {r.doc_id: r.text for r in line_dedup.report_repeated_lines(made_documents(spark, texts)).collect()}
    assert [found[i] for i in range(6)] == [texts[0], "second text", "Home\nNews", "", texts[4], "其他"]


def jump(key: int, shards: int) -> int:
    at, after, step = 0, 0, 0
    seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
    while after < shards:
        at, step = after, step + 1
        draw = (xxhash.xxh64_intdigest(step.to_bytes(4, "little"), seed) >> 33) + 1
        after = int((at + 1) * 2.0 ** 31 / draw)
    return at


def test_shards(spark):
    docs = spark.range(-500, 4500).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "concat('ü', doc_id % 7) as text", "1 as shard")
    odd = spark.createDataFrame([(None, None), (None, None), (3, ""), (3, "x")], "doc_id bigint, text string")
    rows = sharding.assign_shards(docs.unionByName(odd, allowMissingColumns=True), 40, parts=8).collect()
    assert len(rows) == 5004
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
        if r.doc_id is not None:
            assert (r.shard, r.grown_shard) == (jump(r.doc_id, 40), jump(r.doc_id, 41))
    assert all(sorted(v) == list(range(len(v))) for v in places.values()) and set(places) == set(range(40))
    assert 60 < min(map(len, places.values())) and max(map(len, places.values())) < 200
    moved = Counter(r.grown_shard != r.shard for r in rows)
    assert 60 < moved[True] < 200


def test_many_shards_need_long_ways(spark):
    ids = spark.range(300).select("id", sharding.jump_shard(F.col("id"), 5000).alias("s"))
    assert all(r.s == jump(r.id, 5000) for r in ids.collect())


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a.example/ü b", "<p>é</p>"), (2, None, None), (3, "http://a.example/", "<p>é</p>"), (4, "x\ny", ""),
            (5, "http://b.example/", "z" * 300_000), (1, "http://a.example/ü b", "<p>é</p>"), (None, "n", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumnRenamed("digest", "d")
    packages = stored(web_archives.write_archives(pages, scratch, package_bytes=1000), "packages")
    found = sorted(((r.page_id or 99, r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in
                    web_archives.read_archives(packages, scratch).collect()), key=str)
    assert found == sorted([(1, "response", None, 9, "<p>é</p>"), (1, "response", None, 9, "<p>é</p>"), (2, "response", None, 0, ""),
                            (3, "revisit", 1, 9, None), (4, "revisit", 2, 0, None), (5, "response", None, 300_000, "z" * 300_000),
                            (99, "revisit", 1, 9, None)], key=str)


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # forces 64-bit fields on a small file
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "made.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("first.txt", b"a" * 500)
        z.writestr("packed.txt", b"b" * 500, zipfile.ZIP_DEFLATED)
        z.writestr("last.txt", b"c" * 7)
        z.comment = b"a note"
    with open(path, "rb") as source:
        members = web_archives.stored_members(source)
        assert set(members) == {"first.txt", "last.txt"}
        for name, want in (("first.txt", b"a" * 500), ("last.txt", b"c" * 7)):
            source.seek(members[name].start)
            assert source.read(members[name].size) == want


def test_no_rows(spark, scratch):
    empty = made_documents(spark, ["x"]).where("doc_id < 0")
    assert jaccard_join.near_duplicates(empty).count() == jaccard_join.drop_near_duplicates(empty).count() == 0
    assert line_dedup.report_repeated_lines(empty).count() == sharding.assign_shards(empty).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert web_archives.read_archives(stored(web_archives.write_archives(pages, scratch), "packages"), scratch).count() == 0
