"""Licence scan, repetition rules, personal data and benchmark overlap against plain restatements."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st

from pagewise.llm import decontamination, license_scan, private_data, quality_rules
from pagewise.llm.license_templates import NOTICES, PHRASES
from pagewise.llm.private_candidates import fixed_spans, made_up_examples, passes_luhn
from pagewise.llm.suffix_automaton import SuffixAutomaton, plain_words
from tests.llm.made_texts import made_documents, made_texts

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_plain_words():
    for text in made_texts():
        assert [w.decode() for w in plain_words((text or "").encode())] == PLAIN.findall(lower(text))


def test_matching_statistics_equal_brute_force():
    rng = random.Random(3)
    items = [[rng.choice("abc") for _ in range(rng.randint(1, 12))] for _ in range(8)]
    runs = {tuple(i[a:b]) for i in items for a in range(len(i)) for b in range(a + 1, len(i) + 1)}
    automaton = SuffixAutomaton(items)
    for _ in range(200):
        text = [rng.choice("abcd") for _ in range(20)]
        want = [max(n for n in range(i + 2) if not n or tuple(text[i + 1 - n:i + 1]) in runs) for i in range(20)]
        found = automaton.matches(text, 1)
        assert [(i, n) for i, _, n in found] == [(i, n) for i, n in enumerate(want) if n]
        for i, state, n in found:
            ends = {k for k, item in enumerate(items) if len(item) <= i + 1 and text[i + 1 - len(item):i + 1] == item}
            assert set(automaton.whole_items(state, n)) == ends


def test_license_mentions_equal_brute_force(spark):
    texts = made_texts() + ["the MIT license, MIT-License; GNU General Public LICENSE", "mit", "apache license mit license"]
    found = by_id(license_scan.scan_licenses(made_documents(spark, texts)))
    for i, text in enumerate(texts):
        words = PLAIN.findall(lower(text))
        want = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                      if words[k:k + len(phrase.split())] == phrase.split())
        assert sorted((m.start, m.label) for m in found[i].mentions) == want
        assert found[i].n_words == len(words)


def test_license_notices_survive_edits(spark):
    long = next(text for label, text in NOTICES if label == "bsd")
    edited = long.replace("binary", "object").replace("the following", "these")
    texts = [f"intro text {edited} more text", "and that the following is in use", "Licensed under CC BY-NC 4.0."]
    found = by_id(license_scan.scan_licenses(made_documents(spark, texts)))
    assert [s.label for s in found[0].spans] == ["bsd"]
    assert found[0].spans[0].start == 2 and 0.7 < found[0].spans[0].coverage < 1
    assert not found[1].spans
    assert [s.label for s in found[2].spans if s.coverage == 1] == ["cc-by-nc"]


def test_repetition_figures_equal_brute_force(spark):
    texts = made_texts() + ["a b c a b c d", "x x x x", "$$ | <b> #1", "same line\n same line\nsame line\nsame line"]
    found = by_id(quality_rules.score_repetition(made_documents(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        inside = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[i]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(inside)
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_repeated_passages_fail(spark):
    rng = random.Random(5)
    good = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(200))
    passage = " ".join(good.split()[:20])
    found = by_id(quality_rules.score_repetition(made_documents(spark, [good, f"{good} {passage} {passage}"])))
    assert found[0].kept and not found[1].kept and not found[1].base_failed


def test_few_long_repeated_lines_fail(spark):
    short = [f"a{i} b{i} c{i}" for i in range(40)]
    long = " ".join(x * 15 for x in "defg")
    texts = ["\n".join(x if i % 4 else f"{x}\n{line}" for i, x in enumerate(short)) for line in (long, "d e f g")]
    found = by_id(quality_rules.score_repetition(made_documents(spark, texts)))
    assert found[0].n_dup_lines == found[1].n_dup_lines == 9
    assert not found[0].kept and not found[0].base_failed and found[1].kept


# all addresses, numbers and keys below are made up for the tests
PRIVATE = ("Mail a.b@mail.example.com or call +1 (212) 555-0100, host 10.0.0.256 or 10.1.2.3, "
           "card 4111 1111 1111 1111, not 4111 1111 1111 1112; token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\"")


def test_private_spans(spark):
    found = by_id(private_data.find_private_data(made_documents(spark, [PRIVATE, None, "", "no such thing 12 here"])))
    spans = [(s.kind, PRIVATE[s.start:s.end]) for s in found[0].spans]
    assert spans == [("email", "a.b@mail.example.com"), ("phone", "+1 (212) 555-0100"), ("ip", "10.1.2.3"),
                     ("card", "4111 1111 1111 1111"), ("secret", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")]
    assert not found[1].spans and not found[2].spans and not found[3].spans
    clean = by_id(private_data.redact(made_documents(spark, [PRIVATE, None])))
    assert "[email] or call [phone]" in clean[0].text and clean[1].text is None


@pytest.mark.parametrize("before, value, after", [
    ("password: ", "hunter22", ""), ("the pwd = \"", "abc12345", "\" is old"), ("password=", "Value1234", " and more"),
    ("{'secret': '", "kQzRtWvbXp", "'}"), ("Password: ", "qmzkvhwtrb", ", then go on"), ("api_key = ", "Zk4hT9qLw2xV7bNc", "")])
def test_values_after_the_name_of_a_secret(before, value, after):
    found = private_data.train_finder().find(before + value + after)
    assert [(kind, a, b) for kind, a, b, _ in found] == [("secret", len(before), len(before + value))]


@settings(max_examples=500, deadline=None)
@given(st.text("a1.@-_+ 0295%()é\n", max_size=60) | st.lists(st.sampled_from(
    ["a@b.c", "x", "@", ".", "_d@e.f", "1.2.3.4", "256", "+12", "4111111111111111", " ", "-", "0", "007", "(", "z--"]), max_size=12).map("".join))
def test_fixed_formats_equal_plain_patterns(text):
    """The patterns as they are meant, which take long for long words."""
    found = lambda kind, pattern, good: [(kind, *m.span()) for m in re.finditer(pattern, text) if good(re.sub("[^0-9.]", "", m[0]))]
    digits = lambda value: value.replace(".", "")
    want = found("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True)
    want += found("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split(".")))
    want += found("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(v) <= 19 and passes_luhn(v))
    want += found("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)
    assert list(fixed_spans(text)) == want


@pytest.mark.parametrize("word", ["a", "7", "a1", "x@", "1.", "a@b.c ", "pwd=;", "+1 "])
def test_very_long_words_take_no_longer(word):
    start = time.process_time()
    found = private_data.train_finder().find("me@made.example " + word * (1_000_000 // len(word)))
    assert found[0][:3] == ("email", 0, 15) and time.process_time() - start < 20  # minutes to hours if time grew with the square


def test_private_model_on_unseen_examples():
    finder, right, total = private_data.train_finder(), 0, 0
    for text, _, start, end, label in made_up_examples(2000, seed=99):
        hit = any(a < end and b > start for kind, a, b, _ in finder.find(text) if kind in ("secret", "iban", "national_id"))
        right, total = right + (hit == bool(label)), total + 1
    assert right / total > 0.93


@pytest.mark.parametrize("digits, good", [("4111111111111111", True), ("4111111111111112", False), ("79927398713", True)])
def test_luhn(digits, good):
    assert passes_luhn(digits) == good


def overlap(words: list[str], items: list[tuple[int, list[str]]], window: int) -> tuple[set[int], set[int]]:
    hit, found = set(), set()
    for item_id, item in items:
        for k in range(max(1, len(item) - window + 1)) if item else ():
            part = item[k:k + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(item_id)
    return hit, found


@pytest.mark.parametrize("block_words", [100_000, 30])
def test_benchmark_overlap_equals_brute_force(spark, block_words):
    texts = [t for t in made_texts() if len(t or "") < 5000]
    rng = random.Random(9)
    items = [(i, " ".join((rng.choice(texts) or "x").split()[:rng.randint(0, 25)])) for i in range(20)] + [(30, None), (31, "日本")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = by_id(decontamination.find_overlaps(made_documents(spark, texts), bench, window=5, block_words=block_words))
    plain = [(i, PLAIN.findall(lower(t))) for i, t in items]
    for i, text in enumerate(texts):
        hit, ids = overlap(PLAIN.findall(lower(text)), plain, 5)
        assert {k for s in found[i].spans for k in range(s.start, s.end)} == hit
        assert found[i]["items"] == sorted(ids)


def test_decontaminate_cuts_passages(spark):
    item = "which of these rivers is the longest one in the whole of europe"
    texts = [f"Before it, {' '.join('abcdefghijklmnop')}. {item.title()}! After.", item, "clean text", None, ""]
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = by_id(decontamination.decontaminate(made_documents(spark, texts), bench))
    assert found[0].text == f"Before it, {' '.join('abcdefghijklmnop')}. ! After." and found[0].n_chars == len(found[0].text)
    assert set(found) == {0, 2, 3, 4} and found[2].text == "clean text" and found[3].text is None


def test_decontaminate_judges_all_items_at_once(spark):
    word = lambda kind, n: [f"{kind}{i}" for i in range(n)]
    first, second, joint = word("a", 30), word("b", 30), word("c", 24)
    items = [(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(joint[:15])), (4, " ".join(word("d", 16))), (5, " ".join(joint[9:]))]
    texts = [" ".join(first + word("x", 20) + second + word("y", 20)), " ".join(word("x", 30) + joint + word("y", 30)), "clean text"]
    bench = spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)
    for block_words in (100_000, 30):
        found = by_id(decontamination.decontaminate(made_documents(spark, texts), bench, block_words=block_words))
        assert set(found) == {1, 2} and found[1].text.split() == word("x", 30) + word("y", 30)


def test_no_rows(spark):
    empty = made_documents(spark, ["x"]).where("doc_id < 0")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert license_scan.scan_licenses(empty).count() == quality_rules.score_repetition(empty).count() == 0
    assert private_data.find_private_data(empty).count() == 0
    assert decontamination.find_overlaps(empty, bench).count() == decontamination.decontaminate(empty, bench).count() == 0
    assert not any(r.spans for r in decontamination.find_overlaps(made_documents(spark), bench).collect())
