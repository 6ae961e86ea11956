"""Quality classifier on held-out texts, and the encoder against the tokenizers library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagewise.llm import bpe_encoding, quality_model
from pagewise.llm.boosted_trees import BoostedTrees, threshold_for
from pagewise.llm.bpe_automaton import MergeAutomaton, tokenizer
from tests.llm.made_texts import made_documents, made_texts

FILE = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def quality_example(rng: random.Random, good: int) -> str:
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
    return " ".join(words) if good else rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(words[:1] * 60)])


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(1)
    classes = [i % 2 for i in range(400)]
    docs = made_documents(spark, [quality_example(rng, c) for c in classes] + [None, ""])
    labels = spark.createDataFrame([(i, c) for i, c in enumerate(classes[:250])] + [(900, 1), (3, None), (None, 1)],
                                   "doc_id bigint, quality int")
    model = quality_model.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(classes[i]) for i in range(250, 400)]) > 0.95
    assert scores[400] == scores[401] == 0.5
    kept = quality_model.keep_good(docs, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5} and kept.columns == docs.columns


def test_classifier_without_labels(spark):
    docs = made_documents(spark)
    model = quality_model.train_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in quality_model.score_quality(docs, model).collect()} == {0.5}


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    rows = rng.uniform(-1, 1, (3000, 4))
    labels = (rows[:, 0] * rows[:, 2] > 0).astype(int)
    trees = BoostedTrees().fit(rows[:2000], labels[:2000])
    assert np.mean((trees.score(rows[2000:]) > 0.5) == labels[2000:]) > 0.9
    assert threshold_for(np.array([0.9, 0.8, 0.8, 0.1]), np.array([1, 1, 0, 0]), 0.9) == 0.9
    assert threshold_for(np.array([0.9]), np.array([0]), 0.9) > 1


def merged_in_turn(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = [*word[:-1], word[-1] + "$"]
    while True:
        ranks = [(merges.index(p), i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in merges]
        if not ranks:
            return tokens
        i = min(ranks)[1]
        tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]


def test_automaton_equals_merging_in_turn():
    rng = random.Random(5)
    for _ in range(60):
        tokens, merges = ["a", "b", "c", "a$", "b$"], []
        for _ in range(25):
            pair = rng.choice([t for t in tokens if "$" not in t]), rng.choice(tokens)
            if pair not in merges and pair[0] + pair[1] not in tokens:
                merges.append(pair)
                tokens.append(pair[0] + pair[1])
        automaton = MergeAutomaton(merges, "$")
        for _ in range(60):
            word = "".join(rng.choice("aabc") for _ in range(rng.randint(1, 12)))
            assert automaton.encode(word) == merged_in_turn(word, merges)


def test_encoder_equals_library():
    library, own, rng = Tokenizer.from_file(FILE), tokenizer(Path(FILE).read_text(encoding="utf-8")), random.Random(8)
    texts = [t or "" for t in made_texts()] + [
        "<|endoftext|>x<|startoftext|> <|EndOfText|>", "İ ΑΣ ΣΑΣ é", "\x1c\x1d a\x00b \x85 ", "it's I'LL 'sx don't", "aaaaaaaaa " * 9,
        *("".join(rng.choice("aabnhe s'.1é\n") for _ in range(40)) for _ in range(500))]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = own.encode(text).tolist()
        assert ids == want.ids
        assert own.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_encoded_documents(spark):
    docs, library = made_documents(spark), Tokenizer.from_file(FILE)
    rows = bpe_encoding.decode_documents(bpe_encoding.encode_documents(docs, FILE), FILE).collect()
    texts = made_texts()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert bpe_encoding.encode_documents(docs.where("doc_id < 0"), FILE).count() == 0


def test_other_definitions_are_refused():
    with pytest.raises(ValueError):
        tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"))
