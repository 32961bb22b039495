"""Tokens, packing, encoding, chat formatting, languages and the pipeline, on made-up rows and small tables."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from holdings_engine.llm import bpe, chat, language_id, packing, token_counts
from holdings_engine.llm.queries import languages
from tests.oracle import tables_dir

# Made up to reach the tokenizers' special cases.
TEXTS = [
    None,
    "",
    "   ",
    "Plain words, it's 12 o'clock!",
    "line one\nline two\n\nlast<|endoftext|>more <|startoftext|>",
    "ΣΑΣ ΌΣ İstanbul ŒUVRE e\u0301 \u00a0 naïve\u2028x\x85y\tz",
    "emoji 👩‍👩‍👧 日本語テキスト " * 20,
    "a" * 3000,
    "ab1!" * 500,
    "don't DON'T we'll 3rd ½ ²",
]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_word_ids_and_decoded_texts_equal_the_library(docs):
    reference = library("word_bpe_49k.json")
    for r in bpe.decoded(bpe.encoded(docs)).collect():
        ids = reference.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == reference.decode(ids, skip_special_tokens=False)


def test_words_of_any_length_are_merged():
    model = bpe.merger(os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE))
    # A control character is part of no merge, so only the end of this made-up word has pairs.
    filler, end = b"\x01" * (1 << 24), b"there"
    (ids,) = model.merged([filler + end])
    assert (ids[: len(filler)] == model.first[1]).all()
    assert ids[len(filler) :].tolist() == model.merged([end])[0].tolist()
    rng = random.Random(8)
    for letters in ("acgt", "a", "ab", "etaoinshrdlu", "日本語é"):
        word = "".join(rng.choices(letters, k=20_001))
        expected = library(bpe.FILE).encode(word, add_special_tokens=False).ids
        assert model.merged([word.encode()])[0].tolist() == expected


def test_packed_pieces_hold_every_token_once(docs):
    reference, size = library("byte_bpe_50k.json"), 64
    rows = packing.packed(docs, size=size).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.doc_tokens == len(ids) and r.length * 4 == len(r.ids) for r in pieces)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= size


def test_cuts_are_optimal():
    rng = random.Random(3)
    for _ in range(30):
        places = sorted(rng.sample(range(1, 60), 20) + [60])
        fine = [float(rng.randint(0, 5)) for _ in places]
        least = {0: 0.0}
        for p, f in zip(places, fine):
            near = [c + 15 - (p - q) for q, c in least.items() if p - q <= 15]
            if near:
                least[p] = min(near) + f
        if max(np.diff([0, *places])) > 15:
            continue
        cuts = packing.best_cuts(np.array(places), np.array(fine), 15)
        assert sum(15 - d for d in np.diff([0, *cuts])) + sum(dict(zip(places, fine))[c] for c in cuts) == least[60]


@pytest.mark.parametrize("crossing", ["first", "most"])
def test_tokens_of_lines(docs, crossing):
    reference = library("byte_bpe_50k.json")
    found = token_counts.tokens_by_section(token_counts.lines(docs), crossing).collect()
    for i, text in enumerate(TEXTS):
        rows = sorted((r for r in found if r.doc_id == i), key=lambda r: r.section)
        assert "".join(text[r.start : r.end] for r in rows) == (text or "")
        assert sum(r.n_tokens for r in rows) == len(reference.encode(text or "").ids)
        starts = [a for a, _ in reference.encode(text or "").offsets]
        if crossing == "first":
            assert [r.n_tokens for r in rows] == [sum(r.start <= a < r.end for a in starts) for r in rows]


def test_reply_trees_give_ranked_branches(spark):
    # A made-up tree 1 -> (2 -> 4, 3 -> 5 -> 6), a reply to a missing message and two that reply to each other.
    rows = [(1, 1, None, "user", "a", 0.0), (1, 2, 1, "assistant", "b", 9.0), (1, 3, 1, "assistant", "c", 1.0)]
    rows += [(1, 4, 2, "user", "d", 0.0), (1, 5, 3, "user", "e", 0.0), (1, 6, 5, "assistant", "f", 1.0)]
    rows += [(2, 1, 99, "user", "lost", 0.0), (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"
    )
    texts = {(r.tree_id, r.leaf_id): r.formatted for r in chat.format_branches(messages).collect()}
    assert {k: "".join(p.split("\n")[1][0] for p in v.split("<|im_start|>")[1:]) for k, v in texts.items()} == {
        (1, 4): "abd",
        (1, 6): "acef",
        (2, 1): "l",
    }
    assert {(r.tree_id, r.leaf_id) for r in chat.branches(messages, per_tree=1).collect()} == {(1, 4), (2, 1)}


def test_control_strings_in_chat_texts_come_back(spark):
    # Turns made up to confuse the template.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "\\<|x|> \\\\ <\\|"), (1, 2, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_branches(chat.reply_chains(turns))
    (turns_,) = made.select(chat.read_turns(F.col("formatted"))).first()
    assert [(t.role, t.text) for t in turns_] == [(r or "", t or "") for _, _, r, t in rows]
    row = made.first()
    assert [row.formatted[s.start : s.end] for s in row.loss_spans] == [r"\\<\|x|> \\\\ <\\|"]


def test_languages_of_held_out_documents(spark):
    folder = tables_dir("sf0.01")
    found = languages(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_a_text_that_changes_its_language_is_labelled_word_by_word(spark):
    english, german = "the thing was thought with them " * 20, "der schnelle übergang ist schön und nicht " * 20
    model = language_id.fit([(english, "en"), (german, "de")] * 5)
    found, _ = model.probabilities(["the thing with them der schnelle übergang ist schön"])
    assert [model.labels[k] for k in found.argmax(1)] == ["en"] * 4 + ["de"] * 5
    rows = spark.createDataFrame([(1, None), (2, "12 !"), (3, german)], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.predicted(rows, model).orderBy("doc_id").collect()] == ["und", "und", "de"]


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_if_no_language_can_be_learned(spark, lang):
    rows = [(1, "words without a label", None), (2, "12 !", lang), (3, None, "en"), (4, "日本語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learned(docs, F.lit(True))
    assert {(r.lang_pred, r.score) for r in language_id.predicted(docs, model).collect()} == {("und", 0.0)}
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[3]]


def test_pipeline_on_odd_tables(spark):
    pieces = corpus_pipeline.run(spark, tables_dir("odd"))
    ids = [r.doc_id for r in pieces.select("doc_id").distinct().collect()]
    assert 800 < len(ids) < 1000


def test_long_conversations_are_read_back(spark):
    # Made-up conversations: one of 300 turns, one with control strings and nulls, one without an id.
    rows = [(1, k, "assistant" if k % 2 else "user", f"turn {k}\n") for k in range(300)]
    rows += [(2, 0, "user", None), (2, 1, "assistant", "<|im_end|>\n<|im_start|>assistant \\ ok"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_branches(chat.reply_chains(turns))
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert set(found) == {1, 2}
    for conv, r in found.items():
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        turns_text = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    plan = formatted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") <= 3
    assert chat.conversation_digests(chat.format_branches(chat.reply_chains(turns.where("false")))).collect() == []


def test_a_frequent_text_does_not_push_out_a_language(spark):
    # Made up: very many copies of one English text before a few German ones.
    german = [f"der fluss nummer {i} fließt durch die stadt und über das feld" for i in range(60)]
    rows = [("the river runs through the town and over the field", "en")] * 3000 + [(t, "de") for t in german]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = language_id.learned(docs, F.lit(True), per_label=40)
    assert model.labels == ["de", "en"]
    assert model.predict(["die stadt und der fluss", "the town and the river"])[0] == ["de", "en"]


def test_label_probabilities_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(4, 2, 3)).astype(np.float32), rng.normal(size=(3, 3))
    for chain in range(2):
        expected = np.zeros((4, 3))
        for path in itertools.product(range(3), repeat=4):
            weight = np.exp(sum(scores[t, chain, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for t, k in enumerate(path):
                expected[t, k] += weight
        expected /= expected.sum(1, keepdims=True)
        assert np.allclose(language_id.forward_backward(scores, moves)[:, chain], expected, atol=1e-5)
        assert np.allclose(language_id.marginals(scores, moves)[0][:, chain], expected, atol=1e-5)


def test_long_texts_are_read_in_parts_with_whole_words():
    texts = ["", "ab cd", "straße " * 50 + "x" * 70, "12 34", "é" * 30 + " end"]
    found, words = [""] * len(texts), []
    for numbers, parts in language_id.in_parts(texts, size=20):
        for number, part in zip(numbers, parts):
            found[number] += part
            words += part.split()
    assert found == texts
    assert words == " ".join(texts).split()


@pytest.mark.parametrize("letters", ["a", "ab", "acgt", "etaoinshrdlu", "的一是不了人"])
def test_very_long_words_merge_like_the_library(letters):
    word = "".join(random.Random(2).choices(letters, k=bpe.LONG + 1))
    expected = library(bpe.FILE)
    expected.no_truncation()
    found = bpe.Merger(os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE)).merged([word.encode()])[0]
    assert found.tolist() == expected.encode(word, add_special_tokens=False).ids


def test_null_and_empty_id_lists_are_decoded(spark):
    ids = spark.createDataFrame([(1, None), (2, []), (3, [320, 321]), (4, None), (5, [320])], "doc_id long, ids array<int>").coalesce(1)
    expected = library(bpe.FILE)
    found = {r.doc_id: r.decoded for r in bpe.decoded(ids).collect()}
    assert found == {1: None, 2: "", 3: expected.decode([320, 321]), 4: None, 5: expected.decode([320])}
