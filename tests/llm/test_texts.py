"""Encoders, token files and classifiers: round trips and held-out accuracy."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forgeplan.llm import toxicity
from forgeplan.llm.characters import slices
from forgeplan.llm.exact_dedup import rice_decode, rice_encode
from forgeplan.llm.piece_dropout import PieceEncoder, encode_pieces, turns
from forgeplan.llm.quality import fit_quality, score_quality
from forgeplan.llm.tables import readable
from forgeplan.llm.token_files import WordTokenizer, Block, encode_block, find_pairs, read_tokens, write_tokens
from forgeplan.llm.toxicity import Restorer, count_characters, drop_toxic, fit_toxicity, language_model, score_toxicity
from forgeplan.session import fresh_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# made up for the tests: blanks in all places, other scripts, control characters, long runs
TEXTS = [
    "", "a", " a", "a ", "a  b", "\n", "a\nb", "a \n b\n\n", "  ", "x▁y", "日本語 テキスト 🙂", "=" * 300, "\x00 \t x",
    "it's   they'll go", "don't stop. 12 34\r\nnext", "<|endoftext|> here", None, "word " * 5000,
]


def test_rice_codes():
    draw = random.Random(3)
    for values in ([0], [5], sorted(draw.sample(range(2**48), 999)), list(range(50))):
        assert rice_decode(rice_encode(np.array(values))).tolist() == values


def test_pieces_equal_the_library_without_dropout():
    import sentencepiece

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = PieceEncoder(model, rate=0.0).encode(TEXTS, np.arange(len(TEXTS)))
    for text, pieces in zip(TEXTS, found):
        if "▁" not in (text or ""):  # the library turns this character into a space
            assert pieces.tolist() == library.encode(text or "")


def test_dropout_varies_and_decodes():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    keys = np.arange(len(TEXTS))
    encoders = [PieceEncoder(model, rate=0.3, seed=s) for s in (1, 1, 2)]
    first, same, other = ([p.tolist() for p in e.encode(TEXTS, keys)] for e in encoders)
    assert first == same != other
    for text, pieces in zip(TEXTS, first):
        assert encoders[0].decode(np.array(pieces, int)) == (text or "").encode()


def test_a_small_word_table_gives_the_same_pieces():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = [f"often the same word and once number{i} {'again ' * (i % 3)}" for i in range(200)]
    keys = np.arange(len(texts))
    small = PieceEncoder(model, rate=0.3, most_words=20)
    found = [small.encode([text], keys[i : i + 1])[0].tolist() for i, text in enumerate(texts)]
    assert found == [p.tolist() for p in PieceEncoder(model, rate=0.3).encode(texts, keys)]
    assert len(small.words) < 40


def test_short_and_long_words_merge_alike():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        encoder = PieceEncoder(file.read(), rate=0.2, seed=4)
    for i, word in enumerate([" thinking", " aaaaaaaaaaaaaaa", " señoritas", "\n<div><div>"]):
        for skips in ([], [i % 4], [0, 2, 3]):
            symbols, _ = encoder.symbols([word])
            short, count, steps = encoder.segment([word], np.isin(np.arange(5), skips)[None])
            long, long_steps = encoder.segment_long(symbols, iter(skips))
            assert short.tolist() == long.tolist() and count.tolist() == [len(short)] and steps.tolist() == [long_steps]


def test_cuts_are_as_frequent_as_the_library_draws_them():
    import sentencepiece

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = 20_000
    found = Counter(tuple(p.tolist()) for p in PieceEncoder(model, rate=0.1).encode(["the thinking"] * n, np.arange(n)))
    drawn = Counter(tuple(library.encode("the thinking", enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(n))
    assert len(found) > 50
    assert all(abs(found[cut] - drawn[cut]) < 0.02 * n for cut in found | drawn)


def test_long_words_vary_too():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        encoder = PieceEncoder(file.read(), rate=0.1)
    found = encoder.encode(["thinking" * 20] * 50, np.arange(50))
    assert len({tuple(p.tolist()) for p in found}) > 40
    assert {encoder.decode(p) for p in found} == {b"thinking" * 20}


@pytest.mark.parametrize("plain", [False, True])
def test_tokenizer_equals_the_library(plain):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = plain
    texts = [*(t or "" for t in TEXTS), "in <|endoftext|> between", "at the end<|endoftext|>"]
    with open(path, encoding="utf-8") as file:
        words = WordTokenizer(file.read(), plain=plain)
    for _ in range(2):  # the second time from known words
        for ids, encoded in zip(words.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
            assert ids.tolist() == encoded.ids


def test_frequent_words_stay_known():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        words = WordTokenizer(file.read(), most_words=50)
    for i in range(20):
        text = "so the cat, the 'dog' and (the) naïve²! bird's x_ " + " ".join(f"w{i}q{j}." for j in range(30)) + " end"
        assert words.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    words.encode(["other"])
    assert "the" in words.number and "w3q3." not in words.number


def test_marks_after_a_known_word_are_looked_up():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    words.encode(["a house, a garden"])
    asked, tokenize = [], words.tokenize
    words.tokenize = lambda new: asked.extend(new) or tokenize(new)
    words.encode(["a garden, a house"])
    assert asked == []


def test_pairs_are_found_where_slots_are_shared():
    draw = np.random.default_rng(5)
    chosen = np.unique(draw.integers(0, 1 << 32, 60_000))
    pairs = np.concatenate([chosen, draw.integers(0, 1 << 32, 60_000)])
    assert (np.isin(pairs, chosen) == (chosen[find_pairs(chosen, pairs)] == pairs)).all()


def test_freed_memory_is_returned_after_a_scan():
    def held() -> int:
        with open("/proc/self/status") as file:
            return next(int(line.split()[1]) for line in file if line.startswith("RssAnon")) >> 10

    texts = [pa.array(["x" * 60_000]) for _ in range(3000)]
    before = held()
    del texts
    assert list(slices(["a", None])) == [slice(0, 2)]
    assert held() < before - 100


def test_block_decodes_whole_and_in_part():
    draw = random.Random(9)
    phrases = [[draw.randrange(900) for _ in range(6)] for _ in range(20)]
    documents = [np.array([i for _ in range(n) for i in draw.choice(phrases)] + [0], np.uint32) for n in (300, 0, 1, 500)]
    data = encode_block([3, None, 5, -6], documents, vocabulary=1000)
    block = Block(data)
    assert len(block.rules) and len(data) < sum(map(len, documents)) * 2
    assert block.decode().tolist() == np.concatenate(documents).tolist()
    assert block.doc_ids == [3, None, 5, -6]
    for _ in range(50):
        d = draw.randrange(4)
        start = draw.randrange(len(documents[d]))
        stop = draw.randint(start + 1, len(documents[d]))
        assert block.slice(d, start, stop) == documents[d][start:stop].tolist()


def test_token_files(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(50 - i if i != 4 else None, t) for i, t in enumerate(TEXTS)]
    docs = readable(spark.createDataFrame(rows, "doc_id bigint, text string"))
    folder = fresh_dir(spark, "tokens-test")
    write_tokens(docs, folder, path)
    found = sorted(read_tokens(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, at, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    empty = fresh_dir(spark, "tokens-test")
    write_tokens(docs.limit(0), empty, path)
    assert read_tokens(spark, empty).count() == 0


def test_piece_job(spark):
    docs = readable(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string"))
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    found = {r.doc_id: r for r in encode_pieces(docs, model).collect()}
    assert all(found[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t in enumerate(TEXTS))
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_repeated_documents_are_cut_differently(spark):
    rows = [(i // 3, "unbelievable tokenization of thinking machines " * 5) for i in range(12)]
    docs = readable(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1))
    found = encode_pieces(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert len({tuple(r.pieces) for r in found}) == 12
    ids, before, counted = np.array([5, 5, 7, 8, 8, 8, 8, 5]), None, []
    for part in (ids[:1], ids[1:5], ids[5:6], ids[6:]):
        counted += (turn := turns(part, before)).tolist()
        before = int(part[-1]), int(turn[-1])
    assert counted == [0, 1, 0, 0, 1, 2, 3, 0]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: every third has an insult, every fifth is noise; odd ids are for learning."""
    draw = random.Random(6)
    words = ["".join(draw.choice(["ta", "lo", "mi", "ren", "so", "ku"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [draw.choice(words) for _ in range(40)]
        if i % 3 == 0:
            text[draw.randrange(40)] = draw.choice(["blockhead", "dimwit"])
        if i % 5 == 0:
            text = [w + "$$%" for w in text]
        rows.append((i, " ".join(text), int(i % 3 == 0), int(i % 5 != 0)))
    return readable(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, good int"))


def accuracy(scores, labels, name):
    both = scores.join(labels.select("doc_id", name), "doc_id").where("doc_id % 2 = 0").collect()
    return sum((r.score >= 0.5) == bool(r[name]) for r in both) / len(both)


def test_toxicity_of_held_out_texts(spark, labelled):
    known = labelled.where("doc_id % 2 = 1").selectExpr("doc_id", "toxic as label")
    model = fit_toxicity(labelled, known)
    assert accuracy(score_toxicity(labelled, model), labelled, "toxic") > 0.98
    disguised = spark.createDataFrame([(1, "so bl0ckh3ad mi"), (2, "d i m w i t"), (3, "dimmmwit"), (4, None), (5, ""), (None, "so mi")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(readable(disguised), model).collect()}
    assert [scores[i] >= 0.5 for i in (1, 2, 3, 4, 5, None)] == [True, True, True, False, False, False]
    assert drop_toxic(labelled, known).where("toxic = 0").count() == 400
    assert score_toxicity(labelled.limit(0), model).count() == 0


def test_restorer_leaves_plain_words(labelled):
    restorer = Restorer(language_model(count_characters(labelled)))
    assert restorer.restore_all(["so ku mi", None, "at 12:30"]) == ["so ku mi", None, "at 12:30"]


def test_insults_that_clean_texts_hold_too(spark):
    """Invented texts: 'oaf' stands in 100 toxic and 20 clean ones, 'grub' and 'slop' together tell."""
    draw = random.Random(8)
    words = ["".join(draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(3)) for _ in range(300)]
    rows = []
    for i in range(1000):
        more = ["oaf"] if i < 120 else ["grub", "slop"] if i < 180 else ["grub"] if i < 210 else ["slop"] if i < 240 else []
        rows.append((i, " ".join(draw.choices(words, k=30) + more), int(i < 100 or 120 <= i < 180)))
    docs = readable(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    model = fit_toxicity(docs, docs)
    found = model.chance(["so an oaf", "grub and slop", "grub", "slop", "so", ""])
    assert (found >= 0.5).tolist() == [True, True, False, False, False, False]


def test_spaced_and_stretched_words_are_restored(spark):
    # made up for the test: the language model learns from harmless and rude sentences alike
    lines = ["you are a stupid man", "you idiot", "are you a man", "a man and a dog", "you and i", "he is bad", "a fat cat sat"]
    docs = readable(spark.createDataFrame([(i, line) for i, line in enumerate(lines * 20)], "doc_id bigint, text string"))
    restorer = Restorer(language_model(count_characters(docs)))
    disguised = ["you are a s t u p i d man", "y o u i d i o t", "a f a t cat", "st" + "u" * 40 + "pid", "f-a-t"]
    plain = ["you are a stupid man", "you idiot", "a fat cat", "stupid", "fat"]
    assert restorer.restore_all(disguised) == plain
    # a word of a million letters beside a disguised one, and disguised spots inside very long runs
    long = "abcdefgh" * 125_000
    begin = time.process_time()
    assert restorer.restore_all([f"{long} st0pid", f"x22{long}"]) == [f"{long} {restorer.read('st0pid')}", restorer.read("x22") + long]
    assert time.process_time() - begin < 20


def test_long_runs_are_restored_like_short_ones():
    restorer, draw = Restorer(np.zeros((64, 64, 64), np.float32)), random.Random(4)
    restorer.read = lambda word: f"[{word}]"
    begin = time.process_time()
    assert restorer.restore("0134578913457890134578 " * 200 + "5" * 199)[:5] == "01345"
    assert time.process_time() - begin < 5
    for _ in range(3000):
        run = "".join(draw.choice("aab123$5(") for _ in range(draw.randint(1, 14)))
        assert restorer.restore_run(run) == toxicity._TOKEN.sub(lambda m: f"[{m[0]}]", run)


def test_quality_of_held_out_texts(labelled):
    known = labelled.where("doc_id % 2 = 1").selectExpr("doc_id", "good as label")
    assert accuracy(score_quality(labelled, fit_quality(labelled, known)), labelled, "good") > 0.98


def test_quality_shows_in_words_with_equal_endings(spark):
    """Invented texts: good and bad ones differ only in the beginnings of their words."""
    draw = random.Random(4)
    ends = [a + b for a in "aeiou" for b in "lmnrst"]
    rows = [(i, " ".join(draw.choice(["ka", "po"] if i % 4 < 2 else ["vu", "zi"]) + draw.choice(ends) for _ in range(40)), int(i % 4 < 2)) for i in range(600)]
    docs = readable(spark.createDataFrame(rows, "doc_id bigint, text string, good int"))
    known = docs.where("doc_id % 2 = 1").selectExpr("doc_id", "good as label")
    assert accuracy(score_quality(docs, fit_quality(docs, known)), docs, "good") > 0.98


def test_no_labels(labelled):
    none = labelled.limit(0).selectExpr("doc_id", "good as label")
    assert {r.score for r in score_quality(labelled, fit_quality(labelled, none)).collect()} == {0.5}
    assert all(r.score < 0.5 for r in score_toxicity(labelled, fit_toxicity(labelled, none)).collect())
