"""Token alignment, packing and digest trees against direct computations over small tables."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from forgeplan.llm import jobs
from forgeplan.llm.merkle import fields_digest, fold_proof, prove_rows
from forgeplan.llm.tables import readable
from pyspark.sql import functions as F

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
DOCS = "doc_id bigint, text string, source string, lang string, n_chars bigint"
# made up for the tests: blanks in all places, other scripts, names of special tokens, long runs
TEXTS = [
    "", None, " ", "a", " a  b ", "The Thinking machine\nthought.", "日本語 テキスト 🙂", "x▁y", "=" * 300 + "a" * 77,
    "<|endoftext|> here", "mid <|endoftext|>", "<s> and </s> <0x41>", "\x00 \t x\r\n", "word " * 3000, "señoritas Ünïcödé",
    "The Thinking machine\nthought.", "unbelievable tokenization of unbelievable words",
]


def rows_of(texts):
    """Ids out of order, one NULL, one repeated row, sources with NULL."""
    sources = ["b", None, "a", "é", "B"]
    rows = [(i * 7 % 23 if i != 3 else None, t, sources[i % 5], "en" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows_of(TEXTS), DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark):
    return readable(spark.createDataFrame([], DOCS + ", tree int, position int, part int, section int, ids int"))


def library(plain):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(BYTE_LEVEL)
    found.encode_special_tokens = plain
    return found


def test_piece_digests(spark, folder):
    for r in jobs.pack_document_tokens(spark, folder, TOKENIZERS).collect():
        texts = {t or "" for i, t, *_ in rows_of(TEXTS) if i == r.doc_id}
        ids = [[*library(False).encode(t, add_special_tokens=False).ids, 1][r.start : r.start + r.length] for t in texts]
        assert r.ids_crc32 in [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]


def direct_alignment(texts):
    """Groups of every text by comparing all token ends, and the counts of all links."""
    import sentencepiece

    a, b = library(True), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(v): v for v in visible} | {chr(256 + i): v for i, v in enumerate(v for v in range(256) if v not in visible)}

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [piece(i) for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
        groups, low = [], 0
        for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            groups.append(tuple([i for i, e in zip(ids, ends) if low < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            low = end
        found.append((ids_a, ids_b, groups))
    counts = Counter(link for *_, groups in found for link in {(i, j) for x, y in groups for i in x for j in y})
    return found, counts


def test_alignment_equals_a_direct_one(spark, folder):
    texts = [t for _, t, *_ in rows_of(TEXTS)]
    found, counts = direct_alignment(texts)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = Counter()
    for (doc_id, *_), (ids_a, ids_b, groups) in zip(rows_of(TEXTS), found):
        links = [(i, j) for x, y in groups for i in x for j in y]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(counts[link] == highest[link[0]] for link in links)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        expected[doc_id, len(ids_a), len(ids_b), len(groups), len(links), best, sum(counts[k] for k in links), digest] += 1
    assert Counter(tuple(r) for r in jobs.align_document_tokens(spark, folder, TOKENIZERS).collect()) == expected


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def direct_tree(leaves):
    """The root, and for each leaf the digests beside its way up."""
    level, beside, at = leaves, [""] * len(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, p in enumerate(at):
            run = level[p // 16 * 16 : p // 16 * 16 + 16]
            beside[i] += "".join(run[: p % 16] + run[p % 16 + 1 :])
        at = [p // 16 for p in at]
        level = [digest(level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], beside


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_direct_tree(spark, levels):
    sizes = {None: 1, "a": 300, "b": 16, "é": 17} | {f"s{i:02d}": 2 for i in range(30)}
    draw = random.Random(2)
    rows = [(i, s) for s, n in sizes.items() for i in [*range(n - 1), None if n == 16 else n]]
    draw.shuffle(rows)
    docs = readable(spark.createDataFrame(rows, "doc_id bigint, source string"))
    found = prove_rows(docs, docs["source"], docs["doc_id"], fields_digest(docs["doc_id"], docs["source"]), {"doc_id": docs["doc_id"], "source": docs["source"]}, levels)
    found = found.withColumn("folded", fold_proof(F.col("leaf"), F.col("places"), F.col("siblings"))).collect()
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {}
    for s in order:
        ids = sorted((i for i, t in rows if t == s), key=lambda i: (i is not None, i))
        leaves = [digest([field(i), field(s)]) for i in ids]
        trees[s] = (ids, leaves, *direct_tree(leaves))
    root, above = direct_tree([trees[s][2] for s in order])
    expected = {
        (s, i): (leaf, trees[s][2], root, beside + above[n])
        for n, s in enumerate(order)
        for i, leaf, beside in zip(trees[s][0], trees[s][1], trees[s][3])
    }
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, "".join(r.siblings)) == expected[r.source, r.doc_id]
        assert r.folded == root


def test_changed_documents_fail_their_proof(spark, folder):
    found = jobs.prove_documents(spark, folder).collect()
    assert len(found) == len(rows_of(TEXTS)) and len({r.root for r in found}) == 1
    for r in found:
        tried = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0
        leaves = []
        for i, text, source, lang, n in rows_of(TEXTS):
            if i == r.doc_id:
                lower = None if text is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
                leaves.append((lower != text and tried, r.leaf == digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text))))
        assert (not r.verified, True) in leaves
