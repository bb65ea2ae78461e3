"""Files of token ids, compressed by grammars that allow random access.

Documents are tokenized in the order of their ids and written in blocks. Within a block,
frequent pairs of ids are replaced by new symbols again and again (Re-Pair). A block keeps
the rules, how many ids each rule stands for, and where each document starts, so any stretch of
a document is decoded without the rest.

Layout of a block, little-endian: eight bytes of length, then five 64-bit numbers (documents,
symbols, rules, first rule's symbol, ids), then for each document its id, whether it has one,
its symbols and its ids, then the rules as pairs, their lengths, and the symbols (16 bits).
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeplan.llm.characters import Numbering, slices, spans
from forgeplan.llm.files import committed_file, open_storage, order_key, range_starts, to_ranges
from forgeplan.llm.tables import NO_ID, ROW_ID, filled, readable, with_row_id
from forgeplan.session import materialize

BLOCK_IDS = 1 << 21
RULES_A_ROUND = 8192
LEAST_TIMES = 16  # a pair that is replaced occurs so often in its block
SYMBOLS = 1 << 16
_OTHER_BLANKS = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_MARKS = frozenset(punctuation)


class WordTokenizer:
    """Tokenizes texts word by word and remembers the words.

    The splitting rule of the byte-level vocabulary never joins characters across a single
    space or line feed that stands between two other characters, so texts may be cut there.
    Texts with more white space in one place, or with the name of a special token, are
    tokenized as a whole. With ``plain`` the names of special tokens are ordinary text.
    Beyond ``most_words`` words only frequent ones are kept.
    """

    def __init__(self, definition: str, most_words: int = 1_000_000, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.after_space = np.array([n.startswith("\u0120") for n in names])  # the vocabulary's sign for a space
        self.forget()

    def forget(self) -> None:
        self.number = Numbering()
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        # of each word: where its ids begin, how many they are, and how often it came up
        self.begin, self.length, self.seen = (np.zeros(0, np.int64) for _ in range(3))

    def forget_rare(self) -> None:
        """Keep only the words that come up again and again, half of ``most_words`` at most."""
        often = np.flatnonzero(self.seen > 1)
        often = np.sort(often[np.argsort(-self.seen[often], kind="stable")][: self.most_words // 2])
        names, length, seen = list(self.number), self.length[often], self.seen[often] // 2
        ids = self.ids[spans(self.begin[often], length)]
        self.forget()
        self.number.update(zip((names[i] for i in often.tolist()), range(len(often))))
        self._grow(len(often))
        self._keep(np.arange(len(often)), ids, length)
        self.seen[:] = seen

    def _grow(self, more: int) -> None:
        self.begin, self.length, self.seen = (np.append(x, np.zeros(more, np.int64)) for x in (self.begin, self.length, self.seen))

    def _keep(self, words: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        """Note the ids of the words of these numbers, given one after the other."""
        while len(self.ids) < self.used + len(ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.begin[words], self.length[words] = self.used + np.cumsum(length) - length, length
        self.used += len(ids)

    def split(self, text: str) -> tuple[str, str | None]:
        """The first word after a space of its own, and the others with single spaces between them.

        A text that can't be cut is one word.
        """
        if any(name in text for name in self.special):
            return " " + text, None
        marked = text.replace("\n", " \n")
        if "  " in marked or "\n " in marked or marked[-1:] in (" ", "\n", "") or _OTHER_BLANKS.search(text):
            return " " + text, None
        first, space, rest = marked.partition(" ")
        return " " + first, rest if space else None

    def tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and each word's number of ids."""
        bare = np.array([w[:1] in ("\n", " ") for w in words])
        count, parts = np.zeros(len(words), np.int64), []
        # words after a space are tokenized by the hundred; their first ids tell them apart
        spaced = [words[i] for i in np.flatnonzero(~bare)]
        joined = [" " + " ".join(spaced[i : i + 500]) for i in range(0, len(spaced), 500)]
        for encoded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            parts.append(np.array(encoded.ids, np.uint32))
        flat = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        count[~bare] = np.diff(np.flatnonzero(self.after_space[flat]), append=len(flat))
        single = [w[w[0] == " " :] for w in (words[i] for i in np.flatnonzero(bare))]
        others = [e.ids for e in self.tokenizer.encode_batch_fast(single, add_special_tokens=False)]
        count[bare] = [len(x) for x in others]
        start = np.cumsum(count) - count
        found = np.empty(int(count.sum()), np.uint32)
        found[spans(start[~bare], count[~bare])] = flat
        found[spans(start[bare], count[bare])] = np.fromiter(chain.from_iterable(others), np.uint32)
        return found, count

    def learn(self, words: list[str]) -> None:
        """Note the ids of new words.

        No token reaches from a letter or digit into the marks that end a word, so a word with
        such marks has the ids of the bare word, then those of the marks.
        """
        first, ended, halves = len(self.begin), np.zeros(len(words), bool), []
        for i, word in enumerate(words):
            if word[-1] in _MARKS and word[0] not in "\n ":
                stem = word.rstrip(punctuation)
                if stem and stem[-1] < "\u0250" and stem[-1].isalnum():
                    ended[i] = True
                    halves += stem, " " + word[len(stem) :]
        half, _, more = self.number.of([halves])
        self._grow(len(words) + len(more))
        whole = np.flatnonzero(np.append(~ended, np.ones(len(more), bool)))
        words = words + more
        if len(whole):
            self._keep(first + whole, *self.tokenize([words[i] for i in whole.tolist()]))
        length = self.length[half]
        self._keep(first + np.flatnonzero(ended), self.ids[spans(self.begin[half], length)], length.reshape(-1, 2).sum(axis=1))
        self.seen[half] += 1

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        if len(self.number) > self.most_words:
            self.forget_rare()
        heads, rests = zip(*map(self.split, texts))
        # Arrow finds the distinct words, so that only these become strings
        lists = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        count = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        coded = lists.flatten().dictionary_encode()
        numbers, _, new = self.number.of([heads, coded.dictionary.to_numpy(zero_copy_only=False).tolist()])
        if new:
            self.learn(new)
        ends = np.cumsum(count)
        words = np.insert(numbers[len(heads) :][coded.indices.to_numpy()], ends - count, numbers[: len(heads)])
        self.seen += np.bincount(words, minlength=len(self.seen))
        length = self.length[words]
        ids = self.ids[spans(self.begin[words], length)]
        return np.split(ids, np.concatenate([[0], np.cumsum(length)])[ends + np.arange(1, len(texts) + 1)][:-1])


def find_pairs(chosen: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Where each pair stands in ``chosen`` (ascending), or any place if it is not there."""

    def slot(of: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    table, own, order = np.zeros(1 << 20, np.int32), slot(chosen), np.arange(len(chosen))
    table[own] = order
    at = slot(pairs)
    place = table[at]
    lost = table[own] != order
    if lost.any():  # the few slots that several pairs share
        shared = np.zeros(len(table), bool)
        shared[own[lost]] = True
        again = np.flatnonzero(shared[at])
        place[again] = np.minimum(np.searchsorted(chosen, pairs[again]), len(chosen) - 1)
    return place


def replace_pairs(ids: np.ndarray, last: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by symbols from ``first`` on; ``last`` marks ends of documents.

    Returns the remaining symbols, their marks and the rules, one pair for each new symbol.
    """
    symbols, rules = ids.astype(np.int64), np.empty((0, 2), np.int64)
    while len(symbols) > 1 and first + len(rules) < SYMBOLS:
        pairs = symbols[:-1] * SYMBOLS + symbols[1:]
        open_pair = ~last[:-1]
        kinds, times = np.unique(pairs[open_pair], return_counts=True)
        often = np.flatnonzero(times >= LEAST_TIMES)
        room = min(RULES_A_ROUND, SYMBOLS - first - len(rules))
        if len(often) > room:
            often = np.sort(often[np.argsort(-times[often], kind="stable")[:room]])
        if not len(often):
            break
        chosen = kinds[often]
        left, right = np.zeros(SYMBOLS, bool), np.zeros(SYMBOLS, bool)
        left[chosen // SYMBOLS], right[chosen % SYMBOLS] = True, True
        at = np.flatnonzero(left[symbols[:-1]] & right[symbols[1:]] & open_pair)
        near = pairs[at]
        place = find_pairs(chosen, near)
        hit = chosen[place] == near
        at, place = at[hit], place[hit]
        # of pairs that overlap in a row, every other one is replaced
        start = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        turn = (np.arange(len(at)) - np.repeat(start, np.diff(start, append=len(at)))) % 2 == 0
        at, place = at[turn], place[turn]
        before = len(symbols)
        symbols[at] = first + len(rules) + place
        last = last.copy()
        last[at] = last[at + 1]
        rules = np.concatenate([rules, np.stack([chosen // SYMBOLS, chosen % SYMBOLS], axis=1)])
        kept = np.ones(before, bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
        if len(symbols) > 0.97 * before:
            break
    return symbols, last, rules


def encode_block(doc_ids: list[int | None], documents: list[np.ndarray], vocabulary: int) -> bytes:
    """One block of the documents' ids; no id is ``vocabulary`` or more."""
    counts = np.array([len(d) for d in documents], np.int64)
    ids = np.concatenate(documents)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(counts) - 1] = True
    symbols, last, rules = replace_pairs(ids, last, vocabulary)
    lengths = np.ones(vocabulary + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[vocabulary + i] = lengths[a] + lengths[b]
    head = np.array([len(counts), len(symbols), len(rules), vocabulary, len(ids)], "<i8")
    named = np.array([[i or 0, i is not None] for i in doc_ids], "<i8")
    size = np.diff(np.flatnonzero(last), prepend=-1)
    body = [head, named, size.astype("<i8"), counts.astype("<i8"), rules.astype("<u2"), lengths[vocabulary:].astype("<u4"), symbols.astype("<u2")]
    return b"".join(a.tobytes() for a in body)


@dataclass
class Block:
    """A block as read; decodes whole or in part."""

    data: bytes

    def __post_init__(self) -> None:
        documents, symbols, rules, self.vocabulary, self.total = np.frombuffer(self.data, "<i8", 5).tolist()
        at = 40

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(self.data, kind, count, at)
            at += out.nbytes
            return out

        named = take("<i8", 2 * documents).reshape(-1, 2)
        self.doc_ids = [int(i) if known else None for i, known in named]
        self.sizes, self.counts = take("<i8", documents), take("<i8", documents)
        self.rules, self.lengths = take("<u2", 2 * rules).reshape(-1, 2), take("<u4", rules)
        self.symbols = take("<u2", symbols)

    @cached_property
    def expansions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What every symbol stands for: all ids in one array, where each starts, its length."""
        length = np.concatenate([np.ones(self.vocabulary, np.int64), self.lengths])
        begin = np.cumsum(length) - length
        flat = np.empty(int(length.sum()), np.uint32)
        flat[: self.vocabulary] = np.arange(self.vocabulary)
        for i, (a, b) in enumerate(self.rules.tolist(), self.vocabulary):
            middle = begin[i] + length[a]
            flat[begin[i] : middle] = flat[begin[a] : begin[a] + length[a]]
            flat[middle : begin[i] + length[i]] = flat[begin[b] : begin[b] + length[b]]
        return flat, begin, length

    def decode(self) -> np.ndarray:
        """The ids of all documents."""
        flat, begin, length = self.expansions
        return flat[spans(begin[self.symbols], length[self.symbols])]

    def slice(self, document: int, start: int, stop: int) -> list[int]:
        """Ids ``start`` to ``stop`` of one document; only the symbols that hold them are expanded."""
        first = int(self.sizes[:document].sum())
        symbols = self.symbols[first : first + int(self.sizes[document])]
        length = np.ones(len(symbols), np.int64)
        ruled = symbols >= self.vocabulary
        length[ruled] = self.lengths[symbols[ruled] - self.vocabulary]
        ends = np.cumsum(length)
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
        out, stack = [], symbols[low:high].tolist()[::-1]
        while stack:
            s = stack.pop()
            if s < self.vocabulary:
                out.append(s)
            else:
                stack += self.rules[s - self.vocabulary].tolist()[::-1]
        skip = start - int(ends[low - 1] if low else 0)
        return out[skip : skip + stop - start]


_tokenizers: dict[str, WordTokenizer] = {}  # kept while a Python worker lives


def _write(folder: str, definition: str, end_id: int, vocabulary: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if definition not in _tokenizers:
            _tokenizers[definition] = WordTokenizer(definition)
        words = _tokenizers[definition]
        ranges = ((r, rows) for batch in batches for r, rows in batch.groupby("range", sort=False))
        rows = ((r, rows.iloc[part]) for r, rows in ranges for part in slices(rows["text"].tolist()))
        item = next(rows, None)
        while item is not None:
            at, name, total, documents = item[0], f"part-{item[0]:06d}.ids", 0, 0
            with committed_file(folder, name) as stream:

                def flush(names: list, held: list[np.ndarray]) -> None:
                    block = encode_block(names, held, vocabulary)
                    stream.write(np.array([len(block)], "<i8").tobytes() + block)

                names, held, size = [], [], 0
                while item is not None and item[0] == at:
                    part = item[1]
                    for ids in words.encode(part["text"].tolist()):
                        held.append(np.append(ids, np.uint32(end_id)))
                        size += len(ids) + 1
                    names += [None if i == NO_ID else int(i) for i in part["doc_id"]]
                    total, documents = total + sum(map(len, held[-len(part) :])), documents + len(part)
                    if size >= BLOCK_IDS:
                        flush(names, held)
                        names, held, size = [], [], 0
                    item = next(rows, None)
                if held:
                    flush(names, held)
            yield pd.DataFrame([{"range": at, "file": name, "documents": documents, "ids": total}])

    return write


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, range_bytes: int = 256 << 20) -> DataFrame:
    """Tokenize every text of ``docs`` and write the ids below ``folder``, in ascending ``doc_id``.

    ``tokenizer_file`` is a byte-level definition of the ``tokenizers`` library with fewer than
    65,536 ids; it is read here and sent to the tasks. ``end_id`` follows each document. A NULL
    text is empty, a NULL ``doc_id`` comes last, repeated rows are written one after the other.
    Returns the manifest, one row for each file, written last.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_str(definition).get_vocab_size()
    docs = readable(docs)
    text = F.coalesce(docs["text"], F.lit(""))
    sizes = docs.select(order_key(docs["doc_id"]).alias("key"), (F.octet_length(text) + 1).cast("bigint").alias("size"))
    starts = range_starts(sizes, range_bytes)
    rows = with_row_id(docs, {"doc_id": filled(docs["doc_id"]), "text": text})
    ranged = to_ranges(rows, starts, order_key(F.col("doc_id")), ["doc_id", *ROW_ID]).select("range", "doc_id", "text")
    manifest = "range int, file string, documents bigint, ids bigint"
    return materialize(ranged.mapInPandas(_write(f"{folder}/ids", definition, end_id, vocabulary), manifest), f"{folder}/manifest")


def read_blocks(folder: str, name: str) -> Iterator[Block]:
    storage, path = open_storage(f"{folder}/ids")
    with storage.open_input_stream(f"{path}/{name}", compression=None) as stream:
        while head := stream.read(8):
            yield Block(stream.read(int(np.frombuffer(head, "<i8")[0])))


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and on request ``ids``.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            at = row.before
            for block in read_blocks(folder, row.file):
                ids, ends = block.decode().astype("<u4"), np.cumsum(block.counts)
                parts = np.split(ids, ends[:-1])
                out = pd.DataFrame({"doc_id": pd.array(block.doc_ids, "Int64"), "start": at + ends - block.counts, "n_tokens": block.counts})
                out["ids_crc32"] = [zlib.crc32(p) for p in parts]
                at += int(ends[-1])
                yield out.assign(ids=parts) if with_ids else out

    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    manifest = manifest.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return manifest.repartition(max(1, manifest.count())).mapInPandas(read, schema)
