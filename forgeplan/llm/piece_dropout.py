"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A text's characters are merged pair by pair, best piece first, as a SentencePiece model of type
BPE does. Each candidate merge is skipped with the chance of the dropout rate, drawn anew for
every place in every document by a keyed hash, so a word can be cut in any way that skipped
merges lead to, yet a place is always cut the same way for the same seed. Every segmentation
decodes to the text it came from.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.llm.characters import Numbering, length_slices, spans
from forgeplan.llm.tables import ROW_ID, emptied, filled, readable, with_row_id

LONG = 48  # symbols; longer stretches are merged with a heap
_IRREGULAR = re.compile(r" +[^ \n]*|\n[^ \n]*")


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _room(array: np.ndarray, size: int, fill: int = 0) -> np.ndarray:
    """``array`` itself, or a copy of at least twice the length if it is shorter than ``size``."""
    if size <= len(array):
        return array
    return np.concatenate([array, np.full(max(size - len(array), len(array)), fill, array.dtype)])


class PieceEncoder:
    """Encodes and decodes texts with the pieces of a serialized SentencePiece BPE model.

    ``rate`` is the chance that a merge is skipped; 0 gives the model's own segmentation.
    Which merges are skipped depends on ``seed``, the document's key and the word's place.

    A cut follows from the word and the steps at which a merge was skipped. The cuts that came
    up are kept as a tree: a word's plain cut is a root, and one more skipped step leads to a
    child. Beyond ``most_words`` words, or some times as many cuts, only frequent cuts are kept;
    the others are made again when they come up.
    """

    def __init__(self, model: bytes, rate: float = 0.1, seed: int = 0, most_words: int = 200_000):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.rate, self.seed, self.most_words = rate, np.uint64(seed), most_words
        names = [processor.id_to_piece(i) for i in range(size)]
        plain = [not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)) for i in range(size)]
        ids = {name.replace("▁", " "): i for i, name in enumerate(names) if plain[i]}
        self.byte_ids = np.zeros(256, np.int64)
        surface = [b""] * size
        for i, name in enumerate(names):
            if processor.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                surface[i] = bytes([int(name[3:5], 16)])
            elif plain[i]:
                surface[i] = name.replace("▁", " ").encode()
        self.characters = {ord(name): i for name, i in ids.items() if len(name) == 1}
        order = np.argsort([-processor.get_score(i) for i in range(size)], kind="stable")
        self.rank = np.empty(size, np.int64)
        self.rank[order] = np.arange(size)
        # every way to join two pieces to a third
        joins = [(ids[n[:k]] * size + ids[n[k:]], i) for n, i in ids.items() for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids]
        joins = np.array(sorted(joins), np.int64).reshape(-1, 2)
        self.size, self.pairs, self.joined = size, joins[:, 0], joins[:, 1]
        self.join = dict(joins.tolist())
        self.left, self.right = np.zeros(size, bool), np.zeros(size, bool)
        self.left[self.pairs // size], self.right[self.pairs % size] = True, True
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_length = np.array([len(s) for s in surface])
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.forget()

    def forget(self) -> None:
        self.number = Numbering()
        self.words: list[str] = []
        self.root = np.zeros(0, np.int64)  # each word's plain cut, -1 if it is not made yet
        self.cuts = 0
        # of each cut: its word, the cut with one skip less, the step of its last skip, the merges
        # after that, where its children are listed, how often it was passed, and where its pieces end
        self.word, self.parent, self.skip, self.merged, self.children, self.seen = (np.zeros(1 << 12, np.int64) for _ in range(6))
        self.ends = np.zeros((1 << 12) + 1, np.int64)
        self.child, self.listed = np.full(1 << 16, -1, np.int32), 0
        self.pieces = np.empty(1 << 16, np.int32)

    def forget_rare(self) -> None:
        """Keep only the cuts that come up again and again, half of ``most_words`` at most."""
        seen = self.seen[: self.cuts]
        often = np.flatnonzero(seen > 1)
        # a parent is passed as often as its child at least and comes before it, so it stays too
        often = np.sort(often[np.argsort(-seen[often], kind="stable")][: self.most_words // 2])
        place = np.full(self.cuts + 1, -1, np.int64)  # the last one stands for no parent
        place[often] = np.arange(len(often))
        word, parent = self.word[often], place[self.parent[often]]
        skip, merged, seen = self.skip[often], self.merged[often], seen[often] // 2
        count = self.ends[often + 1] - self.ends[often]
        pieces = self.pieces[spans(self.ends[often], count)]
        kept, word = np.unique(word, return_inverse=True)
        words = [self.words[i] for i in kept]
        self.forget()
        self.number.update(zip(words, range(len(words))))
        self.words, self.root = words, np.full(len(words), -1, np.int64)
        self._keep(word, parent, skip, merged, pieces, count)
        self.seen[: self.cuts] = seen

    def _keep(self, word: np.ndarray, parent: np.ndarray, skip: np.ndarray, merged: np.ndarray, pieces: np.ndarray, count: np.ndarray) -> None:
        """Add cuts to the tree; parents come before their children."""
        first, end = self.cuts, self.cuts + len(word)
        used = int(self.ends[first])
        for name, size in (*((n, end) for n in ("word", "parent", "skip", "merged", "children", "seen")), ("ends", end + 1), ("pieces", used + len(pieces))):
            setattr(self, name, _room(getattr(self, name), size))
        slots = np.where(merged + count <= LONG, merged, 0) if self.rate else np.zeros(len(word), np.int64)
        self.child = _room(self.child, self.listed + int(slots.sum()), -1)
        self.word[first:end], self.parent[first:end], self.skip[first:end], self.merged[first:end] = word, parent, skip, merged
        self.children[first:end] = self.listed + np.cumsum(slots) - slots
        self.listed += int(slots.sum())
        self.seen[first:end] = 0
        self.pieces[used : used + len(pieces)] = pieces
        self.ends[first + 1 : end + 1] = used + np.cumsum(count)
        self.cuts = end
        plain = parent < 0
        self.root[word[plain]] = np.arange(first, end)[plain]
        below = np.flatnonzero(~plain)
        below = below[~self.is_long(parent[below])]
        self.child[self.children[parent[below]] + skip[below] - self.skip[parent[below]] - 1] = first + below

    def is_long(self, cuts: np.ndarray) -> np.ndarray:
        """Whether the word of each plain cut is too long for its other cuts to be kept."""
        return self.merged[cuts] + self.ends[cuts + 1] - self.ends[cuts] > LONG

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair becomes, or -1 if there is none."""
        out = np.full(len(left), -1, np.int64)
        open_pair = np.flatnonzero(self.left[left] & self.right[right])
        key = left[open_pair] * self.size + right[open_pair]
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        hit = self.pairs[at] == key
        out[open_pair[hit]] = self.joined[at[hit]]
        return out

    def gaps(self, keys: np.ndarray, turns: np.ndarray | int) -> np.ndarray:
        """How many merges are made before the next one is skipped, each skipped with chance ``rate``."""
        with np.errstate(over="ignore", divide="ignore"):
            draw = _mixed(_mixed(keys) + np.asarray(turns, np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            return (np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / np.log1p(-self.rate)).astype(np.int64)

    def skips(self, key: np.uint64) -> Iterator[int]:
        """All steps at which a merge is skipped at one place."""
        step, turn = -1, 0
        while True:
            for gap in self.gaps(np.full(64, key), np.arange(turn, turn + 64)).tolist():
                step += gap + 1
                yield step
            turn += 64

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """First symbols of all words, characters or their bytes, and each one's word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        distinct, place = np.unique(codes, return_inverse=True)
        spelled = [[self.characters[c]] if c in self.characters else self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))].tolist() for c in distinct.tolist()]
        length = np.array([len(s) for s in spelled], np.int64)
        flat = np.array([i for s in spelled for i in s], np.int64)
        return flat[spans((np.cumsum(length) - length)[place], length[place])], np.repeat(owner, length[place])

    def segment(self, words: list[str], skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the symbols of all words, in every step the best pair of each word.

        ``skipped`` tells for each word and step whether the merge is skipped; that pair stays
        apart unless one of its sides grows. Returns the pieces of all words, one after the other,
        each word's number of pieces, and its number of steps.
        """
        symbol, word = self.symbols(words)
        count = np.bincount(word, minlength=len(words))
        start = np.cumsum(count) - count
        place = np.arange(len(symbol)) - start[word]
        finished, steps = [(np.empty(0, np.int64), np.empty(0, np.int64))], np.zeros(len(words), np.int64)
        for i in np.flatnonzero(count > LONG):
            pieces, steps[i] = self.segment_long(symbol[start[i] : start[i] + count[i]], iter(np.flatnonzero(skipped[i]).tolist()))
            finished.append((np.full(len(pieces), i), pieces))
        short = count[word] <= LONG
        symbol, word, place = symbol[short], word[short], place[short]
        to = np.full(len(symbol), -1, np.int64)  # what each symbol and the next one become
        pair, step = np.arange(len(symbol)), 0
        while len(symbol):
            pair = pair[(pair >= 0) & (pair < len(symbol) - 1)]
            pair = pair[word[pair] == word[pair + 1]]
            to[pair] = self.merges(symbol[pair], symbol[pair + 1])
            # the best rank of each word, then the leftmost pair of that rank
            left = np.flatnonzero(to >= 0)
            own = np.flatnonzero(np.diff(word[left], prepend=-1))
            order = self.rank[to[left]] * (LONG + 1) + place[left]
            if len(left):
                left = left[order == np.repeat(np.minimum.reduceat(order, own), np.diff(own, append=len(left)))]
            busy = np.zeros(len(words), bool)
            busy[word[left]] = True
            steps[word[left]] += 1
            if step < skipped.shape[1]:
                skip = skipped[word[left], step]
                to[left[skip]] = -1
                left = left[~skip]
            symbol[left], to[left] = to[left], -1
            kept = busy[word]
            finished.append((word[~kept], symbol[~kept]))
            kept[left + 1] = False
            left = np.cumsum(kept)[left] - 1
            symbol, word, place, to = symbol[kept], word[kept], place[kept], to[kept]
            pair, step = np.concatenate([left - 1, left]), step + 1
        owner, pieces = (np.concatenate(x) for x in zip(*finished))
        return pieces[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words)), steps

    def segment_long(self, symbols: np.ndarray, skips: Iterator[int]) -> tuple[np.ndarray, int]:
        """The same merges for one long stretch, with a heap of candidates."""
        n = len(symbols)
        piece, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        to = self.merges(symbols[:-1], symbols[1:])
        heap = [(int(self.rank[t]), i, piece[i], piece[i + 1], int(t)) for i, t in enumerate(to) if t >= 0]
        heapq.heapify(heap)
        step, skip = 0, next(skips, -1)
        while heap:
            _, i, a, b, t = heapq.heappop(heap)
            j = after[i]
            if piece[i] != a or j >= n or piece[j] != b:
                continue
            step += 1
            if step - 1 == skip:
                skip = next(skips, -1)
                continue
            piece[i], piece[j], after[i] = t, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    m = self.join.get(piece[x] * self.size + piece[y])
                    if m is not None:
                        heapq.heappush(heap, (int(self.rank[m]), x, piece[x], piece[y], m))
        return np.array([p for p in piece if p >= 0], np.int64), step

    @staticmethod
    def split(text: str) -> list[str]:
        """Cut a text where no piece can reach across; a word's own leading space is left out."""
        if not text:
            return []
        marked = text.replace("\n", " \n")
        if "  " in marked or marked[0] == " " or marked[-1] == " ":
            found = _IRREGULAR.findall(" " + text)
            return [w[1:] if w[0] == " " and w[1:2] != " " and len(w) > 1 else w for w in found]
        return marked.split(" ")

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[np.ndarray]:
        """The piece ids of each text; ``keys`` are whole numbers that vary the skipped merges."""
        if len(self.words) > self.most_words or max(self.cuts, self.ends[self.cuts] // 8) > 4 * self.most_words:
            self.forget_rare()
        found, count, new = self.number.of([self.split(t or "") for t in texts])
        self.words += new
        self.root = np.concatenate([self.root, np.full(len(new), -1)])
        missing = np.unique(found[self.root[found] < 0])
        if len(missing):
            self._learn(missing, np.full(len(missing), -1), np.full(len(missing), -1))
        cut = self.root[found]
        self.seen[: self.cuts] += np.bincount(cut, minlength=self.cuts)
        if self.rate and len(cut):
            with np.errstate(over="ignore"):
                key = np.repeat(_mixed(_mixed(keys.astype(np.uint64) + np.uint64(1)) + self.seed), count)
                key += np.arange(len(found), dtype=np.uint64) - np.repeat((np.cumsum(count) - count).astype(np.uint64), count)
            self._skip(cut, key)
        length = self.ends[cut + 1] - self.ends[cut]
        pieces = self.pieces[spans(self.ends[cut], length)]
        return np.split(pieces, np.concatenate([[0], np.cumsum(length)])[np.cumsum(count)][:-1]) if len(texts) else []

    def _skip(self, cut: np.ndarray, key: np.ndarray) -> None:
        """Replace each place's plain cut by the one that its skipped merges lead to."""
        live, turn = np.arange(len(cut)), 0
        while len(live):
            gap = self.gaps(key[live], turn)
            more = gap < self.merged[cut[live]]
            live, gap = live[more], gap[more]
            if not turn:
                long = self.is_long(cut[live])
                for i in live[long].tolist():
                    cut[i] = self._learn_long(int(cut[i]), key[i])
                live, gap = live[~long], gap[~long]
            parent = cut[live]
            slot = self.children[parent] + gap
            new = np.flatnonzero(self.child[slot] < 0)
            if len(new):
                new = new[np.unique(slot[new], return_index=True)[1]]
                self._learn(self.word[parent[new]], parent[new], self.skip[parent[new]] + 1 + gap[new])
            cut[live] = self.child[slot]
            self.seen[: self.cuts] += np.bincount(cut[live], minlength=self.cuts)
            turn += 1

    def _spelled(self, word: int) -> str:
        w = self.words[word]
        return w if w[:1] in ("\n", " ") else " " + w

    def _learn(self, word: np.ndarray, parent: np.ndarray, skip: np.ndarray) -> None:
        """Make the cuts of words that skip a merge at step ``skip`` (-1: none) and those of ``parent``."""
        skipped = np.zeros((len(word), int(skip.max()) + 1), bool)
        rows, at, above = np.arange(len(word)), skip, parent
        while (inner := at >= 0).any():
            rows, at, above = rows[inner], at[inner], above[inner]
            skipped[rows, at] = True
            at, above = self.skip[above], self.parent[above]
        pieces, count, steps = self.segment([self._spelled(i) for i in word.tolist()], skipped)
        self._keep(word, parent, skip, steps - skip - 1, pieces, count)

    def _learn_long(self, plain: int, key: np.uint64) -> int:
        """Make the cut of a long word at one place."""
        word = self.word[plain : plain + 1].copy()
        pieces, _ = self.segment_long(self.symbols([self._spelled(int(word[0]))])[0], self.skips(key))
        self._keep(word, np.array([plain]), np.zeros(1, np.int64), np.zeros(1, np.int64), pieces, np.array([len(pieces)]))
        return self.cuts - 1

    def decode(self, pieces: np.ndarray) -> bytes:
        """The UTF-8 bytes of the text that the pieces were made from."""
        return self.surface[spans(self.surface_start[pieces], self.surface_length[pieces])].tobytes()[1:]


def turns(ids: np.ndarray, before: tuple[int, int] | None) -> np.ndarray:
    """How often each id was just there, counting on from the last id ``before`` and its turn."""
    again = np.concatenate([[before is not None and ids[0] == before[0]], ids[1:] == ids[:-1]])
    start = np.flatnonzero(~again)
    turn = np.arange(len(ids)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(ids))))
    turn[: start[0] if len(start) else len(ids)] += before[1] + 1 if again[0] else 0
    return turn


_encoders: dict[tuple, PieceEncoder] = {}  # kept while a Python worker lives


def encode_pieces(docs: DataFrame, model_file: str, rate: float = 0.1, seed: int = 0, most_words: int = 200_000) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and check that it decodes.

    ``model_file`` is read here and sent to the tasks. A NULL or empty text has no pieces. Fewer
    ``most_words`` take less memory and some more time, for the same pieces.
    The choice depends on ``seed``, ``doc_id`` and how many rows with that id stand right before, so
    the repetitions of a document are cut in different ways. A text that does not decode to itself
    stops the job.

    Returns ``doc_id``, ``n_pieces``, ``pieces`` and ``text_crc32`` (of the decoded text).
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (zlib.crc32(model), rate, seed, most_words)
        if key not in _encoders:
            _encoders[key] = PieceEncoder(model, rate, seed, most_words)
        encoder, before = _encoders[key], None
        for batch in batches:
            doc_ids, column = batch.column(0).to_numpy(), batch.column(1)
            # only one slice's texts at a time become strings
            for part in length_slices(pc.utf8_length(column).fill_null(0).to_pylist(), 1 << 19):
                ids, texts = doc_ids[part], column[part].to_pylist()
                turn = turns(ids, before)
                before = int(ids[-1]), int(turn[-1])
                with np.errstate(over="ignore"):
                    found = encoder.encode(texts, ids.astype(np.uint64) + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sums = []
                for text, pieces in zip(texts, found):
                    data = encoder.decode(pieces)
                    if data != (text or "").encode("utf-8", "surrogatepass"):
                        raise ValueError("a text does not decode to itself")
                    sums.append(zlib.crc32(data))
                count = np.array([len(f) for f in found], np.int64)
                ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32, copy=False)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(count), lists, pa.array(sums, pa.int64())], names=["doc_id", "n_pieces", "pieces", "text_crc32"]
                )

    docs = readable(docs)
    rows = with_row_id(docs, {"doc_id": filled(docs["doc_id"]), "text": docs["text"]}).drop(*ROW_ID)
    found = rows.mapInArrow(encode, "doc_id bigint, n_pieces bigint, pieces array<int>, text_crc32 bigint")
    return found.withColumn("doc_id", emptied("doc_id")).select("doc_id", "n_pieces", F.col("pieces"), "text_crc32")
