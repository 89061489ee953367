"""SentencePiece encoding with merge dropout, and lossless decoding.

A byte-pair model builds each word from its characters by merging neighbours, best merge first. Here every candidate
merge that comes up on the agenda is skipped with a given probability, so the same word appears in several
segmentations, which makes a language model less dependent on one. A hash of the seed, the document's id and the word's
place in it decides, not a random state: every occurrence of a word is cut on its own, a repeated task gives the same
pieces, and another seed gives others. Every segmentation decodes to the text.

A word without skipped merges is worked out once and remembered; each occurrence that skips some is merged by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F, types as T

MARK = "▁"
CACHE_WORDS = 500_000
ROWS = 500
SHORT = 48
NONE = np.int64(1 << 60)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _is_text(loaded: sentencepiece.SentencePieceProcessor, i: int) -> bool:
    return not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i))


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, as the SplitMix64 generator does."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Codec:
    """The pieces and merges of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes, dropout: float = 0.0):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.dropout = dropout
        self.scores = [loaded.get_score(i) for i in range(loaded.get_piece_size())]
        self.ids = {loaded.id_to_piece(i): i for i in range(len(self.scores)) if _is_text(loaded, i)}
        self.byte_ids = [loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[float, int]] = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = -self.scores[i], i
        # The same merges as arrays: sorted pairs, and for each the rank of its score and its piece.
        self.size = len(self.scores)
        pairs = np.array([left * self.size + right for left, right in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.ranks = np.unique([score for score, _ in self.merges.values()], return_inverse=True)[1][order]
        self.merged = np.array([piece for _, piece in self.merges.values()], np.int64)[order]
        self.single = np.full(0x110000, -1, np.int64)
        self.single[:128] = self.byte_ids[:128]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.single[ord(" " if piece == MARK else piece)] = i
        self.letters = frozenset(map(chr, np.flatnonzero(self.single >= 0).tolist()))
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.known: dict[str, int] = {}
        # For each known word: whether ``merge_short`` takes it, how many merges come up, and where its pieces end in ``flat``.
        self.short, self.turns = np.zeros(0, bool), np.zeros(0, np.int64)
        self.ends, self.flat = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _gaps(self, draws: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
        """How many merges are made before each next one is skipped, if all are skipped with the same probability."""
        steps = np.asarray(numbers, np.uint64) * STEP
        even = ((_mixed(draws + steps) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(even) / np.log1p(-self.dropout), 1 << 31).astype(np.int64)

    def skips(self, draw: np.ndarray) -> Iterator[int]:
        """The numbers of the merges that one occurrence of a word skips, without end; ``draw`` has one 64-bit number."""
        turn = -1
        for start in count(0, 8):
            for gap in self._gaps(draw, np.arange(start, start + 8)).tolist():
                turn += 1 + gap
                yield turn

    def _characters(self, word: str) -> list[int]:
        out = []
        for c in word:
            i = None if c == MARK else self.ids.get(MARK if c == " " else c)
            out += [i] if i is not None else [self.byte_ids[b] for b in c.encode("utf-8", "surrogatepass")]
        return out

    def merge(self, word: str, skipped: Iterable[int] = ()) -> tuple[list[int], int]:
        """The pieces of one word and how many merges came up; those with the rising numbers ``skipped`` are not made."""
        symbols, merges = self._characters(word), self.merges
        agenda = [(*found, i, i + 1, symbols[i], symbols[i + 1]) for i in range(len(symbols) - 1)
                  if (found := merges.get((symbols[i], symbols[i + 1])))]
        if not agenda:
            return symbols, 0
        # Entries sort by score, then place, so the piece id follows the place.
        agenda = [(score, i, j, piece, left, right) for score, piece, i, j, left, right in agenda]
        heapify(agenda)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        skipped, turn = iter(skipped), -1
        skip = next(skipped, None)
        while agenda:
            _, i, j, piece, left, right = heappop(agenda)
            if symbols[i] != left or after[i] != j or symbols[j] != right:
                continue
            turn += 1
            if turn == skip:
                skip = next(skipped, None)
                continue
            symbols[i], symbols[j] = piece, -1
            follow = after[i] = after[j]
            if follow < size:
                before[follow] = i
                if found := merges.get((piece, symbols[follow])):
                    heappush(agenda, (found[0], i, follow, found[1], piece, symbols[follow]))
            lead = before[i]
            if lead >= 0 and (found := merges.get((symbols[lead], piece))):
                heappush(agenda, (found[0], lead, i, found[1], symbols[lead], piece))
        return [s for s in symbols if s >= 0], turn + 1

    def _candidates(self, left: np.ndarray, right: np.ndarray, place: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
        """For neighbouring symbols, where they stand on their word's agenda (``NONE``: not at all) and their piece."""
        pairs = left * self.size + right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        piece = self.merged[found]
        listed = self.pairs[found] == pairs
        return np.where(listed, self.ranks[found] * SHORT + place, NONE), piece

    def merge_short(self, words: list[str], draws: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``merge`` gives for words of up to ``SHORT`` known characters, all worked on in step.

        ``draws`` has a 64-bit number for each word, whose ``skips`` are not made. Returns the pieces of all words in a
        row, the number of pieces of each word, and how many merges came up.
        """
        symbols = self.single[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        if draws is not None:
            skip, number = self._gaps(draws, 0), np.zeros(len(words), np.int64)
        turns, now = np.zeros(len(words), np.int64), 0
        turn, piece = np.full(len(word), NONE), np.zeros(len(word), np.int64)
        check, done = np.arange(len(word)), []
        while len(word):
            check = check[check < len(word) - 1]
            check = check[word[check] == word[check + 1]]
            turn[check], piece[check] = self._candidates(symbols[check], symbols[check + 1], place[check])
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            first = np.repeat(np.minimum.reduceat(turn, starts), np.diff(starts, append=len(word)))
            idle = first == NONE
            done.append((word[idle], symbols[idle]))
            turns[word[idle]] = now
            word, symbols, place, turn, piece, first = (x[~idle] for x in (word, symbols, place, turn, piece, first))
            hit = np.flatnonzero(turn == first)
            turn[hit] = NONE
            if draws is not None:
                skipped = skip[word[hit]] == now
                out, hit = word[hit[skipped]], hit[~skipped]
                number[out] += 1
                skip[out] = now + 1 + self._gaps(draws[out], number[out])
            now += 1
            symbols[hit] = piece[hit]
            kept = np.ones(len(word), bool)
            kept[hit + 1] = False
            word, symbols, place, turn, piece = (x[kept] for x in (word, symbols, place, turn, piece))
            hit = hit - np.arange(len(hit))
            before = hit[hit > 0] - 1
            before = before[word[before] == word[before + 1]]
            turn[before] = NONE
            check = np.concatenate([before, hit])
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(word, minlength=len(words)), turns

    def _merge_all(self, short: list[str], other: list[str], draws: np.ndarray | None = None
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``merge_short`` returns, for words that it takes and then others."""
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at in range(0, len(short), 20_000):
            part = slice(at, at + 20_000)
            found.append(self.merge_short(short[part], None if draws is None else draws[part]))
        for i, word in enumerate(other, len(short)):
            pieces, turns = self.merge(word, () if draws is None else self.skips(draws[i:i + 1]))
            found.append((np.array(pieces, np.int32), np.array([len(pieces)]), np.array([turns])))
        flat, sizes, turns = (np.concatenate(x) for x in zip(*found))
        return flat, sizes, turns

    def _learn(self, words: set[str]) -> None:
        short = [w for w in words if len(w) < SHORT and self.letters.issuperset(w)]
        other = list(words.difference(short))
        flat, sizes, turns = self._merge_all([" " + w for w in short], [" " + w for w in other])
        self.known.update(zip(short + other, range(len(self.turns), len(self.turns) + len(words))))
        self.short = np.concatenate([self.short, np.arange(len(words)) < len(short)])
        self.turns = np.concatenate([self.turns, turns])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.flat = np.concatenate([self.flat, flat])

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts in a row, and where those of each text end.

        Each word carries the space before it; the first gets one too. ``keys`` has a 64-bit number for each text, which
        decides with the word's place in the text what is skipped.
        """
        if len(self.turns) > CACHE_WORDS or len(self.flat) > 8 * CACHE_WORDS:
            self.forget()
        split = [text.split(" ") for text in texts]
        words, counts = list(chain.from_iterable(split)), np.array([*map(len, split)], np.int64)
        last = np.cumsum(counts)
        if new := set(words) - self.known.keys():
            self._learn(new)
        word = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        starts, sizes, flat = self.ends[word], self.ends[word + 1] - self.ends[word], self.flat
        if self.dropout:
            place = np.arange(len(words)) - np.repeat(last - counts, counts)
            draws = _mixed(np.repeat(keys, counts) + place.astype(np.uint64) * STEP)
            own = np.flatnonzero(self._gaps(draws, 0) < self.turns[word])
            short = self.short[word[own]]
            parts = own[short], own[~short]
            own = np.concatenate(parts)
            found, sizes[own], _ = self._merge_all(*[[" " + words[i] for i in part.tolist()] for part in parts], draws[own])
            starts[own] = len(flat) + np.cumsum(sizes[own]) - sizes[own]
            flat = np.concatenate([flat, found])
        ends = np.cumsum(sizes)
        return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])], ends[last - 1]


@lru_cache(maxsize=1)
def piece_bytes(model: bytes) -> list[bytes]:
    """What each piece stands for; control pieces stand for nothing."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(loaded.id_to_piece(i)[3:5], 16)]) if loaded.is_byte(i)
            else loaded.id_to_piece(i).replace(MARK, " ").encode() if _is_text(loaded, i) else b""
            for i in range(loaded.get_piece_size())]


def join_pieces(ids: list[int], table: list[bytes]) -> str:
    """The text of pieces, without the space that precedes every text."""
    return b"".join(map(table.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def _codec(model: bytes, *settings) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(model, *settings)


def _shared(docs: DataFrame, model_file: str) -> Broadcast:
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _with_columns(docs: DataFrame, added: dict[str, T.DataType], inputs: list[Column],
                  make: Callable[[list[pa.Array]], list[pa.Array]], done: Callable[[], None] = lambda: None) -> DataFrame:
    """All columns of ``docs`` and those that ``make`` derives from ``inputs``; older columns of their names are replaced.

    ``done`` runs at the end of each task.
    """
    kept = [c for c in docs.columns if c.lower() not in added]
    schema = T.StructType([*[docs.schema[c] for c in kept], *[T.StructField(name, kind) for name, kind in added.items()]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *make(part.columns[len(kept):])],
                                                 names=schema.names)
        done()

    return docs.select(*kept, *[c.alias(f"_in{i}") for i, c in enumerate(inputs)]).mapInArrow(scan, schema)


def _decoded(pieces: pa.Array, model: bytes) -> pa.Array:
    table = piece_bytes(model)
    return pa.array([join_pieces(ids.values.to_pylist(), table) if ids.is_valid else None for ids in pieces], pa.string())


def encode(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id",
           text_col: str = "text", with_decoded: bool = False) -> DataFrame:
    """All columns of ``docs`` and ``pieces``, the piece ids of the text; an older column of that name is replaced.

    Each merge is skipped with probability ``dropout``; 0 gives the model's own segmentation. Every occurrence
    of a word has its own choices, by ``seed``, the document's id and the word's place. The empty text has one piece, the
    leading space that every text gets; null has null pieces. ``with_decoded`` adds what ``decode`` gives for the pieces,
    in the same pass.
    """
    model = _shared(docs, model_file)

    def make(columns: list[pa.Array]) -> list[pa.Array]:
        texts, keys = columns
        found, ends = _codec(model.value, dropout).encode([t or "" for t in texts.to_pylist()],
                                                          keys.to_numpy().view(np.uint64))
        pieces = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found),
                                          mask=texts.is_null())
        return [pieces, _decoded(pieces, model.value)] if with_decoded else [pieces]

    key = F.xxhash64(F.lit(seed), F.col(id_col))
    added = {"pieces": T.ArrayType(T.IntegerType())} | ({"decoded": T.StringType()} if with_decoded else {})
    return _with_columns(docs, added, [F.col(text_col), key], make,
                         lambda: _codec(model.value, dropout).forget())


def decode(encoded: DataFrame, model_file: str, pieces_col: str = "pieces") -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text of its pieces; null pieces give null."""
    model = _shared(encoded, model_file)
    return _with_columns(encoded, {"decoded": T.StringType()}, [F.col(pieces_col)],
                         lambda columns: [_decoded(columns[0], model.value)])
