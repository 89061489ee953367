"""Language identification by cross-parsing entropy.

A text is cut into phrases, each the longest stretch that also occurs somewhere in a language's reference text. Text in
the reference's language needs few phrases; the language with the fewest, weighted by the bits that name a place in
its reference, wins. A suffix automaton of each reference finds the longest stretches one character at a time. Many
pieces of text walk through it in step, so every move is a few array operations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

SYMBOLS = 64
SPACE, END = 0, SYMBOLS - 1
#: Letters beyond the commonest are written as two of so many symbols kept for them.
PAIRED = 16
NONE = 255
PIECE = 512
BATCH_CHARS = 8 << 20
NEW = np.int32(1 << 30)


class Model(NamedTuple):
    """``codes`` maps code points to pairs of symbols; ``moves[i]`` is the automaton of ``langs[i]``, ``bits[i]`` a phrase's cost."""

    langs: list[str]
    codes: np.ndarray
    moves: list[np.ndarray]
    bits: np.ndarray


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _alphabet(texts: list[str]) -> np.ndarray:
    """Two symbols for each code point. The commonest letters have one of their own, in either case, and no second.

    All other letters have a pair, chosen by their code point, so that rarer scripts are told apart too. What is no letter
    is a space.
    """
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    points = np.arange(0x110000)
    codes = np.stack([np.where(letters, 1 + points // PAIRED % PAIRED, SPACE), np.where(letters, 1 + points % PAIRED, NONE)],
                     axis=1).astype(np.uint8)
    common = Counter(c for text in texts for c in text.lower() if c.isalpha()).most_common(END - 1 - PAIRED)
    for code, (letter, _) in enumerate(common, start=1 + PAIRED):
        for form in (letter, letter.upper()):
            if len(form) == 1:
                codes[ord(form)] = code, NONE
    return codes


def _symbols(codes: np.ndarray, text: str) -> np.ndarray:
    pairs = codes[_code_points(text)].ravel()
    return pairs[pairs != NONE]


def _automaton(symbols: list[int]) -> np.ndarray:
    """Moves of the suffix automaton. A missing move starts a new phrase: it is marked and goes on from the root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    table = np.zeros((len(moves), SYMBOLS), np.int32)
    for symbol, target in moves[0].items():
        table[:, symbol] = target
    table |= NEW
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    table[:, END] = 0
    return table.ravel()


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        texts_per_lang: int = 64, reference_chars: int = 50_000) -> Model:
    """Learn from a bounded sample: up to ``texts_per_lang`` texts of each language, ``reference_chars`` characters in all.

    Each text gives a stretch of an equal share at most, taken from anywhere in it. Rows without text or language are
    left out.
    """
    share = -(-4 * reference_chars // texts_per_lang)
    labelled = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id"))
    chosen = (labelled.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"))
              .withColumn("_rank", rank).filter(F.col("_rank") <= texts_per_lang).select("_id").distinct())
    spare = F.greatest(F.char_length(text_col) - share, F.lit(0))
    stretch = F.substring(F.col(text_col), (F.pmod(F.xxhash64(id_col), spare + 1) + 1).cast("int"), F.lit(share))
    rows = (labelled.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"), "left_semi")
            .select(F.col(lang_col), stretch, F.xxhash64(id_col)).collect())
    texts: dict[str, str] = {}
    for lang, text, _ in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        texts[lang] = (texts.get(lang, "") + " " + text)[:reference_chars]
    langs = sorted(texts)
    codes = _alphabet([texts[lang] for lang in langs])
    return Model(langs, codes, [_automaton(_symbols(codes, texts[lang]).tolist()) for lang in langs],
                 np.array([np.log2(len(texts[lang]) + 1) for lang in langs]))


def phrase_counts(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text (rows) in each language (columns), and the number of letters in each text.

    Texts are cut into pieces of ``PIECE`` characters that are parsed on their own; this adds at most one phrase each.
    """
    symbols = [_symbols(model.codes, t) for t in texts]
    pieces = np.array([max(1, -(-len(s) // PIECE)) for s in symbols])
    first = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    grid = np.full(pieces.sum() * PIECE, END, np.uint8)
    for start, s in zip((first * PIECE).tolist(), symbols):
        grid[start:start + len(s)] = s
    steps = np.ascontiguousarray(grid.reshape(-1, PIECE).T)
    counts = np.zeros((len(texts), len(model.langs)), np.int64)
    for column, moves in enumerate(model.moves):
        state, phrases = np.zeros(steps.shape[1], np.int32), np.zeros(steps.shape[1], np.int32)
        for symbol in steps:
            state = moves[(state << 6) + symbol]
            phrases += state >> 30
            state &= NEW - 1
        counts[:, column] = np.add.reduceat(phrases, first)
    return counts, np.array([np.count_nonzero(s) for s in symbols])


def _classify(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    def results(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        counts, letters = phrase_counts(model, texts)
        cost = (counts + 1) * model.bits
        order = np.argsort(cost, axis=1, kind="stable")
        best = np.take_along_axis(cost, order[:, :1], 1)[:, 0]
        rival = np.take_along_axis(cost, order[:, 1:2], 1)[:, 0] if len(model.langs) > 1 else np.full(len(best), np.inf)
        known = letters > 0
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([model.langs[i] if k else "und" for i, k in zip(order[:, 0].tolist(), known.tolist())]),
             pa.array(np.where(known, 1 - best / rival, 0.0))], names=["_id", "lang_pred", "score"])

    for batch in batches:
        texts, size, begun = [], 0, 0
        for row in range(batch.num_rows):
            texts.append(batch.column(1)[row].as_py() or "")
            size += len(texts[-1])
            if size >= BATCH_CHARS or row == batch.num_rows - 1:
                yield results(batch.column(0).slice(begun, len(texts)), texts)
                texts, size, begun = [], 0, row + 1


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each row: id, lang_pred, score (how far the winner beats the next language, 0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, as is every text if the model knows no language.
    Ties go to the first language in alphabetical order.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    if not model.langs:
        return docs.select(id_col, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(lambda batches: _classify(batches, shared.value), f"_id {kind}, lang_pred string, score double")
            .withColumnRenamed("_id", id_col))


def fold(id_value: Column, folds: int) -> Column:
    """A steady fold number from 0 for each id, to hold rows out of training."""
    return F.crc32(id_value.cast("string").cast("binary")) % folds
