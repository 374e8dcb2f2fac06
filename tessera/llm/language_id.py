"""Language identification, word by word, for texts that may switch between languages.

A linear-chain conditional random field scores every word by its affixes, letter n-grams and an
entry in a learned lexicon, and every step from word to word by learned transitions.
Forward-backward then gives each word's probability of each language given the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import map_identified, white_space_words

#: The label of texts without a letter.
UNDETERMINED = "und"
#: Rows of the weight table that n-grams are hashed into.
_ROWS = 1 << 16
#: Words of one passage of a training text.
_PASSAGE = 64
#: Parts in which each language's texts are ranked before its first ones are known.
_PARTS = 64
_STEPS = 40


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def word_features(words: pa.StringArray, letters: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n-gram length (feature rows, places of the words in them), and which words have letters.

    The words are lower-cased and laid out in one array with a mark between them. An n-gram that
    starts or ends with the mark is a prefix or suffix; all other characters but letters are alike.
    """
    chars = np.frombuffer(("\n" + "\n".join(pc.utf8_lower(words).to_pylist()) + "\n" * 4).encode("utf-32-le"), "<u4")
    mark = chars == 10
    starts = np.flatnonzero(mark)[:-4]
    letter = letters[chars]
    code = np.where(letter, chars, mark).astype(np.uint32)
    found = []
    for n in range(1, 5):
        size = len(code) - n + 1
        rows = np.full(size, n, np.uint32)
        for i in range(n):
            rows = (rows ^ code[i : i + size]) * np.uint32(0x9E3779B1)
            rows ^= rows >> np.uint32(15)
        rows %= _ROWS - 1
        inner = np.zeros(size, bool)
        for i in range(1, n - 1):
            inner |= mark[i : i + size]
        first, last = mark[:size], mark[n - 1 :]
        dropped = inner | (first & last) | ((n == 4) & ~(first | last))
        rows[dropped] = _ROWS - 1  # a row that stays zero
        found.append((rows.astype(np.int64), starts))
    return found, np.add.reduceat(letter, starts) > 0


def marginals(potentials: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(posterior, forward, backward) of every word by forward-backward over many sequences at once.

    ``potentials`` holds a row for each word, ``offsets`` the bounds of the sequences and ``moves``
    the factor of each transition. All sequences advance together, longest first.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, steps = offsets[:-1][order], int(lengths.max(initial=0))
    active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=steps + 1))
    forward, backward = np.empty_like(potentials), np.ones_like(potentials)
    now = np.ones((len(starts), potentials.shape[1]), potentials.dtype)
    for t in range(steps):
        at = starts[: active[t]] + t
        now = potentials[at] * (now[: active[t]] @ moves if t else 1)
        now /= now.sum(axis=1, keepdims=True)
        forward[at] = now
    for t in range(steps - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        now = (potentials[at + 1] * backward[at + 1]) @ moves.T
        backward[at] = now / now.sum(axis=1, keepdims=True)
    posterior = forward * backward
    posterior /= posterior.sum(axis=1, keepdims=True)
    return posterior, forward, backward


@dataclass
class LanguageModel:
    """Learned weights: of hashed n-grams, of lexicon words and of transitions, for each language."""

    languages: list[str]
    grams: np.ndarray
    lexicon: pa.StringArray
    entries: np.ndarray
    moves: np.ndarray

    def potentials(self, words: pa.StringArray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The factor of each language for each word, and which words have letters; the others are neutral."""
        features, lettered = word_features(words, letters)
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for rows, starts in features:
            scores += np.add.reduceat(self.grams[rows], starts, axis=0)
        return factors((scores + self.entries[self.entry(words)]) * lettered[:, None]), lettered

    def entry(self, words: pa.StringArray) -> np.ndarray:
        """Each word's place in the lexicon; words that it lacks share the one after the last."""
        return pc.index_in(pc.utf8_lower(words), self.lexicon).fill_null(len(self.lexicon)).to_numpy()


def factors(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True)).clip(1e-6)


def fit_language_model(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", order: Column | None = None, texts: int = 100) -> LanguageModel:
    """Learn from the whole text of up to ``texts`` rows of each language.

    Rows are chosen by the smallest ``order`` (default: a hash of the text), of which equal values
    count as one text. The texts are learned from passage by passage, with passages of different
    languages in one sequence, so that switches occur and transitions can be learned. Rows without a
    language or text are left out.
    """
    rank = F.xxhash64(text_col) if order is None else order
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), rank.alias("rank"), F.col(text_col).alias("text"))
    first = rows.select("lang", "rank", F.pmod("rank", F.lit(_PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        first = first.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("rank"))).where(F.col("place") <= texts)
    # At most ``texts`` rows of each language: as few as the model learns from.
    chosen = F.broadcast(first.select("lang", "rank").distinct())
    found = rows.join(chosen, ["lang", "rank"]).groupBy("lang", "rank").agg(F.min("text").alias("text")).orderBy("lang", "rank").toPandas()
    return _fit(found["lang"].to_numpy(), found["text"].to_list())


def _passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, words) of the passages that cover all words of all texts."""
    parts = -(-np.diff(offsets) // _PASSAGE)
    text = np.repeat(np.arange(len(parts)), parts)
    start = offsets[text] + (np.arange(len(text)) - (np.cumsum(parts) - parts)[text]) * _PASSAGE
    return text, start, np.minimum(_PASSAGE, offsets[text + 1] - start)


def _fit(langs: np.ndarray, texts: list[str]) -> LanguageModel:
    languages = sorted(set(langs))
    size = len(languages)
    offsets, codes, words = white_space_words(pa.array(texts, pa.string()))
    text, start, length = (x[np.random.default_rng(0).permutation(len(x))] for x in _passages(offsets))
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
    codes = codes[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
    label = np.repeat(np.searchsorted(languages, langs[text]) if size else text, length)
    bounds = np.unique(np.append(ends[::5], ends[-1:]))  # five passages make a sequence

    lower = pc.utf8_lower(words)
    often = pc.value_counts(lower.take(pa.array(codes)))
    lexicon = often.field("values").filter(pc.greater(often.field("counts"), 1)).cast(pa.string())
    model = LanguageModel(languages, np.zeros((_ROWS, size), np.float32), lexicon, np.zeros((len(lexicon) + 1, size), np.float32), np.zeros((size, size), np.float32))
    if size < 2 or not len(words):
        model.moves = np.ones((size, size), np.float32)
        return model

    features, lettered = word_features(words, _letters())
    owner, rows = [], []
    for found, starts in features:
        kept = np.flatnonzero(found != _ROWS - 1)
        rows.append(found[kept])
        owner.append(np.searchsorted(starts, kept, side="right") - 1)
    owner, rows = np.concatenate(owner), np.concatenate(rows)
    order = np.argsort(owner, kind="stable")
    owner, rows = owner[order], rows[order]
    used, rows = np.unique(rows, return_inverse=True)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    entry = model.entry(words)
    truth = np.eye(size, dtype=np.float32)[label]
    inner = np.setdiff1d(np.arange(len(codes) - 1), bounds[1:] - 1)
    seen = np.zeros((size, size))
    np.add.at(seen, (label[inner], label[inner + 1]), 1)

    scores = np.zeros_like(model.moves)  # of transitions
    learned = np.zeros((len(used), size), np.float32)  # of the n-grams that occur
    sums = [np.full_like(x, 1e-6) for x in (learned, model.entries, scores)]
    for _ in range(_STEPS):
        model.moves = np.exp(scores)
        by_word = model.entries[entry]
        by_word[owner[first]] += np.add.reduceat(learned[rows], first, axis=0)
        potentials = factors(by_word * lettered[:, None])[codes]
        posterior, forward, backward = marginals(potentials, bounds, model.moves)
        wrong = (truth - posterior) * lettered[codes][:, None]
        by_word = np.stack([np.bincount(codes, wrong[:, k], len(words)) for k in range(size)], axis=1)
        grams = np.stack([np.bincount(rows, by_word[owner, k], len(used)) for k in range(size)], axis=1)
        entries = np.stack([np.bincount(entry, by_word[:, k], len(lexicon) + 1) for k in range(size)], axis=1)
        entries[-1] = 0
        pairs = forward[inner][:, :, None] * model.moves * (potentials * backward)[inner + 1][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        steps = (grams - 0.01 * learned, entries - 0.01 * model.entries, seen - pairs.sum(axis=0) - 0.01 * scores)
        for weights, step, total in zip((learned, model.entries, scores), steps, sums, strict=True):
            total += step**2
            weights += 0.1 * step / np.sqrt(total)
    model.grams[used], model.moves = learned, np.exp(scores)
    return model


def identify_languages(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, runs) of every row, from the text alone.

    ``runs`` lists the parts of the text in order as (lang, words). ``lang_pred`` is the language
    with most words, expected over the words' probabilities, and ``score`` its share of them. A
    text that is NULL or has no letter is ``und`` with score 0 and no runs, and so is every text if
    the model knows no language. Ties go to the first language by name. Repeated rows each give a
    row; other columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    letters: list[np.ndarray] = []

    def work(texts: pa.StringArray) -> list[pa.Array]:
        model = shared.value
        if not letters:
            letters.append(_letters())
        offsets, codes, words = white_space_words(texts)
        names, spans = pa.array(model.languages + [UNDETERMINED], pa.string()), np.diff(offsets)
        best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
        label, counted = np.zeros(0, np.int64), np.zeros(0, bool)
        if len(codes) and model.languages:
            potentials, lettered = model.potentials(words, letters[0])
            posterior, _, _ = marginals(potentials[codes], offsets, model.moves)
            counted, label = lettered[codes], posterior.argmax(axis=1)
            text = np.repeat(np.arange(len(texts)), spans)
            mass = np.stack([np.bincount(text, p * counted, len(texts)) for p in posterior.T], axis=1)
            total = mass.sum(axis=1)
            known = total > 0
            best[known], score[known] = mass[known].argmax(axis=1), mass[known].max(axis=1) / total[known]
            # A run ends where the language or the text changes; texts without a letter have none.
            keep = np.flatnonzero(known[text])
            label, text = label[keep], text[keep]
        else:
            text = np.zeros(0, np.int64)
        edge = np.flatnonzero(np.diff(label, prepend=-1) | np.diff(text, prepend=-1)) if len(label) else np.zeros(0, np.int64)
        ends = np.searchsorted(text[edge], np.arange(len(texts) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([names.take(pa.array(label[edge])), pa.array(np.diff(edge, append=len(label)))], ["lang", "words"])
        return [names.take(pa.array(best)), pa.array(np.minimum(score, 1.0)), pa.ListArray.from_arrays(pa.array(ends), runs)]

    columns = "lang_pred string, score double, runs array<struct<lang: string, words: long>>"
    return map_identified(df, id_col, text_col, work, columns, slice_bytes=8 << 20)
