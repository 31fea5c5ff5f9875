"""Language identification of words and texts with a linear-chain conditional random field.

Every word gets a language. Its features are its affixes, its character
trigrams and itself (the lexicon); a learned transition between the languages
of neighbouring words lets sense prevail over look-alikes, also where a text
switches between languages. The forward-backward algorithm gives each word's
probabilities; a text's language is the one with the largest mean.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import id_and_text, map_texts

BUCKETS = 2**18
MIX = np.uint64(0x9E3779B97F4A7C15)
PRIME = np.uint64(0x100000001B3)


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x30000)), bool, 0x30000)


def _mixed(kind: int, *parts: np.ndarray) -> np.ndarray:
    out = np.full(len(parts[0]), kind, np.uint64)
    for p in parts:
        out = (out ^ p) * MIX
        out ^= out >> np.uint64(31)
    return (out & np.uint64(BUCKETS - 1)).astype(np.int64)


class Words:
    """The words of some texts as feature buckets, ordered for a walk through all texts at once."""

    def __init__(self, texts: list[str | None], is_letter: np.ndarray):
        lowered = [(t or "").lower() for t in texts]
        chars = np.frombuffer(("\0\0\0" + "\0\0\0".join(lowered) + "\0\0\0").encode("utf-32-le"), "<u4")
        letter = is_letter[np.minimum(chars, len(is_letter) - 1)]
        chars = np.where(letter, chars, 0).astype(np.uint64)
        edge = np.diff(letter.astype(np.int8))
        begin, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
        text_ends = np.cumsum([len(t) + 3 for t in lowered])
        self.lengths = np.bincount(np.searchsorted(text_ends, begin), minlength=len(texts)) if len(texts) else np.empty(0, int)
        self.n = len(begin)

        at = np.flatnonzero(letter)
        self.trigrams = _mixed(1, chars[at - 1], chars[at], chars[at + 1]) if self.n else at
        self.first_trigram = np.searchsorted(at, begin)
        # A word is hashed as a polynomial of its letters, taken from running sums over all letters.
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(len(chars) + 1, PRIME, np.uint64))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(chars * powers[:-1])])
            lexicon = (sums[end] - sums[begin]) * powers[len(chars) - begin] if self.n else begin.astype(np.uint64)
        size = end - begin
        third = np.where(size > 2, chars[np.minimum(begin + 2, len(chars) - 1)], 0)
        before = np.where(size > 2, chars[np.maximum(end - 3, 0)], 0)
        self.word_features = [
            _mixed(2, chars[begin], np.where(size > 1, chars[begin + 1], 0), third),  # prefix
            _mixed(3, before, np.where(size > 1, chars[end - 2], 0), chars[end - 1]),  # suffix
            _mixed(4, lexicon)]

        # The longest texts first; at each step, the texts that still have a word are the first ones.
        self.order = np.argsort(-self.lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])[self.order] if len(texts) else self.order
        longest = int(self.lengths.max()) if len(texts) else 0
        self.active = np.searchsorted(-self.lengths[self.order], -np.arange(longest), side="left")
        self.steps = np.concatenate([[0], np.cumsum(self.active)]).astype(int)
        self.walk = np.concatenate([starts[:k] + t for t, k in enumerate(self.active)]) if longest else np.empty(0, int)


class LanguageModel:
    """Feature weights, transitions between neighbouring words and the languages' names."""

    def __init__(self, names: list[str]):
        self.names = names
        self.weights = np.zeros((BUCKETS, len(names)), np.float32)
        self.transitions = np.eye(len(names), dtype=np.float32)
        self._is_letter = None

    def __getstate__(self):
        return self.__dict__ | {"_is_letter": None}

    def words(self, texts: list[str | None]) -> Words:
        if self._is_letter is None:
            self._is_letter = _letters()
        return Words(texts, self._is_letter)

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities of the languages, in text order, and the expected transitions."""
        n = len(self.names)
        if not words.n:
            return np.empty((0, n), np.float32), np.zeros((n, n))
        fit = np.add.reduceat(self.weights[words.trigrams], words.first_trigram)
        for found in words.word_features:
            fit += self.weights[found]
        fit = np.exp(fit - fit.max(1, keepdims=True))[words.walk] + 1e-12
        move, steps, active = np.exp(self.transitions), words.steps, words.active
        ahead, back = fit, np.ones_like(fit)
        ahead = fit.copy()
        ahead[:steps[1]] /= ahead[:steps[1]].sum(1, keepdims=True)
        for t in range(1, len(active)):
            k, at = active[t], slice(steps[t], steps[t + 1])
            now = (ahead[steps[t - 1]:steps[t - 1] + k] @ move) * fit[at]
            ahead[at] = now / now.sum(1, keepdims=True)
        expected = np.zeros((n, n))
        for t in range(len(active) - 1, 0, -1):
            k, at, last = active[t], slice(steps[t], steps[t + 1]), slice(steps[t - 1], steps[t - 1] + active[t])
            seen = back[at] * fit[at]
            now = seen @ move.T
            scale = (ahead[last] * now).sum(1, keepdims=True)
            expected += (ahead[last] / scale).T @ seen * move
            back[last] = now / now.sum(1, keepdims=True)
            assert k == len(now)
        both = ahead * back
        out = np.empty_like(both)
        out[words.walk] = both / both.sum(1, keepdims=True)
        return out, expected

    def train(self, texts: list[str], languages: list[np.ndarray], rounds: int = 25, rate: float = 0.5) -> None:
        """Raise the likelihood of the words' languages by gradient steps with a rate for each weight."""
        words, n = self.words(texts), len(self.names)
        gold = np.concatenate(languages)
        truth = np.eye(n, dtype=np.float32)[gold]
        ends = np.cumsum(words.lengths)
        inner = np.ones(words.n, bool)
        inner[ends[words.lengths > 0] - 1] = False
        at = np.flatnonzero(inner)
        moves = np.zeros((n, n))
        np.add.at(moves, (gold[at], gold[at + 1]), 1)
        per_word = np.diff(np.append(words.first_trigram, len(words.trigrams)))
        squares, move_squares = np.full_like(self.weights, 1e-6), np.full((n, n), 1e-6)
        for _ in range(rounds):
            found, expected = self.marginals(words)
            step = truth - found
            gradient = np.empty_like(self.weights)
            for k in range(n):
                gradient[:, k] = np.bincount(words.trigrams, np.repeat(step[:, k], per_word), BUCKETS)
                for f in words.word_features:
                    gradient[:, k] += np.bincount(f, step[:, k], BUCKETS)
            gradient -= 0.05 * self.weights
            squares += gradient**2
            self.weights += rate * gradient / np.sqrt(squares)
            change = moves - expected - 0.05 * self.transitions
            move_squares += change**2
            self.transitions += (rate * change / np.sqrt(move_squares)).astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its mean probability; ``und`` and 0 for texts without letters."""
        words = self.words(texts)
        found, _ = self.marginals(words)
        owner = np.repeat(np.arange(len(texts)), words.lengths)
        means = np.stack([np.bincount(owner, found[:, k], len(texts)) for k in range(len(self.names))], 1) \
            / np.maximum(words.lengths, 1)[:, None]
        best = means.argmax(1)
        return ([self.names[b] if n else "und" for b, n in zip(best, words.lengths, strict=True)],
                np.clip(means[np.arange(len(texts)), best], 0, 1).tolist())


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = 250, segment_words: int = 40, seed: int = 7) -> LanguageModel | None:
    """Learn from texts with a language, at most ``texts_per_language`` of each, chosen by a hash of their ids.

    To learn how languages follow each other, training runs over texts that
    switch: segments of about ``segment_words`` words from all chosen texts, in
    random order. Null texts and languages are ignored; None without any text.
    """
    from pyspark.sql import Window

    texts = id_and_text(labelled.where(F.col(lang_col).isNotNull()), id_col, text_col)
    known = (labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"))
             .where("doc_id is not null and lang is not null").dropDuplicates(["doc_id"]))
    langs = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    picked = None
    for lang in langs:  # a top-k for each language, so that no task sorts one language's rows
        part = known.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_language)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return None
    rows = texts.where("text is not null").join(F.broadcast(picked), "doc_id").orderBy("doc_id").collect()
    names = sorted({r["lang"] for r in rows if any(map(str.isalpha, r["text"]))})
    if not names:
        return None
    model, rng = LanguageModel(names), np.random.default_rng(seed)
    segments = [(names.index(r["lang"]), " ".join(w[k:k + segment_words])) for r in rows if r["lang"] in names
                for w in [r["text"].split()] for k in range(0, len(w), segment_words)]
    segments = [segments[i] for i in rng.permutation(len(segments))]
    mixed = [segments[i:i + 8] for i in range(0, len(segments), 8)]
    sizes = iter(model.words([t for _, t in segments]).lengths.tolist())
    languages = [np.concatenate([np.full(next(sizes), k) for k, _ in part]) for part in mixed]
    model.train([" \n ".join(t for _, t in part) for part in mixed], [x.astype(int) for x in languages])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score``.

    ``score`` is the mean probability of the language over all words. Texts
    that are null or have no letter get ``und`` and 0, as do all without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a weight for each bucket and language: fixed size

    def run(ids, texts):
        names, scores = shared.value.predict(texts) if shared.value else (["und"] * len(ids), [0.0] * len(ids))
        return {"doc_id": ids, "lang_pred": names, "score": scores}

    texts = id_and_text(docs, id_col, text_col)
    return map_texts(texts, f"doc_id {texts.dtypes[0][1]}, lang_pred string, score double", run)
