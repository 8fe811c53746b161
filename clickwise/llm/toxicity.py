"""Toxicity of texts: a linear model over words that is even-handed about groups.

Every word has a score, the sum of the learned weights of the word itself and of
its beginnings and endings, so that unseen forms of a known insult count too.  A
text is judged by its worst stretch of ``STRETCH`` words, wherever it stands.

Labelled texts about groups of people are often the hostile ones, and a plain
classifier then takes the mere mention of a group for an insult.  So each training
text with an identity term is scored a second time with the terms swapped for
others of their kind, and the loss grows with the square of the change in score.

Training is numpy on the Spark driver over a bounded sample of labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.batches import matches
from clickwise.operators.ranking import top_k

STRETCH = 6
SAMPLE_PER_LABEL = 3_000
"""Labelled texts of each kind to learn from, at most."""
SAMPLE_CHARS = 10_000
"""Characters of each that are read for learning; scores always read whole texts."""
LEAST_TEXTS = 5
"""Words and parts of words found in fewer training texts get no weight."""
EVENNESS = 1.0
"""Weight of the penalty on score changes when identity terms are swapped."""
IDENTITY_TERMS = (
    "people person persons men man women woman trans transgender gay gays lesbian lesbians bisexual queer straight heterosexual".split(),
    "people person persons black white asian latino hispanic african european arab native indigenous roma immigrant immigrants migrant migrants refugee refugees".split(),
    "people person persons believer believers muslim muslims islamic jewish jew jews christian christians catholic catholics hindu hindus buddhist buddhists sikh sikhs atheist atheists".split(),
    "people person persons disabled deaf blind autistic old young elderly".split(),
)
"""Terms that may replace each other, with neutral words in every group."""

_WORD = re.compile(r"[^\W\d_]+")
_BITS = 18
_PARTS = 9
_SCORES_HELD = 400_000


def _features(word: str) -> list[int]:
    """Places of the word, of its beginnings and endings among the weights;
    place 0 has no weight and fills the rest."""
    names = [word, *("<" + word[:n] for n in range(3, 8) if n < len(word)), *(word[-n:] + ">" for n in range(3, 6) if n < len(word))]
    return ([1 + crc32(name.encode("utf-8", "surrogatepass")) % ((1 << _BITS) - 1) for name in names] + [0] * _PARTS)[:_PARTS]


def _worst(scores: np.ndarray) -> tuple[float, int]:
    """Largest sum over ``STRETCH`` words in a row, and where it begins."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    if len(scores) <= STRETCH:
        return float(sums[-1]), 0
    stretches = sums[STRETCH:] - sums[:-STRETCH]
    at = int(stretches.argmax())
    return float(stretches[at]), at


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._known: dict[str, float] = {}

    def _score_of(self, word: str) -> float:
        score = self._known.get(word)
        if score is None:
            if len(self._known) >= _SCORES_HELD:
                self._known.clear()
            score = self._known[word] = float(self.weights[_features(word)].sum())
        return score

    def score(self, text: str | None) -> float:
        """Probability (0 to 1) that the text is toxic."""
        worst, _ = _worst(np.fromiter(map(self._score_of, matches(_WORD, (text or "").lower())), np.float64))
        return float(1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50))))


def swapped(words: Sequence[str], rng: np.random.Generator, groups: Iterable[Sequence[str]] = IDENTITY_TERMS) -> list[str]:
    """The words with each identity term replaced by another of its group."""
    found = list(words)
    for i, word in enumerate(words):
        others = [term for group in groups if word in group for term in group if term != word]
        if others:
            found[i] = others[int(rng.integers(len(others)))]
    return found


def train(texts: list[str], toxic: list[int], *, evenness: float = EVENNESS, groups: Iterable[Sequence[str]] = IDENTITY_TERMS,
          epochs: int = 100, rate: float = 0.03, decay: float = 1e-3, seed: int = 7) -> ToxicityModel:
    """Fit the weights with Adam; both labels count alike, however many texts each has."""
    rng, terms = np.random.default_rng(seed), {term for group in groups for term in group}
    label = np.array(toxic, np.float64)
    documents = [_WORD.findall(text.lower()) for text in texts]
    about = [i for i, words in enumerate(documents) if not terms.isdisjoint(words)] if evenness else []
    documents += [swapped(documents[i], rng, groups) for i in about]
    numbers: dict[str, int] = {}
    tokens = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)) for words in documents]
    features = np.array([_features(w) for w in numbers], np.int64).reshape(-1, _PARTS)

    # A feature must occur in several texts to say anything.  The first guess is
    # by how much more often it is in toxic ones; it finds the stretches to learn from.
    own = [np.unique(features[np.unique(t)]) for t in tokens[: len(texts)]]
    spread = [np.bincount(np.concatenate([f for f, y in zip(own, toxic) if y == kind] or [[0]]).astype(np.int64), minlength=1 << _BITS) for kind in (0, 1)]
    told = spread[0] + spread[1] >= LEAST_TEXTS
    told[0] = False
    totals = [max(1, toxic.count(kind)) for kind in (0, 1)]
    weights, bias = 0.3 * told * np.log((spread[1] + 1) / (totals[1] + 2) * (totals[0] + 2) / (spread[0] + 1)), 0.0
    useful = told[features].any(axis=1)
    number = np.where(useful, np.cumsum(useful) - 1, useful.sum())
    features, tokens = features[useful], [number[t] for t in tokens]

    # Padding after each document (a word that scores 0) lets one pass find
    # the worst stretch of all of them.
    none = len(features)
    laid = np.concatenate([np.concatenate([t, np.full(STRETCH, none)]) for t in tokens])
    starts = np.cumsum([0] + [len(t) + STRETCH for t in tokens[:-1]])
    owner = np.repeat(np.arange(len(tokens)), [len(t) + STRETCH for t in tokens])
    share = np.where(label > 0, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    first, second, first_bias, second_bias = np.zeros_like(weights), np.zeros_like(weights), 0.0, 0.0
    for step in range(1, epochs + 1):
        sums = np.concatenate([[0.0], np.cumsum(np.append(weights[features].sum(axis=1), 0.0)[laid])])
        stretches = sums[np.minimum(np.arange(len(laid)) + STRETCH, len(laid))] - sums[:-1]
        worst = np.maximum.reduceat(stretches, starts)
        hits = np.flatnonzero(stretches == worst[owner])
        at = np.empty(len(tokens), np.int64)
        at[owner[hits[::-1]]] = hits[::-1]
        # The swapped text is judged by the same stretch, so that nothing but the terms differs.
        at[len(texts) :] = starts[len(texts) :] + at[about] - starts[about]
        error = np.zeros(len(tokens))
        error[: len(texts)] = share * (1 / (1 + np.exp(-np.clip(worst[: len(texts)] + bias, -50, 50))) - label)
        to_bias = error.sum()
        change = 2 * evenness * share[about] * (worst[about] - stretches[at[len(texts) :]])
        error[about] += change
        error[len(texts) :] -= change
        seen = laid[np.minimum(at[:, None] + np.arange(STRETCH), len(laid) - 1)]
        by_word = np.bincount(seen.ravel(), np.repeat(error, STRETCH), none + 1)[:none]
        gradient = np.bincount(features.ravel(), np.repeat(by_word, _PARTS), 1 << _BITS) + decay * weights
        gradient *= told
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        first_bias += 0.1 * (to_bias - first_bias)
        second_bias += 0.001 * (to_bias**2 - second_bias)
        scale = rate * (1 - step / (epochs + 1)) / (1 - 0.9**step)
        weights -= scale * first / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
        bias -= scale * first_bias / (np.sqrt(second_bias / (1 - 0.999**step)) + 1e-6)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def train_on_sample(docs: DataFrame, labels: DataFrame, *, may_learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel | None:
    """Train on at most ``per_label`` labelled rows of each kind, picked by a
    hash of the id so that reruns agree.  ``may_learn`` is a condition on the
    columns of ``labels``.  None unless both kinds of label occur."""
    known = labels.where(F.lit(True) if may_learn is None else may_learn).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("label"))
    known = known.where("id IS NOT NULL AND label IS NOT NULL").distinct().withColumn("order", F.xxhash64("id"))
    picked = top_k(known, ["label"], [F.col("order"), F.col("id")], per_label, ["id"]).select("id", "label")
    texts = docs.select(F.col(id_col).alias("id"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text")).where("text IS NOT NULL")
    # At most two times per_label ids: small enough to send everywhere.
    rows = texts.join(F.broadcast(picked), "id").select("text", "label").collect()
    rows.sort()
    return train([r.text for r in rows], [int(r.label) for r in rows]) if len({r.label for r in rows}) == 2 else None


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, *, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that the whole text is toxic in the column
    ``name``, which replaces one of that name.  NULL, empty and wordless texts
    get the score of no words; without a model every score is 0."""
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score)

    return docs.withColumn(name, score(F.coalesce(F.col(text_col), F.lit(""))))
