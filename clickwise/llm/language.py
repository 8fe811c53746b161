"""Language identification with a convolutional network over bytes.

A text is lower-cased, written as UTF-8 and cut into windows of 256 bytes.
Each byte has a small learned vector; filters two, three and four bytes wide
run over the window, each keeps its strongest response, and a softmax layer
turns these into probabilities.  A document's probabilities are the mean over
all its windows.  Training is plain numpy on the Spark driver, on a bounded
sample of labelled rows; prediction runs on the executors in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.ranking import top_k

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
VECTOR = 8
SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARS = 700
UNDETERMINED = "und"
_AT_ONCE = 64


def to_windows(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW_BYTES`` bytes, the last one padded."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    rows = max(1, -(-len(data) // WINDOW_BYTES))
    padded = np.full(rows * WINDOW_BYTES, 32, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(rows, WINDOW_BYTES)


@dataclass
class LanguageModel:
    """Trained weights.  ``filters`` has a column for each filter over four
    byte vectors; narrower filters are zero in their last rows."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _stretches(self, windows: np.ndarray) -> np.ndarray:
        """Vectors of each four neighbouring bytes, flattened."""
        x = self.vectors[windows]
        last = windows.shape[1] - max(WIDTHS) + 1
        return np.concatenate([x[:, j : j + last] for j in range(max(WIDTHS))], axis=2)

    def _pooled(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        responses = stretches @ self.filters
        at = responses.argmax(axis=1)
        return np.take_along_axis(responses, at[:, None], 1)[:, 0] + self.filter_bias, at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), _AT_ONCE):
            best = (self._stretches(windows[i : i + _AT_ONCE]) @ self.filters).max(axis=1) + self.filter_bias
            out[i : i + _AT_ONCE] = _softmax(np.maximum(best, 0) @ self.weights + self.bias)
        return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], *, epochs: int = 8, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled texts with Adam on shuffled small batches."""
    languages = sorted(set(labels))
    parts = [to_windows(t) for t in texts]
    windows = np.concatenate(parts)
    target = np.repeat([languages.index(label) for label in labels], [len(p) for p in parts])
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    used = np.concatenate([np.repeat(np.arange(max(WIDTHS)) < w, VECTOR)[:, None].repeat(FILTERS, 1) for w in WIDTHS], 1)
    normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    model = LanguageModel(
        languages, normal(256, VECTOR) * 0.5, normal(VECTOR * max(WIDTHS), total) * 0.2 * used,
        np.zeros(total, np.float32), normal(total, len(languages)) * 0.1, np.zeros(len(languages), np.float32),
    )
    params = [model.vectors, model.filters, model.filter_bias, model.weights, model.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), _AT_ONCE):
            pick = order[i : i + _AT_ONCE]
            batch = windows[pick]
            x = model._stretches(batch)
            pooled, at = model._pooled(x)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ model.weights + model.bias)
            error[np.arange(len(pick)), target[pick]] -= 1
            error /= len(pick)
            back = (error @ model.weights.T) * (pooled > 0)
            strongest = np.take_along_axis(x, at[:, :, None], 1)
            to_vectors = np.zeros_like(model.vectors)
            share = (back[:, :, None] * model.filters.T).reshape(len(pick), total, max(WIDTHS), VECTOR)
            seen = np.take_along_axis(batch, (at[:, :, None] + np.arange(max(WIDTHS))).reshape(len(pick), -1), 1)
            np.add.at(to_vectors, seen.ravel(), share.reshape(-1, VECTOR))
            grads = [to_vectors, np.einsum("bf,bfk->kf", back, strongest) * used, back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train_on_sample(docs: DataFrame, *, may_learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on at most ``per_language`` rows of each label, picked by a hash
    of the id so that reruns agree, with at most ``SAMPLE_CHARS`` characters
    from a hashed place of each text.  None if no row has a label and a text."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"),
                           (F.lit(True) if may_learn is None else may_learn).alias("may_learn"))
    room = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    texts = (
        labelled.where(F.col("may_learn") & F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("label", F.xxhash64("id").alias("order"), F.substring("text", F.pmod(F.xxhash64("id", F.lit(1)), room).cast("int") + 1, F.lit(SAMPLE_CHARS)).alias("text"))
    )
    rows = top_k(texts, ["label"], [F.col("order"), F.col("text")], per_language, ["order"]).orderBy("label", "rank").collect()
    return train([r.text for r in rows], [r.label for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its mean probability over the
    whole text; columns of these names are replaced.

    NULL texts and texts without any letter give ``und`` with score 0, and so
    does everything if there is no model.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred:string, score:double>")
    def predict(texts):
        import pandas as pd

        net, found = shared.value, []
        for text in texts:
            if text is None:
                found.append((UNDETERMINED, 0.0))
                continue
            mean = net.probabilities(to_windows(text)).mean(axis=0, dtype=np.float64)
            found.append((net.languages[int(mean.argmax())], min(1.0, float(mean.max()))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    guess = predict(F.when(has_letter, F.col(text_col)))
    return docs.withColumn("_guess", guess).select(*kept, F.col("_guess.lang_pred").alias("lang_pred"), F.col("_guess.score").alias("score"))
