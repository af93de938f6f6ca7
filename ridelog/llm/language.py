"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents; the weights are
learned from a bounded sample with follow-the-regularised-leader steps under an
elastic-net penalty, which leaves most weights at zero. A temperature fitted on
sampled documents kept out of training turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.sampling import bounded_sample

UNDETERMINED = "und"
SAMPLE_ROWS = 3000
FEATURES = 1 << 13
_CHARS_AT_ONCE = 1 << 20
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def _letter_table() -> np.ndarray:
    """Code points of the basic plane with all but letters mapped to a space."""
    return np.array([k if chr(k).isalpha() else 32 for k in range(0x10000)], np.uint32)


_LETTERS = _letter_table()


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of 1- to 3-grams of a text's letters in lower case; None for a text without a letter.

    Characters beyond the basic plane count as letters only when they are.
    """
    text = (text or "").lower()
    counts, any_letter = np.zeros(FEATURES, np.int64), False
    for start in range(0, len(text), _CHARS_AT_ONCE):
        part = text[max(0, start - 2) : start + _CHARS_AT_ONCE]
        points = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        letters = _LETTERS.take(points, mode="clip")
        if (points > 0xFFFF).any():
            letters = np.array([ord(c) if c.isalpha() else 32 for c in part], np.uint32)
        any_letter |= bool((letters != 32).any())
        grams = [letters * _FACTORS[0]]
        for n in (1, 2):
            shorter = grams[-1][:-1]
            grams.append((shorter ^ (shorter >> np.uint32(15))) * _FACTORS[n] + letters[n:])
        counts += np.bincount((np.concatenate(grams) * _FACTORS[1]) >> np.uint32(19), minlength=FEATURES)
    return counts if any_letter else None


@dataclass
class LanguageModel:
    """Weights of a trained classifier; a few megabytes whatever the corpus size."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Uncalibrated score of each language."""
        used = np.flatnonzero(counts)
        values = self.tf_idf(used, counts[used])
        return values @ self.weights[used]

    def tf_idf(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[used]
        return values / max(1e-12, float(np.linalg.norm(values)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its calibrated probability; ``und`` and 0 for a text without a letter."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        likely = _softmax(self.scores(counts) / self.temperature)
        best = int(likely.argmax())
        return self.languages[best], float(likely[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def inverse_document_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Smoothed inverse document frequency of every hashed n-gram over all documents with a letter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    texts += 1
        seen[-1] = texts
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["feature", "docs"])

    found = docs.select(text_col).mapInArrow(count, "feature bigint, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs"))
    table = found.toArrow()
    seen = np.zeros(FEATURES + 1)
    seen[table.column("feature").to_numpy()] = table.column("docs").to_numpy()
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample_rows: int = SAMPLE_ROWS
) -> LanguageModel:
    """Learn from the documents' texts and languages; rows with a null language only count for frequencies.

    At most ``sample_rows`` documents are used for the weights. Without any labelled text
    the model knows no language and answers ``und``.
    """

    @F.arrow_udf("used array<int>, counts array<int>")
    def sparse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [ngram_counts(t.as_py()) for t in texts]
            used = [np.flatnonzero(r) if r is not None else np.empty(0, int) for r in rows]
            counts = [r[u] if r is not None else u for r, u in zip(rows, used, strict=True)]
            kind = pa.list_(pa.int32())
            yield pa.StructArray.from_arrays([pa.array(used, kind), pa.array(counts, kind)], ["used", "counts"])

    labelled = bounded_sample(docs.where(F.col(label_col).isNotNull()), sample_rows, id_col)
    sample = labelled.select(F.col(label_col).alias("label"), sparse(F.col(text_col)).alias("grams")).toArrow()
    labels = sample.column("label").to_pylist()
    languages = sorted(set(labels))
    model = LanguageModel(languages, inverse_document_frequencies(docs, text_col), np.zeros((FEATURES, len(languages))))
    rows = []
    for label, grams in zip(labels, sample.column("grams"), strict=True):
        used = grams["used"].values.to_numpy()
        if len(used):
            rows.append((used, model.tf_idf(used, grams["counts"].values.to_numpy()), languages.index(label)))
    kept_out = rows[::5]
    learned = [row for k, row in enumerate(rows) if k % 5] or rows
    if learned:
        model.weights = _follow_the_regularised_leader(learned, len(languages))
        model.temperature = _fit_temperature(np.stack([x @ model.weights[used] for used, x, _ in kept_out]), np.array([y for *_, y in kept_out]))
    return model


def _follow_the_regularised_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01, epochs: int = 4
) -> np.ndarray:
    total, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            used, values, label = rows[k]
            z, n = total[used], squares[used]
            w = weights(z, n)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient**2
            total[used] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[used] = grown
    return weights(total, squares)


def _fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Temperature with the least log loss on documents not trained on."""
    choices = np.geomspace(0.02, 5, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column; null and empty texts give ``und``."""

    @F.arrow_udf("lang_pred string, score double")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(t.as_py()) for t in texts]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return of_batch(text)
