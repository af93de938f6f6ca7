"""Document quality by attention-based multiple-instance learning.

Labels exist for documents, not for their passages. Every passage is encoded; a
gated attention network, learned from document labels alone, weighs the passages,
and a logistic layer scores their weighted mean. A spoilt half of a long document
therefore shows even where the rest reads well.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.sampling import bounded_sample

SAMPLE_PASSAGES = 256
SAMPLE_ROWS = 4000
PASSAGE_WORDS = 64
_HIDDEN, _ATTENTION = 24, 12
_KINDS = 16
_PASSAGES_AT_ONCE = 4096
# Character kinds that tell prose from debris: one for each of these characters or sets, then general categories.
_OWN_KIND = {".": 1, ",": 2, "!": 3, "?": 4, "|": 5, "#": 6, "$": 6, "%": 6, "&": 6, "*": 6, "@": 6, "^": 6, "~": 6, " ": 7}
_CATEGORY_KIND = {"Ll": 8, "Lu": 9, "Lt": 9, "Lo": 10, "Nd": 11, "Pd": 12, "Ps": 13, "Pe": 13, "Cc": 14, "Co": 14, "Cn": 14}


def _kind_table() -> np.ndarray:
    letters = map(chr, range(0x3000))
    return np.array([_OWN_KIND.get(c, _CATEGORY_KIND.get(unicodedata.category(c), 15)) for c in letters] + [10], np.int64)


_KIND = _kind_table()
FEATURES = _KINDS * _KINDS + 4


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all texts, and where each text's passages start.

    A passage is a run of 64 words. It is described by how often one kind of character
    follows another and by how its words repeat. A text without words has one empty passage.
    """
    passages, word_facts, starts = [], [], []
    for text in texts:
        starts.append(len(passages))
        words = (text or "").split()
        for k in range(0, max(1, len(words)), PASSAGE_WORDS):
            part = words[k : k + PASSAGE_WORDS]
            joined = " ".join(part)
            n = max(1, len(part))
            same = sum(a == b for a, b in zip(part, part[1:], strict=False))
            word_facts.append((len(set(part)) / n, same / n, min(len(joined) / n, 40) / 10, len(part) / PASSAGE_WORDS))
            passages.append(joined + " ")
    blocks = [_kind_pairs(passages[k : k + _PASSAGES_AT_ONCE]) for k in range(0, len(passages), _PASSAGES_AT_ONCE)]
    shares = np.concatenate(blocks) if blocks else np.empty((0, _KINDS * _KINDS), np.float32)
    return np.hstack([shares, np.array(word_facts, np.float32).reshape(-1, 4)]), np.array(starts, np.int64)


def _kind_pairs(passages: list[str]) -> np.ndarray:
    """Square root of the share of each pair of kinds in each passage; every passage follows a space."""
    lengths = np.array([len(p) for p in passages])
    points = np.frombuffer((" " + "".join(passages)).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KIND[np.minimum(points, len(_KIND) - 1)]
    owner = np.repeat(np.arange(len(passages)), lengths)
    pairs = owner * (_KINDS * _KINDS) + kinds[:-1] * _KINDS + kinds[1:]
    counts = np.bincount(pairs, minlength=len(passages) * _KINDS * _KINDS).reshape(len(passages), -1)
    return np.sqrt(counts / lengths[:, None]).astype(np.float32)


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the final layer."""

    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        hidden = np.tanh(passages @ w["encode"] + w["encode_bias"])
        tone, gate = np.tanh(hidden @ w["tone"]), _sigmoid(hidden @ w["gate"])
        energy = (tone * gate) @ w["energy"]
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
        raised = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
        attention = raised / np.add.reduceat(raised, starts)[owner]
        document = np.add.reduceat(attention[:, None] * hidden, starts, axis=0)
        score = _sigmoid(document @ w["final"] + w["final_bias"])
        return {"hidden": hidden, "tone": tone, "gate": gate, "owner": owner, "attention": attention, "document": document, "score": score}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Likelihood of good quality of each text, between 0 and 1."""
        return self.forward(*encode_passages(texts))["score"].astype(np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _gradients(model: QualityModel, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss with respect to every weight."""
    w, f = model.weights, model.forward(passages, starts)
    error = (f["score"] - labels) / len(labels)
    to_document = error[:, None] * w["final"]
    per_passage = to_document[f["owner"]]
    worth = (per_passage * f["hidden"]).sum(axis=1)
    mean_worth = np.add.reduceat(f["attention"] * worth, starts)[f["owner"]]
    to_energy = f["attention"] * (worth - mean_worth)
    to_tone = to_energy[:, None] * w["energy"] * f["gate"] * (1 - f["tone"] ** 2)
    to_gate = to_energy[:, None] * w["energy"] * f["tone"] * f["gate"] * (1 - f["gate"])
    to_hidden = f["attention"][:, None] * per_passage + to_tone @ w["tone"].T + to_gate @ w["gate"].T
    to_hidden *= 1 - f["hidden"] ** 2
    return {
        "encode": passages.T @ to_hidden,
        "encode_bias": to_hidden.sum(axis=0),
        "tone": f["hidden"].T @ to_tone,
        "gate": f["hidden"].T @ to_gate,
        "energy": (f["tone"] * f["gate"]).T @ to_energy,
        "final": f["document"].T @ error,
        "final_bias": error.sum(keepdims=True),
    }


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Learn from documents labelled 0 or 1; at most ``sample_rows`` of them are used. Null labels are left out.

    Of a very long document, ``SAMPLE_PASSAGES`` passages spread over all of it are used. Repeated
    rows count again. Labels of one kind only teach that kind; without any, every score is one half.
    """

    @F.arrow_udf("array<array<float>>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            passages, starts = encode_passages(texts.to_pylist())
            edges = zip(starts, np.append(starts[1:], len(passages)), strict=True)
            spread = [np.unique(np.linspace(a, b - 1, min(b - a, SAMPLE_PASSAGES)).astype(np.int64)) for a, b in edges]
            passages, starts = passages[np.concatenate([[], *spread]).astype(np.int64)], np.cumsum([0, *map(len, spread)])[:-1]
            rows = pa.ListArray.from_arrays(np.arange(len(passages) + 1, dtype=np.int32) * FEATURES, pa.array(passages.ravel()))
            yield pa.ListArray.from_arrays(np.append(starts, len(passages)).astype(np.int32), rows)

    sample = bounded_sample(docs.where(F.col(label_col).isNotNull()), sample_rows, id_col)
    table = sample.select(F.col(label_col).cast("double").alias("label"), encoded(F.col(text_col)).alias("passages")).toArrow()
    labels = table.column("label").to_numpy()
    bags = [row.values.flatten().to_numpy().reshape(-1, FEATURES) for row in table.column("passages")]
    rng = np.random.default_rng(11)
    shapes = {"encode": (FEATURES, _HIDDEN), "encode_bias": (_HIDDEN,), "tone": (_HIDDEN, _ATTENTION), "gate": (_HIDDEN, _ATTENTION)}
    shapes |= {"energy": (_ATTENTION,), "final": (_HIDDEN,), "final_bias": (1,)}
    model = QualityModel({k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()})
    if not bags:
        return QualityModel({k: np.zeros_like(v) for k, v in model.weights.items()})
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step, rate, batch = 0, 0.01, 64
    for _ in range(12):
        order = rng.permutation(len(bags))
        for start in range(0, len(bags), batch):
            chosen = order[start : start + batch]
            starts = np.cumsum([0, *(len(bags[k]) for k in chosen[:-1])])
            step += 1
            for k, g in _gradients(model, np.concatenate([bags[k] for k in chosen]), starts, labels[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                model.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """Likelihood of good quality of a text column, between 0 and 1; null counts as empty."""

    @F.arrow_udf("double")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(texts[k : k + 256].to_pylist()) for k in range(0, len(texts), 256)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))

    return of_batch(text)
