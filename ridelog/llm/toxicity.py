"""Toxicity by weak supervision.

Many cheap voters look at each document: lexicons of insults, and patterns that read
the text in other ways: insults thrown at the reader, shouted, repeated at once or
masked by signs, and threats, which need no insult at all. A generative label
model estimates from their votes how accurate each voter is and which voters repeat
one another, and turns the votes into posterior labels. A linear classifier on the
evidence found in a text is trained on those posteriors and does the scoring.

Lexicons are word stems. A few English insults are given; the others, in any
language, are found in labelled documents: stems that occur in many toxic and
practically no other documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.sampling import bounded_sample
from ridelog.session import materialize

SAMPLE_ROWS = 6000
_WORDS_KEPT = 400_000
_DENSE = 150
_STEM_LETTERS = (4, 5, 6)
_LEXICONS = 8
_WORD = re.compile(r"[^\W\d_]+")

# English insults that start the lexicons.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin disgusting dumb fool freak garbage idiot imbecile jerk loser "
    "lunatic maggot moron pathetic pig scum shit shut slut stupid trash ugly vermin vile whore worthless"
).split()

_ANY_INSULT = f"(?:{'|'.join(INSULTS)})s?"
_SIGNS = "*@$#!0-9"
_MASKED = "|".join(w[0] + "".join(f"[{c}{_SIGNS}]" for c in w[1:-1]) + w[-1] for w in INSULTS if len(w) > 3)
_YOU = "you|your|ur|du|ihr|tu|vous|usted|eres"
_HARM = "kill|hurt|beat|shoot|stab|hang|strangle|burn"

# Singular and plural, as whole words.
_ENDINGS = (".", "s.")
_GIVEN = {w + end for w in INSULTS for end in _ENDINGS}

# Patterns that hold an insult; only texts in which a given insult was found are searched for them.
# All but the shouted ones are for texts in lower case: ignoring case makes a search several times slower.
SHOUT = re.compile(rf"\b{_ANY_INSULT.upper()}\b")
INSULT_PATTERNS = {
    "address": re.compile(rf"\b(?:{_YOU})(?:'re)?\s+(?:\w+\s+){{0,3}}{_ANY_INSULT}\b|\b{_ANY_INSULT}\s+like\s+you\b"),
    "exclaim": re.compile(rf"\b{_ANY_INSULT}\s*!!"),
    "repeat": re.compile(rf"\b({_ANY_INSULT})\W+(?:\w+\W+){{0,2}}\1\b"),
}
# Patterns that any text is searched for.
OPEN_PATTERNS = {
    "threat": re.compile(
        rf"\b(?:i|we)(?:\s+will|'ll|\s+am\s+going\s+to|'m\s+(?:going\s+to|gonna)|\s+should)\s+(?:{_HARM})\s+(?:you|them|him|her)\b"
        rf"|\b(?:{_HARM})\s+yourself\b|\b(?:hope\s+you|you\s+(?:should|deserve\s+to|will))\s+(?:die|rot|suffer|burn)\b"
    ),
    "mask": re.compile(rf"(?<![\w{_SIGNS}])(?=[a-z]+[{_SIGNS}])(?:{_MASKED})s?(?![\w{_SIGNS}])"),
}
# Names under which found patterns stand among the evidence; a stem never begins with a colon.
PATTERNS = [":" + name for name in ("shout", *INSULT_PATTERNS, *OPEN_PATTERNS)]


def patterns_in(text: str, insulted: bool) -> Counter:
    """How often each pattern occurs in a text; those around an insult are left out where none was found."""
    lower = text.lower()
    found = {":" + name: len(pattern.findall(lower)) for name, pattern in (INSULT_PATTERNS | OPEN_PATTERNS if insulted else OPEN_PATTERNS).items()}
    return +Counter({":shout": len(SHOUT.findall(text)) if insulted else 0, **found})


def _stems_of(word: str) -> list[str]:
    """A whole word, marked by a full stop so that ``pig.`` is not the beginning of ``pigment``, and its beginnings."""
    return [word + ".", *(word[:n] for n in _STEM_LETTERS if len(word) >= n)]


def _with_dense(found: Counter, words: int) -> Counter:
    """Add ``stem*`` for each stem that at least one word in 150 has: harmless words may share a stem now and then."""
    return found + Counter({stem + "*": n for stem, n in found.items() if n * _DENSE >= words})


def stems(text: str | None) -> Counter:
    """How often each stem occurs in a text, in lower case, with an extra entry for those that are dense in it."""
    words = Counter(_WORD.findall((text or "").lower()))
    found: Counter = Counter()
    for word, n in words.items():
        for stem in _stems_of(word):
            found[stem] += n
    return _with_dense(found, words.total())


def find_stems(labelled: DataFrame, text_col: str) -> list[str]:
    """Stems whose texts are toxic far more often than chance allows, given how many stems there are.

    ``labelled`` holds texts and a boolean ``toxic``. A stem may occur in one other text for
    each twenty toxic ones, as labels err. Near copies mostly share the smallest hash of
    their words and then count as one text, so a copied document proves nothing.
    """

    @F.arrow_udf("key bigint, stems array<string>")
    def seen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [list(stems(t.as_py())) for t in texts]
            keys = [min(map(xxhash.xxh32_intdigest, r), default=0) for r in rows]
            yield pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(rows, pa.list_(pa.string()))], ["key", "stems"])

    texts = labelled.select("toxic", seen(F.col(text_col)).alias("seen")).select("toxic", "seen.*").dropDuplicates(["toxic", "key"])
    texts = materialize(texts)
    n, share = texts.agg(F.count("*"), F.avg(F.col("toxic").cast("int"))).first()
    if not n or not share:
        return []
    toxic = F.sum(F.col("toxic").cast("int"))
    counted = materialize(texts.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(toxic.alias("bad"), F.count("*").alias("n")))
    needed = math.log(0.05 / counted.count()) / math.log(min(0.5, max(0.01, share)))
    telling = counted.where((F.col("bad") >= needed) & ((F.col("n") - F.col("bad")) * 20 <= F.col("bad")))
    return sorted(row["stem"] for row in telling.select("stem").collect())


@dataclass
class LabelModel:
    """For each voter, how often it fires on toxic and on other texts, and how far it repeats other voters."""

    on_toxic: np.ndarray
    on_other: np.ndarray
    overlap: np.ndarray
    toxic_share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Likelihood that each row of votes belongs to a toxic text; voters that repeat others count for less."""
        fired = np.log(self.on_toxic / self.on_other)
        silent = np.log((1 - self.on_toxic) / (1 - self.on_other))
        odds = (np.where(votes, fired, silent) / (1 + self.overlap)).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds + math.log(self.toxic_share / (1 - self.toxic_share)), -30, 30)))


def fit_label_model(votes: np.ndarray, toxic_share: float, rounds: int = 30) -> LabelModel:
    """Estimate accuracies and correlations of voters from their votes alone, by expectation maximisation."""
    share = min(0.5, max(0.01, toxic_share))
    believed = np.where(votes.any(axis=1), 0.9, 0.01)
    model = None
    for _ in range(rounds):
        toxic, other = believed.sum() + 2, (1 - believed).sum() + 2
        on_toxic = (votes * believed[:, None]).sum(axis=0) + 1
        on_other = (votes * (1 - believed[:, None])).sum(axis=0) + 0.1
        rates = np.clip(on_toxic / toxic, 1e-3, 0.999), np.clip(on_other / other, 1e-4, 0.999)
        # What is left of the votes beyond what the believed label explains shows which voters move together.
        rest = votes - believed[:, None] * rates[0] - (1 - believed[:, None]) * rates[1]
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 0)
        model = LabelModel(*rates, together.sum(axis=1), share)
        believed = model.posterior(votes)
    return model


class Lexicon:
    """Finds patterns and the stems of a fixed list in texts; remembers the words it has looked up."""

    def __init__(self, listed: list[str]) -> None:
        self._listed = set(listed)
        self._bare = {s.rstrip("*") for s in listed}
        self._words: dict[str, tuple[str, ...]] = {}

    def find(self, text: str | None) -> Counter:
        """The listed stems and the patterns of a text, and how often each occurs."""
        if len(self._words) > _WORDS_KEPT:
            self._words.clear()
        words, looked_up, found = _WORD.findall((text or "").lower()), self._words, Counter()
        for word in words:
            if word not in looked_up:
                looked_up[word] = tuple(s for s in _stems_of(word) if s in self._bare)
            if looked_up[word]:
                found.update(looked_up[word])
        stems_found = Counter({s: n for s, n in _with_dense(found, len(words)).items() if s in self._listed})
        return stems_found + patterns_in(text or "", not _GIVEN.isdisjoint(stems_found))


@dataclass
class ToxicityModel:
    """Weights of the linear classifier over lexicon stems and patterns; the last weight is for how many distinct ones occur."""

    listed: list[str]
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.lexicon = Lexicon(self.listed)
        self._numbers = {s: k for k, s in enumerate(self.listed)}

    def evidence(self, found: Counter) -> tuple[list[int], np.ndarray]:
        """Numbers of the weights that the found stems touch, and their values: logarithms of counts."""
        return [self._numbers[s] for s in found] + [len(self.listed)], np.log1p([*found.values(), len(found)])

    def score(self, text: str | None) -> float:
        """Likelihood that a text is toxic, between 0 and 1; a text without words gets that of one without evidence."""
        used, values = self.evidence(self.lexicon.find(text))
        return _likelihood(float(self.weights[used] @ values) + self.bias)


def _likelihood(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def votes_of(found: Counter, lexicons: list[set[str]]) -> list[bool]:
    """Votes of the lexicons, of two counts (insults from several lexicons, three insults), then of the patterns."""
    hits = [sum(found[s] for s in lexicon & found.keys()) for lexicon in lexicons]
    return [h > 0 for h in hits] + [sum(h > 0 for h in hits) >= 2, sum(hits) >= 3] + [p in found for p in PATTERNS]


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Learn from documents labelled 0 or 1, at most ``sample_rows`` of them; null labels are left out.

    Rows that repeat an id all count. Without toxic documents, or without any, the given
    insults and the patterns are the only evidence.
    """
    sample = bounded_sample(docs.where(F.col(label_col).isNotNull()), sample_rows, id_col)
    labelled = sample.select((F.col(label_col) == 1).alias("toxic"), F.col(text_col).alias("text"))
    mined = find_stems(labelled, "text")
    lexicons = [{w + end for w in INSULTS[k::2] for end in _ENDINGS} for k in range(2)] + [{s for s in mined if xxhash.xxh32_intdigest(s) % _LEXICONS == k} for k in range(_LEXICONS)]
    listed = sorted({*_GIVEN, *mined, *PATTERNS})

    @F.arrow_udf("stems array<string>, counts array<int>")
    def found_in(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(listed)
        for texts in batches:
            rows = [lexicon.find(t.as_py()) for t in texts]
            columns = [pa.array([list(r) for r in rows], pa.list_(pa.string())), pa.array([list(r.values()) for r in rows], pa.list_(pa.int32()))]
            yield pa.StructArray.from_arrays(columns, ["stems", "counts"])

    table = labelled.select("toxic", found_in("text").alias("found")).toArrow()
    found = [Counter(dict(zip(f["stems"].as_py(), f["counts"].as_py(), strict=True))) for f in table.column("found")]
    votes = np.array([votes_of(f, lexicons) for f in found], bool).reshape(len(found), len(lexicons) + 2 + len(PATTERNS))
    toxic_share = float(np.mean(table.column("toxic").to_pylist())) if found else 0.1
    posterior = fit_label_model(votes, toxic_share).posterior(votes)
    model = ToxicityModel(listed, np.zeros(len(listed) + 1), -2.0)
    _fit(model, [model.evidence(f) for f in found], posterior)
    return model


def _fit(model: ToxicityModel, rows: list[tuple[list[int], np.ndarray]], targets: np.ndarray, epochs: int = 8) -> None:
    """Logistic regression on soft labels with steps that shrink for each weight as it is used.

    Stems never seen in the sample keep the weight they start with, that of an insult.
    """
    model.weights[:-1], squares, bias_squares = 0.5, np.full(len(model.weights), 1.0), 1.0
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            used, values = rows[k]
            error = _likelihood(float(model.weights[used] @ values) + model.bias) - targets[k]
            squares[used] += (error * values) ** 2
            model.weights[used] -= 0.5 * error * values / np.sqrt(squares[used])
            bias_squares += error**2
            model.bias -= 0.5 * error / math.sqrt(bias_squares)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Likelihood that a text column is toxic, between 0 and 1; null counts as empty."""

    @F.arrow_udf("double")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return of_batch(text)
