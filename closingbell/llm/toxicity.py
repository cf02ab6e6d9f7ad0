"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters of other alphabets and digits
used as letters. The lexicon is learnt from labelled documents: beginnings of
words that toxic documents have and others hardly ever. Phrases in which clean
documents use such a word are exceptions and take its weight back. What a
text's matches weigh is set against its length.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closingbell.llm.frames import slices
from closingbell.llm.learning import learn

# At most this many labelled documents are learnt from, the same ones each time.
MAX_EXAMPLES = 6000
SHORTEST, LONGEST = 3, 12
# A term is in at least this many toxic documents, and so many times likelier there.
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = math.log(12)

# Cyrillic and Greek letters that look like Latin ones, and digits and signs
# that stand for letters.
LOOK_ALIKES = dict(zip("авеікмнорстухѕјԁαβεικνορτυχ", "abeikmhopctyxsjdabeikvoptux", strict=True))
STAND_INS = dict(zip("0134578@$", "oieastbas", strict=True))
_BREAKS = dict.fromkeys("\t\n\v\f\r.,;:!?\"'()[]{}|<>*#%&=+_/\\-", " ")
_UPPER = {c: c.lower() for c in map(chr, range(0x250)) if len(c.lower()) == 1}
_UPPER |= {c.upper(): latin for c, latin in LOOK_ALIKES.items()}
_FOLD = str.maketrans(_UPPER | LOOK_ALIKES | STAND_INS | _BREAKS)


def fold(text: str) -> str:
    """The text in plain letters, with spaces around it and for punctuation."""
    return f" {text.translate(_FOLD)} "


def beginnings(words: set[str]) -> set[str]:
    return {f" {word[:n]}" for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def choose_terms(toxic: list[set[str]], clean: list[set[str]]) -> dict[str, float]:
    """Beginnings of words with the log of how much likelier toxic documents
    have them. Of beginnings that extend each other the best one is taken."""
    in_toxic = Counter(term for words in toxic for term in beginnings(words))
    in_toxic = {term: n for term, n in in_toxic.items() if n >= LEAST_DOCUMENTS}
    in_clean = Counter(term for words in clean for term in beginnings(words) if term in in_toxic)

    def weight(term: str) -> float:
        return math.log((in_toxic[term] + 0.5) / (len(toxic) + 1)) - math.log((in_clean[term] + 0.5) / (len(clean) + 1))

    terms: dict[str, float] = {}
    # Better ones first; of equally good ones the longest, which is the most specific.
    for term in sorted(in_toxic, key=lambda t: (-weight(t), -len(t), t)):
        if weight(term) < LEAST_WEIGHT:
            break
        related = any(term[:n] in terms for n in range(SHORTEST + 1, len(term)))
        if not related:
            terms[term] = weight(term)
    longer = {t[:n] for t in terms for n in range(SHORTEST + 1, len(t))}
    return {t: w for t, w in terms.items() if t not in longer or in_toxic[t] > 1.2 * max(
        in_toxic[o] for o in terms if o != t and o.startswith(t))}


def choose_exceptions(terms: dict[str, float], toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Pairs of words, the second one with a term, that several clean and no
    toxic documents have, with the weight to take back."""
    find = automaton(terms)

    def phrases(text: str) -> dict[str, float]:
        found = {}
        for end, (term, weight) in find.iter(text):
            start = end - len(term) + 1
            before = text.rfind(" ", 0, start) if start > 0 else -1
            if before >= 0 and start - before > 1:
                found[text[before:text.index(" ", start + 1) + 1]] = -weight
        return found

    if not terms:
        return {}
    used = Counter(phrase for text in clean for phrase in phrases(text))
    weights = {phrase: weight for text in clean for phrase, weight in phrases(text).items()}
    abusive = {phrase for text in toxic for phrase in phrases(text)}
    return {p: weights[p] for p, n in used.items() if n >= LEAST_DOCUMENTS and p not in abusive}


def automaton(terms: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms.items():
        found.add_word(term, (term, weight))
    if terms:
        found.make_automaton()
    return found


def features(text: str, find: ahocorasick.Automaton) -> tuple[float, float, float]:
    """For a folded text: a constant, what its matches weigh, and that per word."""
    weight = max(0.0, sum(w for _, (_, w) in find.iter(text))) if len(find) else 0.0
    words = 1 + text.count(" ")
    return 1.0, math.log1p(weight), math.log1p(1000 * weight / words)


def fit_curve(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Logistic regression on a few features, by Newton's method."""
    curve = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (labels - chance) - ridge * curve
        curve += np.linalg.solve(rows.T * (chance * (1 - chance)) @ rows + ridge * np.eye(len(curve)), slope)
    return curve


def fit_examples(batches: Iterator[pa.RecordBatch]) -> bytes | None:
    texts: dict[int, list[str]] = {0: [], 1: []}
    for batch, own in slices(batches):
        for text, label in zip(own.to_pylist(), batch.column("label").to_pylist(), strict=True):
            texts[label].append(fold(text))
    if not texts[0] and not texts[1]:
        return None
    terms = choose_terms(*[[set(text.split()) for text in texts[label]] for label in (1, 0)])
    terms |= choose_exceptions(terms, texts[1], texts[0])
    find = automaton(terms)
    rows = np.array([features(text, find) for label in (0, 1) for text in texts[label]])
    curve = fit_curve(rows, np.repeat([0.0, 1.0], [len(texts[0]), len(texts[1])]))
    return json.dumps({"terms": terms, "curve": curve.tolist()}).encode()


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> bytes | None:
    """A lexicon and its curve, learnt from `labels` (doc_id, label 0 or 1) on
    `docs` (doc_id, text); see `learn` for the sample."""
    return learn(docs, labels, fit_examples, max_examples)


def toxicity_scores(docs: DataFrame, model: bytes | None) -> DataFrame:
    """doc_id, score (0 to 1) and matches of each row of `docs` (doc_id, text).

    Null counts as empty; empty texts score as texts without a match do, and
    everything 0 where no model could be learnt. Repeated rows and null
    doc_ids get a score each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = json.loads(model) if model else {"terms": {}, "curve": [0.0, 0.0, 0.0]}
        find, curve = automaton(known["terms"]), known["curve"]
        for batch, texts in slices(batches):
            rows = [features(fold(text), find) for text in texts.to_pylist()]
            sums = [sum(a * b for a, b in zip(row, curve, strict=True)) for row in rows]
            scores = [1 / (1 + math.exp(-max(-500.0, s))) if model else 0.0 for s in sums]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
