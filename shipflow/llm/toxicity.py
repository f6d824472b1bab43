"""Score toxicity by a weighted lexicon, looked up with an Aho-Corasick automaton.

Texts are folded first: letters that look alike in other alphabets, accents
and digits standing in for letters all become plain small letters, and
everything else a space. A lexicon entry is a word or the beginning of one,
weighted by how much more often toxic documents hold it. An exception is a
phrase in which an entry is harmless. A text's score follows from the summed
weights of its words over their number.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipflow.llm.labelled import held_out, labelled_sample
from shipflow.llm.words import mix

MOST_PER_CLASS = 3000  # bounds the fit: this many training texts of either label at most
TOXIC_FROM = 0.7
_STEMS = (4, 5, 6, 7)
_LEAST_DOCUMENTS = 3
_MARKS = 8
# Digits and signs that stand in for letters.
_SUBSTITUTES = dict(zip("0134578@$!|", "oieastbasil"))
# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPHS = dict(zip("аеорсухіјѕԁһкмтвнαενικορτυχ", "aeopcyxijsdhkmtbhaevikoptux"))


_ENDING_SIGNS = re.compile(r"[@$!|]+(?!\w)")  # these end a word rather than stand for a letter


class _Folding(dict):
    """The folded form of each character, worked out when first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = _SUBSTITUTES.get(char) or _HOMOGLYPHS.get(char) or unicodedata.normalize("NFKD", char)[:1].lower()
        self[code] = char if char.isalpha() else " "
        return self[code]


_FOLDED = _Folding()


def fold(text: str) -> str:
    """A text's folded words, each with one space before it, and a space at the end."""
    return f" {' '.join(_ENDING_SIGNS.sub(' ', text).translate(_FOLDED).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Entries by weight, harmless phrases, and the density at which a text counts as toxic.

    Entries and phrases are folded and begin with a space; an entry that ends
    with a space is a whole word, any other the beginning of a word.
    """

    entries: dict[str, float]
    exceptions: tuple[str, ...]
    limit: float

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found


def density(text: str, automaton) -> float:
    """The summed weight of a text's words over their number; each word has the weight of its heaviest entry."""
    folded = fold(text)
    if not len(automaton) or len(folded) <= 2:
        return 0.0
    weights: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight:
            weights[start] = max(weights.get(start, 0.0), weight)
        else:
            spared.append((start, end))
    for start, end in spared:
        for at in [at for at in weights if start <= at < end]:
            del weights[at]
    return sum(weights.values()) / (folded.count(" ") - 1)


def _terms(folded: str) -> set[str]:
    """Every word of a text and every beginning of one that may become an entry."""
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in _STEMS if len(w) >= n}


def _without_copies(folded: list[str]) -> list[str]:
    """The texts, near copies left out: those that share most of their minimum word-pair hashes with one earlier text."""
    holders: dict[tuple[int, int], list[int]] = {}
    kept = []
    for text in folded:
        words = [f"{a} {b}" for a, b in zip(text.split(), text.split()[1:])] or [text]
        hashes = np.array([zlib.crc32(w.encode()) for w in set(words)], dtype=np.uint64)
        marks = [(k, int(mix(hashes + np.uint64(k << 32)).min())) for k in range(_MARKS)]
        alike = Counter(earlier for mark in marks for earlier in holders.get(mark, ()))
        if max(alike.values(), default=0) <= _MARKS // 2:
            for mark in marks:
                holders.setdefault(mark, []).append(len(kept))
            kept.append(text)
    return kept


def learn_lexicon(toxic: list[str], clean: list[str]) -> Lexicon:
    """The lexicon that tells two lists of texts apart.

    Near copies of a text count once, or all its words would look telling. An
    entry must be tied to toxic texts more firmly than chance would tie
    the best of all the terms looked at (a likelihood-ratio test).
    """
    toxic, clean = _without_copies([fold(t) for t in toxic]), _without_copies([fold(t) for t in clean])
    held = Counter(term for t in toxic for term in _terms(t))
    looked_at = len(held)
    held = Counter({term: n for term, n in held.items() if n >= _LEAST_DOCUMENTS})
    elsewhere = Counter(term for t in clean for term in _terms(t) & held.keys())
    total, other = max(len(toxic), 1), max(len(clean), 1)

    def surprise(n: int, m: int) -> float:
        both = (n + m) / (total + other)
        parts = [(n, n / total, both), (total - n, 1 - n / total, 1 - both), (m, m / other, both), (other - m, 1 - m / other, 1 - both)]
        return 2 * sum(k * math.log(p / q) for k, p, q in parts if k > 0 and q > 0)

    firm = {}
    for term, n in held.items():
        m = elsewhere[term]
        weight = math.log((n + 0.5) / (total + 1)) - math.log((m + 0.5) / (other + 1))
        if weight > 1.5 and (strength := surprise(n, m)) > 2 * math.log(max(looked_at, 2)):
            firm[term] = (strength, weight)
    chosen = sorted(firm, key=lambda t: (-firm[t][0], t))
    lexicon = Lexicon({t: firm[t][1] for t in chosen}, _harmless(toxic, clean, chosen), 0.0)
    automaton = lexicon.automaton()
    return Lexicon(lexicon.entries, lexicon.exceptions, _best_limit([density(t, automaton) for t in toxic], [density(t, automaton) for t in clean]))


def _harmless(toxic: list[str], clean: list[str], entries: list[str]) -> tuple[str, ...]:
    """Pairs of words with an entry in them that several clean texts hold and no toxic one does."""
    words = {e for e in entries if e.endswith(" ")}

    def pairs(folded: str) -> set[str]:
        found = folded.split()
        return {f" {a} {b} " for a, b in zip(found, found[1:]) if f" {a} " in words or f" {b} " in words}

    seen = Counter(p for t in clean for p in pairs(t))
    common = {p for p, n in seen.items() if n >= _LEAST_DOCUMENTS}
    return tuple(sorted(common.difference(*(pairs(t) for t in toxic)) if common else ()))


def _best_limit(toxic: list[float], clean: list[float]) -> float:
    """The density that errs least on both kinds, in the middle of the gap where there is one."""
    values = np.unique([0.0, *toxic, *clean])
    missed = np.searchsorted(np.sort(toxic), values, side="right") / max(len(toxic), 1)
    blamed = 1 - np.searchsorted(np.sort(clean), values, side="right") / max(len(clean), 1)
    at = int(np.argmin(missed + blamed))
    upper = values[at + 1] if at + 1 < len(values) else values[at] + 1.0
    return float((values[at] + upper) / 2)


def train_lexicon(docs: DataFrame, labels: DataFrame, target: str = "toxic", most_per_class: int = MOST_PER_CLASS) -> Lexicon:
    """A lexicon learned in one task from a bounded sample of the labelled documents."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[int, list[str]] = {0: [], 1: []}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                texts[label].append(text or "")
        found = learn_lexicon(texts[1], texts[0])
        terms = [*found.entries, *found.exceptions, ""]
        weights = [*found.entries.values(), *[0.0] * len(found.exceptions), found.limit]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(weights, pa.float64())], names=["term", "weight"])

    rows = labelled_sample(docs, labels, target, most_per_class).repartition(1).mapInArrow(learn, "term string, weight double").collect()
    entries = {r["term"]: r["weight"] for r in rows if r["term"] and r["weight"]}
    limit = next((r["weight"] for r in rows if not r["term"]), 1.0)
    return Lexicon(entries, tuple(r["term"] for r in rows if r["term"] and not r["weight"]), limit)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, held_out and score (0 to 1; toxic from 0.7) of every whole text.

    Null and empty texts, and texts without letters, score 0. Repeated rows
    are scored alike, other columns are ignored, and an empty table gives no
    rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    half = lexicon.limit * (1 - TOXIC_FROM) / TOXIC_FROM  # the density that scores a half

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            found = np.array([density(t.as_py() or "", automaton) for t in batch.column("text")], dtype=float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found / (found + half))], names=["doc_id", "held_out", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double")
