"""Toxicity scores that see through disguised words.

A disguised word is a clean word that went through a noisy channel: letters
were swapped for look-alike signs, repeated, or set apart. For each suspicious
word the decoder builds the lattice of its possible readings and finds the
likeliest one under a character language model (Viterbi). The language model
counts the characters of all documents. Terms learnt from labelled documents
then score the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import checkpoint_root

# The letters that each look-alike sign can stand for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}
SEPARATORS = ".-_*~/"
EDGE = ".,;:!?\"'()[]«»¿¡…“”"
RAREST_TRIGRAM = 1 / 200_000
TRAINING_ROWS = 20_000
PREFIXES = (4, 5, 6)

# What hints at a disguise: a look-alike next to a letter, signs between letters or between
# single characters, a letter twice in a row, or single characters set apart by spaces.
_letter, _sign = r"[^\W\d_]", r"[.\-_*~/]"
_swapped = re.compile(rf"{_letter}[01345789@$|!+€]|[01345789@$|!+€]{_letter}")
_cut_up = re.compile(
    rf"{_letter}{_sign}+{_letter}|{_letter}{_sign}\w{_sign}\w|\w{_sign}{_letter}{_sign}\w|\w{_sign}\w{_sign}{_letter}|\w(?:{_sign}\w){{3,}}"
)
_repeated = re.compile(rf"({_letter})\1")
_spaced = re.compile(r"(?:^|(?<=\s))\S(?: \S){2,}(?!\S)")
_look_alike = re.compile(f"[{re.escape(''.join(LOOK_ALIKES))}]")
_apart = re.compile(rf"[\s{re.escape(SEPARATORS)}]")
_run = re.compile(r"(.)\1+", re.DOTALL)


def suspicious_words(text: str, words: set[str]) -> set[str]:
    """The words of a text (given in lower case, too) that may be disguised."""
    found = {w for w in words if _repeated.search(w) or not w.isalpha() and (_swapped.search(w.rstrip(EDGE)) or _cut_up.search(w))}
    for run in _spaced.findall(text):  # a word of one letter may stand next to the spaced one
        # Three single digits are numbers.
        found |= {r for r in (run, run[2:], run[:-2]) if len(r) > 5 or len(r) == 5 and any(c.isalpha() for c in r)}
    return found


def joined(word: str) -> str:
    """A word in lower case without separators and the punctuation around it."""
    return _apart.sub("", word.lower().strip(EDGE.replace("!", "")))


def skeleton(word: str) -> str:
    """A joined word with each run of equal characters as one: the same for all spellings that only repeat letters."""
    return _run.sub(r"\1", joined(word))


class Skeletons:
    """Tells quickly whether a word can be read as one of the terms, so that few words are decoded."""

    def __init__(self, terms: Iterable[str]):
        terms = list(terms)
        self.whole = {skeleton(t) for t in terms if not t.endswith("*")}
        self.starts = {skeleton(t[:-1]) for t in terms if t.endswith("*")}
        self.lengths = sorted({len(s) for s in self.starts})

    def fit(self, word: str) -> bool:
        plain = skeleton(word)
        return plain in self.whole or any(plain[:k] in self.starts for k in self.lengths)


class Letters:
    """Character trigram model over words, from counts of trigrams."""

    def __init__(self, counts: dict[str, int]):
        self.counts, self.pairs = counts, Counter()
        for three, n in counts.items():
            self.pairs[three[:2]] += n
        self.symbols = len({c for three in counts for c in three}) + 1

    def cost(self, before: str, letter: str) -> float:
        """Minus the log probability of ``letter`` after the two characters ``before``."""
        return -math.log((self.counts.get(before + letter, 0) + 0.1) / (self.pairs.get(before, 0) + 0.1 * self.symbols))


@lru_cache(maxsize=4)
def beginnings(known: frozenset[str]) -> frozenset[str]:
    return frozenset(w[:k] for w in known for k in range(len(w) + 1))


def restore(word: str, letters: Letters, known: frozenset[str] = frozenset()) -> str:
    """The likeliest clean reading of a disguised word, in lower case.

    The lattice has a column per run of equal characters; a run is read as one or
    two letters. Where ``known`` words can be read, the best of them is taken.
    """
    plain, starts = joined(word), beginnings(known)
    # A state is the last two letters and, while it can still become a known word, the whole reading.
    # It holds the cost of its cheapest path and that path's letters as a chain, so time is linear in the length.
    paths: dict[tuple[str, str | None], tuple[float, tuple | None]] = {("  ", ""): (0.0, None)}
    for run in re.finditer(r"(.)\1*", plain, re.DOTALL):
        sign, repeated = run[1], len(run[0]) > 1
        reached: dict[tuple[str, str | None], tuple[float, tuple | None]] = {}
        for (before, spelled), (cost, chain) in paths.items():
            for letter in LOOK_ALIKES.get(sign, sign):
                for read in (letter, letter * 2) if repeated else (letter,):
                    total, last = cost, before
                    for c in read:
                        total, last = total + letters.cost(last, c), last[1:] + c
                    longer = None if spelled is None or spelled + read not in starts else spelled + read
                    if (last, longer) not in reached or total < reached[last, longer][0]:
                        reached[last, longer] = (total, (chain, read))
            if sign == "!" and chain and ((before, spelled) not in reached or cost + 1 < reached[before, spelled][0]):
                reached[before, spelled] = (cost + 1, chain)  # it may also end a sentence
        paths = reached
    ends = ((spelled not in known, cost + letters.cost(before, " "), chain) for (before, spelled), (cost, chain) in paths.items())
    chain, reads = min(ends, key=lambda end: end[:2])[2], []
    while chain:
        chain, read = chain
        reads.append(read)
    return "".join(reversed(reads))


def plain_words(text: str) -> set[str]:
    return {w.strip(EDGE) for w in set(text.lower().split())}


def terms_of(words: Iterable[str]) -> set[str]:
    """What is scored: whole words, and the beginnings of longer ones (marked by a trailing ``*``)."""
    found = set()
    for w in words:
        found.add(w)
        for k in PREFIXES:
            if len(w) > k:
                found.add(w[:k] + "*")
    return found


def count_letters(docs: DataFrame) -> dict[str, int]:
    """Trigram counts over the words of all documents. A word's edges count as spaces.

    A trigram rarer than ``RAREST_TRIGRAM`` of all counts as unseen, in a corpus of any
    size; so no more than the inverse of that share reach the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update((text or "").lower().split())
            if len(seen) > 500_000:
                yield trigrams(seen)
                seen.clear()
        yield trigrams(seen)

    checkpoint_root(docs.sparkSession)
    counts = docs.select("text").mapInArrow(run, "three string, n bigint").groupBy("three").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return {r["three"]: r["n"] for r in counts.where(F.col("n") >= total * RAREST_TRIGRAM).collect()}


def trigrams(words: Counter[str]) -> pa.RecordBatch:
    counts: Counter[str] = Counter()
    for word, n in words.items():
        word = word.strip(EDGE)
        if word.isalpha():
            spaced = f"  {word} "
            for i in range(len(spaced) - 2):
                counts[spaced[i : i + 3]] += n
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["three", "n"])


def sample_labels(labels: DataFrame, most: int) -> tuple[DataFrame, dict[int, float]]:
    """Usable labels, at most about ``most`` toxic and as many clean ones, and the share taken of either kind."""
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = {0: 1.0, 1: 1.0} | {r["toxic"]: min(1.0, most / r["count"]) for r in usable.groupBy("toxic").count().collect()}
    least = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * 1_000_000
    return usable.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < least), share


def learn_terms(docs: DataFrame, labels: DataFrame, least_docs: int = 5, false_share: float = 0.05, training_rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Terms that mark toxic documents, with the probability that a document with the term is toxic.

    A term must occur in ``least_docs`` toxic documents, however many there are, so
    that words of a rarer language are learnt too. Most documents with it must be
    toxic, and more of them than chance explains: of all terms kept, about
    ``false_share`` may be there by chance (Benjamini and Hochberg's rule). Copies
    of a text count once. Ordinary words that could be taken for a disguised term
    are added with a probability of 0.

    Of more than ``training_rows`` toxic labels a random sample of about that size
    is used, and the same holds for clean ones. The sample is small enough to send
    to every task, so no text is shuffled, and it bounds the number of terms.
    """
    usable, share = sample_labels(labels, training_rows)
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("copy")).join(F.broadcast(usable), "doc_id")
    usable = texts.groupBy("copy", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic").distinct().checkpoint()
    sizes = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if not sizes[0] or not sizes[1]:
        return {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                for term in terms_of(plain_words(text or "")):
                    seen[term][toxic] += 1
            if len(seen) > 500_000:
                yield term_counts(seen)
                seen.clear()
        yield term_counts(seen)

    counts = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select("text", "toxic").mapInArrow(run, "term string, clean bigint, toxic bigint")
    clean, toxic, both = F.col("clean"), F.col("toxic"), F.col("clean") + F.col("toxic")
    expected = sizes[1] / (sizes[0] + sizes[1])
    # Chernoff's bound on the chance of so many toxic documents among those with the term.
    surprise = toxic * F.log(toxic / both / expected) + F.when(clean > 0, clean * F.log(clean / both / (1 - expected))).otherwise(0.0)
    weight = share[1] / share[0]  # how many clean documents each clean one in the sample stands for
    terms = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    marks = (
        terms.where((toxic >= least_docs) & (toxic > 30 * weight * clean) & (toxic / both > expected))
        .withColumn("chance", F.exp(-surprise))
        .checkpoint()
    )
    tested, found, limit = terms.where(both >= least_docs).count(), 0, -1.0
    for r in marks.groupBy("chance").count().orderBy("chance").collect():
        found += r["count"]
        if r["chance"] * tested <= false_share * found:
            limit = r["chance"]
    kept = {r["term"]: (r["toxic"] + 0.1) / (r["toxic"] + weight * r["clean"] + 0.5) for r in marks.where(F.col("chance") <= limit).collect()}
    ordinary = terms.where((clean > 0) & (weight * clean >= toxic) & ~F.col("term").endswith("*"))
    return dict.fromkeys(mistakable(ordinary, kept), 0.0) | kept


def mistakable(words: DataFrame, terms: Iterable[str]) -> list[str]:
    """Which of the words (``term``) look like disguised forms of ``terms``."""
    skeletons = Skeletons(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for w in suspicious_words("", set(batch.column("term").to_pylist())) if skeletons.fit(w)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["term"])

    return [r["term"] for r in words.select("term").mapInArrow(run, "term string").collect()]


def term_counts(seen: dict[str, list[int]]) -> pa.RecordBatch:
    columns = zip(*((term, clean, toxic) for term, (clean, toxic) in seen.items())) if seen else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["term", "clean", "toxic"])


class Scorer:
    """Scores texts by the terms in them, as they stand and as restored."""

    def __init__(self, terms: dict[str, float], trigram_counts: dict[str, int], base: float):
        self.terms, self.letters, self.base = terms, Letters(trigram_counts), base
        self.whole = frozenset(t for t in terms if not t.endswith("*"))
        self.starts = {t[:-1]: p for t, p in terms.items() if t.endswith("*")}
        self.skeletons = Skeletons(t for t, p in terms.items() if p)
        self.first = {t[: min(PREFIXES)] for t in self.starts}
        self.restored = lru_cache(maxsize=200_000)(lambda word: restore(word, self.letters, self.whole))

    def hides_term(self, word: str) -> bool:
        """Whether a suspicious word can be read as a term and is not a known word as it stands."""
        return word.strip(EDGE) not in self.whole and (bool(_look_alike.search(word)) or self.skeletons.fit(word))

    def words(self, text: str) -> set[str]:
        """The words of a text as they stand, without punctuation, and as restored."""
        text = text.lower()
        found = set(text.split())
        bare = {w.strip(EDGE) for w in found if not w.isalpha()}
        return found | bare | {self.restored(w) for w in suspicious_words(text, found) if self.hides_term(w)}

    def score(self, text: str) -> float:
        words = self.words(text)
        clean = 1.0
        for term in words & self.whole:
            clean *= 1 - self.terms[term]
        starts = {w[:k] for w in words if w[: min(PREFIXES)] in self.first for k in PREFIXES if len(w) > k}
        for start in starts & self.starts.keys():
            clean *= 1 - self.starts[start]
        return 1 - clean * (1 - self.base)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Only ``text`` is scored: a
    text without any known term, an empty or a null one gets a small base score.
    Without toxic labels all documents get it.
    """
    terms, counts = learn_terms(docs, labels), count_letters(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(terms, counts, base=0.01)
        for batch in batches:
            scores = [scorer.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
