"""Language identification: known words first, character n-grams for the others.

The model is fitted on labelled rows: the words of each language with their log
frequencies, and the log frequencies of character n-grams inside those words.  A known word
adds its log frequency in each language.  An unseen word is read from left to right; at each
place the longest known n-gram scores, falling back to shorter ones.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import in_sample, stored

#: Letters in a row.
WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4
UNKNOWN = "und"


class Frequencies:
    """How often texts were seen in each language, stored for the languages in which they occur.

    ``base`` is the log frequency of an unseen text in each language; an entry adds ``gain`` to it.
    """

    def __init__(self, entries: list[tuple[str, int, int]], languages: int):
        """``entries``: text, number of the language, count; each pair once."""
        entries = sorted(entries)
        self.rows: dict[str, int] = {}
        starts = []
        for at, (text, _, _) in enumerate(entries):
            if text not in self.rows:
                self.rows[text] = len(starts)
                starts.append(at)
        self.starts = np.array([*starts, len(entries)])
        self.languages = np.array([k for _, k, _ in entries], int)
        counts = np.array([n for _, _, n in entries], float)
        self.gain = np.log1p(2 * counts)
        self.base = -np.log(2 * np.bincount(self.languages, counts, languages) + max(1, len(starts)))

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the log frequencies of the rows in each language."""
        starts, sizes = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        entries = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return len(rows) * self.base + np.bincount(self.languages[entries], self.gain[entries], len(self.base))


class Model:
    """Log frequencies by language, up to a constant; ``predict`` reads whole texts."""

    def __init__(self, languages: list[str], words: list[tuple[str, int, int]], grams: list[tuple[str, int, int]],
                 cached_scores: int = 1_000_000):
        """``words`` and ``grams`` are entries of :class:`Frequencies`; the last scores of unseen words are kept."""
        self.languages, self.cached_words = languages, max(1000, cached_scores // max(1, len(languages)))
        self.words = Frequencies(words, len(languages))
        self.grams = {size: Frequencies([e for e in grams if len(e[0]) == size], len(languages)) for size in range(1, LONGEST + 1)}
        self._start()

    def _start(self) -> None:
        # unseen words are numbered -1, -2, ...
        self.rows, self.known_unseen = dict(self.words.rows), 0
        self.unseen = np.zeros((2 * self.cached_words, len(self.languages)))

    def score_unseen(self, word: str) -> np.ndarray:
        """Mean score of the longest known n-gram at each place of the word."""
        padded, total = f" {word} ", np.zeros(len(self.languages))
        found: dict[int, list[int]] = {}
        for i in range(len(padded) - 1):
            for size in range(min(LONGEST, len(padded) - i), 0, -1):
                row = self.grams[size].rows.get(padded[i:i + size])
                if row is not None:
                    found.setdefault(size, []).append(row)
                    break
        for size, rows in found.items():
            total += self.grams[size].total(np.array(rows))
        return total / (len(padded) - 1)

    def _learn(self, words: list[str]) -> None:
        if self.known_unseen + len(words) > len(self.unseen):
            self._start()
        for word in words:
            if word not in self.rows:
                self.unseen[self.known_unseen] = self.score_unseen(word)
                self.known_unseen += 1
                self.rows[word] = -self.known_unseen

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the belief; ``und`` without any letter."""
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), self.cached_words):
            part = words[at:at + self.cached_words]
            self._learn(part)
            rows = np.array([self.rows[w] for w in part])
            total += self.words.total(rows[rows >= 0]) + self.unseen[-1 - rows[rows < 0]].sum(0)
        best = int(total.argmax())
        # words of one text are not independent: their evidence grows with the root of their number
        belief = np.exp((total - total[best]) / math.sqrt(len(words)))
        return self.languages[best], float(belief[best] / belief.sum())


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", most_rows: int = 10_000) -> Model:
    """Fit on labelled rows; rows whose text or language is NULL teach nothing.

    ``most_rows`` bounds the sample about evenly over all rows (by a hash of the text).  All its words count,
    each in the languages in which it occurs, so the model grows with the words and not with the languages.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = rows.select(F.col(text).alias("body"), F.col(language).alias("language"))
    rows = rows.where(in_sample("body", most_rows, rows.select("language").count()))
    found = F.regexp_extract_all(F.lower("body"), F.lit(r"\p{L}+"), F.lit(0))
    words = stored(rows.select("language", F.explode(found).alias("part")).groupBy("language", "part").agg(F.count("*").alias("n")), "words")
    padded, size = F.concat(F.lit(" "), "part", F.lit(" ")), F.col("size")
    grams = (words.select("language", "n", padded.alias("padded"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size"))
             .where(F.length("padded") >= size)
             .select("language", "n", "size", "padded", F.explode(F.sequence(F.lit(1), F.length("padded") - size + 1)).alias("at"))
             .groupBy("language", F.substring("padded", F.col("at"), size).alias("part")).agg(F.sum("n").alias("n")))
    names = sorted(r["language"] for r in words.select("language").distinct().collect())
    number = {name: k for k, name in enumerate(names)}
    words, grams = ([(r["part"], number[r["language"]], r["n"]) for r in part.select("part", "language", "n").toLocalIterator()]
                    for part in (words, grams))
    return Model(names, words, grams)


def identify(text: Column, model: Model) -> Column:
    """``struct<language, score>`` for the whole text; NULL and texts without a letter are ``und`` with score 0."""
    @F.arrow_udf("struct<language:string,score:double>")
    def found(texts: pa.Array) -> pa.Array:
        best = [model.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([b[0] for b in best], pa.string()),
                                           pa.array([b[1] for b in best], pa.float64())], ["language", "score"])
    return found(text)
