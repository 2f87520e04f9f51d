"""Byte-pair encoding and decoding by per-prefix dynamic programming.

The usual encoder merges pairs again and again.  This one reads a word once.  For every prefix
it stores the last token of the prefix's encoding, which is unique: of all tokens that end
there (a suffix automaton over the vocabulary lists them), it is the one that is compatible
with the stored last token of the prefix before it.  Two tokens are compatible if merging the
bytes of both gives back the same two tokens.  Following the stored tokens from the end of the
word back to its start gives the exact ids.

The vocabulary is read once, where the job is defined, and travels with the functions, so
executors need no access to the file.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words kept with their ids in each of two generations; a bound on memory, not on results.
CACHED_WORDS = 250_000
#: Pairs of tokens whose compatibility is remembered.
CACHED_PAIRS = 300_000
#: Stands for the last token of the empty prefix.
NOTHING = 2 ** 20 - 1
#: Characters that the faster of the two word patterns does not know.
HIGH = re.compile("[\U00010000-\U0010ffff]")
SPACES = "\t-\r \x85\xa0  -     　"


def _characters(category: str, last: int) -> str:
    """The characters up to ``last`` of a Unicode category (``L``: letters, ``N``: numbers) as ranges for a character class."""
    ranges, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == category
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(ranges)


@cache
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Splits text into the pieces that are encoded on their own, as byte-level vocabularies expect.

    The pattern suits texts whose characters go up to ``last``.  One for the first 65,536 characters
    is three times as fast, as ``re`` looks these up in a table and tries all other ranges in turn.
    """
    letters, numbers = _characters("L", last), _characters("N", last)
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
                      f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Coder:
    """Encodes and decodes with the byte-level vocabulary in ``spec``, the text of a tokenizer's JSON file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        to_byte = byte_characters()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        self.tokens = {i: as_bytes(t) for t, i in spec["model"]["vocab"].items()}
        self.ids = {t: i for i, t in self.tokens.items()}
        self.lengths = {i: len(t) for i, t in self.tokens.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(self.ids[as_bytes(a)], self.ids[as_bytes(b)]): (rank, self.ids[as_bytes(a + b)])
                      for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.endings = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.endings.add_word(token.decode("latin-1"), (i, len(token) - 1))
        self.endings.make_automaton()
        self.shown = self.tokens | {i: t.encode() for t, i in self.special.items()}
        # how each token was made: the rank of its merge (-1: a single byte) and the two merged tokens
        self.made = {new: (rank, *pair) for pair, (rank, new) in reversed(self.ranks.items())}
        self.made |= {i: (-1, i, i) for i, t in self.tokens.items() if len(t) == 1}
        self.alone: dict[int, bool] = {}
        self.pairs: dict[int, bool] = {}
        self.words = _Words(self)

    def merged(self, data: bytes) -> list[int]:
        """Ids by repeated merging of the pair of lowest rank: the definition of the encoding."""
        parts = [self.ids[data[i:i + 1]] for i in range(len(data))]
        while len(parts) > 1:
            found = [(self.ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
            if not found:
                break
            (_, new), at = min(found, key=lambda x: (x[0][0], x[1]))
            parts[at:at + 2] = [new]
        return parts

    def starts(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        known = self.alone.get(token)
        if known is None:
            known = self.alone[token] = self.merged(self.tokens[token]) == [token]
        return known

    def compatible(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens are encoded as just these two.

        Their merges are undone from the last to the first.  Each time, the pieces that then meet
        at the border must have no merge of their own that would have come earlier.
        """
        ranks, made, latest = self.ranks, self.made, len(self.ranks)
        while True:
            across = ranks.get((left, right))
            if across is not None and across[0] < latest:
                return False
            left_rank, _, left_end = made[left]
            right_rank, right_start, _ = made[right]
            if left_rank > right_rank:
                left, latest = left_end, left_rank
            elif right_rank >= 0:  # equal merges are done from left to right, so one across the border precedes
                right, latest = right_start, right_rank + 1
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        data = word.encode()
        last, done = [NOTHING], -1  # for every prefix: its last token
        pairs, known = self.pairs, self.pairs.get
        if len(pairs) > CACHED_PAIRS:
            pairs.clear()
        for end, (token, back) in self.endings.iter(data.decode("latin-1")):
            if end == done:
                continue
            before = last[end - back]
            pair = before << 20 | token
            fits = known(pair)
            if fits is None:
                fits = pairs[pair] = self.starts(token) if before == NOTHING else self.compatible(before, token)
            if fits:
                last.append(token)
                done = end
        ids, at, lengths = [], len(data), self.lengths
        while at:
            ids.append(last[at])
            at -= lengths[last[at]]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers, one after another."""
        found, at = [], 0
        words = word_pattern(sys.maxunicode if HIGH.search(text) else 0xFFFF)
        for special in self.special_pattern.finditer(text):
            found += map(self.words.__getitem__, words.findall(text, at, special.start()))
            found.append(np.int32(self.special[special[0]]).tobytes())
            at = special.end()
        found += map(self.words.__getitem__, words.findall(text, at))
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.shown.__getitem__, ids)).decode("utf-8", "replace")


class _Words(dict):
    """Encoded words.  When full, the words used since the last time stay for one more round."""

    def __init__(self, coder: Coder):
        self.coder, self.older = coder, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = array("i", self.coder.encode_word(word)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found


@cache
def _coder(spec: str) -> Coder:
    return Coder(spec)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer's JSON file with a byte-level vocabulary."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(text: Column, vocabulary: str) -> Column:
    """``array<int>`` of token ids for the whole text; NULL for NULL, nothing for an empty text."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        found, ends = bytearray(), [0]
        for t in texts:
            found += coder.encode(t.as_py() or "")
            ends.append(len(found) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, "i4")))
    return F.when(text.isNotNull(), ids(text))


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of token ids, special tokens included; NULL for NULL."""
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        return pa.array([coder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.string())
    return text(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """``struct<ids, decoded>``: both directions in one pass through the Python workers; NULL counts as empty."""
    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        coder, found, ends, decoded = _coder(vocabulary), bytearray(), [0], []
        for t in texts:
            ids = coder.encode(t.as_py() or "")
            found += ids
            ends.append(len(found) // 4)
            decoded.append(coder.decode(np.frombuffer(ids, "i4").tolist()))
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, "i4")))
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["ids", "decoded"])
    return both(text)
