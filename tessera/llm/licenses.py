"""Licence scan with a positional index of rare words.

The index holds, for every licence template, its rarest words (those in the fewest templates)
with their positions.  A file's words are looked up in it; each hit says where the template
would begin.  Where enough rare words of one template agree on the beginning, give or take a
few inserted or missing words, the template's mandatory phrases are checked around that place.
Short notices such as "under the mit license" are templates that are one mandatory phrase.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrase and label of the short notices; every place counts.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label: opening words of the licence or of its notice, and phrases that must be present.
TEMPLATES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies",
            ["permission is hereby granted free of charge", "without restriction"]),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
            ["with or without fee is hereby granted"]),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met redistributions of source code must retain the above copyright "
            "notice this list of conditions and the following disclaimer",
            ["redistribution and use in source and binary forms"]),
    "apache-2": ("licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license you may obtain a copy of the license at",
                 ["apache license", "except in compliance with the license"]),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation either version",
            ["gnu general public license"]),
    "lgpl": ("this library is free software you can redistribute it and or modify it under the terms of the gnu "
             "lesser general public license as published by the free software foundation either version",
             ["gnu lesser general public license"]),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the "
              "mpl was not distributed with this file you can obtain one at", ["mozilla public license"]),
    "unlicense": ("this is free and unencumbered software released into the public domain anyone is free to copy "
                  "modify publish use compile sell or distribute this software either in source code form or as a "
                  "compiled binary", ["released into the public domain"]),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license to view a copy of "
              "this license visit", ["creative commons attribution", "international license"]),
}
RARE_WORDS = 12
#: Share of a template's rare words that must agree on where it begins.
AGREEMENT = 0.6
#: ASCII upper case becomes lower case, other ASCII that is not a letter or digit separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
RESULT = "struct<n_words:long,places:array<struct<label:string,word:long>>,templates:array<struct<label:string,word:long,share:double>>>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Index:
    """Postings of the rare words of ``templates`` and of the rarest word of each notice."""

    def __init__(self, notices: dict[str, str], templates: dict[str, tuple[str, list[str]]]):
        self.texts = {k: words_of(t) for k, (t, _) in templates.items()}
        self.phrases = {k: [words_of(p) for p in phrases] for k, (_, phrases) in templates.items()}
        seen_in = Counter(w for words in self.texts.values() for w in set(words))
        self.rare = {}
        self.postings: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        for label, words in self.texts.items():
            self.rare[label] = sorted(set(words), key=lambda w: (-math.log(len(templates) / seen_in[w]), words.index(w)))[:RARE_WORDS]
            for at, word in enumerate(words):
                if word in self.rare[label]:
                    self.postings[word].append((label, at))
        self.notices: dict[bytes, list[tuple[str, int, list[bytes]]]] = defaultdict(list)
        for phrase, label in notices.items():
            words = words_of(phrase)
            rarest = min(range(len(words)), key=lambda i: (seen_in[words[i]], -i))
            self.notices[words[rarest]].append((label, rarest, words))
        self.known = self.postings.keys() | self.notices.keys()

    def scan(self, text: str) -> dict:
        words = words_of(text)
        hits = [(i, w) for i, w in enumerate(words) if w in self.known]
        places, begins = [], defaultdict(list)
        for i, word in hits:
            for label, at, phrase in self.notices.get(word, ()):
                if i >= at and words[i - at:i - at + len(phrase)] == phrase:
                    places.append((i - at, label))
            for label, at in self.postings.get(word, ()):
                begins[label].append((i - at, word))
        return {"n_words": len(words), "places": [{"label": b, "word": a} for a, b in sorted(places)],
                "templates": [x for label, found in begins.items() if (x := self._placed(label, found, words))]}

    def _placed(self, label: str, begins: list[tuple[int, bytes]], words: list[bytes]) -> dict | None:
        """The place where most rare words agree, if they are enough and the phrases are there."""
        rare, slack = len(self.rare[label]), 3 + len(self.texts[label]) // 10
        if len({w for _, w in begins}) < AGREEMENT * rare:
            return None
        begins.sort()
        inside, low, best = Counter(), 0, (0.0, 0)
        for begin, word in begins:
            inside[word] += 1
            while begins[low][0] < begin - slack:
                gone = begins[low][1]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                low += 1
            share = len(inside) / rare
            if share > best[0] and share >= AGREEMENT and self._has_phrases(label, words, begins[low][0], slack):
                best = share, max(0, begins[low][0])
        return {"label": label, "word": best[1], "share": best[0]} if best[0] else None

    def _has_phrases(self, label: str, words: list[bytes], begin: int, slack: int) -> bool:
        part = b" ".join([b"", *words[max(0, begin - slack):begin + len(self.texts[label]) + 2 * slack], b""])
        return all(b" ".join([b"", *p, b""]) in part for p in self.phrases[label])


def scan(text: Column, notices: dict = NOTICES, templates: dict = TEMPLATES) -> Column:
    """Words, places of the notices and templates found in the whole text; NULL counts as empty."""
    index = Index(notices, templates)

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()),
                          ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                          ("templates", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()),
                                                            ("share", pa.float64())])))])
        return pa.array([index.scan(t or "") for t in texts.to_pylist()], kind)
    return found(text)
