"""Licence notices and texts, found with a suffix automaton of their words.

The automaton holds every run of words of every known licence text.  Reading a
document through it gives, at each word, the longest run that ends there and stands
in some licence.  Long runs that follow each other in a document as they do in a
licence are chained, and a licence counts as found if a chain covers most of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices and characteristic passages of common licences.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License "
               "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Shortest run of words that is chained, and most words between two runs of a chain.
LEAST_RUN, MOST_GAP = 3, 8
#: Share of a template that a chain has to cover.
LEAST_COVERED = 0.7

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def split_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


class LicenseAutomaton:
    """A suffix automaton of several word sequences, with their labels."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates=TEMPLATES):
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # per state: template and the place where the run last ended there
        self.templates = [(label, len(split_words(text))) for label, text in templates]
        texts = [split_words(text) for _, text in templates] + [split_words(text) for text in phrases.values()]
        for number, words in enumerate(texts):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, self.codes.setdefault(word, len(self.codes) + 1))
                self.ends[state][number] = place
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            for number, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, place)
        # phrases that end wherever a state's runs end
        self.phrases: list[tuple[tuple[int, str], ...]] = [() for _ in self.next]
        for label, text in phrases.items():
            state, words = 0, split_words(text)
            for word in words:
                state = self.next[state][self.codes[word]]
            self.phrases[state] += ((len(words), label),)
        for state in by_length:
            self.phrases[state] += self.phrases[self.link[state]]

    def _new(self, length: int, of: int | None = None) -> int:
        self.length.append(length)
        self.next.append({} if of is None else dict(self.next[of]))
        self.link.append(0 if of is None else self.link[of])
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, code: int) -> int:
        """The state after ``code`` whose longest run is just one word longer than that of ``state``."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, of=target)
        self.link[target] = copy
        while state != -1 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, code: int) -> int:
        if code in self.next[state]:
            return self._split(state, code)
        new = self._new(self.length[state] + 1)
        while state != -1 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        self.link[new] = 0 if state == -1 else self._split(state, code)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Where phrases start, and the long runs: first word, number of words, state."""
        places, runs = [], []
        follow, link, lengths, phrases = self.next, self.link, self.length, self.phrases
        state = length = 0
        for place, code in enumerate(map(self.codes.get, words)):
            if code in follow[state]:
                state = follow[state][code]
                length += 1
            elif state or code:
                if length >= LEAST_RUN:
                    runs.append((place - length, length, state))
                while state and code not in follow[state]:
                    state = link[state]
                length = lengths[state]
                if code in follow[state]:
                    state = follow[state][code]
                    length += 1
            if phrases[state]:
                places += [(place - size + 1, label) for size, label in phrases[state] if size <= length]
        if length >= LEAST_RUN:
            runs.append((len(words) - length, length, state))
        return places, runs

    def chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Label, first word, last word and covered share of each licence that the runs make up."""
        open_chains: dict[int, list[int]] = {}
        found = []

        def close(number: int) -> None:
            first, last, _, covered = open_chains.pop(number)
            label, size = self.templates[number]
            if covered >= LEAST_COVERED * size:
                found.append((label, first, last, covered / size))

        for start, length, state in runs:
            for number, place in self.ends[state].items():
                if number >= len(self.templates):
                    continue
                end = start + length - 1
                chain = open_chains.get(number)
                if chain and (start - chain[1] > MOST_GAP + 1 or place <= chain[2]):
                    close(number)
                    chain = None
                if chain:
                    covered = min(length, place - chain[2])
                    open_chains[number] = [chain[0], end, place, chain[3] + covered]
                else:
                    open_chains[number] = [start, end, place, length]
        for number in list(open_chains):
            close(number)
        return sorted(found, key=lambda x: (x[1], x[0]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and texts in every document.

    Returns ``doc_id``, ``n_words``, ``phrases`` (``start`` and ``label`` of each place where
    the words of a phrase stand in a row) and ``licenses`` (``label``, ``start``, ``last`` and
    ``covered`` of each licence of which a text has at least 70 %).  Words are counted from
    0.  A null or empty text has none; each row gives a row, repeated ones too.
    """
    automaton = LicenseAutomaton()

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = split_words(text)
                places, runs = automaton.scan(words)
                rows.append((len(words), [dict(zip(("start", "label"), p, strict=True)) for p in places],
                             [dict(zip(("label", "start", "last", "covered"), c, strict=True))
                              for c in automaton.chains(runs)]))
            yield pd.DataFrame(rows, columns=["n_words", "phrases", "licenses"])

    found = F.pandas_udf(scan, "n_words long, phrases array<struct<start:long,label:string>>, "
                               "licenses array<struct<label:string,start:long,last:long,covered:double>>")
    return docs.select("doc_id", found(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
