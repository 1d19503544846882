"""Licence notices in documents, found with a suffix automaton of licence wordings.

One automaton holds every run of words of all templates. A document is streamed
through it; after each word it knows the longest run ending there that occurs
in some template (the matching statistics). Long runs are chained, in order,
into the part of a template that the document covers; a template covered by
half or more gives its label. The names by which licences are usually cited are
templates too, and each place where one stands is counted.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from facetflow.llm.bytetext import WORDLIKE, Texts, add_columns

#: Names under which licences are cited, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wordings of common licence notices, by label.
NOTICES = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions""",
    "apache-notice": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed
        under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/""",
    "public-domain": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software""",
}

#: Words of the shortest run that counts towards a notice, and the share of a notice that gives its label.
LONG_RUN, COVERED = 6, 0.5


class SuffixAutomaton:
    """All runs of words of several templates; each state knows one place in each template it occurs in."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> words up to the end of the run
        for k, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(k, at)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for k, at in self.ends[state].items():
                up = self.ends[self.link[state]]
                up[k] = min(at, up.get(k, at))

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run `state` + `word`, with no longer run in it."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> list[tuple[int, int]]:
        """After each word, the state and length of the longest run of the templates that ends there."""
        out, state, length = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append((state, length))
        return out


class Templates:
    """The automaton of all phrases and notices, with what finds candidates for it quickly."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]) -> None:
        texts = Texts.of(pa.array([*phrases, *notices.values()], pa.string())).lower()
        starts, ends, bounds = texts.words(WORDLIKE)
        hashes = texts.hashes(starts, ends)
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        self.words = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.labels, self.n_phrases = [*phrases.values(), *notices], len(phrases)
        self.automaton = SuffixAutomaton(self.words)
        pairs = [(w[i] * len(self.vocabulary) + w[i + 1], i == 0 and k < len(phrases)) for k, w in enumerate(self.words) for i in range(len(w) - 1)]
        self.pairs = np.array(sorted({p for p, _ in pairs}))
        self.opening = np.isin(self.pairs, [p for p, first in pairs if first])

    def runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
        """Template ids of all words, the words before each text, and the stretches worth streaming.

        Every run of two words or more that occurs in a template lies in a
        stretch of known word pairs. Stretches too short for a long run are left
        out unless they hold the first two words of a phrase.
        """
        starts, ends, bounds = texts.words(WORDLIKE)
        hashes = texts.hashes(starts, ends)
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[ids] == hashes, ids, -1)
        code = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.vocabulary) + ids[1:], -1)
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        known = self.pairs[at] == code
        inner = bounds[(bounds > 0) & (bounds < len(ids))] - 1
        known[inner] = False  # a pair across two texts
        opening = np.concatenate([[0], np.cumsum(known & self.opening[at])])
        edges = np.diff(np.concatenate([[0], known.view(np.int8), [0]]))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        kept = (last - first >= LONG_RUN - 1) | (opening[last] > opening[first])
        return ids, bounds, list(zip(first[kept].tolist(), (last[kept] + 1).tolist(), strict=True))


@lru_cache(maxsize=1)
def templates(notices: tuple[tuple[str, str], ...]) -> Templates:
    """The known names with these notices; built once in each Python worker."""
    return Templates(PHRASES, dict(notices))


def _scan(batch_texts: Texts, known: Templates) -> list[dict]:
    """For each text: places of phrases as (start, template), and chains of runs for each template.

    The chains map the words of the template that one has passed to the most
    words that such a chain covers. A run goes on from the best chain, so a
    fragment quoted earlier doesn't stand in the way of the whole notice.
    """
    ids, bounds, runs = known.runs(batch_texts)
    found: list[dict] = [{"n_words": int(n), "places": [], "chains": {}} for n in np.diff(bounds)]
    for first, last in runs:
        doc = int(np.searchsorted(bounds, first, side="right")) - 1
        out, matches = found[doc], known.automaton.statistics(ids[first:last].tolist())
        for i, (state, length) in enumerate(matches):
            for k in range(known.n_phrases):
                # The phrase ends here if the longest run is as long as it and the words agree.
                n = len(known.words[k])
                if length >= n and ids[first + i] == known.words[k][-1] and ids[first + i + 1 - n : first + i + 1].tolist() == known.words[k]:
                    out["places"].append((first + i + 1 - n - int(bounds[doc]), k))
            if length >= LONG_RUN and (i + 1 == len(matches) or matches[i + 1][1] != length + 1):
                for k, end in known.automaton.ends[state].items():
                    chains = out["chains"].setdefault(k, {0: 0})
                    most = max(total + min(length, end - done) for done, total in chains.items() if done < end)
                    chains[end] = max(most, chains.get(end, 0))
    return found


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """`docs` with the licences that each whole text names or quotes.

    Adds `n_words`, `n_base` (places of licence names), `first_word` and
    `last_word` (smallest and largest start of one, null without any),
    `base_labels` (from names), `labels` (from names and covered notices; both
    sorted and comma-joined, empty without any) and `score`: the largest covered
    share of a name or notice. A null text is an empty one.

    `notices` are further wordings by label, such as whole licence texts; one
    with the label of a known notice replaces it. A notice of fewer than
    `LONG_RUN` words can't be found, so it is refused. Every worker holds the
    automaton of all notices.
    """
    wordings = NOTICES | (notices or {})
    for name, wording in wordings.items():
        if len(Texts.of(pa.array([wording], pa.string())).words(WORDLIKE)[0]) < LONG_RUN:
            raise ValueError(f"the notice {name!r} has fewer than {LONG_RUN} words")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(wordings.items()))

    def label(batch: pa.RecordBatch) -> list[pa.Array]:
        known, rows = templates(shared.value), []
        for x in _scan(Texts.of(batch.column(text)).lower(), known):
            starts = [at for at, _ in x["places"]]
            shares = {known.labels[k]: max(chains.values()) / len(known.words[k]) for k, chains in x["chains"].items() if k >= known.n_phrases}
            base = {known.labels[k] for _, k in x["places"]}
            named = base | {name for name, share in shares.items() if share >= COVERED}
            score = 1.0 if base else max(shares.values(), default=0.0)
            rows.append((x["n_words"], len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(named)), score))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

    added = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return add_columns(docs, text, added, label, keep)


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
