"""License scans: wording templates compiled into automata over words.

A template is mandatory wording with marked regions. ``[some words]`` is optional and
``<n>`` stands for up to n words of any kind (a name, a year). Its automaton accepts a run of
words if and only if the mandatory words all stand there, in order, with nothing between them
but what the regions allow.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.words import alnum_words, utf8

#: Short statements: label, wording.
STATEMENTS = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
_GNU = "under the [terms of the] gnu {} general public license [as published by the free software foundation] [either] version {}"
#: Statements of the GNU licenses, opening sentences of license texts, and notices as published,
#: with their variable parts.
TEXTS = [
    ("gpl-2", _GNU.format("", "2")),
    ("gpl-3", _GNU.format("", "3")),
    ("lgpl-2", _GNU.format("library", "2")),
    ("lgpl-2.1", _GNU.format("lesser", "2 1")),
    ("lgpl-3", _GNU.format("lesser", "3")),
    ("agpl-3", _GNU.format("affero", "3")),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software [and associated documentation files] [the software] to deal in the software without restriction"),
    ("bsd-text", "redistribution and use [of this software] in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2-notice", "licensed under the apache license version 2 0 [the license] you may not use this <2> except in compliance with the license"),
    ("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu [lesser] [library] [affero] general public license as published by the free software foundation either version <2> of the license or at your option any later version"),
]
_BSD = (
    "redistribution and use [of this software] in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "<1> redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "<1> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
    "{}this software is provided by <12> as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed "
    "in no event shall <12> be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)
#: Whole license texts: a changed or missing clause leaves just the label of the opening sentence.
WHOLE_TEXTS = [
    ("mit-whole", (
        "permission is hereby granted free of charge to any person obtaining a copy of this software [and associated documentation files] [the software] to deal in the software without restriction "
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
        "<1> the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software "
        "<1> the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement "
        "in no event shall <12> be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"
    )),
    ("bsd-2-whole", _BSD.format("")),
    ("bsd-3-whole", _BSD.format(
        "<1> neither the name of <12> nor the names of <3> contributors may be used to endorse or promote products derived from this software without specific prior written permission "
    )),
]


class TemplateAutomaton:
    """States are places in the template; ``follow`` lists where a state may go unread."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # None reads any word
        jumps: dict[int, set[int]] = {}
        opened = 0
        for part in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
            here = len(self.words)
            if part == "[":
                opened = here
            elif part == "]":
                jumps.setdefault(opened, set()).add(here)
            elif part[0] == "<":
                self.words += [None] * int(part[1:-1])
                for i in range(here, len(self.words)):
                    jumps.setdefault(i, set()).add(len(self.words))
            else:
                self.words.append(part.encode())
        self.end = len(self.words)
        self.follow = [self._reach(i, jumps) for i in range(self.end + 1)]
        self.first = {self.words[i] for i in self.follow[0] if i < self.end}

    @staticmethod
    def _reach(state: int, jumps: dict[int, set[int]]) -> frozenset[int]:
        seen, todo = {state}, [state]
        while todo:
            for nxt in jumps.get(todo.pop(), ()):
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)

    def match(self, words: list[bytes], start: int) -> int:
        """End of the longest accepted run from ``start``, or -1."""
        states, longest = self.follow[0], -1
        for i in range(start, len(words)):
            word = words[i]
            states = {t for s in states if s < self.end and self.words[s] in (word, None) for t in self.follow[s + 1]}
            if not states:
                break
            if self.end in states:
                longest = i + 1
        return longest


def license_matches(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, places, labels, score) per row of ``docs``.

    ``places``: every accepted run as (label, start, end), in words from 0, end exclusive,
    by start, then template. ``labels``: distinct labels, sorted. ``score``: share of the
    text's words that lie inside a run. NULL and wordless texts have none of them and score
    0. Rows are judged one by one, so repeated rows repeat their result; other columns are
    ignored.
    """

    def run(batches):
        machines = [(label, TemplateAutomaton(t)) for label, t in STATEMENTS + TEXTS + WHOLE_TEXTS]
        openers: dict[bytes, list] = {}
        for label, machine in machines:
            for word in machine.first:
                openers.setdefault(word, []).append((label, machine))
        for batch in batches:
            sizes, places, scores = [], [], []
            for text in batch.column("text").to_pylist():
                words, found, covered, upto = alnum_words(text or b""), [], 0, 0
                for i in [i for i, w in enumerate(words) if w in openers]:
                    for label, machine in openers[words[i]]:
                        end = machine.match(words, i)
                        if end > 0:
                            found.append({"label": label, "start": i, "end": end})
                            covered += max(0, end - max(i, upto))
                            upto = max(upto, end)
                sizes.append(len(words))
                places.append(found)
                scores.append(covered / len(words) if words else 0.0)
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(places, kind), pa.array(scores, pa.float64())],
                ["id", "n_words", "places", "score"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, n_words long, places array<struct<label: string, start: long, end: long>>, score double"
    )
    return found.select(F.col("id").alias(id_column), "n_words", "places", F.array_sort(F.array_distinct("places.label")).alias("labels"), "score")
