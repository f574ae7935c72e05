"""Which licence each file of a tree is under: notices in the file, else the nearest licence file above it.

The notices of a file are compared with licence templates by the cosine of sparse
TF-IDF vectors.  Word weights come from all files.  Full licence texts and standard
headers are found as passages anywhere in a file, by the same cosine over pairs of
neighbouring words, whose weights come from the templates.  A licence file speaks for its
directory and those below; files inherit through joins on their directories'
ancestors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintflow.llm.tables import stored
from mintflow.llm.words import slices

#: Short notices by which works name their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "reserved": "All rights reserved",
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: What licences ask to put at the top of each file; their full texts are in ``licence_texts``.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0": GNU_HEADER.format("Affero General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
LICENCE_TEXTS = Path(__file__).parent / "licence_texts"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.\-_][^/]*)?$"
LEAST_COSINE = 0.75

_TERM = re.compile(r"[a-z0-9]+(?:[.\-][a-z0-9]+)*")
_HIDDEN = re.compile(r"(?i)<(?:(script|style)\b|!--)")
_HIDDEN_END = {"script": re.compile(r"(?i)</script\s*>"), "style": re.compile(r"(?i)</style\s*>"), "": re.compile("-->")}
_INLINE = re.compile(r"(?i)</?(?:a|abbr|b|code|em|i|small|span|strong|u)\b[^<>]*>")
_TAG = re.compile(r"<[^<>]+>")
_NOTICE_END = re.compile(r"[\n\r]+|(?<=[.!?])\s+")
_PARAGRAPH_END = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
#: All full texts and headers repeat at least one of these.
_LEGAL = re.compile(r"licen[cs]e|permission|redistribution")
_CC_TITLE = re.compile(r"creative commons attribution((?:-[a-z]+)*) 4\.0 international public license")
_AGPL_TITLE = re.compile(r"gnu affero general public license version 3")


def without_hidden(text: str) -> str:
    """Markup with a line feed for each script, style and comment; one that never ends hides nothing.

    An end that was sought in vain isn't sought again, so the text is read a few times at most.
    """
    kept, done, endless = [], 0, set()
    start = _HIDDEN.search(text)
    while start:
        kind, after = (start[1] or "").lower(), start.end()
        end = None if kind in endless else _HIDDEN_END[kind].search(text, after)
        if end:
            kept += [text[done : start.start()], "\n"]
            done = after = end.end()
        else:
            endless.add(kind)
        start = _HIDDEN.search(text, after)
    return "".join([*kept, text[done:]])


def visible(text: str | None) -> str:
    """A text in lower case; of markup, only what a reader sees."""
    text = text or ""
    if "<" in text:
        text = unescape(_TAG.sub("\n", _INLINE.sub("", without_hidden(text))))
    return text.lower()


def notices(seen: str) -> list[Counter]:
    """The terms of each line or sentence, and of each sentence that wraps over lines."""
    found = [Counter(_TERM.findall(x)) for x in _NOTICE_END.split(seen)]
    for paragraph in _PARAGRAPH_END.split(seen):
        if "\n" in paragraph.strip():
            found += [Counter(_TERM.findall(x)) for x in _SENTENCE_END.split(paragraph) if "\n" in x]
    return found


class Passages:
    """Full licence texts and headers as TF-IDF vectors of word pairs; pairs that none has weigh as the rarest."""

    def __init__(self):
        texts = [(p.stem, p.read_text("utf-8")) for p in sorted(LICENCE_TEXTS.glob("*.txt"))] + list(HEADERS.items())
        counts = [Counter(pairwise(_TERM.findall(text.lower()))) for _, text in texts]
        self.names = [name for name, _ in texts]
        self.other = math.log(1 + len(texts)) + 1
        self.weight = {p: self.other - math.log(1 + n) for p, n in Counter(p for c in counts for p in c).items()}
        self.vectors = [self.vector(c) for c in counts]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for n, vector in enumerate(self.vectors):
            for pair in vector:
                self.holders.setdefault(pair, []).append(n)

    def vector(self, pairs: Counter) -> dict[tuple[str, str], float]:
        own = {p: n * self.weight.get(p, self.other) for p, n in pairs.items()}
        size = math.sqrt(sum(x * x for x in own.values())) or 1.0
        return {p: x / size for p, x in own.items()}

    def best(self, seen: str, least: float) -> tuple[float, str | None]:
        """The largest cosine, from ``least`` on, of any passage with any template, and that licence."""
        if not _LEGAL.search(seen):
            return 0.0, None
        words = _TERM.findall(seen)
        pairs = list(pairwise(words))
        shared = Counter()
        for pair in self.holders.keys() & set(pairs):
            for n in self.holders[pair]:
                shared[n] += self.vectors[n][pair] ** 2
        most: tuple[float, str | None] = (0.0, None)
        for n, share in shared.items():
            if share < least**2 - 1e-9:  # no passage can have a larger cosine than the root of this share
                continue
            # the passage in which pairs of the template outnumber others the most
            vector = self.vectors[n]
            sums = np.cumsum([0] + [1 if p in vector else -1 for p in pairs])
            end = int(np.argmax(sums - np.minimum.accumulate(sums)))
            start = int(np.argmin(sums[: end + 1]))
            own = self.vector(Counter(pairs[start:end]))
            cosine = sum(x * vector[p] for p, x in own.items() if p in vector)
            if cosine >= least and cosine > most[0]:
                most = cosine, self.member(self.names[n], " ".join(words[max(0, start - 20) : end + 1]))
        return most

    @staticmethod
    def member(name: str, passage: str) -> str:
        """The licence itself where several share most of their text and differ by title."""
        if name == "CC-BY-SA-4.0" and (title := _CC_TITLE.search(passage)):
            short = {"noncommercial": "NC", "noderivatives": "ND", "sharealike": "SA"}
            return "-".join(["CC-BY", *(short.get(x, x) for x in title[1].split("-")[1:]), "4.0"])
        return "AGPL-3.0" if name == "GPL-3.0" and _AGPL_TITLE.search(passage) else name


class Templates:
    """TF-IDF vectors of the templates; terms that no template has weigh as the rarest one."""

    def __init__(self, files: int, found: dict[str, int]):
        self.weight = {w: math.log((1 + files) / (1 + n)) + 1 for w, n in found.items()}
        self.other = math.log(1 + files) + 1
        self.vectors = {name: self.vector(Counter(_TERM.findall(text.lower()))) for name, text in TEMPLATES.items()}
        self.holders: dict[str, list[str]] = {}
        for name, vector in self.vectors.items():
            for term in vector:
                self.holders.setdefault(term, []).append(name)

    def vector(self, terms: Counter) -> dict[str, float]:
        own = {w: n * self.weight.get(w, self.other) for w, n in terms.items()}
        size = math.sqrt(sum(x * x for x in own.values())) or 1.0
        return {w: x / size for w, x in own.items()}

    def best(self, seen: str) -> tuple[float, str | None]:
        """The largest cosine of any notice with any template, and that template's name."""
        most: tuple[float, str | None] = (0.0, None)
        for terms in notices(seen):
            if not terms.keys() & self.holders.keys():
                continue
            own, cosine = self.vector(terms), Counter()
            for term in own.keys() & self.holders.keys():
                for name in self.holders[term]:
                    cosine[name] += own[term] * self.vectors[name][term]
            most = max(most, max((c, n) for n, c in cosine.items()), key=lambda x: x[0])
        return most


def scan_licences(
    files: DataFrame, id_column: str, path_column: str, text_column: str, least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """``(id, path, licence, similarity, origin)``: one row per row of ``files``.

    ``origin`` is ``notice`` when the file names its licence, ``directory`` when it inherits
    that of the nearest licence file in its directory or one above, and null with neither.
    If one directory has licence files of several licences, the most similar one counts,
    then the first by name.

    Reserved rights count only in files without a licence text or header, as many of these
    reserve them too.  A null or empty text has no notice; a null path has no directory.
    """
    kind = files.schema[id_column].dataType.simpleString()
    rows = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    vocabulary = {w for text in TEMPLATES.values() for w in _TERM.findall(text.lower())}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                count.update(vocabulary.intersection(_TERM.findall(visible(text))))
                count[""] += 1
        yield pa.record_batch({"term": pa.array(list(count), pa.string()), "files": pa.array(list(count.values()), pa.int64())})

    totals = dict(rows.select("text").mapInArrow(counted, "term string, files long").groupBy("term").sum("files").collect())
    count = totals.pop("", 0)
    templates, passages = Templates(count, dict.fromkeys(vocabulary, 0) | totals), Passages()

    def licence(text: str | None) -> tuple[float, str | None]:
        seen = visible(text)
        notice, passage = templates.best(seen), passages.best(seen, least_cosine)
        return passage if passage[1] and (notice[1] == "reserved" or passage[0] > notice[0]) else notice

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            best = [licence(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "id": batch["id"], "path": batch["path"],
                "similarity": pa.array([c for c, _ in best], pa.float64()),
                "licence": pa.array([n if c >= least_cosine else None for c, n in best], pa.string()),
            })

    own = stored(rows.mapInArrow(compared, f"id {kind}, path string, similarity double, licence string"))
    own = own.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    first = Window.partitionBy("above").orderBy(F.desc("similarity"), "licence")
    speaks = (
        own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
        .groupBy(F.col("directory").alias("above"), F.col("licence").alias("inherited")).agg(F.max("similarity").alias("similarity"))
        .withColumnRenamed("inherited", "licence")
        .withColumn("place", F.row_number().over(first)).where("place = 1").select("above", F.col("licence").alias("inherited"))
    )
    parts = F.split("directory", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts)))
    above = own.where("directory is not null").select("directory").distinct().select("directory", depth.alias("depth")).select(
        "directory", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("above")
    )
    nearest = stored(above.join(speaks, "above").groupBy("directory").agg(F.max_by("inherited", "depth").alias("inherited")))
    origin = F.when(F.col("licence").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
    return own.join(nearest, "directory", "left").select(
        F.col("id").alias(id_column), F.col("path").alias(path_column),
        F.coalesce("licence", "inherited").alias("licence"), "similarity", origin.alias("origin"),
    )
