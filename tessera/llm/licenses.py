"""Licence notices in documents.

Exact phrases are counted wherever their words stand together.  Reworded
notices are found by a set-similarity join: text blocks that hold a given
share of a template's distinct words.  Words are ordered by how rare they are
in the corpus; a block that reaches the share must hold one of the template's
rarest words, so only those are joined.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table
from tessera.llm.text_blocks import ALNUM, LOWER, PowerTable, byte_blocks, prefix_hash, span_hash, word_spans
from tessera.session import cut_lineage

CONTAINMENT = 0.8

# Phrases whose words must stand together, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual notices, short and long, with the label of each.
TEMPLATES = [
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
     " documentation files", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("You may not use this file except in compliance with the License. You may obtain a copy of the License at"
     " http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
     " Public License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
     " following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("Licensed under CC BY 4.0", "cc-by-4.0"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc-4.0"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa-4.0"),
]

# A notice counts for a label only where one of the label's own phrases stands too: licences share most other words.
MARKS = {
    "mit": ["mit license", "mit licence", "mit licensed", "mit style license", "to any person obtaining a copy of this software"],
    "apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0", "version 2 0 of the apache license",
                   "apache org licenses license 2 0"],
    "gpl-3.0": ["gnu general public license version 3", "gnu general public license v3", "gnu general public license 3",
                "version 3 of the gnu general public license"],
    "gpl": ["gnu general public license"],
    "bsd": ["source and binary forms", "source or binary forms", "binary and source forms"],
    "mpl-2.0": ["mozilla public license v 2 0", "mozilla public license version 2 0", "mozilla public license 2 0",
                "mozilla public license v2 0"],
    "cc-by-4.0": ["cc by 4 0", "creative commons attribution 4 0"],
    "cc-by-nc-4.0": ["cc by nc 4 0"],
    "cc-by-sa-4.0": ["cc by sa 4 0"],
}

_POWERS = PowerTable()


def words_of(text: str) -> list[str]:
    """Lower-cased words: runs of digits, letters and characters beyond ASCII."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def _hashes(words: list[str]) -> np.ndarray:
    data = "".join(words).encode()
    ends = np.cumsum([len(w.encode()) for w in words]).astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return span_hash(prefix_hash(np.frombuffer(data, np.uint8), _POWERS), starts, ends, _POWERS)


def _text_words(block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[block[0]]
    starts, ends, first = word_spans(data, block[1], ALNUM)
    return span_hash(prefix_hash(data, _POWERS), starts, ends, _POWERS), first


def _positions(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``wanted`` hashes stand, and which each one is."""
    at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
    hit = np.flatnonzero(wanted[at] == words)
    return hit, at[hit]


def phrase_places(text: Column | str, phrases: list[str]) -> Column:
    """Per text: its number of words, and every (start, phrase) where a phrase's words stand together."""
    parts = [_hashes(words_of(p)) for p in phrases]
    place = pa.struct([("start", pa.int64()), ("phrase", pa.int32())])
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(place))])

    @F.arrow_udf("struct<n_words long, places array<struct<start long, phrase int>>>")
    def find(texts: pa.Array) -> pa.Array:
        counts, lists = [np.empty(0, np.int64)], []
        for block in byte_blocks(texts):
            words, first = _text_words(block)
            starts, which = [], []
            for n, phrase in enumerate(parts):
                at = np.flatnonzero(words[:len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else []
                at = np.asarray(at, np.int64)
                for k in range(1, len(phrase)):
                    at = at[words[at + k] == phrase[k]]
                row = np.searchsorted(first, at, side="right") - 1
                at = at[at + len(phrase) <= first[row + 1]]
                starts.append(at)
                which.append(np.full(len(at), n))
            start, which = np.concatenate(starts), np.concatenate(which)
            order = np.lexsort((which, start))
            start, which = start[order], which[order]
            row = np.searchsorted(first, start, side="right") - 1
            values = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(which, pa.int32())], fields=list(place))
            lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), values))
            counts.append(np.diff(first))
        places = pa.chunked_array(lists, pa.list_(place)).combine_chunks() if lists else pa.array([], pa.list_(place))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), places], fields=list(kind))

    return find(text)


def _word_counts(docs: DataFrame, words: list[str], text_col: str) -> dict[str, int]:
    """How often each of ``words`` stands in all texts."""
    hashes = _hashes(words)
    order = np.argsort(hashes)
    wanted = hashes[order]

    def count(batches):
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for block in byte_blocks(batch.column(0)):
                total += np.bincount(_positions(_text_words(block)[0], wanted)[1], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(order), pa.array(total)], ["word", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).collect()
    found = {words[r.word]: r.n for r in rows}
    return {w: found.get(w, 0) for w in words}


def _blocks(text: Column | str, ordered: list[str], rare: set[str], size: int) -> Column:
    """Blocks of 2 * ``size`` words, ``size`` apart, that hold a word of ``rare``.

    ``words`` are the block's distinct template words as their places in the
    corpus order, rarest first.
    """
    hashes = _hashes(ordered)
    order = np.argsort(hashes)
    wanted, is_rare = hashes[order], np.array([w in rare for w in ordered])

    @F.arrow_udf("array<struct<start long, words array<int>>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for block in byte_blocks(texts):
            words, first = _text_words(block)
            at, which = _positions(words, wanted)
            which = order[which]
            row = np.searchsorted(first, at, side="right") - 1
            local = at - first[row]
            found: list[list[dict]] = [[] for _ in range(len(first) - 1)]
            seeds = np.flatnonzero(is_rare[which])
            keys = np.unique(np.stack([np.tile(row[seeds], 2), np.concatenate([local[seeds] // size, local[seeds] // size - 1])]), axis=1)
            for r, b in keys.T.tolist():
                if b < 0:
                    continue
                low, high = np.searchsorted(at, [first[r] + b * size, min(first[r] + (b + 2) * size, first[r + 1])])
                found[r].append({"start": b * size, "words": np.unique(which[low:high]).tolist()})
            out.extend(found)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("words", pa.list_(pa.int32()))])))

    return cut(text)


def similar_notices(docs: DataFrame, key_col: str, text_col: str, templates: list[tuple[str, str]],
                    containment: float = CONTAINMENT) -> DataFrame:
    """Every block that holds at least ``containment`` of a template's distinct words: (key, start, template, share).

    A block is a run of words twice as long as the longest template, and
    blocks overlap by half, so a notice as long as a template lies whole in
    one.  Rows of ``docs`` with equal keys give equal rows once.
    """
    spark = docs.sparkSession
    sets = [sorted(set(words_of(t))) for t, _ in templates]
    counts = _word_counts(docs, sorted(set().union(*sets)), text_col)
    ordered = sorted(counts, key=lambda w: (counts[w], w))
    place = {w: i for i, w in enumerate(ordered)}
    rows, rare = [], set()
    for n, words in enumerate(sets):
        own = sorted(place[w] for w in words)
        need = math.ceil(containment * len(own) - 1e-9)
        for i, word in enumerate(own[:len(own) - need + 1]):
            rows.append((word, n, i, own, need))
            rare.add(ordered[word])
    prefixes = spark.createDataFrame(rows, "word int, template int, at int, own array<int>, need int")
    size = max(len(words_of(t)) for t, _ in templates)
    blocks = (docs.select(F.col(key_col).alias("key"), F.explode(_blocks(F.col(text_col), ordered, rare, size)).alias("b"))
              .select("key", "b.*").select("key", "start", "words", F.posexplode("words").alias("place", "word")))
    # Both word lists run from rare to frequent.  At their first common word no more can follow than either has left.
    left = F.least(F.size("own") - F.col("at"), F.size("words") - F.col("place"))
    long_enough = F.size("words") >= F.col("need")
    shared = F.size(F.array_intersect("words", "own"))
    return (blocks.join(prefixes, "word").where(long_enough & (left >= F.col("need")))
            .where(shared >= F.col("need"))
            .select("key", "start", "template", (shared / F.size("own")).alias("share")).distinct())


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with n_words, places and notices.

    ``places`` lists every (start, phrase) of an exact phrase, by word from 0;
    ``notices`` every (start, template, share) of a similar block.  Null texts
    have no words; repeated rows each get their own result.  Columns of
    ``docs`` with these names are replaced.
    """
    new = ("n_words", "places", "notices")
    kept = [c for c in docs.columns if c not in new or c == text_col]
    keyed = docs.select(F.unhex(F.md5(text_col)).alias("key"), F.col(text_col).alias("text"))
    notices = cut_lineage(similar_notices(keyed, "key", "text", templates, containment).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "template", "share"))).alias("_notices"))
        .withColumnRenamed("key", "_key"))
    own = docs.select(*kept, F.unhex(F.md5(text_col)).alias("_key"), phrase_places(text_col, list(phrases)).alias("_p"))
    return own.select(*kept, "_key", "_p.n_words", "_p.places").join(notices, "_key", "left").select(
        *kept, "n_words", "places",
        F.coalesce("_notices", F.array().cast("array<struct<start:bigint,template:int,share:double>>")).alias("notices"))


def _labels(names: list[str], which: Column) -> Column:
    return F.transform(which, lambda i: F.element_at(F.array(*map(F.lit, names)), i + 1))


def told_apart(notices: Column | str, marks: Column | str) -> Column:
    """The ``notices`` of ``TEMPLATES`` in whose block a phrase of ``MARKS`` for the same label stands."""
    size = max(len(words_of(t)) for t, _ in TEMPLATES)
    wanted = F.array(*[F.lit(label) for _, label in TEMPLATES])
    owner = F.array(*[F.lit(label) for label, phrases in MARKS.items() for _ in phrases])
    return F.filter(notices, lambda n: F.exists(marks, lambda m: (
        F.element_at(wanted, n["template"] + 1) == F.element_at(owner, m["phrase"] + 1))
        & (m["start"] >= n["start"]) & (m["start"] < n["start"] + 2 * size)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with their labels."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    marks = phrase_places("text", [phrase for phrases in MARKS.values() for phrase in phrases])["places"]
    found = find_licenses(docs.withColumn("marks", marks)).withColumn("notices", told_apart("notices", "marks"))
    base = F.array_sort(F.array_distinct(_labels(list(PHRASES.values()), F.col("places.phrase"))))
    similar = _labels([label for _, label in TEMPLATES], F.col("notices.template"))
    n_base = F.size("places").cast("long")
    return found.select(
        "doc_id", "n_words", n_base.alias("n_base"), F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"), F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, similar))), ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
