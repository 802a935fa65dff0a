"""Finding licences in documents by voting for diagonals.

Short runs of words of a document are joined to the places where they stand in
licence templates. A hit votes for the diagonal "place in the document minus
place in the template"; a passage taken from a template gathers its votes on one
diagonal, and on neighbouring ones where words were added or left out.
Neighbouring diagonals are merged. A merged span is then held against the
template: it counts if enough different places of the template are found in it,
so a clause that a document repeats counts once.

Phrases such as "apache license" are templates too; all their words must stand
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from quarry.llm.arrays import RunHasher, byte_class, byte_symbols, contains, text_pieces, word_spans
from quarry.session import read_table

#: Phrases that name a licence, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Openings and key clauses of public licence texts, and their labels.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely": "zlib",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use reproduce display distribute execute and transmit the software": "boost",
}

#: Words in a run: of phrases, and of texts. Diagonals up to DRIFT apart are merged; COVERED of a text must be found.
PHRASE_RUN, TEXT_RUN = 2, 4
DRIFT = 6
COVERED = 0.6

OUTSIDE = ~byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


class _Runs:
    """Hashes of the runs of words in lower-cased text."""

    def __init__(self) -> None:
        self.hasher, self.symbols = RunHasher(), byte_symbols()
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        data = self.lower[data]
        starts, ends, self.row = word_spans(data, offsets, OUTSIDE)
        self.sums = self.hasher.sums(self.hasher.spans(self.hasher.sums(self.symbols[data]), starts, ends))

    def of(self, length: int) -> np.ndarray:
        """Hash of each run, told apart by length."""
        return self.hasher.runs(self.sums, length) + np.uint64(length)


TEMPLATE = StructType(
    [
        StructField("run", LongType()),
        StructField("template", IntegerType()),
        StructField("place", IntegerType()),
        StructField("runs", IntegerType()),
        StructField("drift", IntegerType()),
        StructField("label", StringType()),
    ]
)


def template_runs() -> list[tuple]:
    """Each run of each template: hash, template, place, runs of the template, drift allowed, label."""
    rows, runs = [], _Runs()
    for number, (text, label) in enumerate([*PHRASES.items(), *TEXTS.items()]):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        runs.read(data, np.array([0, len(data)]))
        length, drift = (PHRASE_RUN, 0) if number < len(PHRASES) else (TEXT_RUN, DRIFT)
        hashes = runs.of(length).view(np.int64).tolist()
        rows += [(h, number, place, len(hashes), drift, label) for place, h in enumerate(hashes)]
    return rows


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence passages of each document: doc_id, n_words, and places, an array of (start, phrase, covered, label).

    ``start`` counts words from 0, ``phrase`` tells phrases from longer texts,
    and ``covered`` is the share of the template found. Words are runs of
    digits, letters and characters beyond ASCII, with A-Z in lower case. Each
    row is judged by itself, repeated ones too; NULL text has no words; other
    columns are ignored.
    """
    templates = template_runs()
    known = np.unique(np.array([t[0] for t in templates], dtype=np.int64).view(np.uint64))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _Runs()
        for batch in batches:
            for lo, hi, data, offsets in text_pieces(batch.column("text")):
                runs.read(data, offsets)
                found = []
                for length in (PHRASE_RUN, TEXT_RUN):
                    hashes = runs.of(length)
                    at = np.flatnonzero(contains(known, hashes))
                    at = at[runs.row[at] == runs.row[at + length - 1]]
                    found.append((at, hashes[at]))
                at, hashes = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order].view(np.int64)
                begin = np.searchsorted(runs.row, np.arange(hi - lo + 1))
                places = (at - begin[runs.row[at]]).astype(np.int32)
                struct = pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)], ["run", "at"])
                lists = pa.ListArray.from_arrays(np.searchsorted(at, begin).astype(np.int32), struct)
                keep = [batch.column(c).slice(lo, hi - lo) for c in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*keep, pa.array(np.diff(begin)), lists], ["row", "doc_id", "n_words", "hits"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.mapInArrow(hits, "row long, doc_id long, n_words long, hits array<struct<run:long,at:int>>")
    votes = (
        found.select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit"))
        .select("row", "doc_id", "n_words", "hit.run", "hit.at")
        .join(F.broadcast(docs.sparkSession.createDataFrame(templates, TEMPLATE)), "run", "left")
        .groupBy("row", "doc_id", "n_words", "template", "runs", "drift", "label", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("at").alias("start"))  # no more than the template has
    )
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.col("drift"), F.lit(True))
    spans = (
        votes.withColumn("span", F.sum(apart.cast("int")).over(order))
        .withColumn("place", F.explode_outer("places"))
        .groupBy("row", "doc_id", "n_words", "template", "runs", "drift", "label", "span")
        .agg((F.count_distinct("place") / F.col("runs")).alias("covered"), F.min("start").alias("start"))
    )
    counts = F.col("template").isNotNull() & (F.col("covered") >= F.when(F.col("drift") == 0, 1.0).otherwise(COVERED))
    place = F.when(counts, F.struct("start", (F.col("drift") == 0).alias("phrase"), "covered", "label"))
    return spans.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(place)).alias("places")).drop("row")


def documents_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document names or quotes, with the places of their names."""
    found = find_licenses(read_table(spark, base, "documents"))
    named = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["covered"])), F.lit(0.0)).alias("score"),
    )
