"""Finding license notices inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import let, long_array

#: Well-known license notices, by SPDX identifier and form.
NOTICES = {
    "All rights reserved (line)": "All rights reserved.",
    "MIT (line)": "Released under the MIT License.",
    "Apache-2.0 (line)": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 (line)": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 (line)": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 (line)": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 (line)":
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
}

#: Words of a run. A shorter notice is one run of its own length.
SHINGLE = 5
#: MinHash bands of one value each. A notice fills at least a quarter of some window that holds it, so
#: all bands miss it with a chance of 0.75 ** 48, about one in a million.
BANDS = 48


def word_hashes(text: Column) -> Column:
    """Hashes of all words: runs of letters and digits, in lower case."""
    parts = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.transform(parts, lambda w: F.xxhash64(w))


def run_hashes(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))).otherwise(F.array().cast("array<bigint>"))


def runs_by_length(text: Column, lengths: list[int]) -> Column:
    """(length, h) for each of ``lengths``: the hashes of all runs of so many words."""
    return let(word_hashes(text), lambda words: F.array(*[
        F.struct(F.lit(n).alias("length"), run_hashes(words, n).alias("h")) for n in lengths]))


def bands(shingles: Column) -> Column:
    """The least hash of ``shingles`` under each band's own hash function, with the band's number."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.struct(
        b.alias("band"), F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, b))).alias("least")))


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, similarity: float = 0.8,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices in whole texts: doc_id, license, containment, first_word, last_word, one row per find.

    A text is cut into overlapping windows, one width per size class of notices, so that some window holds
    any occurrence whole and little else. MinHash bands of the windows look up notices with an equal band;
    a notice counts as found if the window holds at least ``similarity`` of its five-word runs. A notice of fewer
    words is one run of its own length and is looked up among the text's runs of that length. Per document
    and notice the fullest occurrence is returned, the earliest of equals, by its word positions from 0.

    Windows without a single run of any notice cannot hold one and are left out before the look-up.
    Null, empty and short texts hold nothing. Rows that share a key count as one document, also rows
    without one. Notices without words are an error. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list((notices or NOTICES).items()), "license string, notice string").select(
        "license", F.explode(runs_by_length(F.col("notice"), list(range(1, SHINGLE + 1)))).alias("r")).where(
        F.size("r.h") > 0).groupBy("license").agg(F.max("r").alias("r")).select(
        "license", "r.length", F.array_distinct("r.h").alias("runs"))
    held = {r["license"]: (r["length"], r["runs"]) for r in table.collect()}
    if empty := sorted(set(notices or NOTICES) - set(held)):
        raise ValueError(f"notices without words: {empty}")
    classes: dict[int, set[int]] = {}
    for length, runs in held.values():
        classes.setdefault(length, set()).add(1 << (len(runs) - 1).bit_length())
    known = long_array(sorted({h for _, runs in held.values() for h in runs}))

    texts = (docs.select(F.col(key).alias("doc_id"), F.explode(runs_by_length(F.col(text), sorted(classes))).alias("r"))
             .select("doc_id", "r.length", "r.h", F.array_intersect("r.h", known).alias("common"))
             .where(F.size("common") > 0))

    def windows(width: int) -> Column:
        step = max(1, width // 2)
        starts = F.sequence(F.lit(0), F.size("h") - 1, F.lit(step))
        return F.filter(F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.slice("h", i + 1, width + step - 1).alias("runs"))),
            lambda w: F.arrays_overlap(w["runs"], F.col("common")))

    cut = F.coalesce(*[F.when(F.col("length") == n, F.concat(*map(windows, sorted(widths)))) for n, widths in classes.items()])
    found = texts.select("doc_id", F.explode(cut).alias("w"))
    looked_up = found.select("doc_id", "w", F.explode(bands(F.col("w.runs"))).alias("b"))
    index = table.select("license", "length", F.col("runs").alias("notice"), F.explode(bands(F.col("runs"))).alias("b"))
    matched = (looked_up.join(F.broadcast(index), "b")
               .select("doc_id", "license", "length", F.col("w.start").alias("start"), F.col("w.runs").alias("runs"), "notice"))
    inside = F.size(F.array_intersect("notice", "runs")) / F.size("notice")
    places = F.filter(F.transform("runs", lambda h, i: F.when(F.array_contains("notice", h), F.col("start") + i)),
                      lambda p: p.isNotNull())
    sure = matched.select("doc_id", "license", "length", inside.alias("containment"), places.alias("places")).where(
        F.col("containment") >= similarity)
    best = F.max(F.struct("containment", (-F.array_min("places")).alias("first"), (1 - F.col("length") - F.array_max("places")).alias("last")))
    return sure.groupBy("doc_id", "license").agg(best.alias("best")).select(
        "doc_id", "license", "best.containment", (-F.col("best.first")).alias("first_word"),
        (-F.col("best.last")).alias("last_word"))
