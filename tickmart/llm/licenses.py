"""License scan, with DataFrame functions only.

Overlapping windows of twelve words get MinHash values of their word triples. A window that
shares a value with a window of a license notice makes the document a candidate for it. A
notice of five words inside a window has three of the ten triples, so with 20 values of one row
each at least one agrees in 99.9 % of cases. Candidates are then checked exactly: a document
has a notice if it has most of its five-word shingles.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import saved, small_side
from tickmart.sources.tables import read_table

#: License and notice. Several notices may stand for one license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
WIDTH, STRIDE, VALUES = 12, 6, 20
SHINGLE = 5
#: Each seed turns the hashes of the triples into others, in an order of its own.
SEEDS = [random.Random(i).getrandbits(63) for i in range(VALUES)]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def signatures(df: DataFrame, key: str, stride: int) -> DataFrame:
    """``key`` and ``value``: the MinHash values of each window of the ``words``.

    Values of different seeds practically never agree, so they need no number.
    """
    triples = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    # the last two start no triple, unless there are no others
    last = F.greatest(F.size("triples") - WIDTH, F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), last + stride - 1, F.lit(stride)))
    seeds = F.explode(F.array(*map(F.lit, SEEDS)))
    # written out term by term, so that it compiles to plain comparisons
    parts = [F.get("triples", F.col("at") + i) for i in range(WIDTH - 2)]
    value = F.least(*(F.when(p.isNotNull(), F.xxhash64(p, "seed")) for p in parts))
    return (df.select(key, triples.alias("triples")).select(key, "triples", starts.alias("at"))
            .select(key, "triples", "at", seeds.alias("seed")).select(key, value.alias("value")).where("value is not null"))


def shingles(tokens: Column) -> Column:
    """Hashes of the different five-word shingles; of all words if there are fewer."""
    last = F.greatest(F.size(tokens) - SHINGLE, F.lit(0))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(tokens, i + 1, SHINGLE))))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_contained: float = 0.8) -> DataFrame:
    """(doc_id, license, contained) for each license that a document has a notice of.

    ``contained`` is the share of the best notice's shingles that the document has. Null and
    empty texts have none, nor do rows with a null ``doc_id``. Repeated rows give one row for
    each license; an empty table gives none.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sought = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, wording string")
    sought = saved(spark, sought.select("notice", "license", words(F.col("wording")).alias("words")), "notices")
    bands = saved(spark, signatures(sought, "notice", 1).distinct(), "notice-values")
    values = signatures(docs.select("doc_id", words(F.col("text")).alias("words")), "doc_id", STRIDE)
    candidates = saved(spark, values.join(small_side(bands), "value").select("doc_id", "notice").distinct(), "license-candidates")
    asked = candidates.groupBy("doc_id").agg(F.collect_set("notice").alias("notices"))
    texts = docs.join(small_side(saved(spark, asked, "license-documents")), "doc_id")
    tokens = texts.select("doc_id", "notices", words(F.col("text")).alias("words"))
    found = tokens.select("doc_id", "notices", shingles(F.col("words")).alias("has")).select("doc_id", "has", F.explode("notices").alias("notice"))
    wanted = sought.select("notice", "license", shingles(F.col("words")).alias("wants"))
    share = F.size(F.array_intersect("wants", "has")) / F.size("wants")
    return (found.join(F.broadcast(wanted), "notice").select("doc_id", "license", share.alias("contained"))
            .where(F.col("contained") >= min_contained).groupBy("doc_id", "license").agg(F.max("contained").alias("contained")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that documents name, one row for each."""
    return find_licenses(read_table(spark, root, "documents"))
