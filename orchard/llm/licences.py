"""Licence notices in texts: a paragraph classifier whose finds a comparison with known notices must confirm."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.licence_texts import STANDARD_TEXTS, TITLES
from orchard.session import checkpoint_root

#: Sentences with which texts state their licence, by family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GPL, version 2 or later.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}
#: All that a notice can be compared with: (family, text, whether only all of its words count).
KNOWN_NOTICES = [(f, t, t in TITLES[f]) for f in sorted(TEMPLATES) for t in TEMPLATES[f] + STANDARD_TEXTS.get(f, "").strip().splitlines() + TITLES[f]]
UNKNOWN = 0
FAMILIES = sorted(TEMPLATES)
BUCKETS = 1 << 15


def terms(text: Column) -> Column:
    """The lower-case words of a paragraph, numbers left out, and its word pairs."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")

    def with_pairs(w: Column) -> Column:
        after = F.slice(w, 2, F.size(w))
        return F.concat(w, F.zip_with(F.slice(w, 1, F.size(after)), after, lambda a, b: F.concat_ws(" ", a, b)))

    # As the only element of an array, the words are found once and not again for each mention.
    return F.transform(F.array(words), with_pairs)[0]


def telling_words(sets: list[tuple[list[str], float]]) -> list[str]:
    """Words without any of which a text can't hold the least share of the terms of any set. Long words are rare ones."""
    chosen: set[str] = set()
    for terms_of_one, least in sets:
        left = [t.split(" ") for t in terms_of_one]
        for word in sorted({w for t in left for w in t}, key=lambda w: (w not in chosen, -len(w), w)):
            left = [t for t in left if word not in t]
            chosen.add(word)
            if len(left) < least * len(terms_of_one):
                break
    return sorted(chosen)


def holds_any(text: Column, words: list[str]) -> Column:
    # As the only element of an array, the text is put in lower case once and not for each word.
    return F.exists(F.array(F.lower(text)), lambda t: reduce(or_, (t.contains(w) for w in words)))


def passages_of(docs: DataFrame, words: list[str] | None = None) -> DataFrame:
    """The lines of every text and its wrapped passages: row, passage, paragraph, wrapped, line.

    A passage goes on until a line ends with a sentence or the next one has no letters, as blank lines and the edges of
    comments. `paragraph` is the place of the first line from 0, `passage` that of the passage's. With `words` only
    texts that hold one of them are given.
    """
    wanted = lambda text: holds_any(text, words) if words else F.lit(True)
    ends = r"""[.!?]["')\s*/#|>-]{0,9}$"""

    def numbered(line: Column, at: Column) -> Column:
        own = F.concat(at.cast("string"), F.lit("\x01"), line)
        return F.when(~line.rlike(r"\p{L}"), "\x02").when(line.rlike(ends), F.concat(own, F.lit("\x02"))).otherwise(own)

    lines = F.transform(F.split(F.translate("text", "\x01\x02", "  "), r"\n"), numbered)
    joined = docs.filter(wanted(F.col("text"))).select("row", F.explode(F.split(F.array_join(lines, "\n"), r"\x02\n?")).alias("joined"))
    joined = joined.filter((F.col("joined") != "") & wanted(F.col("joined")))
    own = F.split("joined", r"\n")
    own = F.filter(own, lambda line: line != "")
    every = F.concat(F.transform(own, lambda line: F.struct(F.lit(False).alias("wrapped"), line.alias("line"))), F.when(F.size(own) > 1, F.array(F.struct(F.lit(True).alias("wrapped"), F.col("joined").alias("line")))).otherwise(F.array()))
    place = lambda text: F.substring_index(text, "\x01", 1).cast("int")
    rows = joined.select("row", place("joined").alias("passage"), F.inline(every))
    return rows.filter(wanted(F.col("line"))).select("row", "passage", place("line").alias("paragraph"), "wrapped", F.regexp_replace("line", r"(?m)^\d+\x01", "").alias("line"))


def examples(spark: SparkSession, unknown: DataFrame) -> DataFrame:
    """Notices with the words of other paragraphs before or after them, and those other paragraphs themselves."""
    notices = spark.createDataFrame([(FAMILIES.index(f) + 1, t) for f, t, _ in KNOWN_NOTICES], "label int, notice string")
    few = unknown.orderBy(F.xxhash64("line")).limit(40).select(F.split("line", r"\s+").alias("w"))
    around = notices.join(F.broadcast(few))  # at most 40 rows beside the few notices
    some = lambda n: F.array_join(F.slice("w", 1, n), " ")
    texts = F.array(F.col("notice"), F.concat_ws(" ", some(3), "notice"), F.concat_ws(" ", "notice", some(5)), F.concat_ws(" ", "notice", some(40)))
    return around.select("label", F.explode(texts).alias("line")).unionByName(notices.select("label", F.col("notice").alias("line"))).unionByName(unknown.select(F.lit(UNKNOWN).alias("label"), "line"))


def licence_notices(docs: DataFrame, fit_rows: int = 5_000, false_share: float = 0.001, least_overlap: float = 0.6) -> DataFrame:
    """One row per document: doc_id, n_paragraphs, notices (array of paragraph, family, probability, overlap), families.

    A logistic regression over hashed words and word pairs scores every line, and every passage wrapped over several
    lines, that holds enough of a known notice's words. It learns from KNOWN_NOTICES and, as the unknown class, from
    the passages without licence words in about `fit_rows` documents. A family counts from the probability that only
    `false_share` of those reach, and only if the text holds at least `least_overlap` of the words and word pairs of one
    of the family's notices, or all of them if it is a title. `paragraph` is the place of a notice's first
    line, n_paragraphs the number of lines that aren't blank. Null and empty texts have none, repeated rows keep their
    own results, other columns are ignored, an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")  # equal rows have equal notices
    share = min(1.0, fit_rows / max(1, docs.count()))
    sample = passages_of(rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)))
    unknown = sample.filter(~F.lower("line").rlike(r"licen[cs]|copyright|permission|redistribut")).select("line").checkpoint()

    templates = spark.createDataFrame(KNOWN_NOTICES, "family string, template string, title boolean").select(
        "family", F.array_distinct(terms(F.col("template"))).alias("own"), F.when(F.col("title"), 1.0).otherwise(least_overlap).alias("least")
    )
    wanted = templates.groupBy("family").agg(F.collect_list(F.struct("own", "least")).alias("sets"))
    words = telling_words([(r["own"], r["least"]) for r in templates.collect()])
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=BUCKETS, binary=True)
    hashed = lambda df: hashing.transform(df.withColumn("terms", terms(F.col("line"))))
    known = hashed(examples(spark, unknown)).select("label", "features").checkpoint()
    model = LogisticRegression(maxIter=30, regParam=1e-3, family="multinomial").fit(known)

    def scored(df: DataFrame) -> DataFrame:
        """Adds the likeliest family and its probability."""
        out = model.transform(df).withColumn("p", F.slice(vector_to_array("probability"), 2, len(FAMILIES)))
        return out.withColumns({"probability": F.array_max("p"), "family": F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("p", F.array_max("p")).cast("int"))})

    level = scored(known.filter(F.col("label") == UNKNOWN)).agg(F.percentile("probability", F.lit(1 - false_share))).first()[0]
    likely = scored(hashed(passages_of(rows, words))).filter(F.col("probability") > max(level or 0.0, 0.5))

    def share(one: Column) -> Column:
        held = F.size(F.array_intersect("terms", one["own"])) / F.size(one["own"])
        return F.when(held >= one["least"], held).otherwise(0.0)

    found = likely.join(F.broadcast(wanted), "family").withColumn("overlap", F.array_max(F.transform("sets", share))).filter(F.col("overlap") >= least_overlap)
    notice = F.struct("paragraph", "family", "probability", "overlap")
    found = found.groupBy("row", "passage").agg(F.collect_set(F.when(~F.col("wrapped"), notice)).alias("lines"), F.max(F.when(F.col("wrapped"), notice)).alias("whole"))
    # A line can hold the start of a longer name (cc-by of cc-by-nc); a notice on one line is not given again as wrapped.
    lines = F.filter("lines", lambda n: ~F.coalesce(F.col("whole.family").startswith(F.concat(n["family"], F.lit("-"))), F.lit(False)))
    whole = F.filter(F.array("whole"), lambda w: w.isNotNull() & ~F.exists("lines", lambda n: n["family"] == w["family"]))
    notices = found.select("row", F.concat(lines, whole).alias("own")).groupBy("row").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("own")))).alias("notices"))
    n_paragraphs = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\n"), lambda line: F.length(F.trim(line)) > 0))
    every = rows.select("doc_id", "row", n_paragraphs.alias("n_paragraphs"))
    none = F.array().cast("array<struct<paragraph: int, family: string, probability: double, overlap: double>>")
    out = every.join(notices, "row", "left").select("doc_id", "n_paragraphs", F.coalesce("notices", none).alias("notices"))
    return out.withColumn("families", F.array_sort(F.array_distinct("notices.family")))
