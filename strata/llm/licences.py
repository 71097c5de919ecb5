"""Find licence notices in documents and name the licence family.

A sentence is classified as a whole, however many lines it is wrapped over. This
is done by a logistic regression over single words and word pairs. It learns from
many wordings around the names of each licence, and from ordinary sentences as the
unknown class. How sure it has to be is calibrated on ordinary sentences of the
corpus that it did not learn from. Then templates confirm the family: the sentence
must hold a name of the licence or most of its notice, version numbers included.

Only sentences with a word that every template needs are scored, as no other could
be confirmed. All work on documents is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, saved

UNKNOWN = "unknown"
# Documents that give one ordinary sentence each to train and calibrate the model, half of them each.
SAMPLE_DOCUMENTS = 4_000
# Of ordinary sentences, one in so many may look like a licence before templates are compared.
FALSE_ALARMS = 1_000
MIN_TEMPLATE_SHARE = 0.8
# How notices name each licence.
NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1", "Apache-1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache-2.0"],
    "MIT": ["MIT License", "license MIT", "license identifier MIT", "licensed under MIT", "MIT licensed"],
    "ISC": ["ISC License", "license ISC", "license identifier ISC"],
    "BSD": ["BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License, v. 2.0", "Eclipse Public License 2.0", "EPL-2.0"],
    "CC0": ["CC0 1.0", "Creative Commons Zero"],
}
# Families whose names follow a rule: GNU licences by kind and version, Creative Commons licences by their conditions.
GNU = {"GPL": ("", "23"), "LGPL": ("Lesser ", "23"), "AGPL": ("Affero ", "3")}
CREATIVE_COMMONS = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial",
                    "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
WORDINGS = [
    "{}", "Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "This work is licensed under the {}.",
    "This work is licensed under a {} International License.", "This project is distributed under the terms of the {}.",
    "You may use this code under the terms of the {}.", "Available under the {}; see the LICENSE file for details.",
    "License: {}", "SPDX-License-Identifier: {}", "The source code is covered by the {}.", "Published under {} by the authors.",
    "Dedicated to the public domain under {} Universal.", "All files are subject to the {} unless stated otherwise."]
# Notices that are found by their own words.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-2.0": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Dedicated to the public domain under CC0 1.0 Universal."],
}
# Sentences that speak of licences without granting one.
ORDINARY = [
    "He lost his driving license on the way home.", "The license fee is due in May.", "The city will license new taxis this year.",
    "A fishing license is needed at the lake.", "She read the terms of the contract.", "The general public was not told.",
    "The old version 2 of the program is no longer sold.", "All rights reserved by the publisher.",
    "Students of MIT met the authors.", "The license of the park was renewed.", "A license plate was found.",
    "This work is not for sale.", "Permission was granted to the owner.", "Use of the software needs a paid license."]
# Every template has one of these words, also when a fifth of its word pairs is missing.
_TELLING = r"(?i)licen[cs]|[al]?gpl|[em]pl|apache|mozilla|eclipse|creative|bsd|\bcc0|\bcc[^\p{L}0-9]{1,9}by|hereby|redistribution"
_BREAK = r"[ \t\r\n.,;:!?\"'()\[\]{}<>/\\|*#$%&=+~^`_-]+"
_SENTENCE_START = r"(?<=[.!?]) +(?=\p{Lu})"
# The point after v does not end a sentence.
_ENDS = r"(?:[!?]|(?<!\b[vV])\.)[^\p{L}0-9]*$"
_LINE = "\u0003"  # comes before each part of a line, with the line's number


def all_names() -> dict[str, list[str]]:
    """Names of every family."""
    names = {family: list(texts) for family, texts in NAMES.items()}
    for short, (kind, versions) in GNU.items():
        for v in versions:
            full = f"GNU {kind}General Public License"
            names[f"{short}-{v}.0"] = [f"{full}, version {v}", f"{full} v{v}", f"{full} {v}", f"{short} version {v}", f"{short}-{v}.0",
                                       f"license {short}v{v}", f"the {short}v{v}", f"under {short}v{v}"]
    for short, long in CREATIVE_COMMONS.items():
        names[f"CC-BY{short}"] = [f"{name} {v}" for name in (f"CC BY{short}", f"Creative Commons Attribution{long}")
                                  for v in ("3.0", "4.0")]
    return names


def _words(text: Column) -> Column:
    """Lower-case words, with one spelling of license."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), "licence", "license"), _BREAK), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def sentences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lines`` and ``words`` of each sentence that may hold a notice; ``lines`` has the line of every word.

    A sentence ends at its point, at a blank line or at one with marks only.
    """
    def parts(line, number):
        def part(text):
            marked = F.concat(F.lit(_LINE), number.cast("string"), F.lit(" "), text)
            return F.when(text.rlike(r"[\p{L}0-9]"), F.when(text.rlike(_ENDS), F.concat(marked, F.lit("\n"))).otherwise(marked)
                          ).otherwise("")
        return F.transform(F.split(line, _SENTENCE_START), part)

    joined = F.array_join(F.flatten(F.transform(F.split("text", "\n"), parts)), "\n")
    found = docs.where(F.col("text").rlike(_TELLING)).select("doc_id", F.explode(F.filter(
        F.split(joined, "\n\n+"), lambda s: s.rlike(_TELLING))).alias("sentence"))

    def numbered(part):
        number = F.regexp_extract(part, f"^{_LINE}([0-9]+) ", 1).cast("int")
        return F.transform(_words(F.regexp_replace(part, f"^{_LINE}[0-9]+ ", "")),
                           lambda w: F.struct(number.alias("line"), w.alias("word")))

    words = F.flatten(F.transform(F.filter(F.split("sentence", "\n"), lambda p: p != ""), numbered))
    return found.select("doc_id", words.alias("found")).select(
        "doc_id", F.col("found.line").alias("lines"), F.col("found.word").alias("words"))


def _notice_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """``family`` and ``words`` of all training notices; ``family``, ``template`` (word pairs) and ``whole`` of templates.

    A name must be there as a whole, a notice in most parts.
    """
    names = [(family, name) for family, texts in all_names().items() for name in texts]
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    worded = [(family, wording.format(name)) for family, name in names for wording in WORDINGS]
    schema = "family string, text string"
    training = spark.createDataFrame(worded + notices + [(UNKNOWN, text) for text in ORDINARY], schema)
    templates = spark.createDataFrame([(*n, True) for n in names] + [(*n, False) for n in notices], f"{schema}, whole boolean")
    return (training.select("family", _words(F.col("text")).alias("words")),
            templates.select("family", F.array_distinct(_pairs(_words(F.col("text")))).alias("template"), "whole"))


def ordinary_sentences(docs: DataFrame) -> DataFrame:
    """``words`` and ``half`` (0 or 1) of one sentence from each of some ``SAMPLE_DOCUMENTS`` documents."""
    draw = F.xxhash64("doc_id")
    drawn = docs.where(F.pmod(draw, F.lit(max(docs.count(), 1))) < SAMPLE_DOCUMENTS).limit(2 * SAMPLE_DOCUMENTS)
    parts = F.split("text", rf"\n|{_SENTENCE_START}")
    one = drawn.select(F.get(parts, F.pmod(F.xxhash64("doc_id", F.lit(1)), F.size(parts)).cast("int")).alias("sentence"),
                       F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(2)).alias("half"))
    # Notices that the sample happens to hold are not ordinary.
    return one.where(~F.col("sentence").rlike(_TELLING)).select(_words(F.col("sentence")).alias("words"), "half")


def fit(training: DataFrame, ordinary: DataFrame) -> tuple[DataFrame, list[str], list[float], float]:
    """Weights per word or word pair and family, the families, their intercepts and the least probability."""
    spark = training.sparkSession
    families = [UNKNOWN, *sorted(r.family for r in training.select("family").distinct().collect() if r.family != UNKNOWN)]
    grams = F.concat("words", _pairs(F.col("words"))).alias("grams")
    training = training.select("family", grams)
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(training)
    rows = training.withColumn("half", F.lit(0)).unionByName(ordinary.select(F.lit(UNKNOWN).alias("family"), grams, "half"))
    rows = vectors.transform(rows).select((F.array_position(F.lit(families), F.col("family")) - 1).cast("double").alias("label"),
                                          "features", "half").coalesce(1).cache()  # a bounded sample, fitted in many short passes
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(rows.where("half = 0"))
    unknown = model.transform(rows.where("half = 1")).select("probability").collect()
    rows.unpersist()
    sure = sorted(1 - r.probability[0] for r in unknown)
    least = max(0.5, sure[len(sure) - 1 - len(sure) // FALSE_ALARMS]) if sure else 0.5
    weights = model.coefficientMatrix.toArray().T.tolist()
    table = spark.createDataFrame(list(zip(vectors.vocabulary, weights)), "gram string, weights array<double>")
    return table, families, model.interceptVector.toArray().tolist(), min(least, 0.9)


def _classified(found: DataFrame, weights: DataFrame, families: list[str], intercepts: list[float]) -> DataFrame:
    """``row``, ``family`` and ``probability`` of each sentence's likeliest family."""
    grams = found.select("row", F.explode(F.array_distinct(F.concat("words", _pairs(F.col("words"))))).alias("gram"))
    sums = grams.join(F.broadcast(weights), "gram").groupBy("row").agg(
        F.array(*[F.sum(F.col("weights")[k]) + b for k, b in enumerate(intercepts)]).alias("scores"))
    best = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - best))
    return sums.select("row", F.element_at(F.lit(families), F.array_position("scores", best).cast("int")).alias("family"),
                       (1 / odds).alias("probability"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices: ``doc_id``, ``paragraph``, ``family``, ``probability`` and ``template_share``.

    ``paragraph`` is the line, from 0, in which the notice begins. A sentence
    that names several licences counts for the likeliest one. What is of the
    unknown class gives no row, nor do null and empty texts. Repeated rows of a
    document count once.
    """
    docs = docs.select("doc_id", "text")
    training, templates = _notice_tables(docs.sparkSession)
    weights, families, intercepts, least = fit(training, saved(ordinary_sentences(docs), "ordinary-sentences"))
    found = saved(sentences(docs).withColumn("row", F.monotonically_increasing_id()), "licence-sentences")
    judged = _classified(found, weights, families, intercepts).where(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= least))
    pairs = found.withColumn("pairs", _pairs(F.col("words"))).drop("words")
    compared = judged.join(pairs, "row").join(F.broadcast(templates), "family")
    missing = F.array_except("template", "pairs")
    compared = compared.withColumn("template_share", 1 - F.size(missing) / F.size("template")).where(
        (F.col("template_share") >= F.when(F.col("whole"), 1.0).otherwise(MIN_TEMPLATE_SHARE))
        & ~F.exists(missing, lambda p: p.rlike("[0-9]")))
    # The notice begins after the last line before the name that has no words of such notices.
    known = training.groupBy("family").agg(F.array_distinct(F.flatten(F.collect_list(_pairs(F.col("words"))))).alias("known"))
    placed = F.arrays_zip(F.slice("lines", 1, F.size("pairs")).alias("line"), F.col("pairs").alias("pair"))
    compared = compared.join(F.broadcast(known), "family").withColumn("placed", placed)
    named = F.array_min(F.filter("placed", lambda p: F.array_contains("template", p["pair"]))["line"])
    telling = F.filter("placed", lambda p: F.array_contains("known", p["pair"]))["line"]
    others = F.filter(F.array_except("lines", telling), lambda line: line < named)
    begins = F.coalesce(F.array_max(others) + 1, F.array_min("lines"))
    return compared.groupBy("row", "doc_id", "family", "probability").agg(
        F.min(begins).alias("paragraph"), F.max("template_share").alias("template_share")).select(
        "doc_id", "paragraph", "family", "probability", "template_share").distinct()


def licence_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the texts of the ``documents`` table."""
    return find_licences(read_table(spark, sf_dir, "documents"))
