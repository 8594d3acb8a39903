"""License scans by diagonal voting.

Every pair of neighbouring words in a document is joined, by hash, to the places where a license
template has the same pair.  Matches of one copied passage lie on one diagonal (place in the
document minus place in the template); an inserted or missing word moves the rest to a
diagonal nearby.  Diagonals are counted, neighbouring ones merged, and the spans checked against
the number of template words they must hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that must stand word for word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening passages of well-known license notices; a copy may differ in some words.
NOTICES = {
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file except in "
                     "compliance with the license you may obtain a copy of the license at",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "cc-by-notice": "this work is licensed under a creative commons attribution 4 0 international license",
}
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Diagonals at most so far apart belong to one copy of a notice.
DRIFT = 4
#: Share of a notice's word pairs that a span must hold.
LEAST_COVER = 0.6


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per pair of neighbouring words of each template; phrases need two words at least."""
    templates = [(label, True, text.split()) for text, label in phrases.items()]
    templates += [(label, False, text.split()) for label, text in notices.items()]
    rows = [(number, label, exact, len(words), at, words[at], words[at + 1], words[at + 2] if not exact and at + 2 < len(words) else None)
            for number, (label, exact, words) in enumerate(templates) for at in range(len(words) - 1)]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, template_words int, template_at int, "
                                       "first string, second string, third string").withColumn("pair", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The license spans of each row of ``docs``, with its number of words.

    docs: ``doc_id``, ``text``; other columns are ignored.  Returns ``doc_id``, ``n_words`` and
    ``spans``: structs of ``label``, ``exact`` (a phrase, word for word), ``start`` (the first
    word's place), ``words`` and ``cover`` (0 to 1).  Documents without licenses have no spans;
    a null text is empty.  Rows with equal doc_id and text are scanned as one and returned as
    often as they occur.
    """
    places = template_places(docs.sparkSession, phrases, notices)
    lower = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    words = (docs.select("doc_id", F.xxhash64("text").alias("version"),
                         F.btrim(F.regexp_replace(lower, WORD_BREAK, " ")).alias("spaced"))
             .withColumn("words", F.when(F.col("spaced") == "", F.array().cast("array<string>")).otherwise(F.split("spaced", " "))))
    # word by word inside one generated stage; only matches leave it, and each document's first row
    each = words.select("doc_id", "version", "words", F.posexplode_outer("words").alias("at", "word"))
    following = lambda n: F.get("words", F.col("at") + n)
    match = (F.xxhash64("word", following(1)) == F.col("pair")) & (F.col("word") == F.col("first")) & (
        following(1) == F.col("second")) & (F.col("third").isNull() | (following(2) == F.col("third")))
    # the templates are a fixed list
    votes = each.join(F.broadcast(places), match, "left").where("template is not null or coalesce(at, 0) = 0").select(
        "doc_id", "version", F.size("words").cast("long").alias("n_words"), "template", "label", "exact", "template_words",
        "template_at", (F.col("at") - F.col("template_at")).alias("diagonal"))
    document = ["doc_id", "version", "n_words"]
    template = [*document, "template", "label", "exact", "template_words"]
    diagonals = votes.groupBy(*template, "diagonal").agg(F.collect_set("template_at").alias("held"))
    # a phrase stays on its diagonal; a notice takes in the diagonals that follow closely
    order = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT)
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
             .groupBy(*template, "span").agg(F.min("diagonal").alias("start"), F.max("diagonal").alias("last"),
                                             F.array_distinct(F.flatten(F.collect_list("held"))).alias("held")))
    cover = F.size("held") / (F.col("template_words") - 1)
    verified = F.when(F.col("exact"), cover == 1).otherwise(cover >= LEAST_COVER)
    span = F.struct("label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"),
                    (F.col("template_words") + F.col("last") - F.col("start")).alias("words"), cover.alias("cover"))
    found = spans.groupBy(*document).agg(F.sort_array(F.collect_list(F.when(verified, span))).alias("spans"))
    rows = docs.groupBy(F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_version")).agg(F.count("*").cast("int").alias("copies"))
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version"))
    return found.join(rows, same).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(
        "doc_id", "n_words", "spans")


def license_table(docs: DataFrame) -> DataFrame:
    """Each document's phrases (count, first and last place, labels) and all license labels."""
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    start = F.col("phrases")["start"]
    return (scan_licenses(docs).withColumn("phrases", F.filter("spans", lambda s: s["exact"]))
            .select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                    F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
                    labels(F.col("phrases")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max(F.col("spans")["cover"]), F.lit(0.0)).alias("score")))
