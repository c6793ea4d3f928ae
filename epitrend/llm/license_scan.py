"""Finding license names and notices in texts by voting along diagonals.

Every pair of neighbouring words is looked up among the pairs of all templates.
A pair at word ``p`` of a text and ``t`` of a template votes for the diagonal
``p - t``, the place where the template would start. Votes are counted per
diagonal, neighbouring diagonals are merged, as words added to or missing from a
notice shift the rest by a few places, and a place counts once enough of its
template is there. All of it is DataFrame work: one scan, in which only matching
pairs and one row per text reach the shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitrend.llm.batches import text_or_empty

# Names by which a license is known wherever they stand.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of license notices. Short ones state a version or a condition and must stand whole.
NOTICES = {
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache-2.0",
    "Mozilla Public License": "mpl",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution": "cc-by",
    "All rights reserved": "reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
}

LONG_PAIRS = 10  # templates with more pairs of words may be worded a little differently
LONG_SHARE = 0.7  # share of a long template's pairs that must be there
LEAST_VOTES = 3  # a long template's diagonals with fewer votes are chance
SHIFT = 3  # diagonals up to this far apart are one place

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = 0  # stands after the last pair of every text


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lower, SEPARATORS), "")


def pair_hashes(words: Column) -> Column:
    """Hash of each word with the next one."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per pair of neighbouring words of each template: a table as small as the lists above."""
    listed = [
        F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(text in NAMES).alias("named"))
        for text, label in (NAMES | NOTICES).items()
    ]
    templates = spark.range(1).select(F.inline(F.array(*listed))).withColumn("w", words(F.col("template")))
    pairs = templates.select(
        "template", "label", "named", (F.size("w") - 1).alias("pairs"), F.posexplode(pair_hashes(F.col("w"))).alias("at", "pair")
    ).where(F.col("at") < F.col("pairs"))
    end = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(False), F.lit(1), F.lit(0), F.lit(_END).cast("long")
    return pairs.union(spark.range(1).select(*end))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words`` and the ``licenses`` found.

    A license has a ``label``, whether it was ``named`` by a phrase of
    :data:`NAMES`, its ``start`` in words from 0, and the ``share`` of the template
    that is there. Whole texts are read; a NULL text is empty, an empty one has no
    words and no licenses, repeated rows and NULL keys give a row each, and other
    columns are ignored. The words of one text must fit in a task's memory.
    """
    held = words(text_or_empty(text))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), held.alias("w"))
    marked = texts.select(
        "row",
        "key",
        F.size("w").alias("n"),
        F.posexplode(F.concat(pair_hashes(F.col("w")), F.array(F.lit(_END).cast("long")))).alias("place", "pair"),
    )
    templates = F.broadcast(template_pairs(docs.sparkSession))
    votes = marked.join(templates, "pair").select(
        "row", "key", "n", "template", "label", "named", "pairs", (F.col("place") - F.col("at")).alias("diagonal")
    )
    # All further steps group by the text, so its rows move once.
    diagonals = (
        votes.repartition("row")
        .groupBy("row", "key", "n", "template", "label", "named", "pairs", "diagonal")
        .agg(F.count(F.lit(1)).alias("votes"))
        .where(F.col("votes") >= F.when(F.col("pairs") > LONG_PAIRS, LEAST_VOTES).otherwise(1))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    long = F.col("pairs") > LONG_PAIRS
    apart = F.col("diagonal") - F.lag("diagonal", 1).over(along) > F.when(long, SHIFT).otherwise(0)
    places = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("place", F.sum("apart").over(along))
        .groupBy("row", "key", "n", "template", "label", "named", "pairs", "place")
        .agg(
            F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("start"),
            F.least(F.sum("votes") / F.col("pairs"), F.lit(1.0)).alias("share"),
        )
    )
    there = F.col("share") >= F.when(F.col("pairs") > LONG_PAIRS, LONG_SHARE).otherwise(1.0)
    license = F.when(F.col("template").isNotNull() & there, F.struct("start", "label", "named", "share"))
    return places.groupBy("row", "key", "n").agg(F.sort_array(F.collect_list(license)).alias("licenses")).select(
        F.col("key").alias(key), F.col("n").cast("long").alias("n_words"), "licenses"
    )
