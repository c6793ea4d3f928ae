"""License places against a word-by-word search; all texts are made up for the test."""

from __future__ import annotations

import random
import re

from epitrend.llm import license_scan
from epitrend.llm.jobs import document_licenses

MIT = next(text for text in license_scan.NOTICES if text.startswith("Permission is hereby"))


def named_places(text):
    """Words of the text, and label and start of each known name."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = []
    for name, label in license_scan.NAMES.items():
        wanted = name.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return len(words), sorted(places)


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS row", "0 AS n")
    return {r["doc_id"]: r for r in license_scan.find_licenses(docs).collect()}


def test_names_wherever_they_stand(spark):
    random.seed(3)
    pieces = ["GNU", "general", "Public", "License", "apache", "LICENSE", "cc", "BY", "mit", "Kelvin", "É", "of", "3"]
    texts = [random.choice(" .-\n").join(random.choices(pieces, k=random.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "MIT", "mit license", "mit license mit license", "word " * 200_000 + "CC-BY"]
    found = scan(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        places = sorted((x["start"], x["label"]) for x in found[i]["licenses"] if x["named"])
        assert (found[i]["n_words"], places) == named_places(text)


def test_notices_may_be_worded_a_little_differently(spark):
    changed = MIT.replace("free of charge, ", "").replace("this software and", "this fine software and all its")
    halved = " ".join(MIT.split()[:12])
    found = scan(spark, [f"Intro words. {MIT}", f"Intro words. {changed}", halved, "Apache License, Version 2.1"])
    labels = [{x["label"] for x in found[i]["licenses"]} for i in range(4)]
    assert labels == [{"mit"}, {"mit"}, set(), {"apache"}]
    assert found[0]["licenses"][0]["start"] == 2 and found[0]["licenses"][0]["share"] == 1
    assert len(found[1]["licenses"]) == 1 and 0.7 <= found[1]["licenses"][0]["share"] < 1


def test_repeated_rows_and_missing_keys_keep_a_row_each(spark):
    docs = spark.createDataFrame([(1, "MIT license"), (1, "MIT license"), (None, "x")], "doc_id long, text string")
    assert [len(r["licenses"]) for r in license_scan.find_licenses(docs).orderBy("n_words").collect()] == [0, 1, 1]
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_job_columns(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in document_licenses(spark, sf0001).collect():
        words, places = named_places(texts[row["doc_id"]])
        starts = [start for start, _ in places]
        labels = sorted({label for _, label in places})
        want = (words, len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert tuple(row)[1:6] == want
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
