"""Finding licence notices with a positional index of their rare words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.columns import bind, read_documents

#: Names that mark a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Per label: a passage of its notice and the phrase without which the passage doesn't count.
NOTICES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction", "granted free of charge"),
    "apache": ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
               "licensed under the apache license"),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", "free software"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", "source and binary forms"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "with or without fee"),
    "mpl": ("this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    "cc-by": ("this work is licensed under a creative commons attribution international license", "creative commons attribution"),
    "all-rights-reserved": ("all rights reserved", "all rights reserved"),
}
#: Rare words of a notice that the index holds.
INDEX_WORDS = 5
#: Share of a notice's indexed weight that must stand at the right distances.
ALIGNED = 0.6

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text, each with one space before it; one space ends the string."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), SEPARATORS, " ")


def _spaces(value: Column) -> Column:
    return (F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit("")))).cast("long")


def _place(label: str, width: int) -> Callable[[Column], Column]:
    """From the pieces between a phrase's occurrences: their number, and the words before the first and the last."""
    return lambda pieces: F.struct(
        (F.size(pieces) - 1).cast("long").alias("n"),
        (_spaces(F.element_at(pieces, 1)) - 1).alias("first"),
        (F.col("n_words") - (_spaces(F.element_at(pieces, -1)) - 1) - width).alias("last"),
        F.lit(label).alias("label"))


def notice_index(docs: DataFrame, text_col: str = "text") -> dict[str, list[tuple[str, int, float]]]:
    """Per label, its rarest words with their positions in the notice and their weights (IDF over all documents).

    The document counts are one row per notice word, so their number doesn't depend on the documents.
    """
    vocabulary = sorted({w for notice, _ in NOTICES.values() for w in notice.split()})
    known = F.array_intersect(F.split(F.lower(spaced_words(F.col(text_col))), " "), F.array(*map(F.lit, vocabulary)))
    # The empty word stands for the document itself.
    rows = docs.select(F.explode(F.concat(known, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    counts = defaultdict(int, {r["word"]: r["count"] for r in rows})
    total = counts[""]
    index = {}
    for label, (notice, _) in NOTICES.items():
        words = notice.split()
        postings = [(w, i, math.log((total + 1) / (counts[w] + 0.5))) for i, w in enumerate(words) if words.count(w) == 1]
        index[label] = sorted(postings, key=lambda p: (-p[2], p[1]))[:INDEX_WORDS]
    return index


def license_matches(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score``.

    A notice matches where enough of its rarest words, by weight, stand at the distances that
    they have in the notice, and its key phrase occurs. Null and empty texts have no words,
    no labels and score 0.
    """
    index = notice_index(docs, text_col)
    rare = sorted({w for postings in index.values() for w, _, _ in postings})
    posting = "array<struct<place:int,word:string>>"

    staged = docs.withColumn("__words", spaced_words(F.col(text_col)))
    places, labels = [], []
    for phrase, label in PHRASES.items():
        # Neighbouring phrases share a space, so the pattern only looks at it.
        pattern = f"(?i)(?<= ){phrase}(?= )"
        places.append(F.when(F.col("__words").rlike(pattern), bind(
            F.split("__words", pattern, -1), _place(label, phrase.count(" ") + 1))))
    staged = staged.withColumn("n_words", F.greatest(_spaces(F.col("__words")) - 1, F.lit(0)))
    staged = staged.withColumn("__base", F.filter(F.array(*places), lambda p: p.isNotNull()))

    words = F.transform(F.split(F.lower("__words"), " "), lambda w, i: F.struct(i.alias("place"), w.alias("word")))
    hits = F.when(
        F.col("__words").rlike(r"(?i)(?<= )(" + "|".join(rare) + ")(?= )"), F.filter(words, lambda h: h["word"].isin(*rare)),
    ).otherwise(F.array()).cast(posting)
    staged = staged.withColumn("__hits", hits)

    def aligned(postings: list[tuple[str, int, float]]) -> Column:
        """The best share of the postings' weight at one relative position."""
        total = sum(w for _, _, w in postings) or 1.0
        own = F.filter("__hits", lambda h: h["word"].isin(*[w for w, _, _ in postings]))

        def at(start: Column, hs: Column) -> Column:
            return sum((F.when(F.array_contains(hs, F.struct((start + i).cast("int").alias("place"), F.lit(w).alias("word"))), F.lit(g / total))
                        .otherwise(F.lit(0.0)) for w, i, g in postings), F.lit(0.0))

        def starts(hs: Column) -> Column:
            shift = F.create_map(*[F.lit(x) for w, i, _ in postings for x in (w, i)])
            return F.array_distinct(F.transform(hs, lambda h: h["place"] - F.element_at(shift, h["word"])))

        return F.when(F.size(own) > 0, bind(own, lambda hs: F.array_max(F.transform(starts(hs), lambda s: at(s, hs))))).otherwise(F.lit(0.0))

    notices = F.array(*[F.struct(
        F.lit(label).alias("label"),
        F.when(F.size("__hits") == 0, F.lit(0.0)).otherwise(
            aligned(postings) * F.col("__words").rlike(f"(?i)(?<= ){NOTICES[label][1]}(?= )").cast("double")).alias("share"),
    ) for label, postings in index.items()])
    staged = staged.withColumn("__notices", F.filter(notices, lambda n: n["share"] >= ALIGNED))

    base = F.array_sort(F.array_distinct(F.transform("__base", lambda p: p["label"])))
    return staged.select(
        *docs.columns, "n_words",
        F.aggregate("__base", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("__base", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("__base", lambda p: p["last"])).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform("__notices", lambda n: n["label"]))), ",").alias("labels"),
        F.when(F.size("__base") > 0, F.lit(1.0)).otherwise(
            F.least(F.coalesce(F.array_max(F.transform("__notices", lambda n: n["share"])), F.lit(0.0)), F.lit(1.0))).alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_matches(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")
