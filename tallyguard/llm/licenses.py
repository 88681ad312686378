"""License notices in texts: exact phrases, and a set-similarity join with known templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose words must stand consecutively, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wordings of public license notices, and the label of each.
TEMPLATES = {
    "released under the MIT License": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the Apache License version 2 0": "apache",
    "this work is licensed under the GNU General Public License version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the GNU General Public License": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "this source code form is subject to the terms of the Mozilla Public License v 2 0": "mpl",
    "licensed under CC BY 4 0": "cc-by",
    "licensed under CC BY SA 4 0": "cc-by-sa",
    "licensed under CC BY NC 4 0": "cc-by-nc",
    "licensed under a Creative Commons Attribution 4 0 International License": "cc-by",
}

#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


def _frequency_order(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """The rank of each template word by how often all texts have it, rarest first."""
    counted = (
        texts.select(F.explode(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).alias("word"))
        .select(F.lower("word").alias("word"))
        .where(F.col("word").isin(vocabulary))
        .groupBy("word")
        .count()
    )
    found = {r["word"]: r["count"] for r in counted.collect()}  # one row per template word at most
    return {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (found.get(w, 0), w)))}


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the words of a phrase stand consecutively, counted in words from 0."""
    def all_follow(i: Column) -> Column:
        return F.coalesce(F.array(*(F.get(words, i + k) for k in range(len(phrase)))) == F.array(*map(F.lit, phrase)), F.lit(False))

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) == phrase[0])
    return F.filter(starts, all_follow)


def license_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Find license phrases, and text blocks that hold most words of a license template.

    Returns a row per input row: the id column, ``n_words``, ``n_base`` (places
    of all phrases), ``first_word`` and ``last_word`` (the smallest and largest
    start of a phrase, null without one), ``base_labels`` (of the phrases),
    ``labels`` (of phrases and templates) and ``score`` (1 with a phrase, else
    the largest share of a template that a block holds, else 0).  Null, empty
    and wordless texts have zero counts and empty labels.  Rows that repeat an
    id share the template labels found in any of them.

    Blocks are runs of twice as many words as the longest template has, each
    starting in the middle of the one before.  Template words are ordered from
    the rarest in the corpus.  A block that holds the required number of a
    template's words has one of its rarest few, so only texts with such a
    word are cut into blocks.  Block and template meet on it when their sizes
    and the positions of the word leave room for enough common words, and the
    full sets decide.  A template whose words all belong to another one found
    in the same block does not count: a notice for non-commercial use holds all
    words of the notice without that condition.
    """
    sets = [(sorted(set(_words(text))), label) for text, label in templates.items()]
    longest = max(len(_words(text)) for text in templates)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    ranks = _frequency_order(texts, sorted({w for words, _ in sets for w in words}))

    probes, rare = [], set()
    for k, (words, label) in enumerate(sets):
        wider = [j for j, (other, _) in enumerate(sets) if set(words) < set(other)]
        ordered = sorted(ranks[w] for w in words)
        need = math.ceil(containment * len(ordered) - 1e-9)
        for at, rank in enumerate(ordered[: len(ordered) - need + 1]):
            probes.append((rank, k, at, len(ordered), need, label, ordered, wider))
            rare.add(next(w for w in words if ranks[w] == rank))
    spark = docs.sparkSession
    prefixes = F.broadcast(
        spark.createDataFrame(probes, "rank int, template int, at int, size int, need int, label string, ranks array<int>, wider array<int>")
    )  # a few rows for each template

    anchors = "|".join(sorted(rare | {_words(p)[0] for p in phrases}))
    separator = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    promising = F.col("text").rlike(f"(?i)(?:^|{separator})(?:{anchors})(?:{separator}|$)")
    words = F.transform(F.regexp_extract_all("text", F.lit(_WORD), 0), lambda w: F.translate(w, _UPPER, _LOWER))
    scanned = texts.select("id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"), F.when(promising, words).alias("words"))

    places = [_places(F.col("words"), _words(phrase)) for phrase in phrases]
    based = scanned.select(
        "id",
        "n_words",
        *(F.coalesce(at, F.array().cast("array<int>")).alias(f"at{k}") for k, at in enumerate(places)),
    )
    every = F.concat(*(F.col(f"at{k}") for k in range(len(phrases))))
    labels = F.array_compact(F.array(*(F.when(F.size(f"at{k}") > 0, label) for k, label in enumerate(phrases.values()))))
    based = based.select(
        "id",
        "n_words",
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base"),
    )

    rank_of = F.create_map(*(x for w, r in ranks.items() for x in (F.lit(w), F.lit(r))))
    known = list(ranks)
    ranked = scanned.where("words is not null").select(
        "id", F.transform("words", lambda w: F.when(w.isin(known), F.element_at(rank_of, w))).alias("ranked")
    )
    blocks = ranked.select(
        "id",
        F.explode(F.sequence(F.lit(1), F.greatest(F.size("ranked"), F.lit(1)), F.lit(longest))).alias("start"),
        "ranked",
    ).select("id", "start", F.array_sort(F.array_distinct(F.array_compact(F.slice("ranked", F.col("start"), 2 * longest)))).alias("block"))
    room = 1 + F.least(F.size("block") - F.col("place") - 1, F.col("size") - F.col("at") - 1)
    shared = F.size(F.array_intersect("block", "ranks"))
    hits = (
        blocks.select("id", "start", "block", F.posexplode("block").alias("place", "rank"))
        .join(prefixes, "rank")
        .where((F.size("block") >= F.col("need")) & (room + F.least("place", "at") >= F.col("need")))
        .where(shared >= F.col("need"))
        .groupBy("id", "start")
        .agg(F.collect_set(F.struct("template", "label", "wider", (shared / F.col("size")).alias("share"))).alias("found"))
        .select("id", F.col("found.template").alias("templates"), F.explode("found").alias("hit"))
        .where(~F.arrays_overlap("hit.wider", "templates"))
        .groupBy("id")
        .agg(F.collect_set("hit.label").alias("more"), F.max("hit.share").alias("share"))
    )
    joined = based.join(hits.withColumnRenamed("id", "hit_id"), F.col("id").eqNullSafe(F.col("hit_id")), "left")
    return joined.select(
        F.col("id").alias(id_col),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
