"""Search for licence notices and licence texts by their word bigrams."""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import whole_texts

FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as"
        " published by the Free Software Foundation, either version {1} of the License, or (at your option) any later"
        " version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without"
        " even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
       " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
       " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
       " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
       " with the distribution.")
# Notices by which works commonly state their licence, the texts of short licences, and how the long ones begin.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
                   " TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity"),
    ("GPL-2.0", FREE.format("General Public License", 2)),
    ("GPL-3.0", FREE.format("General Public License", 3)),
    ("LGPL-3.0", FREE.format("Lesser General Public License", 3)),
    ("AGPL-3.0", FREE.format("Affero General Public License", 3)),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("BSD-2-Clause", BSD + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                     " or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
            " fee is hereby granted, provided that the above copyright notice and this permission notice appear"
            " in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
            " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
            " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
            " furnished to do so, subject to the following conditions: The above copyright notice and this"
            " permission notice shall be included in all copies or substantial portions of the Software."),
)
MIN_DICE = 0.8
# Words too common in any text to point to a licence.
COMMON_WORDS = frozenset("a all and any be by for in is it of or that the this to with".split())


def words_of(text: Column) -> Column:
    """Words in lower case, without punctuation."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.lit(1 << 30)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))


def least_words(pairs: list[str], min_dice: float) -> int:
    """How many of a template's less common words a passage must hold at least to be similar enough.

    It shares so many of the template's pairs that the words in them are at least
    those with the most pairs each.
    """
    pairs_of = Counter(w for p in pairs for w in p.split(" "))
    ends, words = 2 * ceil(len(pairs) * min_dice / (2 - min_dice)), 0
    for n in sorted(pairs_of.values(), reverse=True):
        if ends > 0:
            ends, words = ends - n, words + 1
    return words - len(COMMON_WORDS & pairs_of.keys())


def telling_pairs(words: list[str], min_dice: float) -> dict[str, list[int]]:
    """So many pairs of a template that every passage similar enough has one of them, and their places."""
    places: dict[str, list[int]] = {}
    for at, pair in enumerate(zip(words, words[1:])):
        places.setdefault(" ".join(pair), []).append(at)
    n = len(places) - ceil(len(places) * min_dice / (2 - min_dice)) + 1
    rarest = sorted(places, key=lambda p: (len(COMMON_WORDS & set(p.split(" "))), -len(p), p))
    return {p: places[p] for p in rarest[:n]}


def dice(a: Column, b: Column) -> Column:
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def find_windows(docs: DataFrame, templates: tuple[tuple[str, str], ...], min_dice: float) -> DataFrame:
    """Passages of a template's length, anywhere in a text, that are similar to it: doc_id, licence, similarity.

    Each telling pair of a template that a text holds gives the window in which
    it has the same place as in the template. Of windows that overlap by more than
    half of the shorter one, the most similar counts, then the first by name.
    """
    spark = docs.sparkSession
    lists = spark.range(1).select(*[words_of(F.lit(text)).alias(str(i)) for i, (_, text) in enumerate(templates)]).first()
    telling = [(pair, i, at, len(words)) for i, words in enumerate(lists)
               for pair, places in telling_pairs(words, min_dice).items() for at in places]
    known = spark.createDataFrame([(i, name, sorted({" ".join(p) for p in zip(words, words[1:])}))
                                   for i, ((name, _), words) in enumerate(zip(templates, lists))],
                                  "template int, licence string, known array<string>")
    begin = F.col("at") - F.col("place")
    windows = (whole_texts(docs).select("doc_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))
               .select("doc_id", "words", F.posexplode("words").alias("at", "word"))
               .where(F.col("word").isin(sorted({pair.split(" ")[0] for pair, *_ in telling})))
               .withColumn("pair", F.concat("word", F.lit(" "), F.get("words", F.col("at") + 1)))
               .join(F.broadcast(spark.createDataFrame(telling, "pair string, template int, place int, length int")), "pair")
               .select("doc_id", "template", F.greatest(begin, F.lit(0)).alias("begin"), (begin + F.col("length")).alias("end"),
                       F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("length") + F.least(begin, F.lit(0))).alias("words"))
               .distinct())
    similar = (windows.select("doc_id", "template", "begin", "end", F.explode(F.array(bigrams(F.col("words")))).alias("pairs"))
               .join(F.broadcast(known), "template")
               .select("doc_id", F.struct("begin", "end", dice(F.col("pairs"), F.col("known")).alias("similarity"), "licence").alias("own"))
               .where(F.col("own.similarity") >= min_dice))

    def beaten(a: Column, b: Column) -> Column:
        shared = F.least(a["end"], b["end"]) - F.greatest(a["begin"], b["begin"])
        return (2 * shared > F.least(a["end"] - a["begin"], b["end"] - b["begin"])) & (
            (b["similarity"] > a["similarity"]) | ((b["similarity"] == a["similarity"]) & (b["licence"] < a["licence"])))

    return (similar.groupBy("doc_id").agg(F.collect_set("own").alias("every"))
            .select("doc_id", F.explode(F.filter("every", lambda a: ~F.exists("every", lambda b: beaten(a, b)))).alias("own"))
            .select("doc_id", "own.licence", "own.similarity"))


def find_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """Find the licences that documents state or consist of.

    Each line of a document, its whole text, and passages of a template's length
    across lines or inside them are compared with the templates by the Dice
    coefficient of their sets of word bigrams. A template is skipped
    when the two sizes alone keep the coefficient under ``min_dice``. Returns one
    row per document and licence found: doc_id, licence, its best similarity, and
    n_lines, the lines that consist of it (0: it is part of a line or goes over several). Of several
    templates, a passage counts for the most similar one, then the first by name.
    Null and empty texts state none; repeated rows count together.
    """
    found = docs.sparkSession.range(1).select(*[
        bigrams(words_of(F.lit(text))).alias(str(i)) for i, (_, text) in enumerate(templates)]).first()
    known = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"))
                      for (name, _), pairs in zip(templates, found)])

    telling = sorted({w for pairs in found for p in pairs for w in p.split(" ")} - COMMON_WORDS)
    least = min(least_words(pairs, min_dice) for pairs in found)

    ratio = min_dice / (2 - min_dice)

    def similar(t: Column) -> Column:
        both = F.size(F.array_intersect("pairs", t["pairs"]))
        return F.struct((2.0 * both / (F.size("pairs") + F.size(t["pairs"]))).alias("similarity"), t["licence"].alias("licence"))

    fitting = F.filter("known", lambda t: (F.size("pairs") >= ratio * F.size(t["pairs"]))
                       & (F.size("pairs") * ratio <= F.size(t["pairs"])))
    best = F.array_sort(F.filter(F.transform(fitting, similar), lambda s: s["similarity"] >= min_dice),
                        lambda a, b: F.when(a["similarity"] > b["similarity"], -1)
                        .when(a["similarity"] < b["similarity"], 1)
                        .when(a["licence"] < b["licence"], -1).when(a["licence"] > b["licence"], 1).otherwise(0))
    passages = F.concat(F.array(F.struct(F.lit(0).alias("line"), F.array_remove(F.flatten("lines"), "").alias("words"))),
                        F.transform("lines", lambda x: F.struct(F.lit(1).alias("line"), x.alias("words"))))
    # Exploding an array of one element keeps Spark from working it out again at every use.
    stated = (whole_texts(docs)
              .select("doc_id", F.explode(F.array(F.transform(F.split("text", "\n", -1), words_of))).alias("lines"))
              .select("doc_id", F.inline(passages))
              .where(F.size(F.array_intersect("words", F.array(*map(F.lit, telling)))) >= least)
              .select("doc_id", "line", F.explode(F.array(bigrams(F.col("words")))).alias("pairs"))
              .select("doc_id", "line", "pairs", known.alias("known"))
              .select("doc_id", "line", F.explode(F.slice(best, 1, 1)).alias("best"))
              .select("doc_id", "best.licence", "best.similarity", "line"))
    return (stated.union(find_windows(docs, templates, min_dice).withColumn("line", F.lit(0)))
            .groupBy("doc_id", "licence")
            .agg(F.max("similarity").alias("similarity"), F.sum("line").cast("long").alias("n_lines")))
