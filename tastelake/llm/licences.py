"""Licence notices in texts, by the Dice coefficient over word bigrams.

A notice can stand anywhere: within a sentence, over several lines, or in the midst of a licence's
full text. So a template is compared with the passages of its own length that may resemble it.

* A passage that reaches the least similarity lacks only a few of the template's bigrams. One of
  its rarest bigrams, taken in that number plus one, must therefore occur in the passage. Where
  such a bigram occurs it also tells where the passage starts.
* Two texts share at most as many bigrams as the shorter one has. A passage that is cut short by
  the end of its text is compared only if its size still allows the least similarity.

Only built-in DataFrame functions are used. Texts are read once and stay where they are; only
passages that resemble a template are shuffled, to keep the best one at each place.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SIMILARITY = 0.75

#: Notices that licences ask to be put on a work, common short forms, and parts of the licences
#: themselves that no other licence has.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'),
    ("BSD-2-Clause", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
]

#: What is not part of a word: anything but letters and digits, and full stops between digits.
_NOT_WORD = r"[^\p{L}\p{N}.]+|\.(?!\p{N})"
#: Words that any text has. Bigrams with one of them are rare less often.
_COMMON = frozenset("a an and any as be by for from in is it may of on or that the this to under use with you".split())


def _template_words(text: str) -> list[str]:
    return re.sub(r"[^\w.]+|_|\.(?!\d)", " ", text.lower()).split()


def template_rows(templates: list[tuple[str, str]], min_similarity: float) -> list[tuple]:
    """(pair, offset, n_words, licence, pairs, least) for each bigram that can start a comparison:
    where it stands in the template, the template's size and distinct bigrams, and the least
    number of bigrams that a passage needs to reach the similarity."""
    rows = []
    for licence, text in templates:
        words = _template_words(text)
        places = {pair: i for i, pair in reversed(list(enumerate(map(" ".join, zip(words, words[1:])))))}
        least = math.ceil(len(places) * min_similarity / (2 - min_similarity) - 1e-9)
        # A passage shares at least so many bigrams, so it lacks one fewer than are taken here.
        taken = len(places) - least + 1
        rarest = sorted(places, key=lambda p: (sum(w in _COMMON for w in p.split()), -len(p), p))[:taken]
        rows += [(pair, places[pair], len(words), licence, list(places), least) for pair in rarest]
    return rows


def _passages(words: Column, pairs: list[str], reach: int) -> Column:
    """(at, pair, around) for every place in ``words`` where one of ``pairs`` stands, with
    ``reach`` words before and after it."""
    def found(ws: Column) -> Column:
        pair = lambda w, i: F.concat_ws(" ", w, F.get(ws, i + 1))
        places = F.filter(F.transform(ws, lambda w, i: F.when(pair(w, i).isin(pairs), i)), lambda i: i.isNotNull())
        return F.transform(places, lambda i: F.struct(
            i.alias("at"), pair(F.get(ws, i), i).alias("pair"),
            F.slice(ws, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach).alias("around")))
    # The words are bound to a lambda variable, or they would be made again at every use.
    return F.flatten(F.transform(F.array(words), found))


def licence_notices(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: list[tuple[str, str]] = TEMPLATES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row for each place of a text that resembles a licence notice: ``id_col``, start and
    n_words (from which word on, and how many), licence, similarity.

    Of passages that overlap the one that shares the most bigrams counts, then the most similar
    one. A bigram that repeats counts once towards what is shared. Null and empty texts have
    nothing to report. Repeated rows give repeated results, and a null id is kept. Other columns
    are ignored."""
    rows = template_rows(templates, min_similarity)
    reach = max(r[2] for r in rows)
    known = df.sparkSession.createDataFrame(
        rows, "_pair string, _offset int, _size int, licence string, _template array<string>, _least int")
    words = F.split(F.trim(F.regexp_replace(F.lower(F.col(text_col)), _NOT_WORD, " ")), " +")
    places = df.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"),
                       _passages(words, sorted({r[0] for r in rows}), reach).alias("_places"))
    places = places.where(F.size("_places") > 0).select("_id", "_row", F.explode("_places").alias("_p")).select("_id", "_row", "_p.*")
    # A few rows for each template, whatever the input.
    fitting = places.join(F.broadcast(known), F.col("pair") == F.col("_pair"))
    start = F.greatest(F.col("at") - F.col("_offset"), F.lit(0))
    before = F.least(F.col("at"), F.lit(reach))  # words of ``around`` before the bigram
    passage = F.slice("around", start - F.col("at") + before + 1, F.col("_size") - F.greatest(F.col("_offset") - F.col("at"), F.lit(0)))
    compared = fitting.select("_id", "_row", start.alias("start"), "licence", "_template", "_least", passage.alias("_words"))
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0))),
                       lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    own = compared.where(F.size("_words") > F.col("_least")).withColumn("_own", F.array_distinct(F.array_compact(pairs)))
    shared = F.size(F.array_intersect("_own", "_template"))
    scored = (own.select("_id", "_row", "start", F.size("_words").alias("n_words"), "licence", shared.alias("_shared"),
                         (2.0 * shared / (F.size("_own") + F.size("_template"))).alias("similarity"))
              .where(F.col("similarity") >= min_similarity))
    # Passages that overlap, in a chain, are one place.
    along = Window.partitionBy("_row").orderBy("start", "n_words")
    reached = F.max(F.col("start") + F.col("n_words")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached > F.col("start"), 0).otherwise(1)
    numbered = scored.withColumn("_opens", opens).withColumn("_place", F.sum("_opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.max(F.struct("_shared", "similarity", "licence", (-F.col("start")).alias("_from"), "n_words")).alias("_b")
    return (numbered.groupBy("_row", "_place").agg(F.first("_id").alias("_id"), best)
            .select(F.col("_id").alias(id_col), (-F.col("_b._from")).alias("start"), "_b.n_words", "_b.licence", "_b.similarity"))
