"""Finding licence notices with a classifier trained on the licences' own wording.

A logistic regression over the words and word pairs of the notices tells licence families
apart, and from everything else.  It judges overlapping windows of a few words, so that a
notice is found inside a longer line too.  It learns from the notices below, each in many copies
with words left out, alone and between ordinary words, and from all ordinary windows of the corpus.  A
prediction counts only if it is surer than nearly all ordinary windows are, and if the window
shares enough telling word pairs with a notice of that family: pairs that no other family's notices hold.
Members of a family with duties of their own, such as the Lesser GPL, are told apart by their names.
"""

from __future__ import annotations

from random import Random

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.stored import stored

# Customary notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "artistic": ["Licensed under the Artistic License 2.0.", "SPDX-License-Identifier: Artistic-2.0"],
    "boost": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-ND 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc0": [
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "eclipse": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "eupl": ["Licensed under the EUPL, Version 1.2.", "Licensed under the European Union Public Licence 1.2.", "SPDX-License-Identifier: EUPL-1.2"],
    "gfdl": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
    "unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ],
    "zlib": [
        "Released under the zlib License.",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages",
        "SPDX-License-Identifier: Zlib",
    ],
}
# Names of a family's members with duties of their own, in words as the windows hold them.
_BY, _NC, _ND, _SA = r"\b(cc|commons) (by|attribution)", " (nc|non ?commercial)", r" (nd|no ?deriv\w*( works)?)", " (sa|share ?alike)"
MEMBERS = {
    "cc-by": {
        "cc-by": rf"{_BY}\b(?!{_NC}\b|{_ND}\b|{_SA}\b)",
        "cc-by-nc": rf"{_BY}{_NC}\b(?!{_ND}\b|{_SA}\b)",
        "cc-by-nc-nd": rf"{_BY}{_NC}{_ND}\b",
        "cc-by-nc-sa": rf"{_BY}{_NC}{_SA}\b",
        "cc-by-nd": rf"{_BY}{_ND}\b",
        "cc-by-sa": rf"{_BY}{_SA}\b",
    },
    "gpl": {
        "agpl": r"\baffero general public\b|\bagpl",
        "gpl": r"\bgnu general public\b|\bgpl",
        "lgpl": r"\b(lesser|library) general public\b|\blgpl",
    },
}
FAMILIES = ("unknown", *NOTICES)
# Windows of so many words begin at every so many words of a line.
WINDOW_WORDS = 12
WINDOW_STEP = 6
# So many words after a window are seen too when a member is named.
NAME_WORDS = 5
COPIES = 60
# All ordinary windows together weigh at most as much as so many copies of notices.
ORDINARY = 4_000
# The surest part of ordinary windows that a prediction must beat.
CALIBRATED = 0.999
MIN_SHARED = 0.5
LETTER = r"\p{L}"
# Stands for any word that no notice holds.
OTHER = "*"


def _words(paragraph):
    """Lower-case words without the marks between them."""
    return F.array_remove(F.split(F.lower(paragraph), r"""[ \t\r.,;:()<>/"'-]+"""), "")


def _pairs(words):
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def _vocabulary(notices: DataFrame) -> tuple[list[str], list[str]]:
    """All words and all word pairs of the notices."""
    rows = notices.select(_words(F.col("notice")).alias("words")).select("words", _pairs(F.col("words")).alias("pairs")).collect()
    return sorted({w for r in rows for w in r.words}), sorted({p for r in rows for p in r.pairs})


def _listed(found, words: list[str]):
    """The words found, with ``OTHER`` for those that are not among ``words``."""
    return F.transform(found, lambda w: F.when(w.isin(words), w).otherwise(OTHER))


def _features(rows: DataFrame, words: list[str], pairs: list[str]) -> DataFrame:
    """Add the counts of ``terms``."""
    return CountVectorizerModel.from_vocabulary([OTHER, *words, *pairs], inputCol="terms", outputCol="features").transform(rows)


def _terms(rows: DataFrame, words: list[str], pairs: list[str]) -> DataFrame:
    """Add the features of ``words``."""
    terms = F.concat(_listed(F.col("words"), words), _pairs(F.col("words")))
    return _features(rows.withColumn("terms", terms), words, pairs)


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(FAMILIES.index(family), text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "label int, notice string")


def _telling_pairs(notices: DataFrame) -> DataFrame:
    """``family`` and ``notices``: for each notice the word pairs that only its family's notices hold."""
    pairs = notices.select("label", "notice", F.explode(F.array_distinct(_pairs(_words(F.col("notice"))))).alias("pair"))
    own = pairs.groupBy("pair").agg(F.count_distinct("label").alias("families")).where("families = 1").select("pair")
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("label") + 1).alias("family")
    return pairs.join(own, "pair").groupBy(family, "notice").agg(F.collect_list("pair").alias("pairs")).groupBy("family").agg(
        F.collect_list("pairs").alias("notices")
    )


def _known_pairs(notices: DataFrame) -> list[str]:
    """All telling word pairs of the notices."""
    found = _telling_pairs(notices).select(F.explode(F.flatten("notices")))
    return sorted({r[0] for r in found.collect()})


def _windows(words, length: int):
    """The first ``length`` words from the start of each overlapping window of a line; a short line is one window."""
    last = F.greatest(F.lit(0), F.ceil((F.size(words) - WINDOW_WORDS) / WINDOW_STEP)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(words, i * WINDOW_STEP + 1, length))


def _members(family, words):
    """The members of a family that the words name, in an array."""
    text = F.array_join(words, " ")
    named = [F.when((family == f) & text.rlike(pattern), F.lit(name)) for f, names in MEMBERS.items() for name, pattern in names.items()]
    return F.array_compact(F.array(*named))


def ordinary_windows(docs: DataFrame) -> DataFrame:
    """All windows of ``docs`` without a telling word pair: ``terms`` and the ``count`` of windows that have just these.

    Terms are the words and word pairs that notices hold, each as often as it occurs, and ``OTHER`` for each other word.
    """
    notices = _notices(docs.sparkSession)
    words, pairs = _vocabulary(notices)
    lines = docs.select(F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line"))
    lines = lines.select(_listed(_words(F.col("line")), words).alias("words"))
    windows = F.transform(_windows(F.col("words"), WINDOW_WORDS), lambda w: F.array_join(w, " "))
    # Equal windows are brought together as short strings, before anything else is done with them.
    found = lines.select(F.explode(windows).alias("window")).where("window <> ''").groupBy("window").count()
    found = found.select(F.split("window", " ").alias("words"), "count")
    found = found.select("words", _pairs(F.col("words")).alias("pairs"), "count").where(~F.arrays_overlap("pairs", F.lit(_known_pairs(notices))))
    terms = F.array_sort(F.concat("words", F.filter("pairs", lambda p: p.isin(pairs))))
    return found.groupBy(terms.alias("terms")).agg(F.sum("count").alias("count"))


def _copies(notices: list[tuple[int, list[str]]], ordinary: dict[str, int]) -> list[tuple[int, list[str]]]:
    """Windows that hold a notice or a part of it, with words left out; every other one is filled with ordinary words.

    ``ordinary`` says how often the corpus holds each word.
    """
    random, rows = Random(0), []
    for label, words in notices:
        for copy in range(COPIES):
            kept = [w for w in words if copy < 2 or random.random() >= 0.15]
            start = random.randint(0, max(0, len(kept) - WINDOW_WORDS))
            kept = kept[start : start + WINDOW_WORDS]
            if copy % 2 and ordinary:
                room = WINDOW_WORDS - len(kept)
                before = random.randint(0, room)
                filling = random.choices(list(ordinary), list(ordinary.values()), k=room)
                kept = filling[:before] + kept + filling[before:]
            rows.append((label, kept))
    return rows


def _with_family(scored: DataFrame) -> DataFrame:
    """Add the likeliest licence family and its probability."""
    chances = vector_to_array("probability")
    known = F.slice(chances, 2, len(FAMILIES) - 1)
    return scored.withColumn("chance", F.array_max(known)).withColumn(
        "family", F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.array_position(known, F.array_max(known)).cast("int"))
    )


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability from which it is believed.

    All windows of ``docs`` without a telling word pair are ordinary.  Equal ones are learnt from as one
    with their number as its weight, and all but a thousandth of them stay below the limit.
    """
    spark = docs.sparkSession
    notices = _notices(spark)
    words, pairs = _vocabulary(notices)
    ordinary = stored(ordinary_windows(docs), "ordinary_windows")
    listed = ordinary.select(F.explode("terms").alias("word"), "count").where(F.col("word").isin([OTHER, *words]))
    often = {r.word: r.total for r in listed.groupBy("word").agg(F.sum("count").alias("total")).orderBy("word").collect()}
    total = ordinary.agg(F.sum("count")).first()[0] or 0
    wording = [(r.label, r.words) for r in notices.select("label", _words(F.col("notice")).alias("words")).collect()]
    copies = spark.createDataFrame([*_copies(wording, often), (0, [])], "label int, words array<string>")
    ordinary = _features(ordinary, words, pairs)
    weight = F.col("count") * min(1.0, ORDINARY / max(1, total))
    learnt = _terms(copies.coalesce(1), words, pairs).select("label", "features", F.lit(1.0).alias("weight")).unionByName(
        ordinary.select(F.lit(0).alias("label"), "features", weight.alias("weight"))
    )
    model = LogisticRegression(regParam=1e-4, maxIter=60, weightCol="weight").fit(learnt)
    # Rounded, so that there are few different values whatever the size of the corpus.
    chance = F.round("chance", 4)
    limit = _with_family(model.transform(ordinary)).agg(F.percentile(chance, F.lit(CALIBRATED), F.col("count"))).first()[0] or 0.0
    return model, max(0.5, limit)


def find_notices(docs: DataFrame, model: LogisticRegressionModel, limit: float) -> DataFrame:
    """The licence notices in ``docs`` (``doc_id``, ``text``), one row for each family in a line.

    Returns ``doc_id``, ``line`` (from 0), ``family``, ``chance`` (the classifier's probability)
    and ``shared``: the part of the telling word pairs that a window of the line has in common with the
    closest notice of the family, out of the shorter one's pairs.  Where windows overlap, the one
    that shares most decides the family.  A line that names several members of a family, such as
    the GPL and the Lesser GPL, gives a row for each.  Null and empty texts hold none.
    """
    # Words are made before lines become rows: a filter on the result would split each line again and again.
    words = F.transform(F.split(F.col("text").cast("string"), "\n"), lambda line: F.when(line.rlike(LETTER), _words(line)))
    lines = docs.select("doc_id", F.posexplode(words).alias("line", "words")).where("words IS NOT NULL")
    notices = _notices(docs.sparkSession)
    # A window without a telling word pair cannot share enough, so it needs no prediction.
    known = F.lit(_known_pairs(notices))
    lines = lines.where(F.arrays_overlap(_pairs(F.col("words")), known))
    rows = lines.select("doc_id", "line", F.posexplode(_windows(F.col("words"), WINDOW_WORDS + NAME_WORDS)).alias("window", "wide"))
    rows = rows.withColumn("words", F.slice("wide", 1, WINDOW_WORDS))
    rows = rows.where(F.arrays_overlap(_pairs(F.col("words")), known))
    likely = _with_family(model.transform(_terms(rows, *_vocabulary(notices)))).where(F.col("chance") >= limit)
    own = F.array_distinct(_pairs(F.col("words")))
    shared = F.transform(
        "notices", lambda n: F.size(F.array_intersect(n, F.col("own"))) / F.greatest(F.lit(1), F.least(F.size(n), F.size("own")))
    )
    found = (
        likely.withColumn("own", own).join(F.broadcast(_telling_pairs(notices)), "family")  # one row per family
        .select("doc_id", "line", "window", "family", "chance", F.array_max(shared).alias("shared"), _members(F.col("family"), F.col("wide")).alias("members"))
        .where(F.col("shared") >= MIN_SHARED)
    )
    near = Window.partitionBy("doc_id", "line").orderBy("window").rangeBetween(-1, 1)
    best = F.struct("shared", "chance") == F.max(F.struct("shared", "chance")).over(near)
    by_line = found.withColumn("best", best).groupBy("doc_id", "line", "family").agg(
        F.max(F.when(F.col("best"), F.col("chance"))).alias("chance"), F.max("shared").alias("shared"),
        F.array_distinct(F.flatten(F.collect_set("members"))).alias("members"),
    ).where("chance IS NOT NULL")
    names = F.when(F.size("members") > 0, F.col("members")).otherwise(F.array("family"))
    return by_line.select("doc_id", "line", F.explode(names).alias("family"), "chance", "shared")
