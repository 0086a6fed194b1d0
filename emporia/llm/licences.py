"""Find licence texts and notices by their word bigrams.

A document is read as one run of words, so line breaks, comment marks and
words beside a notice do not matter. Wherever one of a template's rare bigrams
occurs, the words that line up with the template are compared to it by the Dice
coefficient. A passage that reaches the wanted coefficient must hold some of
those bigrams. All of it is DataFrame code.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import stored

#: Notices, grants and full texts by which common licences are recognised. The full texts of AGPL and of Creative Commons
#: licences other than BY-SA are not among them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "under the Unlicense"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0."],
}
#: Names by which a sentence grants a licence, whatever its verb.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
}
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
       "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _licence, _names in NAMES.items():
    TEMPLATES[_licence] += [f"under the {terms}{name}" for name in _names for terms in ("", "terms of the ")]
for _licence, (_kind, _version) in GNU.items():
    _name = f"GNU {_kind} Public License"
    _start = f"is free software: you can redistribute it and/or modify it under the terms of the {_name}"
    TEMPLATES[_licence] += [
        f"under the {_name}, version {_version}", f"under the terms of the {_name}, version {_version}", f"under the {_name} v{_version}",
        f"{_start} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
        f"{_start} version {_version} as published by the Free Software Foundation.",
        f"{_start} as published by the Free Software Foundation; version {_version} of the License.",
    ]
for _licence in [name for name in TEMPLATES if name.startswith("CC-")]:
    _parts = _licence.split("-")[1:-1]
    _name = "-".join(CREATIVE_COMMONS[part] for part in _parts)
    TEMPLATES[_licence] += [f"under a Creative Commons {_name} 4.0 International License", f"under the Creative Commons {_name} 4.0 International License",
                            f"creativecommons.org/licenses/{'-'.join(_parts).lower()}/4.0"]
for _licence in TEMPLATES:
    TEMPLATES[_licence] += [f"SPDX-License-Identifier: {name}" for name in (("BSD-2-Clause", "BSD-3-Clause") if _licence == "BSD" else (_licence,))]
#: Full texts, in a folder for each licence.
for _path in sorted(Path(__file__).with_name("licence_texts").glob("*/*.txt")):
    TEMPLATES[_path.parent.name].append(_path.read_text(encoding="utf-8"))


def _words(text: Column) -> Column:
    """Letters and digits in lower case, cut at everything else."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(pairs, 1, F.size(words) - 1)


def _anchors(templates: list[list[str]], least: float) -> list[tuple]:
    """Rare bigrams of each template (given as words) with their places: (gram, template, at, step, need, weight).

    A passage of the wanted coefficient lacks at most ``lacking`` bigrams of
    its template, so it has at least ``need`` of the anchors.
    """
    common = Counter(w for words in templates for w in words)
    out = []
    for t, words in enumerate(templates):
        places = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            places[pair].append(at)
        lacking = int(len(places) * (1 - least / (2 - least)) + 1e-9)
        rare = sorted(places, key=lambda p: (common[p[0]] * common[p[1]], p))[: lacking + 1 + len(places) // 5]
        out += [(" ".join(pair), t, at, max(1, len(words) // 50), len(rare) - lacking, len(rare) / 20)
                for pair in rare for at in places[pair]]
    return out


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.85) -> DataFrame:
    """Licences named in each whole text of ``docs`` (doc_id, text).

    Returns doc_id and licences, an array of (licence, dice) in order of
    licence, with the best coefficient of each. A passage counts for its most
    similar template only, the first by name on a tie, and only from
    ``least`` up. Licences that the text of another one mentions do not count.
    The coefficient is twice the shared bigrams over the bigrams of both, each
    counted once. Null and empty texts, and texts without a licence, have an
    empty array; rows of the same doc_id share their findings. For long
    templates, passages are placed to a fiftieth of the template's length, and
    only by places where a twentieth of its rare bigrams line up, so a heavily
    edited text can score lower or be missed.
    """
    spark = docs.sparkSession
    known = [(t, *x) for t, x in enumerate((name, text) for name, texts in sorted(templates.items()) for text in texts)]
    known = spark.createDataFrame(known, "template int, licence string, text string").select("template", "licence", _words(F.col("text")).alias("words"))
    known = sorted(known.collect())
    anchors = _anchors([r.words for r in known], least)
    rare = sorted({gram for gram, *_ in anchors})
    anchors = spark.createDataFrame(anchors, "gram string, template int, at int, step int, need int, weight double")
    sought = spark.createDataFrame([(r.template, r.licence, len(r.words), max(1, len(r.words) // 50), r.words) for r in known],
                                   "template int, licence string, length int, step int, words array<string>")
    sought = sought.select("template", "licence", "length", "step", F.array_distinct(_bigrams(F.col("words"))).alias("sought"))

    # Few texts hold any rare bigram. Only they are read again; the others are never moved.
    def hit(gram: Column, place: Column) -> Column:
        return F.when(gram.isin(rare), F.struct(place.alias("place"), gram.alias("gram")))

    texts = docs.filter("text IS NOT NULL").select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
    texts = texts.withColumn("hits", F.array_compact(F.transform(_bigrams(F.col("words")), hit))).filter(F.size("hits") > 0)
    texts = stored(texts, "licence-candidates")
    grams = texts.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    start = (F.round((F.col("place") - F.col("at")) / F.col("step")) * F.col("step")).cast("int")
    starts = grams.join(F.broadcast(anchors), "gram").groupBy("row", "template", "need", "weight", start.alias("start")).agg(F.count("*").alias("n"))
    enough = starts.groupBy("row", "template", "need").agg(F.sum("n").alias("n")).filter("n >= need").select("row", "template")
    starts = stored(starts.filter("n >= weight").join(enough, ["row", "template"], "left_semi").select("row", "template", "start"), "licence-places")

    # Words put in or left out move the end of a passage against its start, so both are taken from any place that lines up.
    low, high = least / (2 - least), (2 - least) / least
    spans = starts.join(F.broadcast(sought.select("template", "length", "step")), "template")
    furthest = F.ceil((max(high - 1, 1 - low) * F.col("length") + 1) / F.col("step")).cast("int")
    moved = F.explode(F.transform(F.sequence(-furthest, furthest), lambda k: k * F.col("step"))).alias("moved")
    spans = spans.select("row", "template", "length", F.col("start").alias("first"), moved)
    spans = spans.filter((F.col("moved") + F.col("length")).between(low * F.col("length") - 1, high * F.col("length") + 1))
    spans = spans.withColumn("start", F.col("first") + F.col("moved")).join(starts, ["row", "template", "start"])
    spans = spans.select("row", "template", F.greatest("first", F.lit(0)).alias("first"), (F.col("start") + F.col("length")).alias("end")).distinct()
    # Each passage is cut out as the rows are joined, so a long text is not copied for every passage in it.
    end = F.least("end", F.size("words"))
    read = texts.select("row", "doc_id", "words").join(spans, "row").filter(end > F.col("first") + 1).select(
        "row", "doc_id", "template", "first", end.alias("end"), F.slice("words", F.col("first") + 1, end - F.col("first")).alias("passage"))
    read = read.withColumn("own", F.array_distinct(_bigrams(F.col("passage")))).drop("passage").join(F.broadcast(sought), "template")
    dice = 2 * F.size(F.array_intersect("own", "sought")) / (F.size("own") + F.size("sought"))
    read = read.select("row", "doc_id", "licence", "first", "end", dice.alias("dice")).filter(F.col("dice") >= least)

    # Spans of about the same length and middle are one passage; two scales, so that no pair is parted by rounding.
    for k, shift in enumerate((0.0, 0.5)):
        scale = F.floor(F.log2(F.col("end") - F.col("first")) + shift)
        middle = F.floor(10 * (F.col("first") + F.col("end")) / F.pow(F.lit(2.0), scale))
        same = Window.partitionBy("row", scale).orderBy(middle).rangeBetween(-7, 7)
        read = read.withColumn(f"best{k}", F.min(F.struct(-F.col("dice"), "licence")).over(same)["licence"])
    read = read.filter("licence = best0 AND licence = best1")
    before = Window.partitionBy("row").orderBy("first", F.desc("end"), "licence").rowsBetween(Window.unboundedPreceding, -1)
    read = read.withColumn("around", F.max(F.struct("end", "licence")).over(before))
    read = read.filter("around IS NULL OR around.end < end OR around.licence = licence")
    found = read.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"))
    found = found.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("licence", "dice"))).alias("licences"))
    none = F.array().cast("array<struct<licence:string,dice:double>>")
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("licences", none).alias("licences"))
