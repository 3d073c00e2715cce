"""Find licence texts by the share of word pairs that they have in common with templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.outliers import let

# Notices as their licences word them: name, text.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

# Families of licences that differ in a word or a number: name, words in the notice, kind of work, versions.
GNU = (("GPL", "General", "program", ("2.0", "3.0")), ("LGPL", "Lesser General", "library", ("2.1", "3.0")),
       ("AGPL", "Affero General", "program", ("3.0",)))
# Creative Commons terms and their names in full; versions and what follows them.
TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
         "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
VERSIONS = {"4.0": "International", "3.0": "Unported"}


def family_notices() -> list[tuple[str, str]]:
    """Name and notice of every member of the families."""
    out = []
    for name, public, work, versions in GNU:
        for version in versions:
            number = version.removesuffix(".0")
            out += [(f"{name}-{version}", f"This work is licensed under the GNU {public} Public License, version {number}."),
                    (f"{name}-{version}", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {public} "
                                          f"Public License as published by the Free Software Foundation, either version {number} of the License, "
                                          "or (at your option) any later version.")]
    for terms, full in TERMS.items():
        for version, scope in VERSIONS.items():
            out += [(f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {full} {version} {scope} License."),
                    (f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}.")]
    return out


TEMPLATES = (*NOTICES, *family_notices())


def word_pairs(text: Column) -> Column:
    """Pairs of neighbouring words in their order, in lower case and without punctuation."""
    words = F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")
    return let(words, lambda w: F.when(F.size(w) > 1, F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)))
        .otherwise(F.array().cast("array<string>")))


def find_licenses(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licences that documents state: ``doc_id, license, similarity``, one row for each pair.

    Takes ``doc_id, text``; other columns are ignored. A notice may stand anywhere, also inside
    a longer line: every stretch that begins and ends with word pairs of a template is compared
    with it by the Dice coefficient of their pairs, and the best similarity counts if it is
    ``least`` or more. A stretch must also hold the template's version numbers. Where stretches of several licences overlap, the most similar one counts.
    Null and blank texts match nothing; repeated rows of a ``doc_id`` give one row.
    """
    numbered = lambda pair: pair.rlike(" [0-9]+$")
    known = documents.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, notice string")
    theirs = known.select("template", "license", F.array_distinct(word_pairs(F.col("notice"))).alias("pairs")).select(
        "template", "license", F.size("pairs").alias("m"), F.size(F.filter("pairs", numbered)).alias("numbers"), F.explode("pairs").alias("pair"))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_pairs(F.col("text")).alias("pairs"))
    ours = texts.select("row", "doc_id", F.posexplode("pairs").alias("at", "pair"))
    hits = ours.join(F.broadcast(theirs), "pair")  # a few rows for each template
    # A similar stretch is at most (2 - least) / least times as long as its template, besides pairs said again.
    near = Window.partitionBy("row", "template").orderBy(F.col("at") / F.col("m")).rangeBetween(-math.ceil((2 - least) / least), 0)
    ends = hits.select("row", "doc_id", "license", "m", "numbers", "at", F.collect_list(F.struct("at", "pair")).over(near).alias("held")).where(
        F.size("held") >= F.col("m") * least / (2 - least))

    def stretch(first: Column, i: Column) -> Column:
        part = F.slice("held", i + 1, F.size("held") - i)
        shared = F.size(F.array_distinct(F.transform(part, lambda x: x["pair"])))
        length = F.col("at") - first["at"] + 1 - F.size(part) + shared  # pairs said again count once
        similarity = 2.0 * shared / (F.col("m") + length)
        versions = F.size(F.array_distinct(F.filter(F.transform(part, lambda x: x["pair"]), numbered)))
        return F.struct(F.when((similarity >= least) & (versions == F.col("numbers")), similarity).otherwise(0.0).alias("similarity"),
                        first["at"].alias("start"))

    found = ends.select("row", "doc_id", "license", "at", F.array_max(F.transform("held", stretch)).alias("best")).where(
        F.col("best.similarity") >= least)
    rows = found.groupBy("row", "doc_id").agg(F.collect_list(F.struct("license", "best.similarity", "best.start", F.col("at").alias("end"))).alias("all"))
    beaten = lambda x: F.exists("all", lambda y: (y["similarity"] > x["similarity"]) & (y["license"] != x["license"])
                                & (y["start"] <= x["end"]) & (x["start"] <= y["end"]))
    return rows.select("doc_id", F.explode(F.filter("all", lambda x: ~beaten(x))).alias("x")).groupBy(
        "doc_id", F.col("x.license").alias("license")).agg(F.max("x.similarity").alias("similarity"))
