"""Finds licence notices in files and passes them down the directory tree.

Every line and every paragraph of a file that may speak of a licence is compared with
templates by the cosine of their TF-IDF vectors.  Paragraphs are needed because notices are
wrapped, and comment marks count as white space.  A file without a notice takes the licence of
the nearest directory above it that has a licence file.  DataFrame functions do all of the work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by SPDX identifier, as projects write them in headers and licence files.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
#: Every template has one of these; text with none of them speaks of no licence.
ANCHOR = r"(?i)licen[cs]e|permi(?:ssion|tted)|redistribut|public domain|all rights reserved"
#: What a notice says about itself counts for less than a licence: only where nothing else is found.
WEAK = ["LicenseRef-All-Rights-Reserved", "BSD-2-Clause"]
#: Names of files that license the directory they lie in.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)(\.[a-z]+)?$"


def templates(spark: SparkSession) -> DataFrame:
    """The built-in templates as ``(license, text)``, and an SPDX tag for each licence."""
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in TEMPLATES)]
    return spark.createDataFrame(TEMPLATES + tags, "license string, text string")


def _passages(text: Column) -> Column:
    """The lines and paragraphs of ``text`` that may hold a notice, in lower-case words."""
    paragraphs = F.split(text, r"\n[^A-Za-z0-9\n]*(?=\n)")
    held = F.filter(F.concat(F.split(text, "\n"), paragraphs), lambda part: part.rlike(ANCHOR))
    return F.array_distinct(F.transform(held, lambda part: F.trim(F.regexp_replace(
        F.lower(part), "[^a-z0-9]+", " "))))


def _terms(text: Column) -> Column:
    """Lower-case words, and pairs of neighbours, which tell versions and variants apart."""
    words = F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def _weigh(counts: DataFrame, rarity: DataFrame, rarest: float, key: str) -> DataFrame:
    """Unit vectors ``(key, term, weight)`` of the counts ``(key, term, n)``."""
    weighed = counts.join(rarity, "term", "left").select(
        key, "term", (F.col("n") * F.coalesce("idf", F.lit(rarest))).alias("w"))
    norms = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighed.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("weight"))


def match_notices(files: DataFrame, known: DataFrame, path_col: str = "path", text_col: str = "text",
                  least: float = 0.6) -> DataFrame:
    """Rows ``(path, license, similarity)``: the best template of each file with a notice.

    Reads whole texts.  Licences in ``WEAK`` give way to any other, since their words also
    stand in longer licences; of equally similar ones the first by name is taken.  Equal
    passages are compared once, however many files have them.
    """
    lines = files.where(F.col(text_col).rlike(ANCHOR)).select(
        F.col(path_col).alias("path"), F.explode(_passages(F.col(text_col))).alias("passage")).withColumn(
        "line", F.md5("passage"))
    # From here on a passage goes by its digest, however long it is.
    distinct = lines.select("line", "passage").dropDuplicates(["line"])
    counts = distinct.select("line", F.explode(_terms(F.col("passage"))).alias("term")).groupBy(
        "line", "term").agg(F.count("*").alias("n"))
    forms = known.where("license IS NOT NULL AND text IS NOT NULL").select(
        F.struct("license", "text").alias("form"), F.explode(_terms(F.col("text"))).alias("term"))
    total = max(known.count(), 1)
    rarity = forms.groupBy("term").agg(
        (F.log(F.lit(total + 1) / (F.count_distinct("form") + 1)) + 1).alias("idf"))
    rarest = math.log(total + 1) + 1
    own = _weigh(counts, rarity, rarest, "line")
    other = _weigh(forms.groupBy("form", "term").agg(F.count("*").alias("n")), rarity, rarest, "form")
    scores = own.join(other.withColumnRenamed("weight", "v"), "term").groupBy("line", "form").agg(
        F.sum(F.col("weight") * F.col("v")).alias("similarity"))
    best = scores.where(F.col("similarity") >= least).groupBy("line").agg(F.min(F.struct(
        F.col("form.license").isin(WEAK).alias("weak"), (-F.round("similarity", 9)).alias("s"),
        F.col("form.license").alias("license"))).alias("best"))
    return lines.select("path", "line").join(best, "line").groupBy("path").agg(F.min("best").alias("best")).select(
        "path", "best.license", (-F.col("best.s")).alias("similarity"))


def scan_licenses(files: DataFrame, known: DataFrame | None = None, path_col: str = "path",
                  text_col: str = "text") -> DataFrame:
    """Rows ``(path, license, similarity, origin)``, one for each distinct path.

    ``origin`` is the path the licence comes from: the file itself, or the licence file
    of the nearest directory above.  Files without either have nulls.  A null or empty
    text has no notice, a null path is left out as it lies in no directory, and rows
    that repeat a path are one file.
    """
    known = templates(files.sparkSession) if known is None else known
    named = files.where(F.col(path_col).isNotNull())
    found = match_notices(named, known, path_col, text_col)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    paths = named.select(F.col(path_col).alias("path")).distinct().withColumn("folder", folder)
    owners = found.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)).groupBy(
        folder.alias("above")).agg(F.min(F.struct("path", "license", "similarity")).alias("owner"))
    # Each directory is resolved once, whatever the number of files in it.
    steps = F.split("folder", "/")
    above = paths.select("folder").distinct().select("folder", F.explode(F.concat(
        F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(
            F.slice(steps, F.lit(1), i), "/")))).alias("above"))
    nearest = above.join(owners, "above").groupBy("folder").agg(
        F.max_by("owner", F.length("above")).alias("owner"))
    return (paths.join(found, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "owner.license").alias("license"),
        F.coalesce("similarity", "owner.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("owner.path")).alias("origin")))
