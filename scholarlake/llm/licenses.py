"""License notices in documents, with DataFrame functions only.

A notice template is known by its shingles of ``SHINGLE`` words. Shingles that
no template holds can neither be part of a notice nor count for one, so a
document keeps only the known ones with their positions.

1. For every length of a template, overlapping windows little longer than it
   cover the text, so that each notice lies whole inside one. A window keeps the
   shingles that templates of its length have.
2. Each window and each template gets ``BANDS`` MinHash bands of one row. A
   template is retrieved when a band agrees. Where a window contains
   ``CONTAINED`` of it, they agree in more than half of all shingles they have
   (0.8 m of at most 1.25 m + 0.2 m), so one in 5 million is missed at most.
3. A retrieved template is a match when the window contains at least
   ``CONTAINED`` of its distinct shingles, unless a better match explains them
   all: a notice for version 3 is not one for version 2 as well.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINED = 0.8
BANDS = 20
#: License, its name after "GNU" and its version.
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
       ("LGPL-2.0", "Lesser General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
       ("AGPL-3.0", "Affero General", "3")]
#: Source headers of the GNU licenses, with and without a choice of later versions.
GNU_HEADERS = [f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {{name}} "
               f"Public License{terms}" for work in ("program", "library") for terms in (
                   " as published by the Free Software Foundation, either version {version} of the License",
                   ", version {version}, as published by the Free Software Foundation")]
#: Short notices by which documents state their license, and openings of the license texts themselves.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0",
                "made available under the terms of the Eclipse Public License 1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License v2.0",
                "made available under the terms of the Eclipse Public License v. 2.0",
                "made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Creative Commons terms by their short and long names.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Licenses by their identifiers, as tags in source files name them.
IDENTIFIERS = ["MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause",
               "MPL-2.0", "EPL-2.0", "BSL-1.0", "ISC", "Zlib", "Unlicense"]
for identifier in IDENTIFIERS:
    NOTICES.setdefault(identifier, []).append(f"SPDX-License-Identifier: {identifier}")
for license_name, gnu_name, gnu_version in GNU:
    NOTICES.setdefault(license_name, []).extend(h.format(name=gnu_name, version=gnu_version) for h in GNU_HEADERS)
for short, full in CREATIVE_COMMONS.items():
    NOTICES[f"CC-{short}-4.0"] = [f"Licensed under CC {short} 4.0.",
                                  f"This work is licensed under a Creative Commons {full} 4.0 International License."]


def notice_table(spark: SparkSession) -> DataFrame:
    """The notices above as (license, notice)."""
    return spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts],
                                 "license string, notice string")


def word_hashes(text: Column) -> Column:
    """Hash of every lower-cased run of letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(hashes: Column, words: int = SHINGLE) -> Column:
    """(pos, shingle) for every run of ``words`` words."""
    def at(i: Column) -> Column:
        return F.struct(i.alias("pos"), F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]).alias("shingle"))
    return F.when(F.size(hashes) >= words, F.transform(F.sequence(F.lit(0), F.size(hashes) - words), at))


def bands(held: str) -> Column:
    """(band, value) of every MinHash band over a set of shingles."""
    return F.array(*[F.struct(F.lit(band).alias("band"), F.array_min(F.transform(held, lambda h: F.xxhash64(F.lit(band), h))).alias("value"))
                     for band in range(BANDS)])


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and license found in it.

    Columns: id, ``license``, ``containment`` (share of the best notice's
    shingles) and ``first_word`` (0-based position where known words begin in the first
    window with a match).
    ``templates`` has columns license and notice; it is a reference table that
    fits in memory. A notice of fewer than ``SHINGLE`` words is one shingle.
    Null and wordless texts match nothing. Repeated rows of one id count as one
    document.
    """
    notices = (templates.select("license", F.explode(F.array(word_hashes(F.col("notice")))).alias("hashes"))
               .filter(F.size("hashes") > 0).withColumn("template", F.xxhash64("license", "hashes")).dropDuplicates(["template"]))
    short = sorted({r[0] for r in notices.select(F.least(F.size("hashes"), F.lit(SHINGLE))).distinct().collect()})
    own = F.coalesce(*[F.when(F.least(F.size("hashes"), F.lit(SHINGLE)) == n, shingles(F.col("hashes"), n)) for n in short or [SHINGLE]])
    wanted = notices.select("template", "license", F.array_distinct(own["shingle"]).alias("wanted"), F.size(own).alias("length"))
    index = wanted.select("length", F.explode("wanted").alias("shingle")).distinct()
    known = sorted({r.shingle for r in index.select("shingle").collect()})
    if not known:
        return docs.select(F.col(id_col), F.lit("").alias("license"), F.lit(0.0).alias("containment"),
                           F.lit(0).alias("first_word")).limit(0)
    longest = wanted.agg(F.max("length")).first()[0]

    # explode() stores the hashes once per row; as a plain column they would be computed anew for every shingle.
    hashed = docs.select(F.col(id_col).alias("id"), F.explode(F.array(word_hashes(F.col(text_col)))).alias("hashes"))
    found = [F.coalesce(F.filter(shingles(F.col("hashes"), n), lambda s: s["shingle"].isin(known)),
                        F.array().cast("array<struct<pos int, shingle bigint>>")) for n in short]
    # A window of its length is a quarter longer than the template, and one begins at every such quarter.
    stride = F.greatest(F.floor(F.col("length") / 4), F.lit(1))
    first = F.ceil((F.col("pos") - F.col("length") - stride + 2) / stride)
    windows = (hashed.select("id", F.concat(*found).alias("hits")).select("id", F.explode("hits").alias("hit"))
               .select("id", "hit.pos", "hit.shingle").join(F.broadcast(index), "shingle")
               .withColumn("window", F.explode(F.sequence(first, F.floor(F.col("pos") / stride))))
               .groupBy("id", "length", "window").agg(F.collect_set("shingle").alias("held"), F.min("pos").alias("start")))
    marked = wanted.select("template", "license", "wanted", "length", F.explode(bands("wanted")).alias("key"))
    shared = F.array_intersect("held", "wanted")
    matches = (windows.select("id", "length", "window", "held", "start", F.explode(bands("held")).alias("key"))
               .join(F.broadcast(marked), ["length", "key"])
               .withColumn("shared", shared).withColumn("containment", F.size("shared") / F.size("wanted"))
               .filter(F.col("containment") >= CONTAINED)
               .select("id", F.floor(F.col("start") / longest).alias("part"), "start", "license", "containment", "shared"))
    # A better match begins at most one template further on or back.
    beside = F.explode(F.array(*[F.col("part") + step for step in (-1, 0, 1)]))
    met = (matches.withColumn("beside", beside).groupBy("id", "beside")
           .agg(F.collect_set(F.struct("part", "start", "license", "containment", "shared")).alias("found")))
    best = F.filter("found", lambda m: (m["part"] == F.col("beside")) & ~F.exists(
        "found", lambda other: ((other["containment"] > m["containment"]) | (F.size(other["shared"]) > F.size(m["shared"])))
        & (other["license"] != m["license"]) & (F.size(F.array_except(m["shared"], other["shared"])) == 0)))
    return (met.select("id", F.explode(best).alias("match"))
            .groupBy("id", "match.license").agg(F.max("match.containment").alias("containment"),
                                                F.min("match.start").alias("first_word"))
            .withColumnRenamed("id", id_col))
