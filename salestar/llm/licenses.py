"""Licence statements in documents, recognised sentence by sentence.

Every sentence is reduced to its words and looked up among the sentences that
known licences are made of. What remains of a document is a short sequence of
sentence names, and a licence is found where its own names occur in order.
Sentences and rules are tables, so that a larger collection can take the place
of the one given here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences of public licence texts. A rule below refers to them by name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl-free": "This program is free software:",
    "gpl3-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-redistribute": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-free": "This library is free software;",
    "lgpl21-redistribute": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "gpl2-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "bsd-redistribute": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "cc0-notice": "This work is dedicated to the public domain.",
    "reserved": "All rights reserved.",
}

#: (licence, names of its sentences in order). Licences go by their SPDX identifiers, except for all-rights-reserved.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-grant", "apache-use"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-redistribute"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-redistribute"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-redistribute"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl21-redistribute"]),
    ("ISC", ["isc-permission"]),
    ("MPL-2.0", ["mpl2-form"]),
    ("Unlicense", ["unlicense-free"]),
    ("BSD-2-Clause", ["bsd-redistribute", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-redistribute", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Names under which short notices mention a licence.
MENTIONS = {
    "the MIT License": "MIT",
    "the ISC License": "ISC",
    "the Apache License, Version 2.0": "Apache-2.0",
    "the Apache License 2.0": "Apache-2.0",
    "the BSD 2-Clause License": "BSD-2-Clause",
    "the BSD 3-Clause License": "BSD-3-Clause",
    "the Mozilla Public License 2.0": "MPL-2.0",
    "the GNU General Public License, version 2": "GPL-2.0-only",
    "the GNU General Public License, version 2 or later": "GPL-2.0-or-later",
    "the GNU General Public License, version 3": "GPL-3.0-only",
    "the GNU General Public License, version 3 or later": "GPL-3.0-or-later",
    "the GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
    "the GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "the GNU Affero General Public License, version 3": "AGPL-3.0-only",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
}

#: How a notice begins, before the name of the licence.
NOTICES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This project is licensed under",
    "This software is licensed under",
    "This work is licensed under",
]

#: Retired SPDX identifiers that are still in use.
RETIRED = {name: f"{name}-only" for name in ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]}

# A blank line, also one of comment marks, ends a sentence too, as headings have no full stop.
_SENTENCE_END = r"(?<=[.!?:;])\s+|\n[\s*#/]*\n"
_TAG = "SPDX-License-Identifier"
#: Words by which a sentence is looked up; one with fewer words must stand alone.
_START_WORDS = 3


def _words(text: Column) -> Column:
    """Lower-case words with single spaces, without punctuation, bullets or comment marks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _start(words: Column) -> Column:
    return F.substring_index(words, " ", _START_WORDS)


def _sentences(text: Column) -> Column:
    """The sentences of a text; a licence tag stays with its value, and a plus after it means later versions."""
    later = F.regexp_replace(text, _TAG + r":\s*([\w.-]+)\+", _TAG + ": $1-or-later")
    tagged = F.when(F.contains(text, F.lit(_TAG)), F.regexp_replace(later, _TAG + r":\s*", _TAG + "=")).otherwise(text)
    return F.split(tagged, _SENTENCE_END)


def known_licenses(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The sentences (name, sentence) and rules (license, names) of common licences, their notices and SPDX tags."""
    wordings = list(SENTENCES.items())
    wordings += [(f"{licence} notice", f"{notice} {mention}.") for mention, licence in MENTIONS.items() for notice in NOTICES]
    licences = sorted({licence for licence, _ in RULES if licence != "all-rights-reserved"} | set(MENTIONS.values()))
    wordings += [(f"{RETIRED.get(tag, tag)} tag", f"{_TAG}: {tag}") for tag in [*licences, *RETIRED]]
    rules = RULES + [(licence, [f"{licence} {kind}"]) for licence in licences for kind in ("notice", "tag")]

    def table(rows: list[Column]) -> DataFrame:
        return spark.range(1).select(F.inline(F.array(*rows)))

    sentences = table([F.struct(F.lit(n).alias("name"), F.lit(t).alias("sentence")) for n, t in wordings])
    return sentences, table([F.struct(F.lit(x).alias("license"), F.array(*map(F.lit, names)).alias("names")) for x, names in rules])


def _lookup_tables(sentences: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Known sentences by their words, and rules by the first of the names that they need in order.

    Known sentences are cut like texts; one that comes in several parts gets
    a name for each: name/1, name/2 and so on.
    """
    cut = sentences.select("name", _sentences(F.col("sentence")).alias("pieces")).select(
        "name", F.size("pieces").alias("n"), F.posexplode("pieces").alias("i", "piece")
    )
    part = F.when(F.col("n") == 1, F.col("name")).otherwise(F.concat("name", F.lit("/"), F.col("i") + 1))
    parts = cut.select("name", "i", part.alias("part"), _words(F.col("piece")).alias("words"))
    known = parts.groupBy("words").agg(F.sort_array(F.collect_set("part")).alias("parts"))
    needed = F.sort_array(F.collect_set(F.struct("place", "i", "part"))).getField("part")
    orders = (
        rules.select("license", "names", F.posexplode("names").alias("place", "name"))
        .join(parts.drop("words"), "name", "left")
        .groupBy("license", "names")
        .agg(needed.alias("needed"))
    )
    return (
        known.select(_start(F.col("words")).alias("start"), F.col("words").alias("known"), "parts"),
        orders.select("license", "needed", F.col("needed")[0].alias("first")),
    )


def find_licenses(documents: DataFrame, sentences: DataFrame | None = None, rules: DataFrame | None = None) -> DataFrame:
    """(doc_id, licenses, sentences) of every row of ``documents`` (doc_id, text) with a known sentence.

    ``sentences`` (name, sentence) and ``rules`` (license, names) default to
    those of ``known_licenses``; a name may have several wordings. Both go to
    every executor, so they must fit into memory there; they never depend on the documents.

    In the result, ``sentences`` lists the names of the known sentences in order of
    appearance (one with a semicolon or colon inside comes in parts, as name/1
    and name/2), ``licenses`` the licences whose rules they fulfil, in
    alphabetical order; it is empty where only parts of a licence occur. A
    sentence may be wrapped over lines, stand on a line of its own between
    unfinished ones, and go on after the known words; of several known ones the
    longest counts. Of an SPDX expression the first licence is taken. NULL and
    empty texts have no sentences and are left out. Rows that repeat both
    doc_id and text give one row. Other columns are ignored.
    """
    defaults = known_licenses(documents.sparkSession)
    known, orders = _lookup_tables(sentences or defaults[0], rules or defaults[1])
    # The first line of a sentence is looked up with the whole.
    lines = F.transform(
        _sentences(F.col("text")),
        lambda s: F.when(F.contains(s, F.lit("\n")), F.concat(F.array(s), F.slice(F.split(s, "\n"), 2, 1 << 30))).otherwise(F.array(s)),
    )
    units = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.flatten(lines)).alias("place", "sentence"))
    worded = units.select("doc_id", "text_hash", "place", _words(F.col("sentence")).alias("words")).withColumn("start", _start(F.col("words")))
    goes_on = F.startswith(F.concat("words", F.lit(" ")), F.concat("known", F.lit(" ")))
    found = worded.join(F.broadcast(known), "start").where(goes_on)
    places = F.sort_array(F.collect_set(F.struct("place", F.length("known").alias("length"), "parts")))
    met = found.groupBy("doc_id", "text_hash").agg(places.alias("met"))
    longest = F.filter("met", lambda m, i: ~F.get("met", i + 1)["place"].eqNullSafe(m["place"]))
    sequences = met.select("doc_id", "text_hash", F.flatten(F.transform(longest, lambda m: m["parts"])).alias("sentences"))
    # Counts how many of the needed names have been met in their order.
    in_order = F.aggregate("sentences", F.lit(0), lambda n, name: F.when(name == F.get("needed", n), n + 1).otherwise(n))
    tried = sequences.withColumn("first", F.explode(F.array_distinct("sentences"))).join(F.broadcast(orders), "first", "left")
    licences = F.sort_array(F.collect_set(F.when(in_order == F.size("needed"), F.col("license"))))
    return (
        tried.groupBy("doc_id", "text_hash")
        .agg(licences.alias("licenses"), F.first("sentences").alias("sentences"))
        .select("doc_id", "licenses", "sentences")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
