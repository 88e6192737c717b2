r"""Licence recognition from sentences, in DataFrame functions only.

A text is cut into sentences, at line ends as well as at full stops of each paragraph with
its lines joined, so that wrapped licence texts and single notices are both seen. Lines
without a letter or digit part paragraphs, and copyright lines and SPDX tags stand alone;
marks that begin a line, as in comments of source code, don't count. Sentences are
reduced to lower-case words and looked up among known licence sentences; the identifiers
found, in order of place, are matched against rules. A rule names the sentences that a
licence has, in order; other known sentences may stand between them.

Only texts with a word that every known sentence has part in are cut (``MARKER``). Null and
empty texts, and texts without a matching rule, give no row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources import read_table

# Identifier and wording of known licence sentences; numbers and marks count, case doesn't.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl-free-library": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl21-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl3-free-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "cc0-notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
# Names of each licence in notices; its identifier and ``TAGS`` stand in SPDX tags.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT License"],
    "ISC": ["the ISC License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"],
    "0BSD": ["the Zero-Clause BSD License", "the BSD Zero Clause License"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPLv3"],
    "GPL-3.0-or-later": ["the GNU General Public License, version 3 or later", "the GNU General Public License v3.0 or later"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPLv2"],
    "GPL-2.0-or-later": ["the GNU General Public License, version 2 or later", "the GNU General Public License v2.0 or later"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the GNU LGPLv3"],
    "LGPL-3.0-or-later": ["the GNU Lesser General Public License, version 3 or later"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1"],
    "LGPL-2.1-or-later": ["the GNU Lesser General Public License, version 2.1 or later"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the GNU AGPLv3"],
    "AGPL-3.0-or-later": ["the GNU Affero General Public License, version 3 or later"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Zlib": ["the zlib License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "Unlicense": ["the Unlicense"],
}
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}",
           "This project is licensed under {}", "This software is licensed under {}", "This program is licensed under {}"]
TAGS = {f"{name}-only": name for name in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0")}
# Licence and the sentences it has, in order. The first rule of a licence that fits counts.
RULES = [
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-notice-long"]), ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-use", "apache-copy"]),
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]), ("MIT", ["mit-grant", "mit-keep"]),
    ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-and"]), ("0BSD", ["0bsd-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl3-title"]), ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0-or-later", ["gpl-free-library"]), ("GPL-2.0", ["gpl2-only"]), ("GPL-2.0", ["gpl2-title"]),
    ("GPL-2.0-or-later", ["gpl2-free"]), ("LGPL-3.0", ["lgpl3-title"]), ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free-program"]), ("LGPL-2.1", ["lgpl21-title"]), ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("AGPL-3.0", ["agpl-title"]), ("AGPL-3.0-or-later", ["agpl-free"]), ("EPL-2.0", ["epl2-notice"]),
    ("BSL-1.0", ["boost-grant"]), ("Zlib", ["zlib-grant"]), ("CC0-1.0", ["cc0-notice"]),
    ("MPL-2.0", ["mpl2-notice"]), ("MPL-2.0", ["mpl2-title"]), ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]), ("Unlicense", ["unlicense"]),
    *((name, [f"notice-{name}"]) for name in NAMES), *((name, [f"spdx-{name}"]) for name in NAMES),
]
# A rule doesn't fit where its last sentence is followed by this one before the text begins anew.
UNLESS_NEXT = {"bsd-binary": "bsd-name"}
TAG = r"(?i)SPDX-License-Identifier:([^\n]*)"
MARKER = r"(?i)licen[sc]e|(?:released|distributed) under|permission|redistribut|public domain|free software"
LINE_OF_ITS_OWN = r"(?im)^([^a-z0-9\n]*(?:copyright (?:\(c\)|©|\d{4})|spdx-license-identifier:)[^\n]*)$"
PARAGRAPH_END = r"\n[^A-Za-z0-9\n]*\n"
LINE_END = r"\n[^A-Za-z0-9\n]*"
SENTENCE_END = r"(?<=[.!?:;])\s+(?=[A-Z0-9\"(*])|\s+[-\u2013\u2014]\s+(?=see )"


def normal_words(sentence: str) -> str:
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def known_wordings() -> dict[str, str]:
    """Normal words of every known sentence, notice and tag, with the identifier."""
    notices = {normal_words(form.format(name)): f"notice-{license_id}"
               for license_id, names in NAMES.items() for name in names for form in NOTICES}
    tags = {normal_words(f"SPDX-License-Identifier: {tag}"): f"spdx-{license_id}"
            for tag, license_id in [*((name, name) for name in NAMES), *TAGS.items()]}
    return notices | tags | {normal_words(text): name for name, text in SENTENCES.items()}


def normalise(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def known_sentences(documents: DataFrame) -> DataFrame:
    """(row, doc_id, place, sentence_id) of every known licence sentence.

    ``row`` tells rows of ``documents`` apart, as ids may be null or repeated. The text is cut in
    three ways, and ``place`` begins with the number of the cut.
    """
    spark = documents.sparkSession
    table = spark.createDataFrame(list(known_wordings().items()), "sentence string, sentence_id string")
    marked = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).filter(F.col("text").rlike(MARKER)).select(
        "row", "doc_id", F.regexp_replace("text", r"(?i)(GPL-\d\.\d)\+", "$1-or-later").alias("text"))
    paragraphs = F.split(F.regexp_replace("text", LINE_OF_ITS_OWN, "$1\n\n"), PARAGRAPH_END)
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(F.regexp_replace(p, LINE_END, " "), SENTENCE_END)))
    cut = marked.withColumn("sentences", F.concat(
        placed(F.split("text", "\n"), 0), placed(sentences, 1), placed(tagged_licenses(F.col("text")), 2)))
    rows = cut.select("row", "doc_id", F.explode("sentences").alias("s")).select(
        "row", "doc_id", "s.place", normalise(F.col("s.sentence")).alias("sentence"))
    return rows.join(F.broadcast(table), "sentence").select("row", "doc_id", "place", "sentence_id").distinct()


def tagged_licenses(text: Column) -> Column:
    """One tag for every licence in the SPDX expressions of a text, such as ``MIT OR Apache-2.0``."""
    expressions = F.array_join(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), " ")
    names = F.regexp_extract_all(expressions, F.lit(r"[\w.-]+"), F.lit(0))
    return F.transform(names, lambda name: F.concat(F.lit("SPDX-License-Identifier: "), name))


def placed(sentences: Column, cut: int) -> Column:
    """Sentences that are long enough to be known, each with its place."""
    numbered = F.transform(sentences, lambda s, i: F.struct(
        F.struct(F.lit(cut).alias("cut"), i.alias("number")).alias("place"), s.alias("sentence")))
    shortest = min(map(len, known_wordings()))
    return F.filter(numbered, lambda s: F.length(s["sentence"]) >= shortest)


def rule_pattern(ids: list[str]) -> str:
    """Regular expression for comma-separated lists, one a line, of which one holds ``ids`` in order."""
    found = ".*".join(f",{re.escape(name)}(?=,)" for name in ids)
    after = UNLESS_NEXT.get(ids[-1])
    return found + (f"(?!(?:,(?!{re.escape(ids[0])},)[^,]+)*,{re.escape(after)},)" if after else "")


def find_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentence_ids) for every row of ``documents`` (doc_id, text) with a licence."""
    found = known_sentences(documents).groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "sentence_id"))).alias("known"))
    found = found.withColumn("sentence_ids", F.transform("known", lambda s: s["sentence_id"]))
    # Each way of cutting the text has a line of its own, which no rule reaches across.
    own = lambda cut: F.transform(F.filter("known", lambda s: s["place"]["cut"] == cut), lambda s: s["sentence_id"])
    line = F.concat(F.lit(","), F.concat_ws(",\n,", *(F.array_join(own(cut), ",") for cut in range(3))), F.lit(","))
    patterns = {}
    for license_id, ids in RULES:
        patterns.setdefault(license_id, []).append(rule_pattern(ids))
    matches = {license_id: line.rlike("|".join(own)) for license_id, own in patterns.items()}
    licenses = F.array_compact(F.array(*(F.when(match, F.lit(name)) for name, match in matches.items())))
    return found.select("doc_id", licenses.alias("licenses"), "sentence_ids").filter(F.size("licenses") > 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
