"""Find licence notices and licence texts in documents, with Spark's own functions only.

A text is normalised to lower-case words, across its lines.  Windows of it are
compared with licence templates by the Dice coefficient of their distinct
pairs of neighbouring words: twice the common pairs over the sum of both
counts.  A template of which the text has too few pairs can't reach the
threshold and isn't compared.  For the others a window starts at each pair
that the template has, in all lengths that can reach the threshold (long ones
in steps).  Of all windows over the threshold the best are taken first, and
later ones only where no better one overlaps them, as many notices differ in a
word only.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Least Dice coefficient of a match.
LEAST_DICE = 0.8

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

#: Licences by SPDX identifier, each with its notices, its text if that is short, and the title of a long one.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version.""",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        BSD_CONDITIONS + BSD_WARRANTY,
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        BSD_CONDITIONS + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. """ + BSD_WARRANTY,
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
        version.""",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "LGPL-2.1": [
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any
        later version.""",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
}


def template_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _lengths(pairs: int, least: float) -> list[int]:
    """Window lengths, in pairs, that can match a template of so many pairs."""
    ratio = least / (2 - least)
    return sorted({pairs, *range(math.ceil(pairs * ratio), int(pairs / ratio) + 1, max(1, pairs // 16))})


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, list[str]] | None = None,
                  least: float = LEAST_DICE) -> DataFrame:
    """Add ``licenses``, the sorted identifiers found in each text, and ``license_similarity``, the best match's coefficient.

    Null and empty texts, and texts without a match, have an empty list and
    null.  Licences that match the same words equally well are all listed.
    Every row has a result of its own.  Input columns of these names are
    replaced.
    """
    known = [(name, template_pairs(t)) for name, texts in (templates or TEMPLATES).items() for t in texts]
    known = [(name, pairs) for name, pairs in known if pairs]
    ratio = least / (2 - least)
    fewest = min((len(pairs) for _, pairs in known), default=1) * ratio
    every = F.array(*map(F.lit, sorted({p for _, pairs in known for p in pairs}))).cast("array<string>")
    candidates = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs"),
                                    F.array(*map(F.lit, _lengths(len(pairs), least))).alias("lengths")) for name, pairs in known])

    words = F.split(F.trim(F.regexp_replace(F.lower(docs[text].cast("string")), r"[^a-z0-9]+", " ")), " ")
    found = docs.withColumn("words of text", words)
    count = F.size("words of text") - 1
    found = found.withColumn("words of text", F.when(count > 0, F.zip_with(
        F.slice("words of text", 1, count), F.slice("words of text", 2, count), lambda a, b: F.concat(a, F.lit(" "), b))))
    found = found.withColumn("known pairs", F.array_intersect("words of text", every))

    def matches(t: Column) -> Column:
        """The best window from each pair that a template has: coefficient, first pair, end and licence."""
        def window(start: Column, length: Column) -> Column:
            pairs = F.array_distinct(F.slice("words of text", start, length))
            dice = 2 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(pairs) + F.size(t["pairs"]))
            return F.struct(dice.alias("dice"), start.alias("begin"), (start + length).alias("end"), t["license"].alias("license"))

        places = F.filter(F.transform("words of text", lambda pair, at: F.when(F.array_contains(t["pairs"], pair), at + 1)), lambda at: at.isNotNull())
        best = F.transform(places, lambda at: F.array_max(F.transform(t["lengths"], lambda length: window(at, length))))
        return F.filter(best, lambda m: m["dice"] >= least)

    def take(taken: Column, m: Column) -> Column:
        """Add a match unless a better one, or one of the same licence, overlaps it."""
        def covers(other: Column) -> Column:
            return (((other["dice"] > m["dice"]) | (other["license"] == m["license"]))
                    & (other["begin"] < m["end"]) & (m["begin"] < other["end"]))
        return F.when(F.exists(taken, covers), taken).otherwise(F.concat(taken, F.array(m)))

    near = F.filter(candidates, lambda t: F.size(F.array_intersect(t["pairs"], F.col("known pairs"))) >= F.size(t["pairs"]) * ratio)
    found = found.withColumn("license matches", F.when(F.size("known pairs") >= fewest, F.sort_array(F.flatten(F.transform(near, matches)), asc=False)))
    none = F.array().cast(found.schema["license matches"].dataType)
    found = found.withColumn("license matches", F.when(F.size("license matches") > 0, F.aggregate("license matches", none, take)))
    return (found.withColumn("licenses", F.coalesce(F.array_sort(F.array_distinct(F.col("license matches.license"))), F.array().cast("array<string>")))
            .withColumn("license_similarity", F.array_max("license matches.dice")).drop("words of text", "known pairs", "license matches"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or contains."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).drop("text")
