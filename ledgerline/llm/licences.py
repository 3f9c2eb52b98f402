"""Licences, recognised by the digest of their canonical text.

A text and the known licences are brought into one form: lower case, without
punctuation and copyright lines, in one spelling.  Equal forms have equal
digests, so a hash join finds them.  Both a whole text and each of its lines are
looked up: a licence file is a licence, a notice line names one.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Spellings that count as the same, by the licence matching guidelines of SPDX; applied in this order.
SPELLINGS = {
    "sub license": "sublicence", "sub licence": "sublicence",
    "acknowledgment": "acknowledgement", "analog ": "analogue ", "analyze": "analyse", "artifact": "artefact",
    "authorization": "authorisation", "authorized": "authorised", "favor": "favour", "fulfill ": "fulfil ",
    "initialize": "initialise", "license": "licence", "noncommercial": "non commercial",
    "organization": "organisation", "percent ": "per cent ", "recognize": "recognise",
    "utilization": "utilisation", "while ": "whilst ", "wilful": "willful", "https": "http",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{ISC_DISCLAIMER}"

#: Short licences by SPDX identifier, with the headings that their files usually have.
SHORT = [
    ("MIT", MIT, ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"]),
    ("ISC", ISC, ["ISC License", "The ISC License", "ISC License (ISC)"]),
    ("0BSD", f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}", ["BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"]),
    ("BSD-2-Clause", f"{BSD_TERMS}\n\n{BSD_DISCLAIMER}",
     ["BSD 2-Clause License", "The 2-Clause BSD License", "BSD License", "The BSD License"]),
    ("BSD-3-Clause", f"{BSD_TERMS}\n\n{BSD_NAMES}\n\n{BSD_DISCLAIMER}",
     ["BSD 3-Clause License", "The 3-Clause BSD License", "BSD License", "The BSD License"]),
]
#: Long licences, a file each, named by SPDX identifier.  What follows the terms, on how to apply them, may be left out.
LONG_TEXTS = Path(__file__).parent / "licence_texts"
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Common notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def body(text: Column) -> Column:
    """Lower-case text without its copyright lines.

    A line that goes on about the copyright notice, its holders or the law belongs to the terms.
    """
    return F.regexp_replace(F.lower(text), r"(?m)^[ \t#*/;-]*(copyright\b(?!\s+(notices?|holders?|owners?|licen[sc]e|laws?|"
                                           r"statements?|interests?|and|or|in|is|by law)\b)|\(c\)|©)[^\n]*$", "")


def canonical(body: Column) -> Column:
    """Canonical form: words of letters and digits with single spaces between, in one spelling."""
    form = F.concat(F.trim(F.regexp_replace(body, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, chosen in SPELLINGS.items():
        form = F.replace(form, F.lit(spelling), F.lit(chosen))
    return F.trim(form)


def beginning(body: Column) -> Column:
    """First three letters of the first word.  No spelling changes them, so equal forms begin alike."""
    return F.regexp_extract(body, r"[\p{L}\p{N}]{1,3}", 0)


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences as ``(licence, text)``."""
    rows = list(NOTICES)
    for name, text, headings in SHORT:
        for terms in {text, re.sub(r"(?m)^\d\. ", "* ", text)}:  # lists are numbered or have bullets
            for heading in ["", *headings]:
                rows += [(name, f"{heading}\n\n{terms}"), (name, f"{heading}\n\nAll rights reserved.\n\n{terms}")]
    for file in sorted(LONG_TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        rows += [(file.stem, text), (file.stem, terms), (file.stem, terms + end)]
    names, texts = zip(*rows)
    return spark.createDataFrame(pa.table({"licence": names, "text": texts}))


def find_licences(docs: DataFrame, licences: DataFrame | None = None, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Licence of every row of ``docs``: the id, ``text_licence``, ``notice_licences`` and ``n_notices``.

    ``text_licence`` is set if the entire text is a licence of ``licences(licence,
    text)``; ``notice_licences`` lists the licences that whole lines of a longer
    text are equal to, and ``n_notices`` counts those lines.  Licences with equal forms give the first by name.
    Null and empty texts have none.  Repeated rows are all returned, with the same
    figures, and different texts under one id, or without one, have each their own.
    """
    known = (licences if licences is not None else known_licences(docs.sparkSession)).where("text is not null")
    digests = (known.select("licence", body(F.col("text")).alias("body")).where(beginning(F.col("body")) != "")
               .select("licence", beginning(F.col("body")).alias("begins"), F.sha2(canonical(F.col("body")), 256).alias("digest"))
               .groupBy("begins", "digest").agg(F.min("licence").alias("licence")))
    # exploding a single value keeps the plan from computing it again for each use, or before a filter
    version = F.xxhash64(text).alias("version")
    bodies = docs.select(version, F.explode(F.array(body(F.col(text)))).alias("body"))
    lines = F.when(F.contains("body", F.lit("\n")), F.split("body", "\n")).otherwise(F.array().cast("array<string>"))
    units = bodies.select("version", F.posexplode(F.concat(F.array("body"), lines)).alias("pos", "unit"))
    likely = (units.withColumn("begins", beginning(F.col("unit")))
              .join(digests.select("begins").distinct(), "begins", "left_semi"))
    # repeated texts give the same positions again, so positions are counted and not rows
    found = (likely.select("version", "pos", F.explode(F.array(F.sha2(canonical(F.col("unit")), 256))).alias("digest"))
             .join(digests, "digest").groupBy("version")
             .agg(F.min(F.when(F.col("pos") == 0, F.col("licence"))).alias("text_licence"),
                  F.array_sort(F.collect_set(F.when(F.col("pos") > 0, F.col("licence")))).alias("notice_licences"),
                  F.size(F.collect_set(F.when(F.col("pos") > 0, F.col("pos")))).cast("long").alias("n_notices")))
    return (docs.select(F.col(id_column).alias("id"), version).join(found, "version", "left")
            .select(F.col("id").alias(id_column), "text_licence",
                    F.coalesce("notice_licences", F.array().cast("array<string>")).alias("notice_licences"),
                    F.coalesce("n_notices", F.lit(0)).alias("n_notices")))
