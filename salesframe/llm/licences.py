"""Licence scan by canonical digest.

A text counts as a known licence if the two are equal in canonical form: lower case,
without copyright lines, punctuation and spacing, and with equivalent spellings made
one.  Digests of whole documents and of each of their lines are joined with the
digests of the known texts: complete licences, with or without their usual titles, and
one-line notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesframe.functions.labels import bounded_broadcast
from salesframe.llm.licence_digests import COMPLETE

# Notices and short licences with their SPDX identifiers, besides the complete texts known by digest.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]

# Spellings that count as equal, after lower-casing and removal of punctuation.  The two
# forms begin with the same START letters, so a text's start tells whether it can match.
START = 3
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "sub license": "sublicense", "non commercial": "noncommercial", "per cent": "percent",
    "copyright owner": "copyright holder", "merchantibility": "merchantability",
    "favour": "favor", "organisation": "organization", "acknowledgement": "acknowledgment",
}
# Lines that state who holds the copyright, as opposed to text that speaks of copyright.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b[^\p{L}\p{N}\n]*(?:c\b|\d)|©|\(c\)|all rights reserved)[^\n]*$"
COPYRIGHT_MARKS = ("copyright", "©", "(c)", "all rights reserved")


def _plain(lowered: Column) -> Column:
    """One space for each run of other characters; no copyright lines; line breaks stay."""
    marked = F.lit(False)
    for mark in COPYRIGHT_MARKS:
        marked = marked | F.contains(lowered, F.lit(mark))
    text = F.when(marked, F.regexp_replace(lowered, COPYRIGHT_LINE, "")).otherwise(lowered)
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\n]+", " ")


def _joined(plain: Column) -> Column:
    """The lines of a plain text as one."""
    return F.trim(F.regexp_replace(plain, r" ?\n[ \n]*", " "))


def _one_spelling(line: Column) -> Column:
    """A plain line with one spelling for each of the equivalent ones."""
    line = F.concat(F.lit(" "), line, F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        line = F.replace(line, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(line)


def canonical(text: Column) -> Column:
    """The canonical form of a text; empty if nothing but spacing and copyright lines is left."""
    return _one_spelling(_joined(_plain(F.lower(text))))


def known_licences(spark: SparkSession, texts=KNOWN, complete=COMPLETE) -> DataFrame:
    """Digests for ``scan``: those of ``(licence, text)`` pairs and the ready ones of ``complete``."""
    ready = [(licence, digest, int(length), start) for licence, lines in complete.items()
             for digest, length, start in (line.split(" ", 2) for line in lines.split("\n") if line)]
    return (
        spark.createDataFrame(list(texts), "licence string, text string")
        .select("licence", canonical(F.col("text")).alias("_canon")).where("_canon <> ''")
        .select("licence", F.sha2("_canon", 256).alias("digest"), F.length("_canon").alias("length"),
                F.substring("_canon", 1, START).alias("start"))
        .union(spark.createDataFrame(ready, "licence string, digest string, length int, start string"))
        .distinct()
    )


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found: ``doc_id``, ``licence`` and ``line``, 0 where the whole text is the licence.

    ``line`` counts from 1.  Null and empty texts hold no licence.  A licence known under several texts
    is reported once for each place; each of several repeated document rows is
    reported.  Other columns of ``docs`` are ignored, so their names can't clash.
    """
    lengths: dict[str, list[int]] = {}
    for row in known.select("start", "length").collect():
        lengths.setdefault(row.start, []).append(row.length)
    # Respelling changes a length by these factors at most, so others can't match.
    factors = [1.0] + [len(usual) / len(spelling) for spelling, usual in SPELLINGS.items()]
    start, fits = F.substring("_unit", 1, START), F.lit(False)
    for letters, found in lengths.items():
        fits = fits | (start == letters) & F.length("_unit").between(
            min(found) / max(factors) - 1, max(found) / min(factors) + 1)
    fits = start.isin(list(lengths)) & fits
    # A text of one line is looked up as a whole only.
    lines = F.when(F.instr("_plain", "\n") > 0, F.transform(F.split("_plain", "\n"), lambda line: F.trim(line))).otherwise(F.array())
    return (
        docs.select("doc_id", F.lower("text").alias("_lowered"))
        .select("doc_id", _plain(F.col("_lowered")).alias("_plain"))
        .select("doc_id", F.posexplode(F.concat(F.array(_joined(F.col("_plain"))), lines)).alias("line", "_unit"))
        .where(fits)
        .withColumn("_digest", F.coalesce(F.sha2(_one_spelling(F.col("_unit")), 256), F.lit("")))
        .join(bounded_broadcast(known.select("licence", F.col("digest").alias("_digest"))), "_digest")
        .select("doc_id", "licence", "line")
    )
