"""Finding known licence texts by the digest of their canonical form.

Documents and known texts are brought to one form: lower case, American spellings, no
title or copyright lines, one name for whoever grants the licence, and single spaces in place of
all punctuation and white space.  The digests of whole documents and of each of their lines are
then joined to the digests of the known texts: the full licences in ``licence_texts``, each in a
file named by its identifier, and the short texts and notices below.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.sources.tables import read_table

# Spellings that licence texts use interchangeably, each with the form kept here.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "favour": "favor",
    "judgement": "judgment",
    "organisation": "organization",
    "https:": "http:",
    "&": "and",
}

# Parts that change from copy to copy of a licence: a word that each needs, its pattern over lower-case text, and what is put in its place.
CHANGING_PARTS = [
    ("license", r"^\s*(the )?[\w. -]{1,40} license( \(\w+\))?\s*\n", ""),
    ("", r"(?m)^\W*((copyright\b|\(c\)|©).*(\d{4}|\(c\)|©).*|all rights reserved\W*)$", ""),
    ("cent", r"\bper\s+cent\b", "percent"),
    ("copyright", r"\bcopyright\s+holder", "copyright owner"),
    ("neither", r"neither\s+the\s+names?\s+of\s[^,;:]{1,120}?\snor\s+the\s+names\s+of\s", "neither the name of the owner nor the names of "),
    ("contributors", r"\b(regents|copyright\s+owners?)\s+(and|or)\s+contributors\b", "owner $2 contributors"),
    ("usa", r"\b(51\s+franklin|59\s+temple|675\s+mass)\b[\w\s,.-]{10,80}?\busa\b", ""),
]

# The words after which a licence only explains how to apply it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_DISCLAIMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence identifiers with short full texts and the one-line notices that stand for them.
KNOWN_TEXTS = [
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

""" + _AS_IS),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

""" + _DISCLAIMS),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

""" + _DISCLAIMS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
]


def canonical_lines(text: Column) -> Column:
    """The canonical form of a text with its line ends kept."""
    text = F.lower(text)
    for spelling, kept in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(kept))
    for word, pattern, kept in CHANGING_PARTS:
        # Finding a word is far cheaper than searching for a pattern; the array gives the text so far a name, so that it is worked out once.
        text = F.transform(F.array(text), lambda t: F.when(F.contains(t, F.lit(word)), F.regexp_replace(t, pattern, kept)).otherwise(t))[0]
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def text_digest(canonical: Column) -> Column:
    """The digest of a canonical text, whatever its line ends and outer spaces."""
    return F.sha2(F.trim(F.regexp_replace(canonical, r"\s+", " ")), 256)


def full_licences() -> list[tuple[str, str]]:
    """Identifier and text of each licence in ``licence_texts``: as it is, without its appendix, and all on one line."""
    texts = []
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, appendix = text.partition(END_OF_TERMS)
        texts += [(licence, form) for form in ([text, terms + end, terms] if appendix else [text])]
    # On one line a title cannot be told from the rest and stays; a text that starts with a copyright notice would be all notice.
    return texts + [(licence, " ".join(text.split())) for licence, text in texts if not text.lstrip().startswith("Copyright")]


def licence_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of the known texts.

    The texts are digested here, once, so the plans that use the table carry digests and not texts.
    Those of which the canonical form keeps nothing are left out, as empty documents would match them.
    """
    texts = [F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text")) for licence, text in known or KNOWN_TEXTS + full_licences()]
    canonical = spark.range(1).select(F.inline(F.array(*texts))).select("licence", canonical_lines(F.col("text")).alias("text"))
    digests = canonical.where(F.col("text").rlike(r"\w")).select("licence", text_digest(F.col("text")).alias("digest")).distinct().collect()
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(r.licence).alias("licence"), F.lit(r.digest).alias("digest")) for r in digests])))


def find_licences(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """The known licences that each document is, or that stand on a line of their own in it.

    Returns one row per ``doc_id``: ``whole_text`` is the licence whose text the document
    is, apart from form, or null; ``licences`` lists all licences found, in order.  Null and
    empty texts have none, repeated rows are one document, and other columns are ignored.
    ``digests`` is a catalogue of known texts; how it is joined is left to its size.
    """
    canonical = documents.select("doc_id", canonical_lines(F.col("text")).alias("_text"))
    lines = F.array_remove(F.transform(F.split("_text", "\n"), lambda line: F.trim(line)), "")  # a canonical line has single spaces already
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), text_digest(F.col("_text")).alias("digest"))),
                     F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest"))))
    found = (canonical.select("doc_id", F.explode(units).alias("_unit")).select("doc_id", "_unit.*")
             .join(digests.withColumnRenamed("licence", "_licence"), "digest").groupBy("doc_id")
             .agg(F.min(F.when(F.col("whole"), F.col("_licence"))).alias("whole_text"), F.sort_array(F.collect_set("_licence")).alias("licences")))
    ids = documents.select("doc_id").distinct()
    return ids.join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "whole_text", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licences in every document of the folder."""
    return find_licences(read_table(spark, tables_dir, "documents"), licence_digests(spark))
