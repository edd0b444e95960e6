"""Licence texts and notices found by the digest of their normal form.

Texts that differ in case, punctuation, spacing, line width, heading, copyright
statements or equivalent spellings have one normal form and so one digest.  The digests of a document's
whole text and of its lines are hash-joined with those of known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.plans.frames import broadcast_small

#: Spellings that licence matching guidelines treat as equal.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
             "organisation": "organization", "favour": "favor", "honour": "honor", "acknowledgement": "acknowledgment",
             "judgement": "judgment", "authorisation": "authorization", "per cent": "percent",
             "copyright holder": "copyright owner", "https": "http"}
#: Notices of one sentence, by the identifier of the licence they name.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
}


#: Ends the terms; what follows tells how to apply them.
LAST_TERM = "END OF TERMS AND CONDITIONS"
#: What follows "copyright" inside licence texts, where it states no holder.
TERMS = ("also|and|are|disclaimer|doctrines|holders?|if|interest|law|license|licence|like|line|notices?|of|on|or|owner(?:ship)?|"
         "patent|permission|resulting|statement|the|those|treaty")
#: Statements that belong to a licence's own text, and its examples of them.
OWN = r"[\d,\s]*free\s+software\s+foundation|<?(?:year|19[xy]{2})>?\s+<?(?:name\s+of\s+author|your\s+name)|_"
#: A line that states who holds the copyright: by sign, by year or by name.
STATEMENT = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:copyright[ \t:]*(?:\(c\)|©)(?!\s*(?:{OWN}))"
             rf"|(?:(?:copyright|\(c\)|©)[ \t:]*)+(?!\s*(?:{OWN}))(?:\d{{4}}|\[yyyy\])"
             rf"|copyright[ \t]+(?!(?:{TERMS})\b)\p{{L}})[^\n]*$")
#: Headings, in normal form, of licences whose own text begins after them.
HEADING = (r"^(?:(?:the )?(?:(?:mit|expat|isc|(?:new |modified |revised |simplified |original )?bsd|(?:the )?bsd (?:[023]|zero) clause"
           r"|(?:[023]|zero) clause bsd|0bsd)(?: (?:new|revised|simplified))*)(?: license)?(?: (?:mit|expat|isc|0bsd|bsd [023] clause))? )+"
           r"(?=permission|redistribution)")


def normal_form(text: Column) -> Column:
    """Lower case, no copyright statements, words parted by one space, lines kept."""
    text = F.regexp_replace(F.lower(text), STATEMENT + r"|\ball(\s+)rights(\s+)reserved\b", "$1$2")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))
    for spelling, usual in SPELLINGS.items():
        # A spelling of two words may be parted by a line end, which stays.
        broken = usual.replace(" ", "$1") if " " in usual else usual + "$1" * (" " in spelling)
        text = F.regexp_replace(text, rf"\b{spelling.replace(' ', r'(\s+)')}\b", broken)
    return text


def digest(normal: Column) -> Column:
    """Digest of a normal form as a whole; null if it has no word."""
    joined = F.regexp_replace(F.trim(F.regexp_replace(normal, r"\s+", " ")), HEADING, "")
    return F.when(joined != "", F.sha2(joined, 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the licence texts and notices shipped here.

    A text with an appendix on its use is listed with and without it.
    """
    rows = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    rows += [(k, t[:t.index(LAST_TERM) + len(LAST_TERM)]) for k, t in rows if LAST_TERM in t]
    return spark.createDataFrame(rows + [(k, t) for k, texts in NOTICES.items() for t in texts],
                                 "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs`` with a known licence, once for each place it stands.

    Adds ``license_id`` and ``line``: 0 if the whole text is the licence, else
    the number of the line that is its notice.  A null or blank text matches
    nothing.  A licence known under two ids gives both.  Columns of these two
    names in ``docs`` are replaced.
    """
    listed = known.select(digest(normal_form(F.col("text"))).alias("_digest"), "license_id").where(
        "_digest IS NOT NULL").distinct()
    row = F.struct(*docs.columns).alias("_row")
    lines = docs.select(row, F.split(normal_form(F.col(text)), "\n").alias("_lines"))
    whole = F.array(digest(F.array_join("_lines", " ")))
    each = F.when(F.size("_lines") > 1, F.transform("_lines", digest)).otherwise(F.array().cast("array<string>"))
    parts = lines.select("_row", F.posexplode(F.concat(whole, each)).alias("line", "_digest"))
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in ("license_id", "line")]
    return parts.join(broadcast_small(listed), "_digest").select(*kept, "license_id", "line")
