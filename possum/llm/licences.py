"""Recognising licence texts by the digest of their canonical form, with built-in functions only.

Copies of a licence differ in case, punctuation, line breaks, copyright lines, title and spelling. The canonical form
drops or evens out all of these, so a copy has the digest of the known text, and one equality join finds it.
Whole texts are compared. Statements such as "released under the MIT License" are found by their usual forms.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.common import table

# Spellings that licence texts use for the same word, after case and punctuation are gone.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization",
    "authorised": "authorized", "behaviour": "behavior", "copyright owner": "copyright holder",
    "favour": "favor", "https": "http", "licence": "license", "merchantibility": "merchantability",
    "noncommercial": "non commercial", "organisation": "organization", "recognise": "recognize",
    "sub license": "sublicense", "whilst": "while",
}



def _version(number: str) -> str:
    """Pattern of a licence version after the licence's name."""
    return (r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
            + number.replace(".0", r"(?:\.0)?").replace("1.", r"1\.").replace("2.1", r"2\.1") + r"(?!\.?\d)")


_GPL, _LGPL = "(?:gnu )?(?:gpl|general public)", "(?:gnu )?(?:lgpl|(?:lesser|library) (?:gpl|general public))"
_CC = "(?:cc|creative commons) "

# How statements name each licence, in lower case and without punctuation other than full stops.
NAMES = {
    "0BSD": "(?:0bsd|(?:0|zero) clause bsd|bsd zero clause)",
    "Apache-2.0": "(?:apache(?: software)?|asl)" + _version("2.0"),
    "Artistic-1.0-Perl": "(?:perl )?artistic" + _version("1.0"),
    "BSD-2-Clause": "(?:(?:simplified|freebsd) bsd|bsd (?:2|two) clause|(?:2|two) clause bsd|freebsd)",
    "BSD-3-Clause": "(?:(?:new|modified|revised) bsd|bsd (?:3|three) clause|(?:3|three) clause bsd)",
    "CC-BY-4.0": _CC + "(?:by|attribution)(?: international)?" + _version("4.0"),
    "CC-BY-NC-4.0": _CC + "(?:by nc|attribution non ?commercial)(?: international)?" + _version("4.0"),
    "CC-BY-SA-4.0": _CC + "(?:by sa|attribution share ?alike)(?: international)?" + _version("4.0"),
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|(?<=commons )zero)",
    **{f"GFDL-{v}": "(?:(?:gnu )?free documentation|(?:gnu )?g?fdl)" + _version(v) for v in ("1.2", "1.3")},
    **{f"GPL-{v}": _GPL + _version(v) for v in ("1.0", "2.0", "3.0")},
    "ISC": "isc",
    **{f"LGPL-{v}": _LGPL + _version(v) for v in ("2.0", "2.1", "3.0")},
    "MIT": "(?:mit|expat)",
    **{f"MPL-{v}": "(?:mozilla public|mpl)" + _version(v) for v in ("1.1", "2.0")},
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

# What stands before the name in a statement; the text after it is captured, also where statements overlap.
_STATED = (r"(?i)(?:(?<!\bnot )\b(?:licen[sc]ed|released|distributed|available|published|provided|offered|modify it"
           r"|redistribute it)\s(?:\w+\s)?\W*under\s|\blicen[sc]e(?:-identifier)?:)(?=([\s\S]{1,200}))")
# A statement may give a choice of licences.
_BEFORE_NAME = (r"^ ?(?:(?:(?!\. ).){1,80}? (?:or|and) )?(?:either |both )?(?:the )?(?:terms (?:and conditions )?of )?"
                r"(?:the )?")

# Lines that only name the licence or its owner. Sentences may wrap before "copyright", and "(c)" may number a clause.
_OWN_LINES = (r"(?im)^\W*(?:copyright\W*(?:\(c\)|©|year\b|yyyy|\d{4})[^\n]*"
              r"|(?:\(c\)|©|\bc\))\W*(?:copyright\b\W*)?(?:year\b|yyyy|\d{4})[^\n]*|all rights reserved\W*"
              r"|(?:the )?(?:mit|isc|zlib|bsd [23]-clause|zero-clause bsd)(?: licen[sc]e)?(?: \([^)\n]*\))?\W*)$")


def canonical(text: Column) -> Column:
    """``text`` in the form whose digest is compared; null stays null."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _OWN_LINES, "")), r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(other), F.lit(usual))
    return words


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null if nothing is left of the text."""
    return F.sha2(F.nullif(canonical(text), F.lit("")).cast("binary"), 256)


def known(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license_id`` of the licence texts that come with the package.

    Advice on how to apply a licence may follow its terms; copies without it are known too.
    """
    folder = resources.files(__package__).joinpath("licences")
    rows = [(p.name.removesuffix(".txt").removesuffix("-notice").removesuffix("-regents"), p.read_text("utf-8"))
            for p in folder.iterdir()]
    end = "END OF TERMS AND CONDITIONS"
    rows += [(name, text[:text.index(end) + k]) for name, text in rows if end in text for k in (0, len(end))]
    texts = spark.createDataFrame(sorted(rows), "license_id string, text string")
    return texts.select(digest(F.col("text")).alias("digest"), "license_id").groupBy("digest").agg(
        F.min("license_id").alias("license_id"))


def scanned(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``license_id`` and ``notices`` of every row of ``docs``.

    ``license_id`` is the licence whose known text the whole document is, else null. ``notices`` lists, in order
    and once each, the licences that the text states. Null, empty and unworded texts have a null digest and no
    notice. ``licences`` has one row per digest.
    """
    text = F.col("text").cast("string")
    stated = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_STATED), F.lit(1)), lambda x: F.replace(
        F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}.]+", " "), F.lit("licence"), F.lit("license")))
    named = F.transform(stated, lambda x: F.array_compact(F.array(*[
        F.when(x.rlike(rf"{_BEFORE_NAME}{name}\b"), F.lit(licence)) for licence, name in NAMES.items()])))
    rows = docs.select("doc_id", digest(text).alias("digest"), F.array_distinct(F.flatten(named)).alias("notices"))
    return rows.join(licences, "digest", "left").select("doc_id", "digest", "license_id", "notices")


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """The licence that each document is a copy of, and the licences that its lines state."""
    return scanned(table(spark, location, "documents"), known(spark))
