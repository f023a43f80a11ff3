"""Line-first cleaning of documents with built-in functions only.

Each line is judged on its own first: lines that are navigation, symbol noise or shouted boilerplate
are removed. A document is then rejected when removal took too much of its text, when it fails the
base rules, or when its words mostly repeat.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.common import brought_back, set_apart, table, word_split

SYMBOLS = "#*$%&|<>"

# Amounts (``$5``, ``20%``) and single exclamation marks belong to normal sentences.
_NOISE = r"[#*&|<>]|(?<!\d)%|\$(?!\d)|!(?=!)|(?<=!)!"

# Phrases that pages repeat around their text, in English, German, French and Spanish.
_PHRASES = "|".join((
    r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    r"(?:we|(?:this|our) (?:web ?)?site) uses? cookies|accept (?:all )?cookies|(?:cookie|privacy) (?:policy|settings|preferences)",
    r"(?:wir verwenden|diese (?:webseite|website|seite) verwendet) cookies|datenschutzerklärung",
    r"(?:nous utilisons|ce site utilise) des cookies|politique de confidentialité",
    r"(?:utilizamos|este sitio(?: web)? (?:utiliza|usa)) cookies|política de privacidad",
    r"(?:subscribe|sign up)(?: now| today)? (?:to|for) (?:our|the) (?:\w+ )?newsletter|newsletter abonnieren",
    r"(?:abonnez-vous|inscrivez-vous) à (?:notre|la) newsletter|suscríbe(?:te|se) a nuestr[ao] (?:newsletter|boletín)",
    r"click here (?:to|for)|skip to (?:main )?content|enable javascript|share (?:this )?on (?:facebook|twitter|x)\b",
    r"terms (?:of (?:use|service)|and conditions) apply|back to top"))
# Such a line has little besides the phrase; a longer one may be an article about it.
_BOILERPLATE = rf"(?iu)^.{{0,40}}(?<![\p{{L}}])(?:{_PHRASES}).{{0,80}}$"

# A menu entry: one to three words from a capital on, without closing punctuation. Scripts without spaces have none.
_ENTRY = r"^\p{Lu}\S{0,19}(?: \S{1,20}){0,2}(?<=[\p{L}\p{N}])\s*$"
_MENU = 5
# Entries that menus have and lists of names do not, in English, German, French and Spanish.
_PLACES = (r"(?iu)^(?:home|news|about(?: us)?|contact(?: us)?|log ?in|sign (?:in|up)|register|search|sitemap|shop|blog|faq|help|"
           r"support|careers|products|services|privacy(?: policy)?|terms(?: of (?:use|service))?|my account|cart|start(?:seite)?|"
           r"impressum|kontakt|über uns|anmelden|suche|datenschutz|accueil|actualités|à propos|connexion|recherche|inicio|"
           r"noticias|contacto|acerca de|iniciar sesión|buscar)\s*$")

# Lines of program code, and rows of tables, may hold many symbols.
_CODE = (r"[;{}]\s*$|^\s*(?://|/\*|\*/|#\s*(?:include|define|undef|pragma|if|ifn?def|else|endif)\b|@\w+|template\s*<|"
         r"(?:if|for|while|return|switch)\b.*[()])|\w(?:::|->)\w|^\s*\|.*\|\s*$")


def _count(text: Column, characters: str) -> Column:
    """How many of ``characters`` stand in ``text``."""
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def _written(line: Column) -> Column:
    """Whether a line has a word."""
    return line.rlike(r"[^\x20\x09-\x0D]")


def bad_line(line: Column) -> Column:
    """Whether a line with words fails a rule.

    * Symbols: at least three groups of symbols, and more than one symbol for every 20 characters. This catches
      navigation bars (``Home | News | Contact | Shop``), markup or symbol noise, and adverts. Program code and table
      rows are let through.
    * Boilerplate: a short line with a phrase such as "all rights reserved" or "we use cookies".
    * Shouting: at least 20 letters, four fifths of them upper-case, as in banners. Scripts without case never shout.
    """
    letters = F.regexp_count(line, F.lit(r"\p{L}"))
    noisy = (20 * F.regexp_count(line, F.lit(_NOISE)) > F.length(line)) & (
        F.regexp_count(line, F.lit(f"(?:{_NOISE})+")) >= 3)
    return (noisy & ~line.rlike(_CODE)) | line.rlike(_BOILERPLATE) | ((letters >= 20) & (5 * F.regexp_count(line, F.lit(r"\p{Lu}")) >= 4 * letters))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the base rules need.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    equal to an earlier line) and ``n_repeat_words`` (words in a window of three that occurs at least twice
    in the text). Null, empty and blank texts have zeros.
    """
    text = F.coalesce("text", F.lit(""))
    windows = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    key = F.transform(windows, lambda w, i: F.struct(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")))
    again = F.filter("_sorted", lambda t, i: (t["h"] == F.get("_sorted", i - 1)["h"])
                     | (t["h"] == F.get("_sorted", i + 1)["h"]))
    # Each repeated window covers three words, less what the next one covers too.
    covered = F.aggregate(
        F.transform("_again", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_again", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    lines = F.split(text, "\n")
    return (docs.withColumn("_words", word_split(F.col("text")))
            .withColumn("_lines", lines)
            .withColumn("_written", F.filter("_lines", _written))
            .withColumn("_sorted", F.sort_array(key))
            .withColumn("_again", F.sort_array(F.transform(again, lambda t: t["i"])))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": _count(text, SYMBOLS).cast("long"),
                "n_dup_lines": (F.size("_written") - F.size(F.array_distinct("_written"))).cast("long"),
                "n_repeat_words": covered})
            .drop("_words", "_sorted", "_again", "_written"))


def cleaned(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, min_kept: float = 0.7) -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``kept`` and ``clean_text``.

    ``clean_text`` is the text without failing lines and menus (``_MENU`` and more short lines in a row that end without
    punctuation, in a text with at least two usual menu entries such as "Contact"). All other lines stay as they are,
    blank ones between paragraphs included. ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of the words in repeated windows. ``kept``: not ``base_failed``, and ``clean_text`` has
    at least ``min_kept`` of the characters of the lines. Null, empty and blank texts are rejected.
    Columns of ``docs`` that have the name of a result are replaced; all others come back unchanged.
    """
    measures, verdicts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), ("base_failed", "kept", "clean_text")
    docs = docs.drop(*measures, *verdicts)
    apart = set_apart(docs)
    measured = with_measures(apart.withColumn("text", F.col("text").cast("string"))).withColumn(
        "_entry", F.transform("_lines", lambda x: x.rlike(_ENTRY))).withColumn(
        "_menu", F.transform("_entry", lambda x, i: reduce(and_, (F.get("_entry", i + k) for k in range(1, _MENU)), x))).withColumn(
        "_places", F.size(F.filter("_lines", lambda x: x.rlike(_PLACES)))).withColumn(
        "_good", F.filter("_lines", lambda x, i: ~_written(x) | ~(bad_line(x) | (F.col("_places") >= 2) & F.coalesce(
            reduce(or_, (F.get("_menu", i - k) for k in range(_MENU))), F.lit(False)))))
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + F.length(x))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    clean = F.when(F.size("_good") == F.size("_lines"), F.col("text")).otherwise(F.array_join("_good", "\n"))
    # As a generated row, the verdict is worked out once: a filter on it is not merged into the steps above.
    judged = measured.select(*apart.columns, *measures, F.inline(F.array(F.struct(
        failed.alias("base_failed"), (~failed & (size("_good") >= min_kept * size("_lines"))).alias("kept"),
        clean.alias("clean_text")))))
    return brought_back(judged, docs, *measures, *verdicts)


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    return cleaned(table(spark, location, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
