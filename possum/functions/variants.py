"""Drink attributes read from SKU suffixes and modifier names.

Each attribute is a list of words tried as one regular-expression alternation
over the lower-cased text; the leftmost match wins and is title-cased. The
words carry no boundaries, so "extra shot" also reads as temperature "Hot" -
that is how the attributes have always been reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word lists of each attribute, in the order the alternation tries them.
TEMPERATURE_WORDS = ["iced", "hot", "whole bean", "fine grind"]
ICE_WORDS = ["without ice", "less ice", "regular ice", "extra ice", "separate ice", "ice"]
SIZE_WORDS = ["small", "regular", "large"]
MILK_WORDS = ["fresh milk", "oat milk", "almond milk", "soy milk", "coconut milk", "nonfat milk"]
SUGAR_WORDS = ["less sugar", "normal sugar", "more sugar", "no sugar"]
SYRUP_WORDS = ["vanilla syrup", "caramel syrup", "honey syrup", "aren syrup", "butterscotch syrup"]
SHOT_WORDS = ["1 shot", "2 shots", "extra shot"]
TOPPING_WORDS = ["oreo", "whipped cream", "caramel sauce", "boba"]
BEAN_WORDS = ["arabica", "robusta", "blend"]
FOAM_WORDS = ["salted foam", "cheese foam", "seasalt foam"]
FLAVOUR_WORDS = ["vanilla", "caramel", "honey", "no flavour"]

# Sweetness phrases tested before the sugar words, with the label each gives.
SWEETNESS_LABELS = [("less sweet", "Less Sugar"), ("normal sweet", "Normal Sugar"), ("extra sweet", "More Sugar")]
# SKU suffixes giving the cup size.
SIZE_SUFFIXES = [("-s", "Small"), ("-r", "Regular"), ("-l", "Large")]
# SKU infix giving the temperature.
TEMPERATURE_SKU_PATTERN = "-(iced|hot)-"
# Case-sensitive marker in modifier text meaning an iced drink.
ICED_MARKER = "%ICED/%"

VARIANT_COLUMNS = ("variantAvailablein", "variantIce", "variantSize", "variantMilkType",
                   "variantSugarLevel", "variantExtraSyrup", "variantExtraShot", "variantTopping",
                   "variantBean", "variantFoam", "variantFlavour")


def first_word(text: Column, words: list[str]) -> Column:
    """Title-cased leftmost match of any of ``words`` in lower-cased ``text``; NULL when none."""
    pattern = "(" + "|".join(words) + ")"
    return F.initcap(F.nullif(F.regexp_extract(F.lower(text), pattern, 1), F.lit("")))


def variant_columns(sku: Column, text: Column) -> dict[str, Column]:
    """The eleven attribute columns for a line with ``sku`` and modifier ``text``."""
    lower_sku, lower_text = F.lower(sku), F.lower(text)
    size_by_suffix = None
    for suffix, label in SIZE_SUFFIXES:
        cond = lower_sku.endswith(suffix)
        size_by_suffix = F.when(cond, label) if size_by_suffix is None else size_by_suffix.when(cond, label)
    sweetness = None
    for phrase, label in SWEETNESS_LABELS:
        cond = lower_text.contains(phrase)
        sweetness = F.when(cond, label) if sweetness is None else sweetness.when(cond, label)
    return {
        "variantAvailablein": F.coalesce(
            F.when(text.like(ICED_MARKER), F.lit("Iced")),
            F.initcap(F.nullif(F.regexp_extract(lower_sku, TEMPERATURE_SKU_PATTERN, 1), F.lit(""))),
            first_word(text, TEMPERATURE_WORDS)),
        "variantIce": first_word(text, ICE_WORDS),
        "variantSize": F.coalesce(size_by_suffix, first_word(text, SIZE_WORDS)),
        "variantMilkType": first_word(text, MILK_WORDS),
        "variantSugarLevel": F.coalesce(sweetness, first_word(text, SUGAR_WORDS)),
        "variantExtraSyrup": first_word(text, SYRUP_WORDS),
        "variantExtraShot": first_word(text, SHOT_WORDS),
        "variantTopping": first_word(text, TOPPING_WORDS),
        "variantBean": first_word(text, BEAN_WORDS),
        "variantFoam": first_word(text, FOAM_WORDS),
        "variantFlavour": first_word(text, FLAVOUR_WORDS),
    }
