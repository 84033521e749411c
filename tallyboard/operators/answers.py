"""Numbers in the assistant's answers, checked against the figures it was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import WHITESPACE

_NUMBER = r"[0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?+"
_UNIT = rf"(?:[{WHITESPACE}]+(?i:lakhs?|crores?|cr)(?![\p{{L}}\p{{Nd}}]))?"
# Letters and numbers that touch are read as one word, so that Q2 or 10k is not taken for a number.
_WORD = rf"(?:\p{{L}}++|{_NUMBER})++{_UNIT}"


def numbers_in(answers: DataFrame) -> DataFrame:
    """One row per number of each answer (``conv_id``, ``turn``, ``text``), in text order.

    ``digits`` are all its digits as one whole number and ``places`` says how far
    the point stands from their end, units such as lakh included: ``1.5 lakh`` has
    digits 15 and places -4.  The number is ``digits / 10^places``.
    """
    words = F.filter(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), lambda w: w.rlike(f"^{_NUMBER}{_UNIT}$"))
    number, unit = F.regexp_extract("word", f"^{_NUMBER}", 0), F.lower(F.regexp_extract("word", r"\p{L}+$", 0))
    shift = F.when(unit.startswith("l"), 5).when(unit.startswith("c"), 7).otherwise(0)
    return answers.select("conv_id", "turn", F.posexplode(words).alias("at", "word")).select(
        "conv_id", "turn", (F.col("at") + 1).alias("number_no"), number.alias("number"),
        F.translate(number, ",.", "").cast("double").alias("digits"),
        (F.char_length(F.regexp_extract(number, r"\.([0-9]+)$", 1)) - shift).alias("places"))


def _shifted(c: Column, places: Column) -> Column:
    """``c / 10^places``.  Powers of ten are whole numbers here, so the result is rounded only once."""
    power = F.pow(F.lit(10.0), F.abs(places))
    return F.when(places > 0, c / power).otherwise(c * power)


def check_numbers(answers: DataFrame, figures: DataFrame) -> DataFrame:
    """Whether some ``figure`` lies within half a unit of the last written digit of each number.

    Signs do not count.  A figure is near at most two whole numbers of each
    precision that occurs in the answers; numbers find it by equality with these.
    """
    numbers = numbers_in(answers)
    figure, digits, places = F.col("figure"), F.col("digits"), F.col("places")
    precisions = F.array(*[F.lit(r[0]) for r in numbers.select("places").distinct().collect()]).cast("array<int>")
    below = F.col("scaled") - F.col("scaled") % 1
    near = (
        figures.where("figure is not null").select(F.abs("figure").alias("figure")).distinct()
        .select("figure", F.explode(precisions).alias("places"))
        .withColumn("scaled", _shifted(figure, -places))
        .select("figure", "places", F.explode(F.array(below, below + 1)).alias("digits"))
        .where(figure.between(_shifted(digits - 0.5, places), _shifted(digits + 0.5, places)))
        .select("digits", "places", F.lit(True).alias("found")).distinct()
    )
    return numbers.join(near, ["digits", "places"], "left").select(
        "conv_id", "turn", "number_no", "number", _shifted(digits, places).alias("value"), F.coalesce("found", F.lit(False)).alias("found"))
