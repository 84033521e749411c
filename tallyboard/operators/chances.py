"""How likely an open deal is to be won, judged by how earlier deals ended."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.metrics import coerce_measure


def deal_traits(deals: DataFrame) -> DataFrame:
    """``item_id``, how the deal ended (``won`` 1 or 0, null while open), whether it is held out, and its traits.

    A missing owner, sector or value is a trait of its own.  Values count by
    their magnitude and by half-decade bands, so that the middle may do best.
    """
    stage, value = F.lower("deal_stage"), F.col("deal_value").cast("double")
    size = F.signum(value) * F.log10(1 + F.abs(value))
    won = F.when(stage == "won", 1.0).when(stage == "lost", 0.0)
    return coerce_measure(deals, "deal_value").select(
        "item_id", won.alias("won"), (won.isNotNull() & (F.col("item_id") % 5 == 0)).alias("held_out"),
        F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("sector", F.lit("")).alias("sector"),
        F.coalesce(F.floor(2 * size).cast("string"), F.lit("")).alias("band"), F.coalesce(size / 10, F.lit(0.0)).alias("size"))


def win_scores(deals: DataFrame, prior: float = 30.0, width: int = 1 << 14) -> DataFrame:
    """``item_id``, ``kind``, ``win_score`` and ``won`` of open deals and of the closed ones held out.

    A logistic regression learns from the closed deals whose ``item_id`` is not
    divisible by 5.  ``prior`` is the weight of the belief that a trait changes
    nothing, against a quarter for each deal that shows it: an owner with few deals
    hardly moves the score.  Traits are hashed to ``width`` columns, so the model
    does not grow with the number of owners.  Where no deal has ended yet, scores
    are null; where all ended alike, they say so.
    """
    traits = deal_traits(deals)
    learned = traits.where("won is not null and not held_out")
    n, n_won = learned.agg(F.count("*"), F.sum("won")).first()
    scored = traits.where("won is null or held_out").withColumn("kind", F.when(F.col("held_out"), "held out").otherwise("open"))
    if not n or n_won in (0, n):
        return scored.select("item_id", "kind", F.lit(n_won / n if n else None).cast("double").alias("win_score"), "won")
    hashed = FeatureHasher(inputCols=["owner", "sector", "band", "size"], outputCol="features", numFeatures=width)
    model = LogisticRegression(labelCol="won", regParam=prior / n, standardization=False, maxIter=100).fit(hashed.transform(learned))
    return model.transform(hashed.transform(scored)).select(
        "item_id", "kind", vector_to_array("probability")[1].alias("win_score"), "won")


def score_error(scores: DataFrame, won_share: float | None) -> DataFrame:
    """Mean squared error of the scores of held-out deals, beside that of always answering ``won_share``."""
    held, share = scores.where("kind = 'held out'"), F.lit(won_share).cast("double")
    return held.agg(F.count("*").alias("n_held_out"), F.avg(F.pow(F.col("win_score") - F.col("won"), F.lit(2))).alias("error"),
                    F.avg(F.pow(share - F.col("won"), F.lit(2))).alias("error_of_share"))


def won_share(deals: DataFrame) -> float | None:
    """The won share of the deals that the scores are learned from."""
    return deal_traits(deals).where("not held_out").agg(F.avg("won")).first()[0]
