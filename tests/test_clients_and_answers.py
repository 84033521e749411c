import itertools
import random

import pytest
from pyspark.sql import functions as F

from tallyboard.operators import answers, chances, clients


def grouped(spark, keys):
    """The client of each name; ``keys`` maps a name to its deals and work orders."""
    rows = [(k, d, w) for k, (d, w) in keys.items()]
    return {r.client_key: r.client for r in clients.client_matches(spark.createDataFrame(rows, "client_key string, n_deals long, n_work long")).collect()}


def test_spellings_of_one_client(spark):
    keys = {"acme pvt. ltd.": (1, 1), "acme private limited": (5, 0), "acme  privat limited": (0, 0), "northern mines": (1, 0), "northern mine": (1, 0),
            "nothern mine": (0, 0), "site office 12": (1, 0), "site office 13": (1, 0), "site office 1": (1, 0), "bell": (1, 0), "ball": (1, 0),
            "---": (1, 0), "...": (1, 0), "खनन उद्योग": (0, 1), "खनन-उद्योग": (0, 2)}
    found = grouped(spark, keys)
    # "acme privat limited" shortens to "acmeprivatltd", three characters from "acmepvtltd".
    assert found == {k: k for k in keys} | {"acme pvt. ltd.": "acme private limited", "northern mines": "northern mine", "nothern mine": "northern mine",
                                            "खनन उद्योग": "खनन-उद्योग"}


def apart_by_one(a, b):
    """Whether one added, missing or other character, not a digit, tells a from b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        other = [x + y for x, y in zip(a, b) if x != y]
        return len(other) == 1 and not any(c.isdigit() for c in other[0])
    return any(b[:i] + b[i + 1:] == a and not b[i].isdigit() for i in range(len(b)))


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choice("ab1") for _ in range(rng.randint(7, 10))) for _ in range(300)})
    root = {n: n for n in names}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(names, 2):
        if min(len(a), len(b)) >= 8 and apart_by_one(a, b):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    assert grouped(spark, {n: (0, 1) for n in names}) == {n: top(n) for n in names}
    assert len({top(n) for n in names}) > 10


def test_a_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(100)] + [("x", "y")], "a string, b string")
    assert {tuple(r) for r in clients.connected(links).collect()} == {(f"{i:03}", "000") for i in range(1, 101)} | {("y", "x")}
    assert clients.connected(links.limit(0)).count() == 0


def test_numbers_of_an_answer(spark):
    # Invented answers of an assistant.
    texts = ["Q2 had 1,234 deals, 10k more; total 1.5 lakh, -2.50 and 3 Crores.", "12,,3 1.2.3 a1,5 ५ 7x8 9 crabs", "", None, "x" * 100000 + "1"]
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id long, text string").withColumn("turn", F.lit(2))
    got = {}
    for r in answers.check_numbers(df, spark.createDataFrame([], "figure double")).orderBy("conv_id", "number_no").collect():
        assert not r.found
        got.setdefault(r.conv_id, []).append((r.number_no, r.number, r.value))
    assert got == {0: [(1, "1,234", 1234.0), (2, "1.5", 150000.0), (3, "2.50", 2.5), (4, "3", 3e7)],
                   1: [(1, "12", 12.0), (2, "3", 3.0), (3, "1.2", 1.2), (4, "3", 3.0), (5, "9", 9.0)]}


@pytest.mark.parametrize("number, figure, found", [
    ("225", 224.5, True), ("225", -225.5, True), ("225", 225.51, False), ("225", 224.49, False), ("1.2", 1.25, True), ("1.2", 1.15, True),
    ("1.20", 1.21, False), ("1.5 lakh", 145000.0, True), ("1.5 lakh", 155000.0, True), ("1.5 lakh", 155001.0, False), ("2 cr", 1.5e7, True),
    ("0", 0.3, True), ("0.1", 0.3, False), ("1,000", 999.6, True)])
def test_figures_within_half_a_unit_of_the_last_digit(spark, number, figure, found):
    answer = spark.createDataFrame([(1, 2, f"About {number}.")], "conv_id long, turn int, text string")
    figures = spark.createDataFrame([(figure,), (1e12,), (None,)], "figure double")
    assert [r.found for r in answers.check_numbers(answer, figures).collect()] == [found]


def closed_deals(spark, n, chance):
    """Invented deals of five owners; ``chance`` gives an owner's won share."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        owner = rng.randrange(5)
        stage = "Negotiation" if i % 10 == 9 else "Won" if rng.random() < chance(owner) else "LOST"
        rows.append((i, f"rep-{owner}", rng.choice(["Mining", "Energy", None]), stage, rng.choice([None, "100", "25000", "1e6"])))
    return spark.createDataFrame(rows, "item_id long, owner string, sector string, deal_stage string, deal_value string")


@pytest.mark.parametrize("chance, least, most", [(lambda owner: owner / 4, 0.3, 0.6), (lambda owner: 0.4, 0.9, 1.05)])
def test_scores_learn_what_there_is_to_learn(spark, chance, least, most):
    deals = closed_deals(spark, 3000, chance)
    scores = chances.win_scores(deals)
    assert {(r.kind, r["count"]) for r in scores.groupBy("kind").count().collect()} == {("open", 300), ("held out", 600)}
    error = chances.score_error(scores, chances.won_share(deals)).first()
    assert least < error.error / error.error_of_share < most


def test_outcomes_of_held_out_deals_change_no_score(spark):
    deals = closed_deals(spark, 500, lambda owner: owner / 4)
    swapped = deals.withColumn("deal_stage", F.when((F.col("item_id") % 5 == 0) & (F.lower("deal_stage") == "won"), "lost").when(
        (F.col("item_id") % 5 == 0) & (F.lower("deal_stage") == "lost"), "won").otherwise(F.col("deal_stage")))
    one, other = ({r.item_id: r.win_score for r in chances.win_scores(d).collect()} for d in (deals, swapped))
    assert one == pytest.approx(other, abs=1e-9)


def test_scores_without_anything_to_compare(spark):
    deals = closed_deals(spark, 50, lambda owner: 1)
    assert {r.win_score for r in chances.win_scores(deals).collect()} == {1.0}
    still_open = deals.where("deal_stage = 'Negotiation'")
    assert {r.win_score for r in chances.win_scores(still_open).collect()} == {None}
    assert chances.win_scores(deals.limit(0)).count() == 0
