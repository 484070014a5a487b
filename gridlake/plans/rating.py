"""One scale for drivers of all eras, from who finished ahead of whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.session import written_once

# Ratings that move by less than this in a round have settled, to about a hundredth of a percent in strength.
TOLERANCE = 1e-5
MAX_ROUNDS = 2000


def duels(results: DataFrame) -> DataFrame:
    """How often each driver finished ahead of each other one: ``winner``, ``loser``, ``times``.

    A driver's best position in a race counts.  A race has some dozens of
    starters, so its pairs are few; they are counted before the shuffle.
    """
    best = results.where("race_id IS NOT NULL AND driver_id IS NOT NULL AND position IS NOT NULL").groupBy(
        "race_id", "driver_id").agg(F.min("position").alias("position"))
    ahead, behind = (best.select("race_id", F.col("driver_id").alias(who), F.col("position").alias(at))
                     for who, at in (("winner", "p"), ("loser", "q")))
    return ahead.join(behind, "race_id").where("p < q").groupBy("winner", "loser").agg(F.count("*").alias("times"))


def era_rating(results: DataFrame) -> tuple[DataFrame, int]:
    """Every driver's strength, and the number of rounds until the ratings stopped changing.

    The ratings r make the duels' outcomes likeliest, less half the sum of their
    squares.  In each round every driver moves against what their own duels say
    (the gradient over a bound on its change), plus a share of the last move; that
    share starts anew when it leads the wrong way.  Ratings that are off by one
    common amount would take long to settle, but the best such amount is known:
    their mean is 0.
    """
    pairs = written_once(duels(results), "duels")
    # Each pair seen from both sides, so that a driver's duels lie together.
    sides = written_once(pairs.select(F.col("winner").alias("driver_id"), F.col("loser").alias("rival"), "times", F.col("times").alias("won"))
                         .union(pairs.select("loser", "winner", "times", F.lit(0).cast("long")))
                         .groupBy("driver_id", "rival").agg(F.sum("times").alias("n"), F.sum("won").alias("won")), "duels")
    totals = sides.groupBy("driver_id").agg(F.sum("n").alias("duels"), F.sum("won").alias("duels_won"))
    zero = F.lit(0.0)
    state = written_once(totals.select("*", zero.alias("r"), zero.alias("ahead")), "ratings")
    momentum = 1.0

    def chance(own: str, other: str) -> Column:
        return 1 / (1 + F.exp(F.col(other) - F.col(own)))

    for rounds in range(1, MAX_ROUNDS + 1):
        # ``ahead`` is where the last move would lead if it went on.
        rivals = state.select(F.col("driver_id").alias("rival"), F.col("ahead").alias("other"))
        expected = sides.join(rivals, "rival").join(state.select("driver_id", "ahead"), "driver_id").groupBy("driver_id").agg(
            F.sum(F.col("n") * chance("ahead", "other")).alias("expected"))
        slope = F.col("duels_won") - F.col("expected") - F.col("ahead")
        moved = written_once(state.join(expected, "driver_id").select(
            "driver_id", "duels", "duels_won", "r", slope.alias("slope"), (F.col("ahead") + slope / (1 + F.col("duels") / 2)).alias("next")), "ratings")
        move = F.col("next") - F.col("r")
        mean, change, uphill = moved.agg(F.avg("next"), F.max(F.abs(move)), F.sum(F.col("slope") * move)).first()
        if mean is None or change < TOLERANCE:
            break
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        share, momentum = ((momentum - 1) / following, following) if uphill >= 0 else (0.0, 1.0)
        new = F.col("next") - mean
        state = moved.select("driver_id", "duels", "duels_won", new.alias("r"), (new + share * (new - F.col("r"))).alias("ahead"))
    else:
        raise RuntimeError(f"the ratings still change after {MAX_ROUNDS} rounds")
    return moved.select("driver_id", "duels", "duels_won", F.exp("next").alias("strength")), rounds
