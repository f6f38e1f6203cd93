"""What to expect of coming games: how full each will be, and which sold tickets will go unused.

Both look only at what was known on the day they speak for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.numeric import div
from turnstile.operators.summaries import numbered_games
from turnstile.session import stored

#: Played games by which the typical late sales of a tier or day type are drawn towards those of all games.
DRAWN = 2
#: Tickets by which a fan's share of unused ones is drawn towards that of all fans.
USUAL = 10


def game_demand_forecast(games: DataFrame, sales: DataFrame, days_before: tuple[int, ...] = (30, 14, 7), soft: float = 5.0) -> DataFrame:
    """Final sell-through of every game as expected some days ahead, and whether that is ``soft`` points below the usual.

    What is sold so far grows by what played games still sold from that many days before on: their mean, corrected for
    the game's tier and day type. Only games played by the day of the forecast count. Without any, there is none.
    """
    daily = sales.groupBy("game_id", "purchase_date").agg(F.sum("quantity").alias("sold"))
    ahead = F.datediff("game_date", "purchase_date")
    booked = games.join(daily, "game_id", "left").groupBy("game_id", "game_date", "opponent_tier", "day_type", "capacity").agg(
        F.coalesce(F.sum(F.when(ahead >= 0, F.col("sold"))), F.lit(0)).alias("final"),
        *[F.coalesce(F.sum(F.when(ahead >= n, F.col("sold"))), F.lit(0)).alias(f"sold_{n}") for n in days_before])
    booked = booked.withColumn("day", F.datediff("game_date", F.lit("1970-01-01").cast("date")))

    def on_day(n: int) -> DataFrame:
        def played(value: Column, total, *like: str) -> Column:
            # Games are few (tens in a season), so one task may hold them all.
            return total(value).over(Window.partitionBy(*like).orderBy("day").rangeBetween(Window.unboundedPreceding, -n))

        so_far = div(100 * F.col(f"sold_{n}"), "capacity")
        final = div(100 * F.col("final"), "capacity")
        late = final - so_far
        extra = played(late, F.avg)
        for kind in ("opponent_tier", "day_type"):
            seen = F.coalesce(played(late, F.count, kind), F.lit(0))
            extra += (F.coalesce(played(late, F.sum, kind), F.lit(0)) - seen * played(late, F.avg)) / (seen + DRAWN)
        rows = booked.select("game_id", F.lit(n).cast("long").alias("days_before"), F.col(f"sold_{n}").alias("sold_so_far"),
                             (so_far + extra).alias("forecast_pct"), played(final, F.avg).alias("usual_pct"))
        support = F.coalesce(F.col("forecast_pct") < F.col("usual_pct") - soft, F.lit(False))
        return rows.withColumn("needs_support", support.cast("long"))

    return reduce(DataFrame.unionByName, map(on_day, days_before))


def forecast_errors(forecast: DataFrame, games: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean absolute error per days_before, beside that of always expecting the mean of the games played by then."""
    sold = sales.groupBy("game_id").agg(F.sum("quantity").alias("sold"))
    final = games.join(sold, "game_id", "left").select("game_id", div(100 * F.coalesce("sold", F.lit(0)), "capacity").alias("final_pct"))
    return forecast.where("forecast_pct IS NOT NULL").join(final, "game_id").groupBy("days_before").agg(
        F.count("*").alias("games"), F.avg(F.abs(F.col("forecast_pct") - F.col("final_pct"))).alias("mean_error"),
        F.avg(F.abs(F.col("usual_pct") - F.col("final_pct"))).alias("error_of_the_mean"))


def no_show_risk(fans: DataFrame, games: DataFrame, sales: DataFrame, attendance: DataFrame) -> DataFrame:
    """(transaction_id, fan_id, game_id, no_show_chance, no_show) of every sale of a second-half game.

    The chance that no ticket of the sale is scanned is learned from the games before the second half. It depends on the
    ticket, the game, the fan's age group and how many tickets of that type the fan left unused on earlier dates.
    ``no_show`` tells what happened; it is null for sales without a scan record.
    """
    scans = attendance.groupBy("transaction_id").agg(F.sum("tickets_scanned").alias("scanned"))
    halves = numbered_games(games).select("game_id", "half").join(games.select("game_id", "game_date", "opponent_tier", "weekday"), "game_id")
    # Habits, learning and scoring all start from these rows.
    rows = stored(sales.select("transaction_id", "fan_id", "game_id", "ticket_type", "seat_section", "quantity").join(halves, "game_id")
                  .join(scans, "transaction_id", "left").withColumn("no_show", (F.col("scanned") == 0).cast("int")).drop("scanned"))
    start = halves.where("half = 2").agg(F.min("game_date").alias("day")).first()["day"]
    early = F.col("game_date") < F.lit(start)
    usual = rows.where(early).groupBy("ticket_type").agg(F.avg("no_show").alias("usual"))

    # A fan has one row per date here, however many tickets an account buys.
    per_day = rows.groupBy("fan_id", "ticket_type", "game_date").agg(F.count("no_show").alias("n"), F.sum("no_show").alias("missed"))
    before = Window.partitionBy("fan_id", "ticket_type").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    past = per_day.select("fan_id", "ticket_type", "game_date", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "missed")])
    share = (F.col("missed") + USUAL * F.col("usual") + 0.01) / (F.col("n") + USUAL + 0.02)
    features = (rows.join(past, ["fan_id", "ticket_type", "game_date"]).join(usual, "ticket_type", "left").fillna(0.1, ["usual"])
                .join(fans.select("fan_id", "age_group"), "fan_id", "left").fillna("unknown", ["age_group"])
                .withColumn("habit", F.round(F.log(share / (1 - share)), 1)).withColumn("seats", F.least(F.coalesce("quantity", F.lit(1)), F.lit(6)).cast("string")))

    kinds = ["ticket_type", "seat_section", "opponent_tier", "weekday", "age_group", "seats"]
    cells = stored(features.where(early & F.col("no_show").isNotNull()).groupBy(*kinds, "habit", "no_show").agg(
        F.count("*").cast("double").alias("weight")))
    judged = {r["no_show"] for r in cells.select("no_show").distinct().collect()}
    if len(judged) < 2:
        chance = F.lit(float(judged.pop()) if judged else 0.5)
        return features.where("half = 2").select("transaction_id", "fan_id", "game_id", chance.alias("no_show_chance"), "no_show")
    model = Pipeline(stages=[
        StringIndexer(inputCols=kinds, outputCols=[f"{k}_index" for k in kinds], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{k}_index" for k in kinds], outputCols=[f"{k}_flags" for k in kinds]),
        VectorAssembler(inputCols=["habit", *[f"{k}_flags" for k in kinds]], outputCol="features"),
        LogisticRegression(labelCol="no_show", weightCol="weight", regParam=1e-4),
    ]).fit(cells)
    scored = model.transform(features.where("half = 2"))
    return scored.select("transaction_id", "fan_id", "game_id", vector_to_array("probability")[1].alias("no_show_chance"), "no_show")


def risk_quality(scored: DataFrame) -> DataFrame:
    """One row: judged sales, share of (no-show, attended) pairs ranked right, mean chance and actual share of no-shows."""
    judged = scored.where("no_show IS NOT NULL")
    ranking = BinaryClassificationEvaluator(rawPredictionCol="no_show_chance", labelCol="no_show", numBins=0).evaluate(judged)
    return judged.agg(F.count("*").alias("sales"), F.lit(ranking).alias("ranked_right"), F.avg("no_show_chance").alias("mean_chance"),
                      F.avg("no_show").alias("no_shows"))
