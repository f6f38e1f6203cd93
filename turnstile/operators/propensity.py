"""Conversion propensity: the chance that a non-member converts on a campaign message sent now.

A logistic regression (Spark ML, trained distributed) learns from every past message, labelled by whether it
converted. It sees each recipient as known on the day of sending: purchases before that day, scans of games played
before it, and earlier messages with the reactions to campaigns that had ended. What a message brought about can
therefore never be mistaken for its cause. Fans are split into a training and a held-out set by a hash of fan_id, so
the reported area under the ROC curve is measured on fans the model never saw.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile import config as C
from turnstile.session import stored

# Sums over a fan's days before the one in question.
HISTORY = ("tickets", "spend", "purchase_days", "scanned", "messages", "opened", "clicked")
FEATURES = (*HISTORY, "days_since_purchase")
NEVER = 365.0  # stands for the days since the last purchase of a fan without one


def _by_day(rows: DataFrame, day: str, **sums) -> DataFrame:
    """Per fan and day the given sums; the other parts of a fan's history are zero."""
    parts = [F.coalesce(sums.get(c, F.lit(0)).cast("double"), F.lit(0.0)).alias(c) for c in HISTORY]
    return rows.where(F.col(day).isNotNull()).groupBy("fan_id", F.col(day).alias("day")).agg(*parts)


def fan_days(games: DataFrame, sales: DataFrame, attendance: DataFrame, sent: DataFrame) -> DataFrame:
    """What became known about each fan on each day: purchases, scans, messages and reactions to ended campaigns."""
    bought = _by_day(sales, "purchase_date", tickets=F.sum("quantity"), spend=F.sum("ticket_revenue"),
                     purchase_days=F.max(F.lit(1)))
    scans = _by_day(attendance.join(games.select("game_id", "game_date"), "game_id"), "game_date",
                    scanned=F.sum("tickets_scanned"))
    messages = _by_day(sent, "send_date", messages=F.count(F.lit(1)))
    reactions = _by_day(sent, "end_date", opened=F.sum("opened"), clicked=F.sum("clicked"))
    return bought.unionByName(scans).unionByName(messages).unionByName(reactions)


def known_before(asked: DataFrame, days: DataFrame) -> DataFrame:
    """``asked`` (fan_id, day and further columns) with each fan's history of the days before ``day``.

    A fan has at most a few rows per day of the season, however many sales an account holds.
    """
    moment = F.datediff("day", F.lit("1970-01-01"))
    before = Window.partitionBy("fan_id").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    rows = days.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)),
                                                              allowMissingColumns=True).withColumn("moment", moment)
    last = F.max(F.when(F.col("purchase_days") > 0, F.col("moment"))).over(before)
    history = {c: F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in HISTORY}
    since = F.coalesce((F.col("moment") - last).cast("double"), F.lit(NEVER))
    return rows.withColumns({**history, "days_since_purchase": since}).where("asked").select(*asked.columns, *FEATURES)


def _features(known: DataFrame) -> DataFrame:
    """The history as a feature vector. Amounts count by their order of magnitude, as a few accounts hold very many sales."""
    scaled = known.withColumns({c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in FEATURES})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(scaled)


def conversion_propensity(fans: DataFrame, games: DataFrame, sales: DataFrame, attendance: DataFrame,
                          campaigns: DataFrame, responses: DataFrame, holdout_share: int = 5) -> DataFrame:
    """Per non-member fan: the propensity to convert on a message sent after the last known day, and the held-out AUC.

    Messages of unknown campaigns or without a day of sending teach nothing.
    """
    sent = responses.join(campaigns.select("campaign_id", "send_date", "end_date"), "campaign_id")
    days = stored(fan_days(games, sales, attendance, sent))
    past = sent.where(F.col("send_date").isNotNull() & F.col("converted").isNotNull()).select(
        "fan_id", F.col("send_date").alias("day"), F.col("converted").cast("double").alias("label"))
    labelled = _features(stored(known_before(past, days)))
    held_out = (F.abs(F.xxhash64("fan_id")) % holdout_share) == 0
    model = LogisticRegression(maxIter=50, regParam=0.01, standardization=True).fit(labelled.where(~held_out))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(labelled.where(held_out)))
    today = days.agg(F.date_add(F.max("day"), 1).alias("day"))
    targets = fans.where(F.col("membership_status") == F.lit(C.NON_MEMBER)).select("fan_id").crossJoin(F.broadcast(today))
    scored = model.transform(_features(known_before(targets, days)))
    chance = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("fan_id", chance.alias("propensity"), F.lit(float(auc)).alias("holdout_auc"))
