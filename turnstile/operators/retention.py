"""Who is likely to stop coming: a model of absence learned from past visits."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.time import as_datetime, ts_lit
from turnstile.session import cut_lineage

PERIOD_DAYS = 30
WINDOW_PERIODS = 3
_PERIOD = PERIOD_DAYS * 86_400_000_000
_COUNTS = [f"{kind}_{n}" for kind in ("visits", "bookings") for n in range(1, WINDOW_PERIODS + 1)]


def activity_before(attendance: DataFrame, class_bookings: DataFrame, as_of, periods: int) -> DataFrame:
    """Members' activity in the 90 days before ``as_of`` and before each of ``periods`` earlier moments.

    The moments lie 30 days apart; ``moment`` counts them backwards from ``as_of`` (0). A row
    exists for a member with a visit in those 90 days. ``away`` tells whether no visit
    followed within 30 days, which says nothing for moment 0. Activity is first counted per
    member and 30 days, and each count then serves the moments around it.
    """
    now = ts_lit(as_datetime(as_of))
    visits = attendance.select("member_id", F.col("check_in_time").alias("at"), F.lit(1).alias("visit"))
    bookings = class_bookings.select("member_id", F.col("booking_date").alias("at"), F.lit(0).alias("visit"))
    age = F.timestamp_diff("MICROSECOND", F.col("at"), now)
    known = visits.unionByName(bookings).where((F.col("at") < now) & F.col("member_id").isNotNull()).withColumn("age", age)
    counted = (known.withColumn("period", F.ceil(F.col("age") / F.lit(_PERIOD)).cast("int"))
               .where(F.col("period") <= periods + WINDOW_PERIODS)
               .groupBy("member_id", "period").agg(F.sum("visit").alias("visits"), F.sum(1 - F.col("visit")).alias("bookings"),
                                                   F.min(F.when(F.col("visit") == 1, F.col("age"))).alias("age")))
    around = counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_PERIODS))).alias("back"))
    around = around.withColumn("moment", F.col("period") - F.col("back")).where(F.col("moment").between(0, periods))
    sums = [F.coalesce(F.sum(F.when(F.col("back") == int(n), F.col(kind))), F.lit(0)).alias(f"{kind}_{n}")
            for kind, n in (c.split("_") for c in _COUNTS)]
    last = F.min(F.when(F.col("back") > 0, F.col("age"))) - F.col("moment") * F.lit(_PERIOD)
    came = F.coalesce(F.sum(F.when(F.col("back") == 0, F.col("visits"))), F.lit(0))
    return (around.groupBy("member_id", "moment").agg(*sums, last.alias("since_last"), (came == 0).cast("int").alias("away"))
            .where(F.col("since_last").isNotNull()))


def visit_dropout_risk(attendance: DataFrame, class_bookings: DataFrame, as_of="2024-11-01", periods: int = 12) -> DataFrame:
    """Probability that each member seen in the 90 days before ``as_of`` stays away for the next 30.

    A logistic regression on counts of visits and bookings and the time since the last visit
    learns from the ``periods`` stretches of 30 days before ``as_of``; nothing dated later is
    read. Where these hold no example of one of the two outcomes, everybody gets the share
    of absences among them, with one more of each outcome added.
    """
    activity = activity_before(attendance, class_bookings, as_of, periods)
    scaled = activity.select("member_id", "moment", "away", *[F.log1p(c).alias(c) for c in _COUNTS],
                             F.log1p(F.col("since_last") / F.lit(86_400_000_000)).alias("since_last"))
    rows = cut_lineage(scaled)
    past, current = rows.where("moment > 0"), rows.where("moment = 0")
    examples, absences = past.agg(F.count("*"), F.coalesce(F.sum("away"), F.lit(0))).first()
    if absences in (0, examples):
        return current.select("member_id", F.lit((absences + 1) / (examples + 2)).alias("risk"))
    features = VectorAssembler(inputCols=[*_COUNTS, "since_last"], outputCol="features")
    model = LogisticRegression(labelCol="away", regParam=1e-4).fit(features.transform(past))
    return model.transform(features.transform(current)).select("member_id", vector_to_array("probability")[1].alias("risk"))
