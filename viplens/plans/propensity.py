"""Purchase propensity: which non-members are likely to buy membership soon.

Examples are (uid, event day) pairs of users who opened the order page that
day. The prediction is made at the end of the day: features describe the
behaviour on it, and the label says whether the user bought on one of the
`LABEL_DAYS` days after it. A logistic regression (Spark ML, trained across
the cluster) learns on the earlier days and is checked on the later ones;
every non-member is then scored on their most recent day with an order-page
visit.
"""

import logging
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.functions.time import arrival_seconds, epoch_day
from viplens.operators.members import non_members
from viplens.plans.common import accepted_records, log_table, vip_users
from viplens.schemas import ORDER_PAGE, PURCHASE, VIDEO_START
from viplens.session import checkpoint_root

FEATURES = ["visits", "events", "video_starts", "engagements", "searches", "active_hours", "level"]
# Days after the prediction in which a purchase counts.
LABEL_DAYS = 3
# Share of examples (the earliest) used for training; the rest measure accuracy.
TRAIN_SHARE = 0.75

log = logging.getLogger(__name__)


def user_days(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per (uid, dt) with an order-page visit: behaviour features and the label.

    The label is null where the log ends before the days it looks at do.
    """
    records = accepted_records(
        spark, tables_dir, tz, columns=["uid", "event_key", "event_time", "level", "dt"]
    )
    # Each purchase marks the days before it whose label it decides.
    is_purchase = F.col("event_key") == PURCHASE
    days_before = F.explode(F.when(is_purchase, F.sequence(F.lit(0), F.lit(LABEL_DAYS))).otherwise(F.array(F.lit(0))))
    rows = records.withColumn("days_before", days_before).withColumn("dt", F.expr("date_sub(dt, days_before)"))
    today = F.col("days_before") == 0

    def count(condition):
        return F.count(F.when(today & condition, 1))

    days = rows.groupBy("uid", "dt").agg(
        count(F.col("event_key") == ORDER_PAGE).alias("visits"),
        count(~is_purchase).alias("events"),
        count(F.col("event_key") == VIDEO_START).alias("video_starts"),
        count(F.col("event_key").isin("likeVideo", "shareVideo")).alias("engagements"),
        count(F.col("event_key") == "search").alias("searches"),
        F.countDistinct(F.when(today, F.floor(F.col("event_time") / 3600))).alias("active_hours"),
        F.max(F.when(today, F.col("level"))).alias("level"),
        F.max((~today).cast("double")).alias("bought"),
    ).where(F.col("visits") > 0)
    last_arrival = log_table(spark, tables_dir).agg(F.max(arrival_seconds(F.col("timestamp")))).first()[0]
    last_day = epoch_day(F.lit(last_arrival), tz)
    known = F.date_add("dt", LABEL_DAYS) < last_day
    return days.select("uid", "dt", *FEATURES, F.when(known, F.col("bought")).alias("label"))


def _model():
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def fit_propensity(examples: DataFrame):
    """(model, held-out area under ROC), trained on days whose label was known when the later days began.

    Both are None if the log has too few days to learn from, and the area
    is None if no later day has a known label.
    """
    labelled = examples.where(F.col("label").isNotNull())
    day = F.unix_date("dt")
    cut = labelled.select(F.percentile_approx(day, TRAIN_SHARE)).first()[0]
    if cut is None:
        return None, None
    train = labelled.where(day + LABEL_DAYS < cut)
    test = labelled.where(day >= cut)
    if train.isEmpty():
        return None, None
    model = _model().fit(train)
    return model, BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def purchase_propensity_scores(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per non-member uid: the latest day with an order-page visit, its features and score.

    Empty if the log has too few days to learn from. The held-out accuracy is logged.
    """
    # The examples feed the split, the fit, the check and the scoring, so they
    # are stored (one row per user and active day) instead of derived four times.
    path = f"{checkpoint_root(spark)}/viplens/propensity-{uuid.uuid4().hex}"
    user_days(spark, tables_dir, tz).write.parquet(path)
    examples = spark.read.parquet(path)
    model, area = fit_propensity(examples)
    log.info("purchase propensity: held-out area under ROC %s", area)
    latest = examples.groupBy("uid").agg(F.max_by(F.struct("dt", *FEATURES), "dt").alias("day")).select("uid", "day.*")
    latest = non_members(latest, vip_users(spark, tables_dir))
    if model is None:
        return latest.withColumn("score", F.lit(None).cast("double")).limit(0)
    return model.transform(latest).select("uid", "dt", *FEATURES, vector_to_array("probability")[1].alias("score"))
