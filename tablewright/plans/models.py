"""Learned models on Spark ML: dispute risk, statement run time, payment volume.

Training and scoring run as distributed Spark ML pipelines; features are
built with DataFrame expressions, so nothing is collected to the driver.
Fitted pipelines are saved below the session's shared scratch folder and
can be loaded with ``PipelineModel.load`` to score new rows later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.clean import currency_code
from tablewright.functions.sqltext import sql_fingerprint
from tablewright.functions.time import seconds_between, utc_date, utc_midnight
from tablewright.operators.spread import tasks_for
from tablewright.plans.payments import current_states, flatten_payment_metadata
from tablewright.plans.statements import statements_once
from tablewright.session import checkpointed, new_scratch_dir
from tablewright.sources.scan import read_table


def _categorical(cols: list[str]) -> list:
    """Index and one-hot encode string columns; unseen values get their own slot."""
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", handleInvalid="keep"))
    return stages


def _dealt(features: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Features stored in even shares, as many as the rows of ``table`` need.

    Training keeps the share of a task in memory and reads it again for every tree.  A join
    leaves all rows of a busy account or warehouse in one share.
    """
    return checkpointed(features.repartition(tasks_for(table), key))


# ------------------------------------------------------------ dispute risk

DISPUTE_CUTOFF = "2026-04-15"
DISPUTE_CATEGORICAL = ["method", "currency_n", "plan", "acc_status", "device", "country_match"]
DISPUTE_NUMERIC = [
    "log_amount", "is_refund", "ip_risk_f", "ip_risk_missing", "has_note_f", "ship_express_f",
    "account_age_days", "log_balance", "tag_count", "is_marketplace",
]


def dispute_features(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per current payment state with a known outcome: features and the label."""
    states = current_states(payments).where(F.col("disputed").isNotNull())
    meta = flatten_payment_metadata(states)
    acc = accounts.select(
        F.col("account_id").alias("__aid"),
        F.col("country").alias("acc_country"),
        "plan",
        F.col("status").alias("acc_status"),
        "balance",
        "opened_at",
    )
    df = states.join(meta, "payment_id", "left")
    df = df.join(acc, df["account_id"] == acc["__aid"], "left")
    amount = F.col("amount").cast("double")
    match = (
        F.when(F.col("card_country").isNull() | F.col("acc_country").isNull(), "unknown")
        .when(F.col("card_country") == F.col("acc_country"), "same")
        .otherwise("different")
    )
    return df.select(
        "payment_id",
        "created_at",
        "disputed",
        F.col("disputed").cast("double").alias("label"),
        "method",
        currency_code("currency").alias("currency_n"),
        F.coalesce("plan", F.lit("none")).alias("plan"),
        F.coalesce("acc_status", F.lit("none")).alias("acc_status"),
        F.coalesce("device", F.lit("none")).alias("device"),
        match.alias("country_match"),
        F.log1p(F.abs(amount)).alias("log_amount"),
        (amount < 0).cast("double").alias("is_refund"),
        F.coalesce("ip_risk", F.lit(0.0)).alias("ip_risk_f"),
        F.col("ip_risk").isNull().cast("double").alias("ip_risk_missing"),
        F.coalesce(F.col("has_note").cast("double"), F.lit(0.0)).alias("has_note_f"),
        F.coalesce(F.col("ship_express").cast("double"), F.lit(-1.0)).alias("ship_express_f"),
        F.coalesce(seconds_between("opened_at", "created_at") / 86400.0, F.lit(-1.0)).alias("account_age_days"),
        F.coalesce(
            F.signum(F.col("balance").cast("double")) * F.log1p(F.abs(F.col("balance").cast("double"))),
            F.lit(0.0),
        ).alias("log_balance"),
        F.coalesce(F.size("tags"), F.lit(-1)).cast("double").alias("tag_count"),
        (F.col("account_id") == 1).cast("double").alias("is_marketplace"),
    ).fillna({"is_marketplace": 0.0})


def dispute_pipeline() -> Pipeline:
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in DISPUTE_CATEGORICAL] + DISPUTE_NUMERIC,
        outputCol="features",
        handleInvalid="keep",
    )
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, stepSize=0.1, seed=7)
    return Pipeline(stages=_categorical(DISPUTE_CATEGORICAL) + [assembler, model])


def train_dispute_model(features: DataFrame, cutoff: str = DISPUTE_CUTOFF) -> PipelineModel:
    """Fit the dispute pipeline on payments created before ``cutoff``."""
    train = features.where(F.col("created_at") < utc_midnight(cutoff))
    return dispute_pipeline().fit(train)


def score_disputes(model: PipelineModel, features: DataFrame) -> DataFrame:
    """payment_id, score (probability of a dispute) and the known outcome."""
    scored = model.transform(features)
    return scored.select("payment_id", vector_to_array("probability")[1].alias("score"), "disputed")


def dispute_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on outcomes before the cutoff, store the model, score later payments."""
    payments = read_table(spark, base_dir, "payments")
    features = _dealt(dispute_features(payments, read_table(spark, base_dir, "accounts")), "payment_id", payments)
    model = train_dispute_model(features)
    path = new_scratch_dir(spark, "dispute_model")
    model.write().save(path)
    evaluation = features.where(F.col("created_at") >= utc_midnight(DISPUTE_CUTOFF))
    return score_disputes(PipelineModel.load(path), evaluation)


# -------------------------------------------------------- statement run time

RUNTIME_CUTOFF = "2026-05-01"
RUNTIME_CATEGORICAL = ["statement_type", "size", "user_kind", "client_name", "verb", "warehouse_key"]
RUNTIME_NUMERIC = [
    "log_bytes", "log_text_len", "n_tables", "has_params", "min_clusters", "max_clusters",
    "has_join", "has_group", "has_order", "has_where", "log_in_list",
]


def runtime_features(statements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Finished statements with what is known at submission, and the run time."""
    st = statements.where(
        (F.col("status") == "FINISHED")
        & F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & F.col("bytes_read").isNotNull()
    )
    wh = warehouses.select(
        F.col("warehouse_id").alias("__wid"), "size", "min_clusters", "max_clusters"
    )
    df = st.join(wh, st["warehouse_id"] == wh["__wid"], "left")
    text = F.lower(F.col("statement_text"))
    fp = sql_fingerprint("statement_text")
    return df.select(
        "statement_id",
        "submitted_at",
        seconds_between("started_at", "ended_at").alias("actual_seconds"),
        F.coalesce("statement_type", F.lit("none")).alias("statement_type"),
        F.coalesce("size", F.lit("none")).alias("size"),
        F.when(F.col("user_name").startswith("svc_"), "service").otherwise("person").alias("user_kind"),
        F.coalesce(F.regexp_extract("client", r"^([A-Za-z_-]+)", 1), F.lit("none")).alias("client_name"),
        F.coalesce(F.regexp_extract(fp, r"^([a-z]+)", 1), F.lit("none")).alias("verb"),
        F.col("warehouse_id").cast("string").alias("warehouse_key"),
        F.log10(F.col("bytes_read").cast("double") + 1.0).alias("log_bytes"),
        F.log10(F.length("statement_text").cast("double") + 1.0).alias("log_text_len"),
        F.size(F.regexp_extract_all(text, F.lit(r"\b(?:from|join)\s+[a-z0-9_]+\.[a-z0-9_]+"), 0)).cast("double").alias("n_tables"),
        F.col("params").isNotNull().cast("double").alias("has_params"),
        F.coalesce("min_clusters", F.lit(0)).cast("double").alias("min_clusters"),
        F.coalesce("max_clusters", F.lit(0)).cast("double").alias("max_clusters"),
        text.contains(" join ").cast("double").alias("has_join"),
        text.contains("group by").cast("double").alias("has_group"),
        text.contains("order by").cast("double").alias("has_order"),
        text.contains("where").cast("double").alias("has_where"),
        F.log10(F.size(F.split(text, ",")).cast("double") + 1.0).alias("log_in_list"),
    )


def runtime_pipeline() -> Pipeline:
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in RUNTIME_CATEGORICAL] + RUNTIME_NUMERIC,
        outputCol="features",
        handleInvalid="keep",
    )
    model = GBTRegressor(labelCol="label", featuresCol="features", maxIter=80, maxDepth=5, stepSize=0.1, seed=7)
    return Pipeline(stages=_categorical(RUNTIME_CATEGORICAL) + [assembler, model])


def statement_runtime_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict run time from submission-time facts; trained before the cutoff."""
    features = runtime_features(statements_once(spark, base_dir), read_table(spark, base_dir, "warehouses"))
    features = features.withColumn("label", F.log10(F.greatest("actual_seconds", F.lit(1e-6))))
    features = _dealt(features, "statement_id", read_table(spark, base_dir, "statements"))
    cutoff = utc_midnight(RUNTIME_CUTOFF)
    # A statement that took no measurable time has no log run time to learn from.
    train = features.where((F.col("submitted_at") < cutoff) & (F.col("actual_seconds") > 0))
    model = runtime_pipeline().fit(train)
    path = new_scratch_dir(spark, "runtime_model")
    model.write().save(path)
    scored = PipelineModel.load(path).transform(features.where(F.col("submitted_at") >= cutoff))
    return scored.select(
        "statement_id", "actual_seconds", F.pow(F.lit(10.0), F.col("prediction")).alias("predicted_seconds")
    )


# ------------------------------------------------------------ volume forecast


def daily_settled_counts(payments: DataFrame) -> DataFrame:
    """Settled current states per currency and UTC day, zero-filled per currency."""
    settled = current_states(payments).where(F.col("status") == "settled")
    counts = settled.groupBy(currency_code("currency").alias("currency"), utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    end = counts.agg(F.max("day")).first()[0]
    span = counts.groupBy("currency").agg(F.min("day").alias("__a"))
    calendar = span.select("currency", F.explode(F.sequence("__a", F.lit(end))).alias("day"))
    return calendar.join(counts, ["currency", "day"], "left").select(
        "currency", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def forecast_settled(history: DataFrame, horizon: int = 14, weeks: int = 4) -> DataFrame:
    """Seasonal forecast: per currency and weekday, the mean of the last ``weeks`` weeks.

    Each of the next ``horizon`` days after the last history day gets the
    average count of the same weekday over the final ``weeks`` weeks, a
    robust baseline for series with a strong weekly cycle.
    """
    end = F.lit(history.agg(F.max("day")).first()[0])
    recent = history.where(F.col("day") > F.date_sub(end, 7 * weeks))
    by_weekday = recent.groupBy("currency", F.dayofweek("day").alias("__dow")).agg(
        F.avg("n").alias("predicted_settled"),
        F.stddev_samp("n").alias("__sd"),
        F.count(F.lit(1)).alias("__k"),
    )
    days = history.select("currency").distinct().select(
        "currency", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("day")
    )
    out = days.join(by_weekday, (days["currency"] == by_weekday["currency"]) & (F.dayofweek(days["day"]) == by_weekday["__dow"]), "left")
    half_width = 1.96 * F.coalesce(F.col("__sd"), F.lit(0.0)) / F.sqrt(F.greatest(F.col("__k"), F.lit(1)))
    return out.select(
        days["currency"],
        days["day"].alias("forecast_date"),
        F.coalesce("predicted_settled", F.lit(0.0)).alias("predicted_settled"),
        F.greatest(F.coalesce("predicted_settled", F.lit(0.0)) - half_width, F.lit(0.0)).alias("lower_95"),
        (F.coalesce("predicted_settled", F.lit(0.0)) + half_width).alias("upper_95"),
    )


def payment_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily settled payment counts per currency for the next two weeks."""
    return forecast_settled(daily_settled_counts(read_table(spark, base_dir, "payments")))
