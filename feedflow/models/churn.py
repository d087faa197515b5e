"""Churn prediction: identify subscribers who are likely to become unreachable."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.analytics.membership import (
    get_current_membership,
    build_membership_changelog,
    filter_permanent_failures,
)
from feedflow.functions.chat import is_permanent_error, is_signup
from feedflow.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, from_micros
from feedflow.models.labels import is_held_out
from feedflow.schemas import CHAT_KEY
from feedflow.storage.scratch import materialize_with_metrics

_HORIZON_DAYS = 7
_SIGNALS = ("signup", "stop", "chatter", "removal", "passing_failure")


def _signal_counts(commands: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the log-scaled count of each signal per bot and chat."""
    text = F.col("message_text")
    command_signal = (
        F.when(is_signup(text), "signup")
        .when(text == "/stop", "stop")
        .otherwise("chatter")
    )
    failure_signal = F.when(
        is_permanent_error(F.col("error_text")), "removal"
    ).otherwise("passing_failure")
    signals = (
        commands.select(*CHAT_KEY, "update_id", command_signal.alias("signal"))
        .distinct()
        .drop("update_id")
        .union(failures.distinct().select(*CHAT_KEY, failure_signal))
    )
    return signals.groupBy(*CHAT_KEY).agg(
        *[F.log1p(F.count_if(F.col("signal") == name)).alias(name) for name in _SIGNALS]
    )


def predict_churn_risk(
    subscribers: DataFrame, commands: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return the predicted churn risk and actual outcome for members active at the cutoff.

    The cutoff is one week before the latest failure, and features use only history up to that point.
    A logistic regression is fitted on the training chats and scores the held-out chats.
    """
    latest_micros = failures.agg(F.max(F.unix_micros("failed_at"))).first()[0]
    horizon_micros = _HORIZON_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND
    cutoff = F.lit(
        None if latest_micros is None else from_micros(latest_micros - horizon_micros)
    ).cast("timestamp")
    past_commands = commands.where(F.col("sent_at") <= cutoff)
    past_failures = failures.where(F.col("failed_at") <= cutoff)

    members = get_current_membership(
        build_membership_changelog(subscribers, past_commands, past_failures)
    ).where("active")
    churned = (
        filter_permanent_failures(failures)
        .where(F.col("failed_at") > cutoff)
        .select(*CHAT_KEY)
        .distinct()
    )
    examples = (
        members.select(*CHAT_KEY)
        .join(churned.withColumn("lost", F.lit(True)), list(CHAT_KEY), "left")
        .join(_signal_counts(past_commands, past_failures), list(CHAT_KEY), "left")
        .fillna({"lost": False, **dict.fromkeys(_SIGNALS, 0.0)})
    )
    held_out = is_held_out("chat_id")
    examples, train_metrics = materialize_with_metrics(
        examples, loss_rate=F.avg(F.when(~held_out, F.col("lost").cast("double")))
    )
    if train_metrics["loss_rate"] in (None, 0.0, 1.0):
        # A classifier needs both classes in the training set, so fall back to a constant risk.
        risk = F.lit(train_metrics["loss_rate"] or 0.0)
        return examples.where(held_out).select(*CHAT_KEY, "lost", risk.alias("risk"))

    features_df = VectorAssembler(
        inputCols=list(_SIGNALS), outputCol="features"
    ).transform(examples)
    train_df = features_df.where(~held_out).withColumn(
        "label", F.col("lost").cast("double")
    )
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(train_df)
    risk = vector_to_array("probability")[1]
    return model.transform(features_df.where(held_out)).select(
        *CHAT_KEY, "lost", risk.alias("risk")
    )
