"""Live totals of the request scorer: what came in each hour through each channel, and how it was rated.

Requests count once, in the hour they were sent, however late they or their copies arrive. Each batch adds its new
requests to the totals of the batch before and writes the whole table again as a new version: one row per hour and
channel, some thousands a year. Late requests so correct hours already published, a replayed batch starts from the
same earlier version, and the time per batch does not depend on how many requests came before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators.trees import TreeBundle
from loanlens.plans.request_jobs import rate
from loanlens.plans.scoring_jobs import fixed_bundle
from loanlens.session import new_run_dir
from loanlens.sources.requests import validate_requests
from loanlens.sources.tables import table_path
from loanlens.streaming.request_stream import _drain, _start, committed_epochs, first_per_request, read_requests

COUNTS = ["requests", "rejected", "high_risk"]
TOTALS = "hour timestamp, channel string, requests bigint, rejected bigint, high_risk bigint, probabilities double"


def first_ratings(requests: DataFrame, bundle: TreeBundle) -> DataFrame:
    """Hour sent, channel, validity, rating and unrounded probability of each request id's earliest row."""
    sent = ("request_id", "received_at", "sent_at", "channel")
    rated = rate(validate_requests(requests, keep=sent), bundle, keep=sent)
    return first_per_request(rated.select("request_id", "received_at", F.date_trunc("hour", "sent_at").alias("hour"),
                                          "channel", "valid", "prediction", "probability"))


def hourly_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("hour", "channel").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("prediction") == "High Risk").alias("high_risk"),
        F.coalesce(F.sum("probability"), F.lit(0.0)).alias("probabilities"))


class _TotalsSink:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        versions = committed_epochs(batch.sparkSession, self.folder)
        if epoch_id in versions:
            return
        totals = hourly_totals(batch.filter("is_new"))
        if versions:
            totals = totals.unionByName(_version(batch.sparkSession, versions)).groupBy("hour", "channel").agg(
                *[F.sum(c).alias(c) for c in [*COUNTS, "probabilities"]])
        # One small file; the sums behind it stay spread over tasks, as coalesce(1) would hold all their tables in one.
        totals.repartition(1).write.parquet(f"{self.folder}/epoch={epoch_id:012d}.{uuid.uuid4().hex[:8]}")


def _version(spark: SparkSession, versions: dict[int, str]) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(versions[max(versions)])


def read_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of the totals; ``mean_probability`` is over valid requests, NULL without any."""
    versions = committed_epochs(spark, folder)
    totals = _version(spark, versions) if versions else spark.createDataFrame([], TOTALS)
    return totals.select("hour", "channel", *COUNTS, F.try_divide(
        "probabilities", F.col("requests") - F.col("rejected")).alias("mean_probability"))


def start_request_monitor(
    spark: SparkSession,
    source: str,
    bundle: TreeBundle,
    folder: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the totals in ``folder`` up to date with the request files under ``source``."""
    ratings = first_ratings(read_requests(spark, source, max_files_per_trigger), bundle)
    return _start(ratings, _TotalsSink(folder), checkpoint, available_now)


def request_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over the request table until it is drained; return requests, rejections and risk per hour and channel."""
    root = new_run_dir(spark, "request_monitor")
    _drain(start_request_monitor(spark, table_path(data_dir, "risk_requests"), fixed_bundle(spark, data_dir),
                                 f"{root}/totals", f"{root}/checkpoint"))
    return read_monitor(spark, f"{root}/totals")
