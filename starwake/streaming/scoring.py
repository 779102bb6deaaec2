"""Streaming inference on feature rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by
from pyspark.sql.streaming import DataStreamWriter

from starwake.functions.scores import flagged
from starwake.ml.network import Network
from starwake.ml.registry import Registry
from starwake.plans.scoring import score_with_latest
from starwake.rules import FEATURES, FLAG_THRESHOLD, ROW_KEY
from starwake.session import cached
from starwake.sources.lake import Lake
from starwake.sources.tables import BUCKETS, Batch
from starwake.streaming.feeds import exactly_once_writer


def _merge_alerts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    alerts_by_repo = stored.unionByName(arrived).groupBy("repo_id")
    return alerts_by_repo.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("flagged_days").alias("flagged_days"),
        min_by("first_prob", "first_date").alias("first_prob"),
        F.max("peak_prob").alias("peak_prob"),
    )


def alert_stream(
    features: DataFrame,
    lake: Lake,
    network: Network | None = None,
    threshold: float = FLAG_THRESHOLD,
    buckets: int = BUCKETS,
) -> DataStreamWriter:
    """Upsert one row per flagged repository into ``lake.alerts``. Input rows may arrive out of order.

    ``network`` defaults to the lake's latest viral model at the start of the stream. Each micro-batch rewrites only
    the buckets containing the repositories it flags, if any.
    """
    network = network or Registry(lake.networks.read()).load_latest("viral")
    alerts_df = (
        network.score(features, "viral_prob")
        .filter(flagged("viral_prob", threshold))
        .selectExpr(
            "repo_id",
            "archive_date as first_date",
            "archive_date as last_date",
            "1L as flagged_days",
            "viral_prob as first_prob",
            "viral_prob as peak_prob",
        )
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) as flagged_df:
            lake.alerts.upsert(flagged_df, _merge_alerts, batch=batch, buckets=buckets)

    return exactly_once_writer(alerts_df, lake, "alerts", lake.alerts, upsert_batch)


def score_stream(features: DataFrame, lake: Lake) -> DataStreamWriter:
    """Score each micro-batch with the latest viral model and append the results to ``lake.live_scores``.

    The registry is read for each micro-batch, so retrained models are picked up without a restart. Each batch is
    scored by a single model version and is never rescored once committed.
    """

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.live_scores.append(
            score_with_latest(batch_df, Registry(lake.networks.read())), batch=batch
        )

    return exactly_once_writer(
        features.select(*ROW_KEY, *FEATURES),
        lake,
        "scores",
        lake.live_scores,
        score_batch,
    )
