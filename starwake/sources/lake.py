"""Data lake layout: all tables that the jobs maintain under one storage root."""

from functools import cached_property

from pyspark.sql import SparkSession

from starwake import schemas
from starwake.session import new_scratch_path
from starwake.sources.bronze import Bronze
from starwake.sources.tables import DatePartitionedTable, Snapshot, Table


class Lake:
    """The tables under ``root``. Each instance represents one run and tracks the files that run wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    @cached_property
    def bronze(self) -> Bronze:
        """Hourly archive files, retained until their date is loaded into gold."""
        return Bronze(self.spark, self.root)

    @cached_property
    def quarantine(self) -> DatePartitionedTable:
        """Raw lines rejected during ingestion, with the rejection reason."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/quarantine", schemas.QUARANTINE
        )

    @cached_property
    def silver(self) -> DatePartitionedTable:
        """One row per accepted event, retained until its date is loaded into gold."""
        return DatePartitionedTable(self.spark, f"{self.root}/silver", schemas.SILVER)

    @cached_property
    def reach(self) -> DatePartitionedTable:
        """One row of distinct-count sketches per day, retained after the silver partition is dropped."""
        return DatePartitionedTable(self.spark, f"{self.root}/reach", schemas.REACH)

    @cached_property
    def gold(self) -> DatePartitionedTable:
        """Event counts per repository and day."""
        return DatePartitionedTable(self.spark, f"{self.root}/gold", schemas.GOLD)

    @cached_property
    def mergeable_gold(self) -> DatePartitionedTable:
        """The same table as ``gold``, with the two extra columns required for streaming upserts."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/gold", schemas.MERGEABLE_GOLD
        )

    @cached_property
    def features(self) -> DatePartitionedTable:
        """Gold rows with baseline and momentum features."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/features", schemas.FEATURE_ROWS
        )

    @cached_property
    def training(self) -> Snapshot:
        """Feature rows with both labels."""
        return Snapshot(self.spark, f"{self.root}/training", schemas.TRAINING_ROWS)

    @cached_property
    def networks(self) -> Snapshot:
        """Saved neural networks with their scalers, one row per version."""
        return Snapshot(self.spark, f"{self.root}/networks", schemas.SAVED_MODELS)

    @cached_property
    def trending_trees(self) -> Snapshot:
        """The saved boosted tree model for the trending label."""
        return Snapshot(self.spark, f"{self.root}/trending_trees")

    @cached_property
    def predictions(self) -> Snapshot:
        """Predictions for the latest scored day. The schema depends on which models were used."""
        return Snapshot(self.spark, f"{self.root}/predictions")

    @cached_property
    def waiting_days(self) -> DatePartitionedTable:
        """Daily star counts buffered as state for the label stream."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/waiting_days", schemas.DAILY_STARS
        )

    @cached_property
    def labels(self) -> DatePartitionedTable:
        """Labels finalized by the label stream."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/labels", schemas.MATURED_LABELS
        )

    @cached_property
    def star_slots(self) -> DatePartitionedTable:
        """Star counts per repository and event-time slot, pre-aggregated for sliding windows. Partitioned by week."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/star_slots", schemas.STAR_SLOTS, "week"
        )

    @cached_property
    def star_windows(self) -> DatePartitionedTable:
        """Event-time windows in which a repository had a burst of stars, partitioned by window start date."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/star_windows", schemas.STAR_WINDOWS, "window_date"
        )

    @cached_property
    def alerts(self) -> Snapshot:
        """One row per repository that the scoring stream has flagged."""
        return Snapshot(self.spark, f"{self.root}/alerts", schemas.ALERTS)

    @cached_property
    def live_scores(self) -> DatePartitionedTable:
        """Streaming scores, each with the model version that produced it."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/live_scores", schemas.LIVE_SCORES
        )

    @property
    def streamed_silver(self) -> str:
        """The output path of the silver stream's file sink."""
        return f"{self.root}/streamed_silver"

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with the tables because neither is usable without the other."""
        return f"{self.root}/streams/{stream_name}"

    def retired_folders(self) -> list[str]:
        """List directories no longer referenced by any table, plus bronze partitions already loaded into gold."""
        members = (
            getattr(self, name)
            for name, attr in vars(Lake).items()
            if isinstance(attr, cached_property)
        )
        unreferenced = {
            folder
            for table in members
            if isinstance(table, Table)
            for folder in table.retired_folders()
        }
        return sorted(
            unreferenced
            | set(self.bronze.folders(set(self.gold.days()) - set(self.silver.days())))
        )
