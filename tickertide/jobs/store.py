"""Table definitions and storage locations for the jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickertide import schemas
from tickertide.sources.files import Location
from tickertide.sources.scratch import scratch_path
from tickertide.sources.tables import Table
from tickertide.sources.versions import superseded_paths


@dataclass(frozen=True)
class Store:
    """The persistent tables of one deployment, stored under a single root directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def location(self, name: str) -> Location:
        return Location(self.spark, self.path(name))

    def table(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...] = ("id",),
        time_column: str | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, key, time_column)

    def log(
        self, name: str, schema: StructType, time_column: str = "timestamp"
    ) -> Table:
        """Return a table partitioned by day, where rows with the same ``id`` always share a timestamp."""
        return Table(
            self.spark,
            self.path(name),
            schema,
            time_column=time_column,
            key_fixes_day=True,
        )

    def superseded_paths(self) -> list[str]:
        """List the obsolete paths left by table overwrites. The jobs never delete them."""
        root = Location(self.spark, self.folder)
        return [path for name in root.names() for path in superseded_paths(root / name)]

    @property
    def cleaned(self) -> Table:
        """The cleaned mention log. A redelivered id may have a different timestamp."""
        return self.table("cleaned", schemas.MENTIONS_SCHEMA, time_column="timestamp")

    @property
    def progress(self) -> Table:
        """A copy of the cleaned log, used to track which ids have been ingested."""
        return self.table("progress", schemas.MENTIONS_SCHEMA, time_column="timestamp")

    @property
    def metrics(self) -> Table:
        """The insert-only metrics log. The first write of an id is final."""
        return self.log("metrics", schemas.METRICS_SCHEMA)

    @property
    def revised_mentions(self) -> Table:
        """The latest delivered version of each raw mention."""
        return self.table(
            "revised_mentions", schemas.MENTIONS_SCHEMA, time_column="timestamp"
        )

    @property
    def restated_metrics(self) -> Table:
        """The full-history metrics of the revised mentions."""
        return self.table(
            "restated_metrics", schemas.METRICS_SCHEMA, time_column="timestamp"
        )

    @property
    def metric_corrections(self) -> Table:
        """The audit log of corrections to the restated metrics, including the rows they replaced."""
        return self.table(
            "metric_corrections",
            schemas.METRIC_CORRECTIONS_SCHEMA,
            ("log_version", "id"),
            "timestamp",
        )

    @property
    def prices(self) -> Table:
        """The current price of every listed coin."""
        return self.table("prices", schemas.PRICES_SCHEMA)

    @property
    def price_log(self) -> Table:
        """The listing history across all loads."""
        return self.log("price_log", schemas.PRICES_SCHEMA)

    @property
    def quote_log(self) -> Table:
        """One quote per coin and hour."""
        return self.log(
            "quote_log", schemas.QUOTES_SCHEMA, time_column="last_updated_at"
        )

    @property
    def token_index(self) -> Table:
        """The symbols that have ever had a qualifying mention."""
        return self.table("token_index", schemas.TOKEN_INDEX_SCHEMA, ("symbol",))

    @property
    def listing_rejects(self) -> Table:
        """Quarantined listing pages and records."""
        return self.table(
            "listing_rejects", schemas.FEED_REJECTS_SCHEMA, ("page_id", "pos")
        )

    @property
    def quote_rejects(self) -> Table:
        """Quarantined quote pages and entries."""
        return self.table(
            "quote_rejects", schemas.FEED_REJECTS_SCHEMA, ("page_id", "pos")
        )

    @property
    def delivery_rejects(self) -> Table:
        """Quarantined deliveries that had no id."""
        return self.table(
            "delivery_rejects", schemas.MENTION_DELIVERIES_SCHEMA, ("delivery_id",)
        )

    @property
    def serving(self) -> str:
        """The directory containing the five API tables."""
        return self.path("serving")
