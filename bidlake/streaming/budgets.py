"""Budget alerts: one alert per advertiser and day whose spend passes the budget.

Each micro-batch N owns three folders: ``counted`` holds the events it was the
first to bring, ``spend`` the totals of every advertiser and day after it, and
``alerts`` the alerts it raised.  A batch reads only what earlier batches wrote
and overwrites its own folders, so a batch run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keyed import earliest_per_key
from ..operators.parse import valid_events

EVENT_KEY = ["ipinyou_id", "ts", "bid_id"]
ARRIVAL = ["arrival_ts", "partition", "offset"]
ACCOUNT = ["advertiser_id", "event_date"]
AMOUNT = "decimal(28,4)"
SLICE_SECONDS = 60


def crossings(events: DataFrame, spent: DataFrame, budget) -> DataFrame:
    """The event of each account that takes its spend above ``budget`` for the first time.

    ``spent``: earlier ``total`` per account, and whether it was ``alerted``.
    Running sums in arrival order run within one-minute slices of an account; the
    sums of earlier slices are added from a summary with one row per slice.
    """
    rows = (events.join(spent, ACCOUNT, "left").where(~F.coalesce("alerted", F.lit(False)))
            .withColumn("_slice", F.floor(F.unix_seconds("arrival_ts") / F.lit(SLICE_SECONDS))))
    so_far = (Window.partitionBy(*ACCOUNT, "_slice").orderBy(*ARRIVAL)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*ACCOUNT).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*ACCOUNT, "_slice").agg(F.sum("paying_price").alias("_sum"))
              .select(*ACCOUNT, "_slice", F.sum("_sum").over(earlier).alias("_before")))
    none = F.lit(0).cast(AMOUNT)
    spend = F.coalesce("total", none) + F.coalesce("_before", none) + F.sum("paying_price").over(so_far)
    return (rows.join(slices, [*ACCOUNT, "_slice"]).withColumn("spend", spend.cast(AMOUNT))
            .where(F.col("spend") > F.lit(budget))
            .groupBy(*ACCOUNT).agg(F.min(F.struct(*ARRIVAL, *EVENT_KEY, "spend")).alias("_e"))
            .select(*ACCOUNT, F.col("_e.arrival_ts").alias("alert_ts"), *[F.col(f"_e.{c}") for c in [*EVENT_KEY, "spend"]]))


class BudgetAlerts:
    """State and output of the budget job, kept in folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, budget: int = 500):
        self.spark = spark
        self.root = root.rstrip("/")
        self.budget = budget

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def process(self, raw: DataFrame, batch_id: int) -> None:
        """Count one micro-batch of raw records, later than those of all earlier batches."""
        events = (valid_events(raw, extra=tuple(ARRIVAL)).withColumn("event_date", F.to_date("ts"))
                  .select(*EVENT_KEY, *ARRIVAL, *ACCOUNT, "paying_price"))
        events = earliest_per_key(events, EVENT_KEY, ARRIVAL)
        spent = self.spark.createDataFrame([], f"advertiser_id int, event_date date, total {AMOUNT}, alerted boolean")
        if batch_id > 0:
            # copies of an event share its date, so only the days of this batch are read back
            days = [r[0] for r in events.select("event_date").distinct().collect()]
            known = (self.spark.read.schema("ipinyou_id string, ts timestamp, bid_id string, event_date date, batch_id int")
                     .parquet(f"{self.root}/counted"))
            known = known.where(F.col("event_date").isin(days) & (F.col("batch_id") < batch_id))
            events = events.join(known, EVENT_KEY, "left_anti")
            spent = self.spark.read.schema(spent.schema).parquet(self.path("spend", batch_id - 1))
        events.write.mode("overwrite").partitionBy("event_date").parquet(self.path("counted", batch_id))
        new = self.spark.read.schema(events.schema).parquet(self.path("counted", batch_id))

        crossings(new, spent, self.budget).write.mode("overwrite").parquet(self.path("alerts", batch_id))
        raised = self.spark.read.parquet(self.path("alerts", batch_id))
        changes = (new.select(*ACCOUNT, F.col("paying_price").cast(AMOUNT).alias("total"), F.lit(False).alias("alerted"))
                   .unionByName(raised.select(*ACCOUNT, F.lit(0).cast(AMOUNT).alias("total"), F.lit(True).alias("alerted"))))
        (spent.unionByName(changes).groupBy(*ACCOUNT)
         .agg(F.sum("total").cast(AMOUNT).alias("total"), F.bool_or("alerted").alias("alerted"))
         .write.mode("overwrite").parquet(self.path("spend", batch_id)))

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/alerts").drop("batch_id")
