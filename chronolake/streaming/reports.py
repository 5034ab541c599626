"""Reports kept current from change streams by what each micro-batch alters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.operators.snapshot import latest_per_key
from chronolake.plans.commerce import paid
from chronolake.schemas import LOG_KEYS, LOG_SCHEMAS, SUM_MONEY
from chronolake.streaming.upserts import KeyedChanges

# Micro-batches after which the change folders of a table are joined.
TIDY_EVERY = 50


class DailyGmv:
    """Daily GMV by subsidiary as signed changes per micro-batch.

    A batch stores its rows in the three current-state tables. For the
    purchases it touches it then takes back what they counted for before and
    adds what they count for now, so a purchase moves between days and
    subsidiaries. The report is the sum of these changes, and a batch writes
    only what it alters. Both steps write folders named by the batch id, and
    read earlier batches only: a batch replayed after a restart writes the
    same again.
    """

    GROUP = ("gmv_date", "subsidiary")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {n: KeyedChanges(spark, f"{self.root}/state/{n}", LOG_SCHEMAS[n], LOG_KEYS[n]) for n in LOG_SCHEMAS}

    def apply(self, logs: dict[str, DataFrame], batch_id: int) -> None:
        """Take in the new rows of each log that arrived in one micro-batch."""
        for name, rows in logs.items():
            table = self.tables[name]
            if batch_id and batch_id % TIDY_EVERY == 0:
                table.tidy(before=batch_id)
                table.remove_unused()
            table.write_batch(latest_per_key(rows, table.keys), batch_id)
        stored = {name: self.tables[name].read_batch(batch_id) for name in ("purchase", "purchase_extra_info")}
        touched = stored["purchase"].select("purchase_id").unionByName(stored["purchase_extra_info"].select("purchase_id"))
        touched = touched.distinct().withColumnRenamed("purchase_id", "_id")
        before, now = self._counted(touched, batch_id), self._counted(touched, batch_id + 1)
        before = before.select(*self.GROUP, *[(-F.col(c)).alias(c) for c in before.columns if c not in self.GROUP])
        self._sum(before.unionByName(now)).write.mode("overwrite").parquet(f"{self.root}/report/batch={batch_id}")

    def _counted(self, touched: DataFrame, before: int) -> DataFrame:
        """What each touched purchase counts for in the batches before ``before``."""

        def latest(name: str) -> DataFrame:
            rows = self.tables[name].rows(before)
            return latest_per_key(rows.join(touched, rows.purchase_id.eqNullSafe(touched["_id"]), "left_semi"), LOG_KEYS[name])

        keys = LOG_KEYS["purchase_extra_info"]
        total = F.col("purchase_total_value")
        return (
            paid(latest("purchase"))
            .join(latest("purchase_extra_info").select(*keys, "subsidiary"), keys, "left")
            .select(
                F.col("release_date").alias("gmv_date"),
                "subsidiary",
                F.coalesce(total, F.lit(0)).cast(SUM_MONEY).alias("gmv"),
                total.isNotNull().cast("long").alias("valued"),
                F.col("purchase_id").isNotNull().cast("long").alias("qty_purchases"),
                F.lit(1).cast("long").alias("rows"),
            )
        )

    def _sum(self, changes: DataFrame) -> DataFrame:
        counts = ("valued", "qty_purchases", "rows")
        return changes.groupBy(*self.GROUP).agg(
            F.sum("gmv").cast(SUM_MONEY).alias("gmv"), *[F.sum(c).alias(c) for c in counts]
        )

    def read(self) -> DataFrame:
        """The report over all rows that arrived, newest date first."""
        schema = f"gmv_date date, subsidiary string, gmv {SUM_MONEY.simpleString()}, valued long, qty_purchases long, rows long"
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/report")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            changes = self.spark.createDataFrame([], schema)
        else:
            changes = self.spark.read.schema(schema).parquet(f"{self.root}/report")
        return (
            self._sum(changes)
            .where("rows > 0")
            .select(*self.GROUP, F.when(F.col("valued") > 0, F.col("gmv")).alias("gmv"), "qty_purchases")
            .orderBy(F.col("gmv_date").desc_nulls_last(), F.col("subsidiary").asc_nulls_first())
        )
