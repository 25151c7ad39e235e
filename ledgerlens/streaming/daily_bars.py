"""Daily price bars per instrument, kept up to date from a stream of ticks.

Spark's state holds the tick ids seen so far and each bar's running values, so
replayed ticks change nothing and late ones correct their day.  A micro-batch
appends the whole new values of the bars it touched, never increments, under
its number.  The current bar is the one of the highest number; a batch that a
restart writes again adds equal rows and so changes nothing.

The state of seen ids grows with the stream, since a replay may come at any
time.  Long streams should keep it outside the heap, with Spark's RocksDB
provider in ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["instrument_id", "day"]
BAR = "instrument_id string, day date, ticks bigint, open decimal(15,6), high decimal(15,6), low decimal(15,6), close decimal(15,6), volume bigint, spread double"


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Bars of a table or stream of ticks; each data_id counts once."""
    moment = F.struct("data_timestamp", "data_id")
    spread = F.when(F.col("bid_price") <= F.col("ask_price"), F.col("ask_price") - F.col("bid_price"))
    return (
        ticks.where("price > 0")
        .dropDuplicates(["data_id"])
        .groupBy("instrument_id", F.to_date("data_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.min_by("price", moment).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", moment).alias("close"),
            F.sum("volume").alias("volume"),
            # Decimal sums don't depend on the order in which ticks come.
            (F.sum(spread).cast("double") / F.count(spread)).alias("spread"),
        )
    )


def current_bars(spark: SparkSession, bars_dir: str) -> DataFrame:
    """The latest values of every bar written to ``bars_dir``."""
    written = spark.read.schema(f"{BAR}, batch bigint").parquet(bars_dir)
    values = F.struct("batch", *[c for c in written.columns if c not in (*KEY, "batch")])
    return written.groupBy(*KEY).agg(F.max(values).alias("bar")).select(*KEY, "bar.*").drop("batch")


def update_bars(spark: SparkSession, ticks_dir: str, bars_dir: str, checkpoint_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Read all new files of ``ticks_dir`` and return the bars.  Called again
    with the same folders, it goes on where it stopped."""

    def write(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("bigint")).write.mode("append").parquet(bars_dir)

    schema = spark.read.parquet(ticks_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(ticks_dir)
    query = (
        daily_bars(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_bars(spark, bars_dir)
