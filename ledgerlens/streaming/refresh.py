"""Incremental refresh: a file stream of arrived panel rows merged into the
facts table, with the risk profiles of touched keys refreshed per batch.

The stream reads a landing folder with a declared schema and processes it
with ``foreachBatch``.  Each micro-batch is merged as in ``upsert_facts``;
stored rows remember the arrival order of the row they were built from, so a
row never loses to one that arrived earlier, whatever the batch boundaries.
Both tables record the id of the last batch they committed: a batch replayed
after a restart (the checkpoint has not recorded it yet) is skipped by the
table that already holds it, so no batch is applied twice.  Late rows simply
overwrite their key; there is no watermark and nothing is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.plans.load_jobs import refresh_profiles, upsert_arrivals
from ledgerlens.sources import upsert, versioned


def arrivals_schema(indicator_codes: list[str]) -> T.StructType:
    """Declared schema of an arrived panel file."""
    fields = [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("file_line", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("iso3", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("income", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("imfn", T.DoubleType(), True),
    ]
    fields += [T.StructField(c, T.DoubleType(), True) for c in indicator_codes]
    return T.StructType(fields)


def _last_batch(spark: SparkSession, root: str) -> int:
    commit = versioned.latest_commit(spark, root)
    return -1 if commit is None else int(commit.get("batch_id", -1))


def run_incremental_refresh(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    facts_root: str,
    profiles_root: str,
    checkpoint_dir: str,
    initial_facts: DataFrame,
    initial_profiles: DataFrame,
    max_files_per_trigger: int = 1,
    batch_log: str | None = None,
) -> DataFrame:
    """Drain the landing folder into the facts and profiles tables and return
    the final facts table.  Restarting with the same folders resumes."""
    if versioned.latest_commit(spark, facts_root) is None:
        versioned.commit(spark, facts_root, initial_facts, {"batch_id": -1})
    if versioned.latest_commit(spark, profiles_root) is None:
        versioned.commit(spark, profiles_root, initial_profiles, {"batch_id": -1})

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts: dict = {"batch_id": batch_id}
        if _last_batch(session, facts_root) < batch_id:
            facts = versioned.read_current(session, facts_root)
            _, rec = upsert_arrivals(session, facts, batch, facts_root, info={"batch_id": batch_id})
            counts.update({k: rec.get(k) for k in ("rows_inserted", "rows_updated", "rows_failed")})
        if _last_batch(session, profiles_root) < batch_id:
            facts = versioned.read_current(session, facts_root)
            touched = upsert.latest_arrivals(batch).selectExpr("iso3 AS country_code", "CAST(year AS INT) AS year")
            profiles = versioned.read_current(session, profiles_root)
            _, prec = refresh_profiles(session, facts, profiles, profiles_root, keys=touched, info={"batch_id": batch_id})
            counts.update({k: prec.get(k) for k in ("profiles_inserted", "profiles_updated")})
        if batch_log:
            session.createDataFrame([(json.dumps(counts, default=str),)], "record string").write.mode("append").text(batch_log)

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return versioned.read_current(spark, facts_root)
