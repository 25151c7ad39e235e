"""Table readers with declared schemas.

A folder of tables holds one Parquet dataset per table name.  Readers take the
folder as an argument; nothing here knows where data lives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.taxonomy import COMPONENT_INDICES, OVERALL_INDEX


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def tables_fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """Identity of input tables (paths, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        size, changed = fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()
        parts.append(f"{path.toString()}:{size}:{changed}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def _fields(spec: list[tuple[str, T.DataType, bool]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


FACTS_SCHEMA = _fields(
    [
        ("id", T.LongType(), False),
        ("country_code", T.StringType(), False),
        ("country_name", T.StringType(), False),
        ("year", T.IntegerType(), False),
        ("region", T.StringType(), True),
        ("income_group", T.StringType(), True),
    ]
    + [(c, T.DoubleType(), True) for c in COMPONENT_INDICES + (OVERALL_INDEX,)]
    + [
        ("raw_indicators", T.StringType(), True),
        ("data_source", T.StringType(), True),
        ("created_at", T.TimestampNTZType(), True),
        ("updated_at", T.TimestampNTZType(), True),
    ]
)

PROFILES_SCHEMA = _fields(
    [
        ("id", T.LongType(), False),
        ("country_code", T.StringType(), False),
        ("country_name", T.StringType(), False),
        ("year", T.IntegerType(), False),
        ("financial_development_score", T.DoubleType(), True),
        ("systemic_risk_score", T.DoubleType(), True),
        ("market_volatility_score", T.DoubleType(), True),
        ("institutional_quality_score", T.DoubleType(), True),
        ("risk_category", T.StringType(), True),
        ("model_version", T.StringType(), True),
        ("confidence_score", T.DoubleType(), True),
        ("created_at", T.TimestampNTZType(), True),
        ("updated_at", T.TimestampNTZType(), True),
    ]
)

# Key and group columns of the raw panel sheet; every other column is a
# floating indicator, except the sheet position ``row_seq``.
PANEL_KEY_FIELDS = [
    ("iso3", T.StringType(), True),
    ("country", T.StringType(), True),
    ("region", T.StringType(), True),
    ("income", T.StringType(), True),
    ("year", T.IntegerType(), True),
    ("imfn", T.DoubleType(), True),
]


def panel_schema(indicator_codes: list[str], with_row_seq: bool = True) -> T.StructType:
    """Declared schema of a panel sheet with the given indicator columns."""
    spec = list(PANEL_KEY_FIELDS) + [(c, T.DoubleType(), True) for c in indicator_codes]
    if with_row_seq:
        spec.append(("row_seq", T.LongType(), True))
    return _fields(spec)


def read_panel(spark: SparkSession, tables_dir: str, name: str = "indicator_panel") -> DataFrame:
    """The raw panel as stored (NaN kept); see ``nan_to_null`` for cleaning."""
    return read_table(spark, tables_dir, name)


def read_declared_panel(spark: SparkSession, tables_dir: str, name: str = "indicator_panel") -> DataFrame:
    """The raw panel read with a declared schema: key columns typed as declared,
    every indicator column as double.  Fails on a column of an unexpected type."""
    path = table_path(tables_dir, name)
    found = spark.read.parquet(path).schema
    declared_keys = {n: t for n, t, _ in PANEL_KEY_FIELDS}
    codes = [f.name for f in found.fields if f.name not in declared_keys and f.name != "row_seq"]
    for f in found.fields:
        expected = declared_keys.get(f.name)
        if f.name == "row_seq":
            expected = T.LongType()
        elif expected is None:
            expected = T.DoubleType()
        if f.dataType != expected:
            raise TypeError(f"panel column {f.name} is {f.dataType.simpleString()}, declared {expected.simpleString()}")
    schema = panel_schema(codes, with_row_seq="row_seq" in found.fieldNames())
    return spark.read.schema(schema).parquet(path)


def spread_rows(rows: DataFrame, key: str, least: int = 20_000) -> DataFrame:
    """``rows`` dealt to all cores by ``key``, in an order that each run repeats.

    A Parquet file can only be split between its row groups, so that a million
    rows may arrive as one task, and stay one in every later pass.  Tables
    without ``least`` rows for a second task are returned as they are."""
    parts = min(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // least)
    if parts <= rows.rdd.getNumPartitions():
        return rows
    return rows.repartition(parts, key).sortWithinPartitions(key)


def read_facts(spark: SparkSession, tables_dir: str, name: str = "development_facts") -> DataFrame:
    return read_table(spark, tables_dir, name, FACTS_SCHEMA)


def read_profiles(spark: SparkSession, tables_dir: str, name: str = "risk_profiles") -> DataFrame:
    return read_table(spark, tables_dir, name, PROFILES_SCHEMA)
