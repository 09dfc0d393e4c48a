"""Silver and gold under names, so that plain SQL can query them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.operators import marts
from sessionmart.plans import silver
from sessionmart.plans.lake import instant, run_folder
from sessionmart.schemas import GOLD_SCHEMA, QUARANTINE_SCHEMA, SESSION_SCHEMA
from sessionmart.sources import tables

NAMED = [
    ("silver", "sessions", SESSION_SCHEMA),
    ("silver", "quarantine_sessions", QUARANTINE_SCHEMA),
    ("gold", "daily_revenue", GOLD_SCHEMA),
]


def register_tables(spark: SparkSession, folder: str, prefix: str = "") -> None:
    """Name the tables of a lake folder ``<prefix>silver.sessions`` and so on, each only if absent.

    A name is a view of the table's folder without its layout columns, so it
    shows what later refreshes write there.  A name that stands for another folder
    is refused.
    """
    for layer, name, schema in NAMED:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}`")
        path = f"{folder}/{layer}/{name}"
        ensure = tables.ensure_bucketed_table if schema is SESSION_SCHEMA else tables.ensure_table
        ensure(spark, path, schema)
        columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
        view = f"`{prefix}{layer}`.`{name}`"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {columns} FROM parquet.`{path}`")
        if f"parquet.`{path}`" not in spark.sql(f"SHOW CREATE TABLE {view}").first()[0]:
            raise ValueError(f"{view} already stands for a table outside {folder}")


def describe_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """One row per column of every named table: its place, type, rows and nulls, read by name."""

    def describe(layer: str, name: str) -> DataFrame:
        rows = spark.table(f"`{prefix}{layer}`.`{name}`")
        nulls = rows.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns])
        columns = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(place).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.col(field.name).alias("null_count"),
            )
            for place, field in enumerate(rows.schema, 1)
        ]
        return nulls.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(F.array(*columns)))

    return reduce(DataFrame.unionByName, [describe(layer, name) for layer, name, _ in NAMED])


def register_lake_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fill silver, quarantine and gold in one run, name them, and describe them as found by name.

    Every run has a folder of its own, whose name also starts its databases' names.
    """
    folder = run_folder(spark, "lake")
    run = silver.run_bronze_to_silver(
        spark,
        silver.raw_clicks(spark, lake_dir),
        silver.catalog(spark, lake_dir),
        f"{folder}/silver/sessions",
        f"{folder}/silver/quarantine_sessions",
        instant(silver.DEFAULT_RUN_AT),
    )
    tables.materialize(marts.daily_revenue(run.silver), f"{folder}/gold/daily_revenue")
    prefix = folder.rsplit("/", 1)[-1].replace("-", "_") + "_"
    register_tables(spark, folder, prefix)
    return describe_tables(spark, prefix)
