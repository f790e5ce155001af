"""Landing, publishing and the daily warehouse refresh.

* :func:`ingest_changes` routes, decodes and quarantines change records, appends
  the good ones to bronze and the bad ones to a dead-letter table.
* :func:`ingest_wearable` lands wearable pages in bronze.
* :func:`publish` writes the 16 models in dependency order; every downstream model
  reads its inputs back from the published tables, so no model is computed twice.
* :func:`refresh` runs all of it plus every data test, never aborting on failures.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.operators import cdc, gold, quality, silver
from liftlake.plans.lake import GOLD_MODELS, MODELS, SILVER_MODELS, Lake
from liftlake.plans.workspace import pin
from liftlake.sources import bronze


def ingest_changes(changes: DataFrame, bronze_root: str, dead_letter_root: str) -> DataFrame:
    """Land routed, decoded change records in bronze and quarantine the rest.

    Returns records per entity and ingest-day partition.  The classified rows are written
    once to the shared folder, so both sinks and the counts share one decoding pass.
    """
    staged = pin(cdc.decoded_columns(cdc.classify(changes), "reason", "age_seconds"), "landing")
    records = bronze.cdc_records(staged.filter(F.col("reason").isNull()))
    bronze.write_cdc(records, bronze_root)
    (
        staged.filter(F.col("reason").isNotNull())
        .select("event_id", "athlete_id", "arrived_at", "reason", "age_seconds")
        .write.mode("append").parquet(dead_letter_root)
    )
    return records.groupBy("entity", *bronze.PARTITIONS).agg(F.count(F.lit(1)).alias("records"))


def redrive(changes: DataFrame, bronze_root: str, dead_letter_root: str, left_root: str) -> DataFrame:
    """Land the quarantined changes that are sound but came late; report the items this puts right.

    Changes more than a day old on arrival are landed under the day they arrived; malformed ones stay in
    quarantine, in a new table under ``left_root``.  Returns a row per item whose current state was
    wrong or missing in bronze: ``added``, ``removed`` or ``changed``.  Running again with the new
    quarantine table lands nothing.
    """
    spark = changes.sparkSession
    quarantined = spark.read.parquet(dead_letter_root)
    late = quarantined.filter("reason = 'too_old'").select("event_id", "arrived_at").distinct()
    found = cdc.classify(changes.join(late, ["event_id", "arrived_at"], "left_semi")).filter("reason = 'too_old'")
    sound = pin(cdc.decoded_columns(found), "redriven")
    key = ["athlete_id", "pk", "sk"]
    touched = sound.select(*key).distinct()
    landed = bronze.read_cdc_decoded(spark, bronze_root).join(touched, key, "left_semi")
    before = pin(cdc.snapshot(landed), "before")
    bronze.write_cdc(bronze.cdc_records(sound), bronze_root)
    quarantined.filter("reason <> 'too_old'").write.parquet(left_root)

    live = F.col("event_name") != "REMOVE"
    # Maps can't be compared; their sorted entries can.
    state = F.when(live, F.struct(F.array_sort(F.map_entries("fields")).alias("fields"), F.col("cdc_timestamp").alias("at")))
    old = before.select(*key, state.alias("_old"))
    new = cdc.merge_snapshot(before, sound).select(*key, "entity", "cdc_timestamp", state.alias("_new"))
    effect = (
        F.when(F.col("_old").isNull() & F.col("_new").isNotNull(), F.lit("added"))
        .when(F.col("_old").isNotNull() & F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed"))
    )
    compared = new.join(old, key, "left").withColumn("effect", effect).filter("effect IS NOT NULL")
    return compared.select("athlete_id", "entity", "pk", "sk", "effect", "cdc_timestamp")


def ingest_wearable(recovery_pages: DataFrame, sleep_pages: DataFrame, bronze_root: str) -> DataFrame:
    """Land every delivered wearable record by sync day; report records per kind and sync."""
    counts = []
    for kind, pages in (("recovery", recovery_pages), ("sleep", sleep_pages)):
        records = bronze.wearable_records(pages, kind)
        bronze.write_wearable(records, bronze_root, kind)
        counts.append(records.groupBy("kind", "sync_id").agg(
            F.first("athlete_id").alias("athlete_id"), F.first("synced_at").alias("synced_at"),
            F.count(F.lit(1)).alias("records"),
        ))
    return counts[0].unionByName(counts[1])


class BronzeLake(Lake):
    """The models built from landed bronze instead of the raw tables.

    Bronze is already written and split by entity, and the refresh writes every
    model it builds, so nothing here is pinned.
    """

    def __init__(self, spark: SparkSession, root: str, changes_root: str, wearable_root: str):
        super().__init__(spark, root)
        self.changes_root = changes_root
        self.wearable_root = wearable_root

    def decoded(self, *entities: str) -> DataFrame:
        return bronze.read_cdc_decoded(self.spark, self.changes_root, list(entities) or None)

    def _element_schema(self, table: str):
        return self.table(table).schema["records"].dataType.elementType

    @cached_property
    def stg_recovery(self) -> DataFrame:
        rows = bronze.read_wearable(self.spark, self.wearable_root, "recovery", self._element_schema("recovery_pages"))
        return silver.stg_recovery(rows)

    @cached_property
    def stg_sleep(self) -> DataFrame:
        rows = bronze.read_wearable(self.spark, self.wearable_root, "sleep", self._element_schema("sleep_pages"))
        return silver.stg_sleep(rows)


def layer_of(name: str) -> str:
    """'silver' for staging models, 'gold' for the rest."""
    return "silver" if name.startswith("stg_") else "gold"


def is_partitioned(name: str) -> bool:
    """Facts and aggregates are partitioned by year and month."""
    return name.startswith(("fact_", "agg_"))


def write_model(spark: SparkSession, df: DataFrame, name: str, lake_root: str, register: bool = True) -> DataFrame:
    """Write a model to a new folder as Snappy Parquet, then make it the one that readers of its name see; read it back.

    The name under the layer's schema is a view of the newest version's table.  It is switched in one step after the write,
    so readers never meet a missing or half-written table, and a failed write leaves the old version in place.
    With ``register=False`` the table is a plain, unpartitioned working copy.
    """
    layer, version = layer_of(name), f"{name}_{uuid.uuid4().hex[:12]}"
    path = f"{lake_root}/{layer}/{version if register else name}"
    writer = df.write.option("compression", "snappy")
    if register and is_partitioned(name):
        writer = writer.partitionBy("year", "month")
    writer.parquet(path)
    if not register:
        return spark.read.schema(df.schema).parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{lake_root}/{layer}'")
    # The model's own schema: partition values stay zero-padded text, and a model without rows has its columns.
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    partitioned = "PARTITIONED BY (year, month)" if is_partitioned(name) else ""
    spark.sql(f"CREATE TABLE {layer}.{version} ({columns}) USING parquet {partitioned} LOCATION '{path}'")
    if is_partitioned(name):
        spark.sql(f"ALTER TABLE {layer}.{version} RECOVER PARTITIONS")
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM {layer}.{version}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# What each gold model is built from.
BUILT_FROM = {
    "dim_equipment": ["stg_equipment"],
    "dim_exercises": ["stg_exercises"],
    "dim_plans": ["stg_plans"],
    "fact_sets": ["stg_sets", "stg_corrections"],
    "fact_sessions": ["stg_sessions", "fact_sets"],
    "fact_recovery": ["stg_recovery", "stg_sleep"],
    "agg_exercise_progression": ["fact_sets", "stg_sessions", "dim_exercises"],
    "agg_recovery_performance": ["fact_sessions", "fact_recovery"],
}


def with_inputs(names: Iterable[str]) -> set[str]:
    """The named models and every model they are built from."""
    out: set[str] = set()
    for name in names:
        out |= {name} | with_inputs(BUILT_FROM.get(name, []))
    return out


def publish(
    lake: Lake, lake_root: str, register: bool = True, only: Iterable[str] = MODELS
) -> dict[str, DataFrame]:
    """Write all 16 models (or ``only`` some and their inputs), each downstream model built from its inputs' published tables.

    ``register=False`` writes plain working copies (no partitions, no catalog entries),
    for jobs that read many models at once, such as the data tests.
    """
    spark = lake.spark
    out: dict[str, DataFrame] = {}
    wanted = with_inputs(only)
    for name in filter(wanted.__contains__, SILVER_MODELS):
        out[name] = write_model(spark, lake.model(name), name, lake_root, register)
    steps = {
        "dim_equipment": lambda: gold.dim_equipment(out["stg_equipment"]),
        "dim_exercises": lambda: gold.dim_exercises(out["stg_exercises"]),
        "dim_plans": lambda: gold.dim_plans(out["stg_plans"]),
        "fact_sets": lambda: gold.fact_sets(out["stg_sets"], gold.latest_corrections(out["stg_corrections"])),
        "fact_sessions": lambda: gold.fact_sessions(out["stg_sessions"], out["fact_sets"]),
        "fact_recovery": lambda: gold.fact_recovery(out["stg_recovery"], out["stg_sleep"]),
        "agg_exercise_progression": lambda: gold.agg_exercise_progression(
            out["fact_sets"], out["stg_sessions"], out["dim_exercises"]
        ),
        "agg_recovery_performance": lambda: gold.agg_recovery_performance(out["fact_sessions"], out["fact_recovery"]),
    }
    for name in filter(wanted.__contains__, GOLD_MODELS):
        out[name] = write_model(spark, steps[name](), name, lake_root, register)
    return out


def publish_report(published: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """One row per published table with its layer, partitioning and row count.

    Rows are taken from the :func:`quality.model_counts` of the tables where a caller has them.
    """
    if counts is None:
        tables = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in published.items()]
        rows = reduce(DataFrame.unionByName, tables)
    else:
        rows = counts.filter("counted = 'rows'").select("table_name", F.col("n").alias("rows"))
    silver_tables = [name for name in published if layer_of(name) == "silver"]
    return rows.select(
        "table_name", F.when(F.col("table_name").isin(silver_tables), "silver").otherwise("gold").alias("layer"),
        F.col("table_name").isin([name for name in published if is_partitioned(name)]).alias("partitioned"), "rows",
    )


def refresh(lake: Lake, run_root: str) -> DataFrame:
    """The daily refresh: land, rebuild every model from bronze, publish, test; report rows and violations."""
    spark = lake.spark
    changes_root, wearable_root = f"{run_root}/bronze/changes", f"{run_root}/bronze/wearable"
    ingest_changes(lake.changes, changes_root, f"{run_root}/dead_letter")
    ingest_wearable(lake.table("recovery_pages"), lake.table("sleep_pages"), wearable_root)
    published = publish(BronzeLake(spark, lake.root, changes_root, wearable_root), f"{run_root}/lake")
    # Written once: row counts and data tests both read them, and neither passes over the tables again for them.
    counts = pin(quality.model_counts(published), "model_counts")
    models = publish_report(published, counts).select(
        F.lit("model").alias("kind"), F.col("table_name").alias("name"), F.col("rows").alias("count")
    )
    tests = quality.dq_report(published, counts).select(
        F.lit("test").alias("kind"), F.col("rule").alias("name"), F.col("violations").alias("count")
    )
    return models.unionByName(tests)

