"""The lake's models, built lazily from the raw tables under one root folder.

``Lake(spark, root)`` is the composition root: each property is a lazy
DataFrame whose plan reads only the entities it needs, so Catalyst prunes
columns and pushes the entity's key-prefix filter into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlake.functions.timefmt import use_utc
from liftlake.operators import cdc, gold, silver, state
from liftlake.plans.workspace import pin
from liftlake.sources import wearable
from liftlake.sources.tables import read_table


class Lake:
    """Silver, gold and current-state models over the raw tables under ``root``.

    With ``pinned=True`` the change log is decoded once, on first use, for every
    entity and written to a new folder under the shared checkpoint folder,
    partitioned by entity; each current-state table is then built once from its
    entity's partition and written too: for jobs that read several entities or
    branches.  By default every model is lazy: for jobs that read an entity once.
    The results are the same either way, whatever the size of the log.
    """

    def __init__(self, spark: SparkSession, root: str, pinned: bool = False):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.pinned = pinned

    def table(self, name: str) -> DataFrame:
        """A raw input table."""
        return read_table(self.spark, self.root, name)

    @cached_property
    def changes(self) -> DataFrame:
        return self.table("change_records")

    def decoded(self, *entities: str) -> DataFrame:
        """Decoded change records of the given entities (all when none are given)."""
        if not self.pinned:
            return cdc.cdc_decode(self.changes, list(entities) if entities else None)
        rows = self._decoded_once
        return rows.filter(F.col("entity").isin(*entities)) if entities else rows

    @cached_property
    def _decoded_once(self) -> DataFrame:
        rows = cdc.cdc_decode(self.changes)
        return pin(rows, "decoded", partition_by="entity")

    # --- silver -----------------------------------------------------------------
    @cached_property
    def stg_equipment(self) -> DataFrame:
        return silver.stg_equipment(self.decoded("equipment"))

    @cached_property
    def stg_exercises(self) -> DataFrame:
        return silver.stg_exercises(self.decoded("exercises"))

    @cached_property
    def stg_plans(self) -> DataFrame:
        return silver.stg_plans(self.decoded("plans"))

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return silver.stg_sessions(self.decoded("sessions"))

    @cached_property
    def stg_sets(self) -> DataFrame:
        return silver.stg_sets(self.decoded("sets"))

    @cached_property
    def stg_corrections(self) -> DataFrame:
        return silver.stg_corrections(self.decoded("corrections"))

    @cached_property
    def stg_recovery(self) -> DataFrame:
        return silver.stg_recovery(wearable.recovery_records(self.table("recovery_pages")))

    @cached_property
    def stg_sleep(self) -> DataFrame:
        return silver.stg_sleep(wearable.sleep_records(self.table("sleep_pages")))

    # --- gold -------------------------------------------------------------------
    @cached_property
    def dim_equipment(self) -> DataFrame:
        return gold.dim_equipment(self.stg_equipment)

    @cached_property
    def dim_exercises(self) -> DataFrame:
        return gold.dim_exercises(self.stg_exercises)

    @cached_property
    def dim_plans(self) -> DataFrame:
        return gold.dim_plans(self.stg_plans)

    @cached_property
    def latest_corrections(self) -> DataFrame:
        return gold.latest_corrections(self.stg_corrections)

    @cached_property
    def fact_sets(self) -> DataFrame:
        return gold.fact_sets(self.stg_sets, self.latest_corrections)

    @cached_property
    def fact_sessions(self) -> DataFrame:
        return gold.fact_sessions(self.stg_sessions, self.fact_sets)

    @cached_property
    def fact_recovery(self) -> DataFrame:
        return gold.fact_recovery(self.stg_recovery, self.stg_sleep)

    @cached_property
    def agg_exercise_progression(self) -> DataFrame:
        return gold.agg_exercise_progression(self.fact_sets, self.stg_sessions, self.dim_exercises)

    @cached_property
    def agg_recovery_performance(self) -> DataFrame:
        return gold.agg_recovery_performance(self.fact_sessions, self.fact_recovery)

    def model(self, name: str) -> DataFrame:
        """One of the 16 silver and gold models by table name."""
        if name not in MODELS:
            raise ValueError(f"unknown model {name!r}")
        return getattr(self, name)

    # --- current state ----------------------------------------------------------
    def current_state(self, *entities: str) -> DataFrame:
        """What the store holds now for the given entities (all when none are given)."""
        return cdc.current_state(self.decoded(*entities))

    def _now(self, entity: str, view) -> DataFrame:
        """The current rows of one entity, typed before the latest change per key is picked."""
        keep = ["_pk", "_sk", "event_name", "cdc_timestamp", "cdc_sequence_number"]
        rows = self.decoded(entity).withColumn("_pk", F.col("pk")).withColumn("_sk", F.col("sk"))
        w = Window.partitionBy("athlete_id", "_pk", "_sk").orderBy(*cdc.sequence_order())
        latest = view(rows, keep).withColumn("_rn", F.row_number().over(w))
        now = latest.filter((F.col("_rn") == 1) & (F.col("event_name") != "REMOVE")).drop("_rn", *keep)
        return pin(now, f"{entity}_now") if self.pinned else now

    @cached_property
    def sets_now(self) -> DataFrame:
        return self._now("sets", state.state_sets)

    @cached_property
    def sessions_now(self) -> DataFrame:
        return self._now("sessions", state.state_sessions)

    @cached_property
    def exercises_now(self) -> DataFrame:
        return self._now("exercises", state.state_exercises)

    @cached_property
    def equipment_now(self) -> DataFrame:
        return self._now("equipment", state.state_equipment)

    @cached_property
    def plans_now(self) -> DataFrame:
        return self._now("plans", state.state_plans)

    @cached_property
    def plan_days_now(self) -> DataFrame:
        return self._now("plan_days", state.state_plan_days)

    @cached_property
    def corrections_now(self) -> DataFrame:
        return self._now("corrections", state.state_corrections)

    @cached_property
    def notes_now(self) -> DataFrame:
        return self._now("session_exercise_notes", state.state_notes)


# The published models in build order.
SILVER_MODELS = [
    "stg_equipment", "stg_exercises", "stg_plans", "stg_sessions", "stg_sets", "stg_corrections",
    "stg_recovery", "stg_sleep",
]
GOLD_MODELS = [
    "dim_equipment", "dim_exercises", "dim_plans", "fact_sets", "fact_sessions", "fact_recovery",
    "agg_exercise_progression", "agg_recovery_performance",
]
MODELS = SILVER_MODELS + GOLD_MODELS
