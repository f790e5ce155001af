"""Bring silver and gold tables up to date from a batch of new records, rewriting only the months whose rows change.

A warehouse is a list of folders.  Silver tables grow by the new versions of their rows, and a reader takes the latest.  Each
month of a gold table is one folder; a refresh writes new folders for changed months and leaves the others alone.
Nothing is overwritten or removed, so readers of the old list see the old tables to the end, and a failed refresh changes nothing.

A batch names the keys it touches: sets with a new version or correction, their sessions, their exercises' weeks, the
days with recovery data.  Only the gold rows of these keys are computed again and compared with the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from liftlake.operators import cdc, gold, silver
from liftlake.plans.workspace import new_run_folder, pin
from liftlake.sources import wearable

Month = tuple[str | None, str | None]

# The columns that name a group of rows which is computed as a whole.
GROUPS = {
    "fact_sets": ["athlete_id", "set_id"],
    "fact_sessions": ["athlete_id", "session_id"],
    "fact_recovery": ["athlete_id", "date"],
    "agg_exercise_progression": ["athlete_id", "exercise_id", "week_start"],
    "agg_recovery_performance": ["athlete_id", "date"],
}


def matching(rows: DataFrame, keys: DataFrame, names: list[str], how: str = "left_semi") -> DataFrame:
    """The rows whose key is among ``keys`` (or isn't, for ``left_anti``); null equals null."""
    renamed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in names]).distinct()
    return rows.join(renamed, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in names]), how)


def differing_groups(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """The keys whose rows differ between two tables, whatever their order; numbers may differ by a billionth."""
    kinds = {f.name: f.dataType for f in new.schema if f.name not in key}
    exact = [c for c, kind in kinds.items() if not isinstance(kind, DoubleType)]
    near = [c for c in kinds if c not in exact]

    def grouped(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(*exact, *near))).alias(name))

    def same(a: Column, b: Column) -> Column:
        close = [a[c].eqNullSafe(b[c]) | F.coalesce(F.abs(a[c] - b[c]) <= 1e-9 * F.greatest(F.abs(a[c]), F.abs(b[c])), F.lit(False)) for c in near]
        return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in exact] + close)

    left = grouped(old, "_old").select(*[F.col(c).alias(f"_key_{c}") for c in key], "_old")
    both = grouped(new, "_new").join(left, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key]), "full_outer")
    equal = (F.size("_old") == F.size("_new")) & F.forall(F.zip_with("_old", "_new", same), lambda x: x)
    changed = both.filter(~F.coalesce(equal, F.lit(False)))
    return changed.select(*[F.when(F.col("_new").isNull(), F.col(f"_key_{c}")).otherwise(F.col(c)).alias(c) for c in key])


@dataclass
class Warehouse:
    """The folders that hold the current silver and gold tables, with the rows of each gold month."""

    spark: SparkSession
    silver: dict[str, list[str]] = field(default_factory=dict)
    gold: dict[str, dict[Month, tuple[str, int]]] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)

    def versions(self, name: str, items: DataFrame | None = None) -> DataFrame:
        """The latest row of every item of a silver table, or of some ``items``, with the columns that order versions.

        Other items are left out before versions are ranked, so looking up a few doesn't shuffle the table.
        """
        key, order = silver.VERSIONED[name]
        rows = self.spark.read.schema(self.schemas[name]).parquet(*self.silver[name])
        if items is not None:
            rows = matching(rows, items, ["athlete_id", key])
        return rows if len(self.silver[name]) == 1 else silver.latest_per_key(rows, key, order)

    def table(self, name: str, months: list[Month] | None = None) -> DataFrame:
        """A gold table, or some of its months."""
        held = [folder for month, (folder, _) in self.gold[name].items() if months is None or month in months]
        if not held:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*held)

    def write_months(self, name: str, rows: DataFrame) -> dict[Month, tuple[str, int]]:
        """Write rows of a gold table to a new folder for each month."""
        self.schemas.setdefault(name, rows.schema)
        folder = new_run_folder(self.spark, name)
        split = rows.withColumn("_year", F.col("year")).withColumn("_month", F.col("month")).repartition("_year", "_month", F.pmod(F.xxhash64("athlete_id"), F.lit(16)))
        split.write.partitionBy("_year", "_month").parquet(folder)
        written = self.spark.read.schema(self.schemas[name]).parquet(folder)
        found = written.groupBy("year", "month").agg(F.count("*").alias("rows"), F.max("_metadata.file_path").alias("file")).collect()
        return {(r["year"], r["month"]): (r["file"].rsplit("/", 1)[0], r["rows"]) for r in found}

    def copy(self) -> Warehouse:
        return Warehouse(self.spark, {k: list(v) for k, v in self.silver.items()}, {k: dict(v) for k, v in self.gold.items()}, dict(self.schemas))


def silver_rows(changes: DataFrame, recovery_pages: DataFrame, sleep_pages: DataFrame) -> dict[str, DataFrame]:
    """The latest version of every item in some raw records, for each silver table.

    Most changes are of sets.  They are decoded as they are read; the others are decoded once for all their tables.
    """
    decoded = pin(cdc.cdc_decode(changes, ["equipment", "exercises", "plans", "sessions", "corrections"]), "decoded", partition_by="entity")
    apart = {
        "stg_sets": cdc.cdc_decode(changes, ["sets"]),
        "stg_recovery": wearable.recovery_records(recovery_pages), "stg_sleep": wearable.sleep_records(sleep_pages),
    }
    return {name: getattr(silver, name)(apart.get(name, decoded), ordered=True) for name in silver.VERSIONED}


def build(spark: SparkSession, changes: DataFrame, recovery_pages: DataFrame, sleep_pages: DataFrame) -> Warehouse:
    """A new warehouse from raw records."""
    house = Warehouse(spark)
    for name, rows in silver_rows(changes, recovery_pages, sleep_pages).items():
        house.silver[name] = [new_run_folder(spark, name)]
        house.schemas[name] = rows.schema
        rows.write.parquet(house.silver[name][0])
    stg = {name: house.versions(name) for name in silver.VERSIONED}
    steps = {
        "fact_sets": lambda: gold.fact_sets(stg["stg_sets"], gold.latest_corrections(stg["stg_corrections"])),
        "fact_sessions": lambda: gold.fact_sessions(stg["stg_sessions"], house.table("fact_sets")),
        "fact_recovery": lambda: gold.fact_recovery(stg["stg_recovery"], stg["stg_sleep"]),
        "agg_exercise_progression": lambda: gold.agg_exercise_progression(
            house.table("fact_sets"), stg["stg_sessions"], gold.dim_exercises(stg["stg_exercises"])
        ),
        "agg_recovery_performance": lambda: gold.agg_recovery_performance(house.table("fact_sessions"), house.table("fact_recovery")),
    }
    for name, step in steps.items():
        rows = step().select("*")
        house.gold[name] = house.write_months(name, rows)
    return house


def _merge_silver(house: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Add the rows that are later than the stored versions to a silver table; returns the versions replaced and those that replace them."""
    key, order = silver.VERSIONED[name]
    rows = pin(rows, name)
    stored = house.versions(name, rows).withColumn("_new", F.lit(0))
    both = pin(stored.unionByName(rows.withColumn("_new", F.lit(1))), name)
    # A repeated record ties with its stored version, which then stays.
    later = pin(silver.latest_per_key(both, key, order, F.col("_new")).filter("_new = 1").drop("_new"), name)
    if later.isEmpty():
        return later
    house.silver[name].append(new_run_folder(house.spark, name))
    later.write.parquet(house.silver[name][-1])
    return matching(both, later, ["athlete_id", key]).drop("_new")


def _renew(house: Warehouse, name: str, touched: DataFrame, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Compute the touched groups of a gold table again and rewrite the months in which rows changed; returns the old and new rows that differ."""
    key = GROUPS[name]
    touched = pin(touched.select(*key).distinct(), "touched")
    old = pin(matching(house.table(name), touched, key), "old")
    new = pin(compute(touched).select(*old.columns), "new")
    changed = pin(matching(old.unionByName(new), differing_groups(old, new, key), key), "changed")
    months = [(r["year"], r["month"]) for r in changed.select("year", "month").distinct().collect()]
    if months:
        hit = changed.select("year", "month").distinct()
        kept = matching(house.table(name, months), touched, key, "left_anti")
        written = house.write_months(name, kept.unionByName(matching(new, hit, ["year", "month"])))
        house.gold[name] = {m: v for m, v in house.gold[name].items() if m not in months} | written
    return changed


def refresh(before: Warehouse, changes: DataFrame, recovery_pages: DataFrame, sleep_pages: DataFrame) -> Warehouse:
    """The warehouse with new records merged in: the same tables as one built from all records.  Merging records again changes nothing."""
    house = before.copy()
    new = {name: _merge_silver(house, name, rows) for name, rows in silver_rows(changes, recovery_pages, sleep_pages).items()}
    sessions, corrections, exercises = (house.versions(f"stg_{n}") for n in ("sessions", "corrections", "exercises"))
    key_of = {name: ["athlete_id", silver.VERSIONED[name][0]] for name in silver.VERSIONED}

    def ids(*frames: DataFrame, names: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [f.select(*names) for f in frames])

    of_set = GROUPS["fact_sets"]
    changed_sets = _renew(house, "fact_sets", ids(new["stg_sets"], new["stg_corrections"], names=of_set), lambda touched: gold.fact_sets(
        house.versions("stg_sets", touched), gold.latest_corrections(matching(corrections, touched, of_set))
    ))
    of_session = GROUPS["fact_sessions"]
    touched_sessions = ids(new["stg_sessions"], changed_sets, names=of_session)
    changed_sessions = _renew(house, "fact_sessions", touched_sessions, lambda touched: gold.fact_sessions(
        house.versions("stg_sessions", touched), matching(house.table("fact_sets"), touched, of_session)
    ))
    day = GROUPS["fact_recovery"]
    changed_recovery = _renew(house, "fact_recovery", ids(new["stg_recovery"], new["stg_sleep"], names=day), lambda touched: gold.fact_recovery(
        matching(house.versions("stg_recovery"), touched, day), matching(house.versions("stg_sleep"), touched, day)
    ))

    # Weeks of an exercise change with its sets, with the dates of their sessions, and with its name and archive flag.
    week = F.trunc(F.try_to_date("date"), "week").alias("week_start")
    weeks = ids(sessions, new["stg_sessions"], names=[*of_session, "date"]).select(*of_session, week).distinct()
    facts = house.table("fact_sets")
    of_exercise = key_of["stg_exercises"]
    pairs = ids(
        changed_sets, matching(facts, new["stg_sessions"], of_session), matching(facts, new["stg_exercises"], of_exercise),
        names=[*of_session, "exercise_id"],
    )

    def weekly(touched: DataFrame) -> DataFrame:
        dated = matching(sessions.withColumn("week_start", week), touched, ["athlete_id", "week_start"]).drop("week_start")
        own = matching(matching(facts, touched, of_exercise), dated, of_session)
        return matching(gold.agg_exercise_progression(own, dated, gold.dim_exercises(exercises)), touched, GROUPS["agg_exercise_progression"])

    _renew(house, "agg_exercise_progression", pairs.distinct().join(weeks, of_session), weekly)
    _renew(house, "agg_recovery_performance", ids(changed_sessions, changed_recovery, names=day), lambda touched: gold.agg_recovery_performance(
        matching(house.table("fact_sessions"), touched, day), matching(house.table("fact_recovery"), touched, day)
    ))
    return house


def compare(before: Warehouse, after: Warehouse) -> DataFrame:
    """One row for each gold table and month: its rows after the refresh, and whether they changed."""
    rows = [
        (name, *month, after.gold[name].get(month, ("", 0))[1], before.gold[name].get(month) != after.gold[name].get(month))
        for name in GROUPS for month in {**before.gold[name], **after.gold[name]}
    ]
    return before.spark.createDataFrame(rows, "table_name string, year string, month string, rows long, changed boolean")
