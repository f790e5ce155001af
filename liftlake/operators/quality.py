"""Data-quality tests of the warehouse.

Each test returns its violations and passes when there are none; nothing here
raises on bad data, so a refresh always finishes and reports.  ``models`` is a
mapping from model name to DataFrame (lazy or read back from the lake).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each model requires to be filled.
NOT_NULL_RULES = {
    "stg_equipment": ["equipment_id", "name", "equipment_type", "created_at", "updated_at"],
    "stg_exercises": ["exercise_id", "name", "muscle_group", "created_at"],
    "stg_sessions": ["session_id", "plan_id", "plan_day_number", "date", "status", "started_at", "created_at"],
    "stg_sets": ["set_id", "session_id", "exercise_id", "set_type", "set_order", "weight_kg", "reps", "rir", "timestamp"],
    "stg_plans": ["plan_id", "name", "split_type", "created_at"],
    "stg_corrections": ["correction_id", "set_id", "session_id", "field", "old_value", "new_value", "created_at"],
    "stg_recovery": ["recovery_id", "date", "created_at"],
    "stg_sleep": ["sleep_id", "date", "created_at"],
    "fact_sets": ["set_id", "session_id", "exercise_id", "set_type", "weight_kg", "reps", "total_load", "timestamp"],
    "fact_sessions": ["session_id", "plan_id", "date"],
    "fact_recovery": ["recovery_id", "date"],
    "dim_exercises": ["exercise_id", "name", "muscle_group"],
    "dim_equipment": ["equipment_id", "name"],
    "dim_plans": ["plan_id", "name"],
    "agg_exercise_progression": ["exercise_id", "exercise_name", "week_start"],
    "agg_recovery_performance": ["date"],
}

# Columns whose values must be unique (per athlete).
UNIQUE_RULES = {
    "stg_equipment": "equipment_id",
    "stg_exercises": "exercise_id",
    "stg_sessions": "session_id",
    "stg_sets": "set_id",
    "stg_plans": "plan_id",
    "stg_corrections": "correction_id",
    "stg_recovery": "recovery_id",
    "stg_sleep": "sleep_id",
    "fact_sets": "set_id",
    "fact_sessions": "session_id",
    "fact_recovery": "recovery_id",
    "dim_exercises": "exercise_id",
    "dim_equipment": "equipment_id",
    "dim_plans": "plan_id",
}

# Allowed values of the enumerated columns: (table, column, values).
ACCEPTED_VALUES_RULES = [
    ("stg_equipment", "equipment_type", ["bar", "plate", "machine"]),
    ("stg_exercises", "muscle_group", ["chest", "back", "legs", "shoulders", "arms", "core", "full_body"]),
    ("stg_exercises", "rest_timer_seconds", ["60", "120", "180"]),
    ("stg_sessions", "status", ["in_progress", "completed"]),
    ("stg_sets", "set_type", ["warmup_50", "warmup_75", "working", "backoff"]),
    ("stg_corrections", "field", ["weight_kg", "reps", "rir"]),
]

# References between gold tables: (rule, child table, column, parent table, parent column, severity).
RELATIONSHIP_RULES = [
    ("fact_sets.session_id", "fact_sets", "session_id", "fact_sessions", "session_id", "warn"),
    ("fact_sets.exercise_id", "fact_sets", "exercise_id", "dim_exercises", "exercise_id", "warn"),
    ("fact_sessions.plan_id", "fact_sessions", "plan_id", "dim_plans", "plan_id", "error"),
]

# Heaviest plausible weight of one set, in kilograms.
MAX_WEIGHT_KG = 500


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def model_counts(models: Mapping[str, DataFrame]) -> DataFrame:
    """What a single pass over each model can count, one row per count (``table_name, counted, name, n``).

    ``counted`` is 'rows' for the model's rows, 'nulls' for those of the required column ``name``, and 'out_of_bounds' for
    the sets that break the rule ``name``.  Reports that need several of these write this small table once and share it.
    """
    frames = []
    for table, rows in models.items():
        counts = [("rows", table, F.lit(True))]
        counts += [("nulls", column, F.col(column).isNull()) for column in NOT_NULL_RULES[table]]
        if table == "fact_sets":
            counts += [("out_of_bounds", rule, broken) for rule, broken in _broken_bounds().items()]
        found = rows.agg(*[F.count_if(condition).alias(f"n{i}") for i, (_, _, condition) in enumerate(counts)])
        frames.append(found.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(counted).alias("counted"), F.lit(name).alias("name"), F.col(f"n{i}").alias("n"))
            for i, (counted, name, _) in enumerate(counts)
        ]))))
    return _union(frames)


def dq_not_null(models: Mapping[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Nulls per required column: one row per rule, from the models' ``counts`` where they are known."""
    found = model_counts(models) if counts is None else counts
    return found.filter("counted = 'nulls'").select(
        "table_name", F.col("name").alias("column_name"), F.col("n").alias("violations")
    )


def dq_unique(models: Mapping[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once per athlete (nulls are never duplicates)."""
    frames = []
    for table, column in UNIQUE_RULES.items():
        dups = (
            models[table].filter(F.col(column).isNotNull())
            .groupBy("athlete_id", column).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )
        frames.append(dups.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "athlete_id",
            F.col(column).cast("string").alias("key_value"), "occurrences",
        ))
    return _union(frames)


def dq_accepted_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null values outside an enumerated column's allowed set, with their counts."""
    frames = []
    for table, column, values in ACCEPTED_VALUES_RULES:
        text = F.col(column).cast("string")
        bad = models[table].filter(text.isNotNull() & ~text.isin(values))
        frames.append(
            bad.groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
            )
        )
    return _union(frames)


def dq_relationships(models: Mapping[str, DataFrame]) -> DataFrame:
    """Orphaned references within each athlete, with the rule's severity (null children pass).

    References are counted before they are looked up, so the join meets each one once.
    """
    frames = []
    for rule, child, column, parent, parent_column, severity in RELATIONSHIP_RULES:
        keys = models[parent].select("athlete_id", F.col(parent_column).alias(column))
        references = models[child].filter(F.col(column).isNotNull()).groupBy("athlete_id", column).agg(
            F.count(F.lit(1)).alias("rows")
        )
        frames.append(
            references.join(keys, ["athlete_id", column], "left_anti").select(
                F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), "athlete_id",
                F.col(column).alias("orphan_value"), "rows",
            )
        )
    return _union(frames)


def _broken_bounds() -> dict[str, Column]:
    """Per rule on the load and weight of a set, whether the set breaks it; null passes."""
    weight = F.col("weight_kg")
    return {"non_negative_load": F.col("total_load") < 0, "weight_range": (weight < 0) | (weight > MAX_WEIGHT_KG)}


def dq_non_negative_load(fact_sets: DataFrame) -> DataFrame:
    """Sets whose total load is negative; zero and null pass."""
    return fact_sets.filter(_broken_bounds()["non_negative_load"]).select("athlete_id", "set_id", "total_load")


def dq_weight_range(fact_sets: DataFrame) -> DataFrame:
    """Sets weighing below 0 or above 500 kg; null passes."""
    return fact_sets.filter(_broken_bounds()["weight_range"]).select("athlete_id", "set_id", "weight_kg")


def rule_catalog(spark: SparkSession) -> DataFrame:
    """Every data test with its severity (a fixed list of 91 rules)."""
    rows = [(f"not_null:{t}.{c}", "error") for t, cols in NOT_NULL_RULES.items() for c in cols]
    rows += [(f"unique:{t}.{c}", "error") for t, c in UNIQUE_RULES.items()]
    rows += [(f"accepted_values:{t}.{c}", "error") for t, c, _ in ACCEPTED_VALUES_RULES]
    rows += [(f"relationships:{r[0]}", r[5]) for r in RELATIONSHIP_RULES]
    rows += [("non_negative_load", "error"), ("weight_range", "error")]
    return spark.createDataFrame(rows, "rule STRING, severity STRING")


def dq_report(models: Mapping[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """One line per data test with its violations, severity and pass flag; never raises.

    ``counts`` are the :func:`model_counts` of the models, if a caller has written them already.
    """
    counts = model_counts(models) if counts is None else counts
    not_null = dq_not_null(models, counts).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("rule"), "violations"
    )
    unique = dq_unique(models).groupBy(
        F.concat(F.lit("unique:"), "table_name", F.lit("."), "column_name").alias("rule")
    ).agg(F.count(F.lit(1)).alias("violations"))
    accepted = dq_accepted_values(models).groupBy(
        F.concat(F.lit("accepted_values:"), "table_name", F.lit("."), "column_name").alias("rule")
    ).agg(F.sum("rows").alias("violations"))
    relations = dq_relationships(models).groupBy(
        F.concat(F.lit("relationships:"), "rule").alias("rule")
    ).agg(F.sum("rows").alias("violations"))
    bounds = counts.filter("counted = 'out_of_bounds'").select(F.col("name").alias("rule"), F.col("n").alias("violations"))
    found = _union([not_null, unique, accepted, relations, bounds])
    spark = models["fact_sets"].sparkSession
    report = rule_catalog(spark).join(found, "rule", "left")
    violations = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    return report.select("rule", "severity", violations.alias("violations"), (violations == 0).alias("passed"))
