"""Runnable jobs: each takes a Spark session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Parameters default
to the whole tables (no date bounds, every exercise); jobs that need "today"
take the day of the newest change record, so reruns over the same input agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.operators import analytics, cdc, changes, gold, quality, request_queue, training, views
from liftlake.plans import incremental, refresh
from liftlake.plans.lake import MODELS, Lake
from liftlake.plans.workspace import new_run_folder, pin
from liftlake.sources import bronze, wearable
from liftlake.sources.tables import table_path
from liftlake.streaming import alarms, cdc_stream, pr_stream


def _branching_lake(spark: SparkSession, root: str) -> Lake:
    """A lake for jobs that read several entities in many branches: it decodes the log once.

    Read lazily, such a job would parse the log once for every branch.
    """
    return Lake(spark, root, pinned=True)


def data_today(lake: Lake) -> dt.date:
    """The UTC day of the newest change record: the 'today' of a run over these tables."""
    newest = lake.changes.agg(F.max("arrived_at").alias("t")).first()["t"]
    return (newest or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).date()


# --- change capture ---------------------------------------------------------------
def cdc_route(spark: SparkSession, root: str) -> DataFrame:
    """Label every change record with its store entity."""
    return cdc.cdc_route(Lake(spark, root).changes)


def cdc_decode(spark: SparkSession, root: str) -> DataFrame:
    """Flat, untagged records of every routed change."""
    return Lake(spark, root).decoded()


def cdc_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    """Routed change records that cannot be landed, with the reason, written to a dead-letter table."""
    quarantined = cdc.cdc_dead_letter(Lake(spark, root).changes)
    return spark.read.parquet(_write(quarantined, "cdc_dead_letter", "dead_letter"))


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The store's current state across all entities."""
    return Lake(spark, root).current_state()


def item_versions(spark: SparkSession, root: str) -> DataFrame:
    """The full history of every stored item."""
    return cdc.item_versions(Lake(spark, root).decoded())


def session_notes(spark: SparkSession, root: str) -> DataFrame:
    """Current exercise notes of sessions."""
    return views.session_notes(Lake(spark, root).notes_now)


# --- warehouse models -------------------------------------------------------------
def _model(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return Lake(spark, root).model(name)

    run.__name__ = name
    run.__doc__ = f"The {name} model built from the raw tables."
    return run


stg_equipment = _model("stg_equipment")
stg_exercises = _model("stg_exercises")
stg_plans = _model("stg_plans")
stg_sessions = _model("stg_sessions")
stg_sets = _model("stg_sets")
stg_corrections = _model("stg_corrections")
stg_recovery = _model("stg_recovery")
stg_sleep = _model("stg_sleep")
dim_equipment = _model("dim_equipment")
dim_exercises = _model("dim_exercises")
dim_plans = _model("dim_plans")
fact_sets = _model("fact_sets")
fact_sessions = _model("fact_sessions")
fact_recovery = _model("fact_recovery")
agg_exercise_progression = _model("agg_exercise_progression")
agg_recovery_performance = _model("agg_recovery_performance")


def latest_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Per corrected set, the newest correction of each correctable field."""
    return Lake(spark, root).latest_corrections


def session_volume_by_muscle_group(spark: SparkSession, root: str) -> DataFrame:
    """Weekly effective sets and load per muscle group."""
    return gold.session_volume_by_muscle_group(Lake(spark, root).agg_exercise_progression)


# --- analytics --------------------------------------------------------------------
def progression(spark: SparkSession, root: str, exercise_id: str | None = None) -> DataFrame:
    """Weekly progression of one exercise, or of all."""
    return analytics.progression(Lake(spark, root).agg_exercise_progression, exercise_id)


def recovery_correlation(spark: SparkSession, root: str, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Recovery and load pairs between optional dates."""
    return analytics.recovery_correlation(Lake(spark, root).agg_recovery_performance, date_from, date_to)


def pr_timeline(spark: SparkSession, root: str, exercise_id: str | None = None) -> DataFrame:
    """Every record-setting set with its exercise name."""
    lake = Lake(spark, root)
    return analytics.pr_timeline(lake.fact_sets, lake.dim_exercises, exercise_id)


def recent_prs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recent record-setting sets of each athlete."""
    lake = Lake(spark, root)
    return analytics.recent_prs(analytics.record_sets(lake.fact_sets, lake.dim_exercises))


def pr_by_muscle_group(spark: SparkSession, root: str) -> DataFrame:
    """Record-setting sets per muscle group of each athlete."""
    lake = Lake(spark, root)
    return analytics.pr_by_muscle_group(analytics.record_sets(lake.fact_sets, lake.dim_exercises))


def progression_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready weekly series of every exercise."""
    return analytics.progression_chart_series(progression(spark, root))


def recovery_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready recovery against load pairs."""
    return analytics.recovery_chart_series(recovery_correlation(spark, root))


def recovery_load_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """How closely each athlete's recovery and training go together."""
    return analytics.recovery_load_coefficients(Lake(spark, root).agg_recovery_performance)


def _export_args(lake: Lake, date_from: str | None, date_to: str | None, today: dt.date | None) -> tuple[str, str]:
    return analytics.export_range(date_from, date_to, today or data_today(lake))


def export_sessions(
    spark: SparkSession, root: str, date_from: str | None = None, date_to: str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Completed sessions with totals in an export range (default: the 90 days up to today)."""
    lake = Lake(spark, root)
    start, end = _export_args(lake, date_from, date_to, today)
    return analytics.export_sessions(lake.fact_sessions, start, end)


def export_sets(
    spark: SparkSession, root: str, date_from: str | None = None, date_to: str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Sets of completed sessions in an export range, with exercise names."""
    lake = Lake(spark, root)
    start, end = _export_args(lake, date_from, date_to, today)
    return analytics.export_sets(lake.fact_sets, lake.dim_exercises, lake.fact_sessions, start, end)


def export_json(
    spark: SparkSession, root: str, date_from: str | None = None, date_to: str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """One JSON export document per athlete, written to an export folder and read back."""
    lake = Lake(spark, root)
    start, end = _export_args(lake, date_from, date_to, today)
    ses = analytics.sessions_to_export(lake.fact_sessions, start, end)
    sets = analytics.sets_to_export(lake.fact_sets, lake.dim_exercises, lake.fact_sessions, start, end)
    documents = analytics.export_json(lake.table("athletes"), ses, sets, start, end)
    # One JSON document per line, one line per athlete, in the export folder.
    folder = f"{new_run_folder(spark, 'export_json')}/exports"
    documents.write.mode("overwrite").json(folder)
    return spark.read.schema(documents.schema).json(folder)


# --- data quality -----------------------------------------------------------------
def _models(spark: SparkSession, root: str, only: Iterable[str] = MODELS) -> dict[str, DataFrame]:
    """The models a test reads, written once as working copies, so it reads tables, not the change log."""
    lake = _branching_lake(spark, root)
    return refresh.publish(lake, new_run_folder(spark, "data_tests"), register=False, only=only)


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every required column."""
    return quality.dq_not_null(_models(spark, root))


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated key values."""
    return quality.dq_unique(_models(spark, root))


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the enumerated columns' allowed sets."""
    return quality.dq_accepted_values(
        _models(spark, root, [table for table, *_ in quality.ACCEPTED_VALUES_RULES])
    )


def dq_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned references between gold tables."""
    return quality.dq_relationships(
        _models(spark, root, [t for _, child, _, parent, *_ in quality.RELATIONSHIP_RULES for t in (child, parent)])
    )


def dq_non_negative_load(spark: SparkSession, root: str) -> DataFrame:
    """Sets with negative total load."""
    return quality.dq_non_negative_load(Lake(spark, root).fact_sets)


def dq_weight_range(spark: SparkSession, root: str) -> DataFrame:
    """Sets weighing below 0 or above 500 kg."""
    return quality.dq_weight_range(Lake(spark, root).fact_sets)


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """One line per data test."""
    models = _models(spark, root)
    return quality.dq_report(models, pin(quality.model_counts(models), "model_counts"))


# --- training logic ---------------------------------------------------------------
def pr_detection(spark: SparkSession, root: str) -> DataFrame:
    """e1RM and record flags of every current set, as decided when it was logged."""
    lake = _branching_lake(spark, root)
    return training.pr_detection(lake.sets_now, lake.sessions_now)


def pr_restatement(spark: SparkSession, root: str) -> DataFrame:
    """e1RM and record flags of every gold set restated from corrected values."""
    lake = _branching_lake(spark, root)
    deleted_at = lake.sessions_now.select("athlete_id", "session_id", "deleted_at")
    sessions = lake.stg_sessions.select("athlete_id", "session_id", "status").join(
        deleted_at, ["athlete_id", "session_id"], "left"
    )
    return training.pr_restatement(lake.fact_sets, sessions)


def last_working_set(spark: SparkSession, root: str) -> DataFrame:
    """Per exercise, the newest working set among its 20 newest sets."""
    lake = Lake(spark, root)
    return training.last_working_set(lake.sets_now, lake.sessions_now)


def last_working_set_asof(spark: SparkSession, root: str) -> DataFrame:
    """Per session and plan-day exercise, the last working set as of the session's start."""
    lake = _branching_lake(spark, root)
    return training.last_working_set_asof(lake.sets_now, lake.sessions_now, lake.plan_days_now)


def exercise_history(spark: SparkSession, root: str) -> DataFrame:
    """Recent history of each exercise."""
    lake = Lake(spark, root)
    return training.exercise_history(lake.sets_now, lake.sessions_now)


def warmup_loads(spark: SparkSession, root: str) -> DataFrame:
    """Warm-up weights per exercise from its last working weight."""
    return training.warmup_loads(last_working_set(spark, root))


def load_suggestion(spark: SparkSession, root: str) -> DataFrame:
    """Next-session load per plan slot."""
    lake = Lake(spark, root)
    return training.load_suggestion(lake.plan_days_now, training.last_working_set(lake.sets_now, lake.sessions_now))


def _prescriptions(lake: Lake) -> DataFrame:
    return training.session_prescription(lake.sessions_now, lake.plan_days_now, lake.exercises_now, lake.sets_now)


def session_prescription(spark: SparkSession, root: str) -> DataFrame:
    """One prescription per session and plan-day slot."""
    return _prescriptions(_branching_lake(spark, root))


def plate_loading(spark: SparkSession, root: str) -> DataFrame:
    """Plates per side for every barbell prescription."""
    lake = _branching_lake(spark, root)
    return training.plate_loading(_prescriptions(lake), lake.exercises_now, lake.equipment_now)


def planned_vs_logged(spark: SparkSession, root: str) -> DataFrame:
    """Planned set numbers matched to logged sets, with extras."""
    lake = _branching_lake(spark, root)
    return training.planned_vs_logged(_prescriptions(lake), lake.sets_now)


def session_progress(spark: SparkSession, root: str) -> DataFrame:
    """Logged against target sets per prescription slot."""
    lake = _branching_lake(spark, root)
    return training.session_progress(_prescriptions(lake), lake.sets_now)


def exercise_swap(spark: SparkSession, root: str) -> DataFrame:
    """Live replacement exercises of every prescription slot."""
    lake = _branching_lake(spark, root)
    return training.exercise_swap(_prescriptions(lake), lake.exercises_now)


def apply_exercise_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Every available replacement exercise put into its prescription slot."""
    lake = _branching_lake(spark, root)
    return training.apply_exercise_swaps(_prescriptions(lake), lake.exercises_now)


# --- listings and nested views ----------------------------------------------------
def session_listing(spark: SparkSession, root: str, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Sessions that are not deleted, by date."""
    return views.session_listing(Lake(spark, root).sessions_now, date_from, date_to)


def equipment_listing(spark: SparkSession, root: str, equipment_type: str | None = None) -> DataFrame:
    """Equipment that is not archived."""
    return views.equipment_listing(Lake(spark, root).equipment_now, equipment_type)


def exercise_listing(spark: SparkSession, root: str, muscle_group: str | None = None) -> DataFrame:
    """Exercises that are not archived."""
    return views.exercise_listing(Lake(spark, root).exercises_now, muscle_group)


def plan_listing(spark: SparkSession, root: str) -> DataFrame:
    """Plans, inactive ones first."""
    return views.plan_listing(Lake(spark, root).plans_now)


def correction_listing(spark: SparkSession, root: str) -> DataFrame:
    """Corrections of each session in order."""
    return views.correction_listing(Lake(spark, root).corrections_now)


def session_detail(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per session."""
    lake = _branching_lake(spark, root)
    return views.session_detail(lake.sessions_now, lake.sets_now, lake.notes_now, lake.plans_now, lake.plan_days_now)


def plan_detail(spark: SparkSession, root: str, active_only: bool = False) -> DataFrame:
    """One nested row per plan."""
    lake = Lake(spark, root)
    return views.plan_detail(lake.plans_now, lake.plan_days_now, active_only)


# --- landing, publishing and the daily refresh --------------------------------------
def cdc_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every routed change record in bronze; records per entity and ingest day."""
    run = new_run_folder(spark, "cdc_bronze_ingest")
    return refresh.ingest_changes(Lake(spark, root).changes, f"{run}/bronze", f"{run}/dead_letter")


def wearable_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land wearable sync pages in bronze; records per kind and sync."""
    lake = Lake(spark, root)
    run = new_run_folder(spark, "wearable_ingest")
    return refresh.ingest_wearable(lake.table("recovery_pages"), lake.table("sleep_pages"), f"{run}/bronze")


def wearable_window_misses(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Wearable records that a daily sync of the last ``hours`` never asks for."""
    lake = Lake(spark, root)
    return wearable.window_misses(lake.table("recovery_pages"), lake.table("sleep_pages"), hours)


def bronze_scan(spark: SparkSession, root: str, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Land the change log, then read the landed sets back under their fixed schema."""
    run = new_run_folder(spark, "bronze_scan")
    refresh.ingest_changes(Lake(spark, root).changes, f"{run}/bronze", f"{run}/dead_letter")
    return bronze.bronze_sets(spark, f"{run}/bronze", date_from, date_to)


def bronze_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Land everything, then report how many values of every bronze column are filled or don't read as their type."""
    lake = Lake(spark, root)
    run = new_run_folder(spark, "bronze_catalog")
    refresh.ingest_changes(lake.changes, f"{run}/changes", f"{run}/dead_letter")
    refresh.ingest_wearable(lake.table("recovery_pages"), lake.table("sleep_pages"), f"{run}/wearable")
    return bronze.catalog(spark, f"{run}/changes", f"{run}/wearable")


def dead_letter_redrive(spark: SparkSession, root: str) -> DataFrame:
    """Land the quarantined changes that only came late; every stored item that bronze had wrong or missing."""
    lake = Lake(spark, root)
    run = new_run_folder(spark, "dead_letter_redrive")
    refresh.ingest_changes(lake.changes, f"{run}/bronze", f"{run}/dead_letter")
    return refresh.redrive(lake.changes, f"{run}/bronze", f"{run}/dead_letter", f"{run}/dead_letter_left")


def lake_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the 16 models as Parquet tables; one row per table with its row count."""
    run = new_run_folder(spark, "lake_publish")
    return refresh.publish_report(refresh.publish(_branching_lake(spark, root), f"{run}/lake"))


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily refresh from bronze to published gold, with every data test."""
    return refresh.refresh(Lake(spark, root), new_run_folder(spark, "warehouse_refresh"))


def incremental_refresh(spark: SparkSession, root: str, since: str = "2026-06-22") -> DataFrame:
    """Gold tables of everything that arrived before a day, brought up to date with the rest; what became of each month."""
    lake = Lake(spark, root)
    split = F.to_date(F.lit(since))
    parts = [(lake.changes, "arrived_at"), (lake.table("recovery_pages"), "synced_at"), (lake.table("sleep_pages"), "synced_at")]
    before = incremental.build(spark, *[rows.filter(F.to_date(at) < split) for rows, at in parts])
    after = incremental.refresh(before, *[rows.filter(F.to_date(at) >= split) for rows, at in parts])
    return incremental.compare(before, after)


def current_state_merge(
    spark: SparkSession, root: str, cutoff: dt.datetime | None = None, snapshot: str | None = None
) -> DataFrame:
    """Upsert the changes that arrived from ``cutoff`` on into a snapshot of everything before it.

    ``snapshot`` is the table that an earlier run wrote; without one, as on the first run, it is
    built from the log.  The default cutoff is 30 days before the newest arrival.  The new snapshot
    is written as a table of its own, from which the result is read back.
    """
    lake = Lake(spark, root)
    if cutoff is None:
        cutoff = lake.changes.agg(F.max("arrived_at").alias("t")).first()["t"] - dt.timedelta(days=30)
    run = new_run_folder(spark, "current_state_merge")
    decoded = lake.decoded()
    if snapshot is None:
        snapshot = f"{run}/snapshot-0"
        cdc.snapshot(decoded.filter(F.col("arrived_at") < F.lit(cutoff))).write.parquet(snapshot)
    merged = cdc.merge_snapshot(spark.read.parquet(snapshot), decoded.filter(F.col("arrived_at") >= F.lit(cutoff)))
    merged.write.mode("overwrite").parquet(f"{run}/snapshot-1")
    return cdc.live(spark.read.parquet(f"{run}/snapshot-1"))


# --- bulk request application ---------------------------------------------------------
def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Every create request checked against its entity's rules."""
    return changes.validate_records(Lake(spark, root).table("api_requests"))


def exercise_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """New exercises whose name clashes with an existing one, ignoring case."""
    lake = Lake(spark, root)
    return changes.exercise_name_conflicts(lake.table("api_requests"), lake.exercises_now)


def apply_patches(spark: SparkSession, root: str) -> DataFrame:
    """Partial updates of equipment, exercises and plans."""
    lake = Lake(spark, root)
    return changes.apply_patches(lake.table("api_requests"), lake.current_state("equipment", "exercises", "plans"))


def archive_entities(spark: SparkSession, root: str) -> DataFrame:
    """Archive requests of equipment and exercises."""
    lake = Lake(spark, root)
    return changes.archive_entities(lake.table("api_requests"), lake.current_state("equipment", "exercises"))


def session_admission(spark: SparkSession, root: str) -> DataFrame:
    """Session starts admitted or refused."""
    lake = Lake(spark, root)
    return changes.session_admission(lake.table("api_requests"), lake.sessions_now, lake.plan_days_now)


def apply_request_queue(spark: SparkSession, root: str) -> DataFrame:
    """What became of every pending request, applied in order; the resulting store is written, by entity."""
    lake = _branching_lake(spark, root)
    store = pin(lake.current_state(), "store", partition_by="entity")
    report, after = request_queue.apply_queue(lake.table("api_requests"), store, lake.table("starter_catalog"), pin)
    run = new_run_folder(spark, "apply_request_queue")
    after.hint("rebalance", "entity").write.partitionBy("entity").parquet(f"{run}/store")
    return report


def session_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Complete, delete and note commands on sessions."""
    lake = Lake(spark, root)
    return changes.session_transitions(lake.table("api_requests"), lake.sessions_now)


def _write(df: DataFrame, job: str, name: str) -> str:
    """Write a table produced by a job into a new run folder; returns its path."""
    path = f"{new_run_folder(df.sparkSession, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def set_admission(spark: SparkSession, root: str) -> DataFrame:
    """Set additions and deletions admitted or refused; the resulting set table is written."""
    lake = _branching_lake(spark, root)
    requests = lake.table("api_requests")
    _write(changes.sets_after_admission(requests, lake.sets_now, lake.sessions_now), "set_admission", "sets")
    return changes.set_admission(requests, lake.sets_now, lake.sessions_now)


def set_table_after_admission(spark: SparkSession, root: str) -> DataFrame:
    """The whole set table after accepted additions and deletions, added sets scored."""
    lake = _branching_lake(spark, root)
    return changes.sets_after_admission(lake.table("api_requests"), lake.sets_now, lake.sessions_now)


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Corrections applied to logged sets; an audit record per applied request is written."""
    lake = Lake(spark, root)
    requests = lake.table("api_requests")
    report = changes.apply_corrections(requests, lake.sets_now)
    _write(changes.correction_audit(requests, report), "apply_corrections", "corrections")
    return report


def correction_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """The audit record of every applied correction."""
    lake = Lake(spark, root)
    requests = lake.table("api_requests")
    return changes.correction_audit(requests, changes.apply_corrections(requests, lake.sets_now))


def plan_days_after_requests(spark: SparkSession, root: str) -> DataFrame:
    """All plan days after plans are created, given new days or deleted on request."""
    lake = _branching_lake(spark, root)
    return changes.plan_days_after_requests(lake.table("api_requests"), lake.plans_now, lake.plan_days_now)


def replace_plan_days(spark: SparkSession, root: str) -> DataFrame:
    """New day lists of plans from update requests; the resulting plan-day table is written."""
    lake = _branching_lake(spark, root)
    requests = lake.table("api_requests")
    days = changes.plan_days_after_requests(requests, lake.plans_now, lake.plan_days_now)
    _write(days, "replace_plan_days", "plan_days")
    return changes.replace_plan_days(requests, lake.plans_now)


def delete_plans(spark: SparkSession, root: str) -> DataFrame:
    """Plan deletions with the days they remove; the remaining plans and days are written."""
    lake = _branching_lake(spark, root)
    requests = lake.table("api_requests")
    deleted = changes.delete_plans(requests, lake.plans_now, lake.plan_days_now)
    run = new_run_folder(spark, "delete_plans")
    gone = deleted.filter("found").select("athlete_id", "plan_id")
    lake.plans_now.join(gone, ["athlete_id", "plan_id"], "left_anti").write.parquet(f"{run}/plans")
    days = changes.plan_days_after_requests(requests, lake.plans_now, lake.plan_days_now)
    days.write.parquet(f"{run}/plan_days")
    return deleted


def activate_plans(spark: SparkSession, root: str) -> DataFrame:
    """Plans whose active flag or update time changed."""
    lake = Lake(spark, root)
    return changes.activate_plans(lake.table("api_requests"), lake.plans_now)


def _onboarded(lake: Lake) -> DataFrame:
    catalog = lake.table("starter_catalog")
    bounds = catalog.agg(F.min("position").alias("lo"), F.max("position").alias("hi")).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds["lo"] is not None else (1, 0)
    return changes.onboard_athletes(lake.table("athletes"), catalog, lake.equipment_now, lo, hi)


def onboard_athletes(spark: SparkSession, root: str) -> DataFrame:
    """Starter catalog items for every athlete without equipment; the complete items are written."""
    lake = Lake(spark, root)
    served = _onboarded(lake)
    _write(changes.onboarding_items(served, lake.table("starter_catalog")), "onboard_athletes", "items")
    return served


def onboard_items(spark: SparkSession, root: str) -> DataFrame:
    """The complete equipment, exercises, plan and plan days that onboarding writes."""
    lake = Lake(spark, root)
    return changes.onboarding_items(_onboarded(lake), lake.table("starter_catalog"))


# --- streaming ------------------------------------------------------------------------
def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table read as a stream: its folder of files, or the single file under ``root``."""
    path = table_path(root, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(location).isDirectory():
        return cdc_stream.file_stream(spark, path, "*.parquet")
    return cdc_stream.file_stream(spark, root, f"{name}.parquet")


def _drain(*queries) -> None:
    for query in queries:
        query.awaitTermination()


def stream_cdc_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the change stream in bronze until drained; records per entity and ingest day."""
    Lake(spark, root)
    run = new_run_folder(spark, "stream_cdc_ingest")
    _drain(*cdc_stream.run_ingest(_stream_of(spark, root, "change_records"), run))
    return cdc_stream.landed(spark, run)


def stream_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed and over-age records of the change stream until drained."""
    Lake(spark, root)
    run = new_run_folder(spark, "stream_dead_letter")
    _drain(*cdc_stream.run_ingest(_stream_of(spark, root, "change_records"), run))
    return cdc_stream.quarantined(spark, run)


def stream_pr_detection(spark: SparkSession, root: str) -> DataFrame:
    """Record flags of sets scored as they arrive, until the stream is drained."""
    Lake(spark, root)
    run = new_run_folder(spark, "stream_pr_detection")
    _drain(pr_stream.start_pr_stream(_stream_of(spark, root, "change_records"), f"{run}/flags", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/flags")


def _alarms(spark: SparkSession, root: str, job: str, build) -> DataFrame:
    Lake(spark, root)
    run = new_run_folder(spark, job)
    hits = build(_stream_of(spark, root, "invocations"))
    _drain(
        alarms.start_breach_stream(hits, f"{run}/breaches", f"{run}/breach_checkpoint"),
        alarms.start_alarm_stream(hits, f"{run}/alarms", f"{run}/checkpoint"),
    )
    return alarms.current_alarms(spark, f"{run}/alarms")


def stream_error_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with at least one error per function, after draining the log stream."""
    return _alarms(spark, root, "stream_error_alarms", alarms.error_alarms)


def stream_throttle_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with at least one throttled call, after draining the log stream."""
    return _alarms(spark, root, "stream_throttle_alarms", alarms.throttle_alarms)


def set_edit_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Set edit requests applied to open sessions and rescored against stored history."""
    lake = Lake(spark, root)
    return training.set_edit_rescore(lake.table("api_requests"), lake.sets_now, lake.sessions_now, pin)
