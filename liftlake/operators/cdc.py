"""Change-data-capture: routing, decoding, quarantine and the store's current state.

The input is the store's change log: one row per change record with
``event_id, athlete_id, event_name, dynamodb, arrived_at``, where ``dynamodb``
holds the keys, the typed JSON images, the change time and a sequence number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.tagged import image_is_wellformed, parse_image, untag_image
from liftlake.functions.timefmt import epoch_to_iso

# Entity rules, first match wins: (entity, PK prefix, SK prefix, SK must equal the prefix).
ENTITY_RULES = [
    ("equipment", "EQ#", "EQ#", False),
    ("exercises", "EX#", "EX#", False),
    ("plans", "PLAN#", "META", True),
    ("plan_days", "PLAN#", "DAY#", False),
    ("sessions", "SESSION#", "META", True),
    ("sets", "SESSION#", "SET#", False),
    ("session_exercise_notes", "SESSION#", "EXNOTE#", False),
    ("corrections", "CORR#", "CORR#", False),
]
ENTITIES = [rule[0] for rule in ENTITY_RULES]

# Changes older than this when they arrive are quarantined.
MAX_AGE_SECONDS = 86_400

def _pk() -> Column:
    return F.col("dynamodb.Keys.PK.S")


def _sk() -> Column:
    return F.col("dynamodb.Keys.SK.S")


def _rule_sql(pk_prefix: str, sk_prefix: str, exact: bool) -> str:
    pk, sk = "dynamodb.Keys.PK.S", "dynamodb.Keys.SK.S"
    sk_test = f"{sk} = '{sk_prefix}'" if exact else f"startswith({sk}, '{sk_prefix}')"
    return f"(startswith({pk}, '{pk_prefix}') AND {sk_test})"


# The routing rules as one SQL CASE expression over the change record's keys.
ENTITY_SQL = "CASE " + " ".join(
    f"WHEN {_rule_sql(pk, sk, exact)} THEN '{entity}'" for entity, pk, sk, exact in ENTITY_RULES
) + " END"


def entity_of() -> Column:
    """The entity a change record's keys denote, or null when no rule matches."""
    return F.expr(ENTITY_SQL)


def with_entity(changes: DataFrame) -> DataFrame:
    """Change rows with their ``entity`` label; unmatched rows dropped, repeats kept."""
    return changes.withColumn("entity", entity_of()).filter(F.col("entity").isNotNull())


def cdc_route(changes: DataFrame) -> DataFrame:
    """Label every change record with its store entity; records no rule matches are skipped."""
    return with_entity(changes).select("event_id", "athlete_id", "arrived_at", "entity")


def _with_chosen_image(routed: DataFrame) -> DataFrame:
    chosen = F.when(F.col("event_name") == "REMOVE", F.col("dynamodb.OldImage")).otherwise(F.col("dynamodb.NewImage"))
    return routed.withColumn("_image", parse_image(chosen))


def _age_seconds() -> Column:
    created = F.col("dynamodb.ApproximateCreationDateTime")
    arrived = F.unix_micros(F.col("arrived_at")).cast("double") / F.lit(1_000_000.0)
    return F.when(created.isNull(), F.lit(None).cast("double")).otherwise(arrived - created)


def decoded_columns(parsed: DataFrame, *more: str) -> DataFrame:
    """Flat decoded columns of routed rows whose image has been parsed into ``_image``, and ``more`` of theirs."""
    return parsed.select(
        "event_id",
        "athlete_id",
        "arrived_at",
        "entity",
        "event_name",
        _pk().alias("pk"),
        _sk().alias("sk"),
        untag_image("_image").alias("fields"),
        epoch_to_iso("dynamodb.ApproximateCreationDateTime").alias("cdc_timestamp"),
        F.col("dynamodb.SequenceNumber").alias("cdc_sequence_number"),
        *more,
    )


def entity_filter(entities: list[str]) -> Column:
    """Rows of the given entities, as plain key-prefix predicates that reach the Parquet scan.

    The rules are mutually exclusive, so matching one rule is the same as being labelled by it.
    """
    rules = [_rule_sql(pk, sk, exact) for entity, pk, sk, exact in ENTITY_RULES if entity in entities]
    return F.expr(" OR ".join(rules)) if rules else F.lit(False)


def cdc_decode(changes: DataFrame, entities: list[str] | None = None) -> DataFrame:
    """Routed changes as flat records: untagged ``fields`` of the chosen image plus event name,
    ISO change time and sequence number.  Malformed images are excluded (see :func:`cdc_dead_letter`).

    ``entities`` restricts the work to some entities; the restriction is a key-prefix
    filter that reaches the Parquet scan before any image is parsed.  Each image is
    parsed once: the well-formedness check and the untagging read the same parsed
    value inside one generator, which no optimizer rule splits apart.
    """
    source = changes if entities is None else changes.filter(entity_filter(entities))
    parsed = _with_chosen_image(with_entity(source))
    checked = F.filter(
        F.array(F.struct(
            image_is_wellformed("_image").alias("_ok"), untag_image("_image").alias("fields")
        )),
        lambda d: d["_ok"],
    )
    keep = [c for c in parsed.columns if c != "_image"]
    return parsed.select(*keep, F.inline(checked)).select(
        "event_id",
        "athlete_id",
        "arrived_at",
        "entity",
        "event_name",
        _pk().alias("pk"),
        _sk().alias("sk"),
        "fields",
        epoch_to_iso("dynamodb.ApproximateCreationDateTime").alias("cdc_timestamp"),
        F.col("dynamodb.SequenceNumber").alias("cdc_sequence_number"),
    )


def classify(changes: DataFrame) -> DataFrame:
    """Routed changes with a quarantine ``reason`` (null when the record may land) and ``age_seconds``.

    The reason is ``malformed`` for a missing or badly tagged image, else ``too_old``
    when the record arrived more than a day after the change.
    """
    parsed = _with_chosen_image(with_entity(changes)).withColumn("age_seconds", _age_seconds())
    reason = F.when(~image_is_wellformed("_image"), F.lit("malformed")).when(
        F.col("age_seconds") > MAX_AGE_SECONDS, F.lit("too_old")
    )
    return parsed.withColumn("reason", reason)


def cdc_dead_letter(changes: DataFrame) -> DataFrame:
    """Routed records that cannot be landed, one row per failing input row, with the first reason."""
    return classify(changes).filter(F.col("reason").isNotNull()).select(
        "event_id", "athlete_id", "arrived_at", "reason", "age_seconds"
    )


def landable(changes: DataFrame) -> DataFrame:
    """Decoded records that pass quarantine: what the bronze layer receives."""
    return decoded_columns(classify(changes).filter(F.col("reason").isNull()))


def sequence_order() -> list[Column]:
    """Store order of changes to one key: time text (nulls lowest), then the sequence number as a number."""
    return [
        F.col("cdc_timestamp").desc_nulls_last(),
        F.length("cdc_sequence_number").desc_nulls_last(),
        F.col("cdc_sequence_number").desc_nulls_last(),
    ]


def latest_change(decoded: DataFrame) -> DataFrame:
    """The last change of every ``(athlete_id, pk, sk)``, removals included (tombstones)."""
    w = Window.partitionBy("athlete_id", "pk", "sk").orderBy(*sequence_order())
    return decoded.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_state(decoded: DataFrame) -> DataFrame:
    """What the store holds now: last change per key across all entities, removed keys gone."""
    return (
        latest_change(decoded)
        .filter(F.col("event_name") != "REMOVE")
        .select("athlete_id", "entity", "pk", "sk", "fields", "cdc_timestamp")
    )


def item_versions(decoded: DataFrame) -> DataFrame:
    """Every version of every item with the time span in which it held; replayed records count once.

    Versions of a key are numbered in the order of its changes and go on after a removal, which
    ends the version before it.
    """
    key = ["athlete_id", "pk", "sk"]
    once = decoded.dropDuplicates([*key, "event_id"])
    in_order = Window.partitionBy(*key).orderBy(
        F.col("cdc_timestamp").asc_nulls_first(), F.length("cdc_sequence_number").asc_nulls_first(),
        F.col("cdc_sequence_number").asc_nulls_first(),
    )
    held = (F.col("event_name") != "REMOVE").cast("int")
    return once.select(
        "athlete_id", "entity", "pk", "sk", "event_name",
        F.sum(held).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        F.col("cdc_timestamp").alias("valid_from"), F.lead("cdc_timestamp").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"), "fields",
    ).filter(F.col("event_name") != "REMOVE").drop("event_name")


SNAPSHOT_COLUMNS = ["athlete_id", "entity", "pk", "sk", "event_name", "fields", "cdc_timestamp", "cdc_sequence_number"]


def snapshot(decoded: DataFrame) -> DataFrame:
    """A mergeable snapshot: the latest change per key with its ordering fields and removal markers."""
    return latest_change(decoded).select(*SNAPSHOT_COLUMNS)


def merge_snapshot(previous: DataFrame, batch_decoded: DataFrame) -> DataFrame:
    """Upsert a decoded batch into a snapshot; the result equals a snapshot of everything.

    Tombstones and ordering fields stay in the snapshot, so a late record older than
    the key's last change loses and a late insert cannot revive a removed key.
    """
    return snapshot(previous.select(*SNAPSHOT_COLUMNS).unionByName(batch_decoded.select(*SNAPSHOT_COLUMNS)))


def live(snap: DataFrame) -> DataFrame:
    """The current-state view of a snapshot: removed keys dropped."""
    return snap.filter(F.col("event_name") != "REMOVE").select(
        "athlete_id", "entity", "pk", "sk", "fields", "cdc_timestamp"
    )
