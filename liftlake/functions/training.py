"""Column helpers for training arithmetic: e1RM, 2.5 kg snapping and rep targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Set types that count as effective (non-warm-up) work.
EFFECTIVE_TYPES = ["working", "backoff"]
# Set types of warm-up sets.
WARMUP_TYPES = ["warmup_50", "warmup_75"]
# Plate increment in kilograms that suggested loads snap to.
SNAP_KG = 2.5


def estimated_1rm(weight_kg: Column, reps: Column) -> Column:
    """Epley e1RM, ``weight × (1 + reps/30)`` to 0.01 kg, as 28-digit decimal arithmetic gives it.

    Worked in integer milligrams ``c``, so weights keep six decimals: ``c × (30 + reps) =
    300000q + m`` with ``q`` in hundredths.  Away from a tie (``m ≠ 150000``) this is plain rounding.  At a tie the rounding of ``reps/30``
    to 28 significant digits tips the product: when ``reps`` is not a multiple of
    3 and twice the weight in hundredths exceeds ``3·10^(digits(q) − 1)`` it rounds up for ``reps ≡ 2 (mod 3)`` and
    down otherwise; other ties go to even.  Zero when either input is null or ≤ 0.
    """
    c = F.bround(weight_kg * F.lit(1_000_000), 0).cast("long")
    r = reps.cast("long")
    n = c * (F.lit(30) + r)
    q = F.floor(n / F.lit(300_000)).cast("long")
    m = n - q * F.lit(300_000)
    digits = F.length(q.cast("string"))
    scale = F.pow(F.lit(10.0), digits - F.lit(1))
    tipped = ((r % F.lit(3)) != 0) & ((c * F.lit(2)).cast("double") > F.lit(30_000.0) * scale)
    tie = (
        F.when(tipped, F.when((r % F.lit(3)) == 2, q + 1).otherwise(q))
        .otherwise(F.when((q % F.lit(2)) == 0, q).otherwise(q + 1))
    )
    hundredths = F.when(m < 150_000, q).when(m > 150_000, q + 1).otherwise(tie)
    valid = weight_kg.isNotNull() & reps.isNotNull() & (weight_kg > 0) & (reps > 0)
    return F.when(valid, hundredths.cast("double") / F.lit(100.0)).otherwise(F.lit(0.0))


def snap(weight_kg: Column) -> Column:
    """Snap to the 2.5 kg grid, half to even, in exact decimal arithmetic (31.25 → 30)."""
    exact = weight_kg.cast("decimal(20,6)")
    steps = F.bround(exact / F.lit(SNAP_KG).cast("decimal(20,6)"), 0)
    return (steps * F.lit(SNAP_KG).cast("decimal(20,6)")).cast("double")


def scaled(weight_kg: Column, fraction: float) -> Column:
    """``fraction × weight`` in exact decimal arithmetic (input of :func:`snap`)."""
    return weight_kg.cast("decimal(20,6)") * F.lit(str(fraction)).cast("decimal(20,6)")


def rep_target(target_reps: Column) -> Column:
    """Upper end of a rep range: the text after the last '-', trimmed, as an integer, else null."""
    return F.trim(F.substring_index(target_reps, "-", -1)).try_cast("int")


def is_effective(set_type: Column) -> Column:
    """True for working and back-off sets."""
    return set_type.isin(EFFECTIVE_TYPES)
