"""Type-2 slowly changing dimensions: keep row history with validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scd2_init(dim: DataFrame, effective_from: str | None = None, start_col: str | None = None) -> DataFrame:
    """Make unversioned rows current from a fixed instant (or a start column), with no end."""
    start = F.col(start_col).cast("timestamp_ntz") if start_col else F.lit(effective_from).cast("timestamp_ntz")
    return dim.withColumns({"effective_from": start,
                            "effective_to": F.lit(None).cast("timestamp_ntz"),
                            "is_current": F.lit(True)})


def scd2_apply(history: DataFrame, updates: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               load_ts: str, insert_new: bool = False) -> DataFrame:
    """Close and reopen current rows whose tracked columns differ (NULL-safe) from the update.

    Changes to other columns alone are ignored; update keys without history are ignored unless
    ``insert_new``. An update batch must hold one row per key (two rows for one key would open two
    current rows), so duplicate identical rows are dropped and conflicting ones raise an error.
    """
    attrs = [c for c in history.columns if c not in ("effective_from", "effective_to", "is_current")]
    upd = updates.select(*[c for c in attrs if c in updates.columns]).dropDuplicates()
    clash = upd.groupBy(*keys).count().where("count > 1")
    if not clash.isEmpty():
        raise ValueError("update batch holds conflicting rows for one key")
    ts = F.lit(load_ts).cast("timestamp_ntz")
    current = history.where(F.col("is_current"))
    past = history.where(~F.col("is_current"))
    u = upd.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in upd.columns if c not in keys],
                   F.lit(True).alias("_has_update"))
    joined = current.join(u, list(keys), "left")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_u_{c}"))
    changed = F.coalesce(F.col("_has_update") & differs, F.lit(False))
    marked = joined.withColumn("_changed", changed)
    kept_or_closed = marked.select(
        *attrs, "effective_from",
        F.when(F.col("_changed"), ts).otherwise(F.col("effective_to")).alias("effective_to"),
        (~F.col("_changed")).alias("is_current"))
    opened = marked.where("_changed").select(
        *keys, *[F.col(f"_u_{c}").alias(c) if f"_u_{c}" in marked.columns else F.lit(None).alias(c)
                 for c in attrs if c not in keys],
        ts.alias("effective_from"), F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        F.lit(True).alias("is_current"))
    out = past.unionByName(kept_or_closed).unionByName(opened.select(*history.columns))
    if insert_new:
        new = upd.join(history.select(*keys).distinct(), list(keys), "left_anti")
        out = out.unionByName(scd2_init(new, load_ts).select(*history.columns), allowMissingColumns=True)
    return out
