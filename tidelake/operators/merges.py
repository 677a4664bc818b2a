"""Merges, change capture and row updates as DataFrame transforms.

Each function computes a table's next state (or a report about it) and writes nothing; callers
write the result to a new folder, since Spark will not overwrite a table it is reading. NULL keys
never match. Where a batch may hold several rows per key, an explicit order picks one.

Most merges are one shuffle: target and source rows are tagged, unioned and ranked per key, so a
single window (or a full outer join) decides every key's outcome at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.windows import latest_per_key


def _key_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matches are replaced whole by the source row; new keys are inserted."""
    src = source.select(*target.columns)
    return target.join(src.select(*keys), list(keys), "left_anti").unionByName(src)


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key is not in the target; existing rows never change."""
    src = source.where(_key_not_null(keys)).select(*target.columns)
    return target.unionByName(src.join(target.select(*keys), list(keys), "left_anti"))


def newest_per_key(rows: DataFrame, keys: Sequence[str], version: str, batch: str | None = None,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Fold a backlog of batches with "strictly newer wins" into one row per key.

    Applying batches in ascending ``batch`` order, taking each batch's newest row per key and
    replacing a stored row only when strictly newer, leaves the row with the greatest version,
    taken from the earliest batch holding that version. That rule is associative, so the whole
    backlog is folded in one shuffle instead of one job per batch. NULL versions lose; rows that
    tie take the greatest ``tiebreak`` values, NULL lowest.
    """
    order = [F.col(version).desc_nulls_last()]
    if batch is not None:
        order.append(F.col(batch).asc())
    order += [F.col(c).desc_nulls_last() for c in tiebreak]
    return latest_per_key(rows.where(_key_not_null(keys)), keys, order)


def upsert_newer(target: DataFrame, newest: DataFrame, key: str, version: str | None = None) -> DataFrame:
    """Merge one row per key into a table: a stored row gives way only to a strictly later version.

    Equal, older and NULL versions change nothing, and without ``version`` no stored row changes.
    Unseen keys are inserted. One join decides every key, so a target that is stored in buckets of
    its key is read where it lies and only the new rows are shuffled.
    """
    old = target.select(F.col(key).alias("_old"), F.struct(*target.columns).alias("_old_row"))
    new = newest.select(F.col(key).alias("_new"), F.struct(*target.columns).alias("_new_row"))
    wins = F.col("_old_row").isNull()
    if version is not None:
        before, after = F.col(f"_old_row.{version}"), F.col(f"_new_row.{version}")
        wins = wins | F.coalesce(after > before, after.isNotNull() & before.isNull())
    joined = old.join(new, F.col("_old") == F.col("_new"), "full_outer")
    return joined.select(F.when(wins, F.col("_new_row")).otherwise(F.col("_old_row")).alias("_row")).select("_row.*")


def upsert_changed(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   tracked: Mapping[str, Column], carry: Sequence[str] = (),
                   action_col: str = "action") -> DataFrame:
    """Update tracked columns of a match only when one differs; insert new keys whole.

    ``tracked`` maps each tracked column to the neutral value NULL is compared as (for example
    '' for text, 0 for amounts). ``carry`` columns also come from the source on an update.
    Adds ``action``: 'updated', 'inserted' or 'unchanged'.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = source.where(_key_not_null(keys)).select(*[F.col(c).alias(f"s_{c}") for c in cols])
    cond = None
    for k in keys:
        term = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = term if cond is None else cond & term
    joined = t.join(s, cond, "full_outer")
    matched = F.col(f"t_{keys[0]}").isNotNull() & F.col(f"s_{keys[0]}").isNotNull()
    differs = F.lit(False)
    for c, neutral in tracked.items():
        differs = differs | (F.coalesce(F.col(f"t_{c}"), neutral) != F.coalesce(F.col(f"s_{c}"), neutral))
    action = (F.when(F.col(f"t_{keys[0]}").isNull(), F.lit("inserted"))
              .when(matched & differs, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    take_source = set(tracked) | set(carry)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}")).alias(c))
        elif c in take_source:
            out.append(F.when(action.isin("inserted", "updated"), F.col(f"s_{c}"))
                       .otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(action == "inserted", F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    out.append(action.alias(action_col))
    # Keys only in the target keep their row; the action for them is 'unchanged'.
    return joined.select(*out)


def classify_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], op: str,
                     order: Sequence[Column | str]) -> DataFrame:
    """Last change per key, joined to the target: the basis of ``apply_cdc`` and ``cdc_audit``.

    Returns change columns prefixed ``c_``, target columns prefixed ``t_``, plus ``_exists``
    and ``action``: updated (U on a match), deleted (D on a match), inserted (I on a non-match),
    ignored otherwise.
    """
    last = latest_per_key(changes.where(_key_not_null(keys)), keys, order)
    c = last.select(*[F.col(x).alias(f"c_{x}") for x in last.columns])
    t = target.select(*[F.col(x).alias(f"t_{x}") for x in target.columns]).withColumn("_exists", F.lit(True))
    cond = None
    for k in keys:
        term = F.col(f"c_{k}") == F.col(f"t_{k}")
        cond = term if cond is None else cond & term
    joined = c.join(t, cond, "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    o = F.col(f"c_{op}")
    action = (F.when((o == "U") & exists, "updated")
              .when((o == "D") & exists, "deleted")
              .when((o == "I") & ~exists, "inserted")
              .otherwise("ignored"))
    return joined.withColumn("action", action)


def apply_cdc(target: DataFrame, changes: DataFrame, keys: Sequence[str], op: str,
              order: Sequence[Column | str], columns: Mapping[str, str] | None = None) -> DataFrame:
    """Apply a change log using only the last change per key.

    U updates and D deletes a match; I inserts a non-match; the other three combinations do
    nothing. ``columns`` maps target columns to change-log columns (default: same names).
    """
    cols = target.columns
    mapping = dict(columns or {c: c for c in cols})
    effective = classify_changes(target, changes, keys, op, order).where(F.col("action") != "ignored")
    touched = effective.select(*[F.col(f"c_{k}").alias(k) for k in keys])
    kept = target.join(touched, list(keys), "left_anti")
    written = effective.where(F.col("action").isin("updated", "inserted")).select(
        *[F.col(f"c_{mapping[c]}").alias(c) for c in cols])
    return kept.unionByName(written)


def cdc_audit(target: DataFrame, changes: DataFrame, keys: Sequence[str], op: str,
              order: Sequence[Column | str], value: str, new_value: str | None = None) -> DataFrame:
    """One row per key with a last change: operation, action, old and new value of ``value``."""
    nv = new_value or value
    classified = classify_changes(target, changes, keys, op, order)
    return classified.select(
        *[F.col(f"c_{k}").alias(k) for k in keys],
        F.col(f"c_{op}").alias("operation"),
        F.col("action"),
        F.col(f"t_{value}").alias(f"old_{value}"),
        F.when(F.col(f"c_{op}") == "D", F.lit(None)).otherwise(F.col(f"c_{nv}")).alias(f"new_{value}"),
    )


def merge_report(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 tracked: Sequence[str]) -> DataFrame:
    """One row: rows before and after an upsert, inserted, matched and changed (NULL-safe) keys."""
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in tracked]).withColumn("_s", F.lit(1))
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in tracked]).withColumn("_t", F.lit(1))
    joined = t.join(s, list(keys), "full_outer")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()
    return joined.agg(
        F.count_if(in_t).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(in_s & ~in_t).alias("inserted"),
        F.count_if(in_s & in_t).alias("matched"),
        F.count_if(in_s & in_t & differs).alias("changed"),
    )


def update_where(df: DataFrame, condition: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set columns where the condition is TRUE (NULL leaves the row as it is)."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                       for c in df.columns])


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is TRUE; NULL keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def backfill_column(target: DataFrame, lookup: DataFrame, on: Sequence[str], col: str,
                    dtype: str = "string") -> DataFrame:
    """Add ``col`` if missing and fill it from a lookup; unmatched rows keep their value."""
    if col not in target.columns:
        target = target.withColumn(col, F.lit(None).cast(dtype))
    lk = lookup.select(*on, F.col(col).alias("_new")).withColumn("_hit", F.lit(True))
    joined = target.join(lk, list(on), "left")
    return joined.withColumn(col, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(col))) \
        .drop("_new", "_hit").select(*target.columns)
