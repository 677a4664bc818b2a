"""Retail warehouse questions: hierarchies, team roll-ups and change-log application.

Inputs: a category tree (id, parent id, name), an employee tree (employee_id, manager_id), orders
with a sales rep and a completed flag, a product table and a change log of I/U/D rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.hierarchy import closure, subtree, tree_totals
from tidelake.operators.merges import apply_cdc, cdc_audit

PRODUCT_COLUMNS = ["product_id", "product_name", "unit_price"]


def category_subtree(nodes: DataFrame, root: str = "All") -> DataFrame:
    """The root and all descendants, with depth and a ' > ' path of names."""
    return subtree(nodes, "node_id", "parent_id", "node_name", root).select(
        "path", "node_name", F.col("depth").cast("int"))


def employee_closure(employees: DataFrame) -> DataFrame:
    return closure(employees, "employee_id", "manager_id").select(
        F.col("ancestor_id").cast("bigint"), F.col("employee_id").cast("bigint"), F.col("levels").cast("int"))


def rep_revenue_rollup(employees: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed revenue of each employee and of everyone below them; 0 when none."""
    done = orders.where(F.col("completed")).select(F.col("sales_rep_id").alias("employee_id"), "revenue")
    out = tree_totals(employees, "employee_id", "manager_id", done, "employee_id", "revenue", "own_revenue", "team_revenue")
    return out.select("employee_id", F.col("own_revenue").cast("decimal(28,2)"),
                      F.col("team_revenue").cast("decimal(28,2)"))


def _order():
    return [F.col("change_ts").desc(), F.col("change_id").desc()]


def product_cdc_apply(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only each product's last change (latest change_ts, then change_id)."""
    return apply_cdc(target.select(*PRODUCT_COLUMNS), changes, ["product_id"], "operation", _order())


def product_cdc_audit(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Each product's effective action with old and new price."""
    audit = cdc_audit(target.select(*PRODUCT_COLUMNS), changes, ["product_id"], "operation", _order(), "unit_price")
    return audit.select("product_id", "operation", "action", F.col("old_unit_price").alias("old_price"),
                        F.col("new_unit_price").alias("new_price"))
