"""Reporting hierarchies (``employee -> reports_to``) as iterative joins.

Both operators walk parent links with one join per round and stop when a
round changes nothing, so the number of rounds follows the depth of the
hierarchy, not the number of employees.  Lineage is cut with
``checkpoint()`` every round so that the plan stays small and a lost
executor recomputes at most one round.  Each round joins the moving
frontier on its current ancestor; a manager reached by a third of the rows
is a skewed join key, which adaptive execution splits (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

def _parents(employee: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, parent) with parent NULL when it is NULL or names no employee."""
    ids = employee.select(F.col(id_col).alias("_pid")).distinct()
    links = employee.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = links.join(ids, links.parent == ids._pid, "left")
    return known.select("id", F.when(F.col("_pid").isNotNull(), F.col("parent")).alias("parent"))


def management_chain(employee: DataFrame, id_col: str = "employee_id",
                     parent_col: str = "reports_to") -> DataFrame:
    """Top of each employee's reporting chain and the number of steps to it.

    Pointer doubling: every row holds an ancestor and the steps to it; each
    round replaces the ancestor by the ancestor's ancestor, doubling the
    reach, so a chain of depth d needs about log2(d) rounds.  A row whose
    ancestor has no parent is finished.  When a round finishes no row, the
    remaining rows lead into a cycle and get NULL depth and top.
    Returns ``(employee_id, depth, top_manager_id)``.
    """
    parents = _parents(employee, id_col, parent_col)
    # state: id, anc (current ancestor), steps, done (anc has no parent)
    state = parents.select(
        "id",
        F.coalesce("parent", "id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("steps"),
        F.col("parent").isNull().alias("done"))
    state = cut_lineage(state)
    pending = state.where(~F.col("done")).count()
    while pending:
        step = state.select(F.col("id").alias("a_id"), F.col("anc").alias("a_anc"),
                            F.col("steps").alias("a_steps"), F.col("done").alias("a_done"))
        moving = state.where(~F.col("done")).join(step, F.col("anc") == F.col("a_id"), "inner")
        moved = moving.select("id", F.col("a_anc").alias("anc"),
                              (F.col("steps") + F.col("a_steps")).alias("steps"),
                              F.col("a_done").alias("done"))
        state = state.where(F.col("done")).unionByName(moved)
        state = cut_lineage(state)
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        F.col("id").alias("employee_id"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("anc")).alias("top_manager_id"))


def ancestor_pairs(employee: DataFrame, id_col: str = "employee_id",
                   parent_col: str = "reports_to") -> DataFrame:
    """Every (member, leader) pair where ``leader`` is reached from ``member`` by
    following parent links zero or more times, each pair once.

    Each round joins the leaders found so far with the links that span as many
    steps, so the reach doubles and a chain of any depth d takes about log2(d)
    rounds.  It ends when a round finds no new pair, also in a cycle.  The
    result holds about n x depth rows, the size of the answer itself.
    """
    parents = _parents(employee, id_col, parent_col)
    pairs = cut_lineage(parents.select(F.col("id").alias("member"), F.col("id").alias("leader")).distinct())
    jumps = parents.where(F.col("parent").isNotNull()).select("id", F.col("parent").alias("over"))
    known = pairs.count()
    while True:
        further = pairs.join(jumps, F.col("leader") == F.col("id")).select("member", F.col("over").alias("leader"))
        pairs = cut_lineage(pairs.unionByName(further).distinct())
        found = pairs.count()
        if found == known:
            return pairs
        known = found
        onward = jumps.select(F.col("id").alias("over"), F.col("over").alias("next"))
        jumps = cut_lineage(jumps.join(onward, "over").select("id", F.col("next").alias("over")))
