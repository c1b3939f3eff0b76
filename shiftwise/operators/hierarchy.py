"""The manager hierarchy: chain depth, transitive headcount and cycles.

The hierarchy is a graph with one outgoing edge per employee (to the
manager).  ``chain_ends`` follows every chain to its top with one row per
employee; ``ancestor_pairs`` expands it by path doubling with joins:
each round extends the known ``(employee, ancestor, distance)`` pairs by a
jump of ``m`` manager steps and doubles ``m``, and an anti-join against the
pairs already found keeps each pair once, so a cycle stops the expansion
instead of looping.  Rounds grow with the logarithm of the longest chain;
the output holds one row per employee and ancestor, that is employees
times chain depth, never all pairs of a group.

Every round cuts the lineage with a reliable ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes one round, not
the whole expansion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.session import checkpoint_root


def manager_edges(employees_now: DataFrame, include_self: bool = False) -> DataFrame:
    """Edges (child, parent): the manager is non-null and a current employee; self-edges optional."""
    ids = employees_now.select(F.col("employee_id").alias("parent")).distinct()
    edges = (employees_now.where(F.col("manager_id").isNotNull())
             .select(F.col("employee_id").alias("child"), F.col("manager_id").alias("parent"))
             .join(ids, "parent", "left_semi"))
    if not include_self:
        edges = edges.where(F.col("child") != F.col("parent"))
    return edges.select("child", "parent")


def ancestor_pairs(edges: DataFrame) -> DataFrame:
    """Every (employee, ancestor, distance) reachable by following edges, each pair once at its first distance.

    Path doubling: ``jumps`` maps each employee to its ancestor exactly
    ``m`` steps up (one row per employee, since every employee has one
    manager).  Joining the pairs found so far (distances 1..m) with the
    jumps yields every ancestor at distances m+1..2m; an anti-join keeps the
    pairs not seen before, and squaring the jumps doubles ``m``.  When a
    round finds nothing new, no further ancestor exists (a chain ended or
    came back round a cycle), so rounds are about log2 of the longest chain.
    Each round's pieces are checkpointed; the pairs found so far are the
    union of those pieces, so every round's plan stays flat.
    """
    checkpoint_root(edges.sparkSession)
    jumps = edges.select("child", "parent").checkpoint()
    step = 1
    pairs = jumps.select(F.col("child").alias("employee_id"), F.col("parent").alias("ancestor_id"),
                         F.lit(1).alias("distance"))
    pieces = [pairs]
    while True:
        found = reduce(DataFrame.unionByName, pieces)
        extended = (found.join(jumps, found["ancestor_id"] == jumps["child"], "inner")
                    .select("employee_id", F.col("parent").alias("ancestor_id"),
                            (F.col("distance") + F.lit(step)).alias("distance")))
        fresh = (extended.join(found.select("employee_id", "ancestor_id"), ["employee_id", "ancestor_id"], "left_anti")
                 .groupBy("employee_id", "ancestor_id").agg(F.min("distance").alias("distance"))
                 .checkpoint())
        if fresh.isEmpty():
            break
        pieces.append(fresh)
        upper = jumps.select(F.col("child").alias("mid"), F.col("parent").alias("top"))
        jumps = (jumps.join(upper, jumps["parent"] == upper["mid"], "inner")
                 .select("child", F.col("top").alias("parent")).checkpoint())
        step *= 2
    return reduce(DataFrame.unionByName, pieces)


def chain_ends(employees_now: DataFrame, edges: DataFrame) -> DataFrame:
    """How far each employee is from the top of their chain: (employee_id, at, steps, done).

    Every employee points ``steps`` managers up.  Each round a pointer takes over
    the pointer of whom it points at, which doubles the steps, until it
    reaches someone without a manager.  A chain has employees at every distance from its top, so
    a round in which nobody arrives leaves only those whose chain runs into a cycle (not ``done``).
    """
    checkpoint_root(edges.sparkSession)
    everyone = employees_now.select("employee_id").distinct()
    now = (everyone.join(edges.withColumnRenamed("child", "employee_id"), "employee_id", "left")
           .select("employee_id", F.coalesce("parent", "employee_id").alias("at"),
                   F.col("parent").isNotNull().cast("int").alias("steps"), F.col("parent").isNull().alias("done")).checkpoint())
    left = now.where(~F.col("done")).count()
    while left:
        ahead = now.select(F.col("employee_id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"),
                           F.col("done").alias("arrived"))
        moved = (now.where(~F.col("done")).join(ahead, "at")
                 .select("employee_id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"),
                         F.col("arrived").alias("done")))
        now = now.where("done").unionByName(moved).checkpoint()
        before, left = left, now.where(~F.col("done")).count()
        if left == before:
            break
    return now


def reporting_chain_depth(employees_now: DataFrame) -> DataFrame:
    """Depth and top manager of every current employee, or ``in_cycle`` when the chain never ends."""
    ends = chain_ends(employees_now, manager_edges(employees_now))
    return ends.select("employee_id", F.when(F.col("done"), F.col("steps")).alias("depth"),
                       F.when(F.col("done"), F.col("at")).alias("top_manager_id"), (~F.col("done")).alias("in_cycle")
                       ).orderBy("employee_id")


def org_unit_headcount(employees_now: DataFrame) -> DataFrame:
    """Direct reports, distinct transitive reports and active transitive reports per manager."""
    edges = manager_edges(employees_now)
    direct = edges.groupBy(F.col("parent").alias("manager_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    active = employees_now.select("employee_id", "is_active")
    under = (ancestor_pairs(edges).where(F.col("employee_id") != F.col("ancestor_id"))
             .join(active, "employee_id", "left")
             .groupBy(F.col("ancestor_id").alias("manager_id")).agg(
                 F.count(F.lit(1)).alias("total_reports"),
                 F.count_if(F.col("is_active")).alias("active_total_reports")))
    return (direct.join(under, "manager_id", "left")
            .select("manager_id", "direct_reports",
                    F.coalesce("total_reports", F.lit(0)).alias("total_reports"),
                    F.coalesce("active_total_reports", F.lit(0)).alias("active_total_reports"))
            .orderBy("manager_id"))


def manager_cycle_detection(employees_now: DataFrame) -> DataFrame:
    """Employees on a directed cycle of manager references (self-references included).

    An employee is on a cycle exactly when it is its own ancestor, and then
    its ancestors are the members of that cycle.
    """
    edges = manager_edges(employees_now, include_self=True)
    endless = chain_ends(employees_now, edges).where(~F.col("done")).select(F.col("employee_id").alias("child"))
    pairs = ancestor_pairs(edges.join(endless, "child", "left_semi"))
    on_cycle = pairs.where(F.col("employee_id") == F.col("ancestor_id")).select("employee_id")
    return (pairs.join(on_cycle, "employee_id", "left_semi").groupBy("employee_id").agg(
        F.min("ancestor_id").alias("cycle_id"), F.count(F.lit(1)).cast("int").alias("cycle_length"))
        .orderBy("cycle_id", "employee_id"))
