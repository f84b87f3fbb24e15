"""Depth-first ordering of reply trees, for conversations of any length and shape.

A short conversation is collected into one row, where its messages are sorted by their paths from
the root. A long conversation is never collected. Instead, an Euler tour enters and exits each
message once, with each step pointing to its predecessor. Pointer jumping then counts all preceding
steps in a logarithmic number of joins. No two steps share a predecessor, so the joins have no hot
keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    isnotnull,
    lag,
    lit,
    lpad,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from docketry.operators.ordering import number_rows
from docketry.operators.workspace import Workspace

# Maximum number of messages collected into a single row.
MAX_COLLECTED_MESSAGES = 512


def order_short_conversations(
    messages: DataFrame, max_messages: int = MAX_COLLECTED_MESSAGES
) -> DataFrame:
    """Add `linked`, `position` and `depth` to `messages` (`conv_id`, `id`, `parent`, ...).

    A message without a parent is not `linked`, and is treated as a reply to the previous id in its
    conversation. A message's path is the indices of its ancestors followed by its own. Each
    conversation must have at most `max_messages` messages.
    """
    num_digits = len(str(max_messages))
    previous_id = lag("id").over(Window.partitionBy("conv_id").orderBy("id"))
    nodes = _fill_missing_parents(messages.withColumn("previous", previous_id))

    def append_path(paths: Column, node: Column) -> Column:
        parent_index = array_position("ids", node["parent"]).cast("int") - 1
        padded_index = lpad(size(paths).cast("string"), num_digits, "0")
        return array_append(
            paths, concat_ws("", get(paths, parent_index), padded_index)
        )

    node = struct("id", *nodes.drop("conv_id", "id").columns)
    tree = sort_array(collect_list(node))
    trees = nodes.groupBy("conv_id").agg(tree.alias("tree"), tree["id"].alias("ids"))
    paths = aggregate("tree", array().cast("array<string>"), append_path)
    traversal = posexplode(sort_array(arrays_zip("path", "tree"))).alias(
        "position", "visit"
    )
    visits = trees.withColumn("path", paths).select("conv_id", traversal)
    return visits.selectExpr(
        "conv_id",
        "visit.tree.*",
        "bigint(position) AS position",
        f"length(visit.path) DIV {num_digits} - 1 AS depth",
    )


def order_long_conversations(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute the same result as `order_short_conversations` for conversations of any length.

    `messages` is scanned multiple times. The result is valid only while `workspace` is open.
    """
    nodes = workspace.table(
        _fill_missing_parents(with_previous_id(messages, "conv_id"))
    )
    return nodes.join(order_depth_first(nodes, workspace), "id")


def with_previous_id(df: DataFrame, group_col: str) -> DataFrame:
    """Add `previous`, the preceding `id` within `group_col` or null. Ids must be unique."""
    numbered = number_rows(df, [group_col, "id"], "number")
    lagged = numbered.selectExpr(
        "number + 1 AS number", f"{group_col} AS its_group", "id AS previous"
    )
    previous_id = when(col(group_col).eqNullSafe(col("its_group")), col("previous"))
    return numbered.join(lagged, "number", "left").select(
        *df.columns, previous_id.alias("previous")
    )


def order_depth_first(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the depth-first order (`id`, `position`, `depth`) of `nodes` (`id`, `parent`).

    Position and depth are zero-based within each tree. Roots have a null parent, and siblings are
    ordered by id. `nodes` is scanned multiple times. The result is valid only while `workspace` is
    open.
    """
    resolved = []
    steps = reachable = workspace.table(_euler_tour_steps(nodes))
    while True:
        resolved.append(steps.where("before IS NULL"))
        pending = steps.where("before IS NOT NULL")
        if pending.isEmpty():
            break
        predecessors = reachable.toDF(
            "before", "further", "entered_earlier", "depth_earlier"
        )
        jumps = workspace.table(pending.join(predecessors, "before"))
        steps = jumps.selectExpr(
            "step",
            "further AS before",
            "entered + entered_earlier AS entered",
            "depth + depth_earlier AS depth",
        )
        # A resolved step that no jump reached is also unreachable by longer jumps, so shorter
        # conversations are pruned while longer ones keep iterating.
        reachable = steps.union(
            jumps.where("further IS NULL").select(predecessors.columns)
        )
    entry_steps = reduce(DataFrame.union, resolved).where("step.enters")
    return entry_steps.selectExpr(
        "step.id", "entered - 1 AS position", "depth - 1 AS depth"
    )


def _fill_missing_parents(messages: DataFrame) -> DataFrame:
    parent_cols = {
        "parent": coalesce("parent", "previous"),
        "linked": isnotnull("parent"),
    }
    return messages.withColumns(parent_cols).drop("previous")


def _euler_tour_steps(nodes: DataFrame) -> DataFrame:
    """Return each tour `step`, its predecessor (`before`) and its `entered` and `depth` deltas."""

    def make_step(id_col: str, is_entry: bool) -> Column:
        step = struct(col(id_col).alias("id"), lit(is_entry).alias("enters"))
        return when(col(id_col).isNotNull(), step)

    sibling_exit = when(col("parent").isNotNull(), make_step("previous", False))
    entry_steps = with_previous_id(nodes.select("id", "parent"), "parent").select(
        make_step("id", True).alias("step"),
        coalesce(sibling_exit, make_step("parent", True)).alias("before"),
        lit(1).cast("long").alias("entered"),
        lit(1).cast("long").alias("depth"),
    )
    last_replies = nodes.groupBy("parent").agg(F.max("id")).toDF("id", "last_reply")
    exit_steps = nodes.join(last_replies, "id", "left").select(
        make_step("id", False),
        coalesce(make_step("last_reply", False), make_step("id", True)),
        lit(0),
        lit(-1),
    )
    return entry_steps.union(exit_steps)
