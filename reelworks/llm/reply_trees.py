"""Extract root-to-leaf paths from reply trees by pointer jumping, where each self-join doubles the distance covered."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)

from reelworks.llm.corpus import stored
from reelworks.operators.ranking import top_k


def _message_key(id_column: str = "message_id") -> Column:
    """Build a null-safe composite join key from the conversation id and message id."""
    return struct("conv_id", col(id_column).alias("message_id"))


def select_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return one row per ``message`` on each tree's top paths, with ``branch``, ``leaf_id``, ``score``, ``position``.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id`` and ``score``. A path's score is the
    mean over its scored messages. Paths are ranked by highest score, then length, then smallest leaf id.

    Each path is scored as a single row, and only the selected paths are expanded. A tree with n messages
    and depth d therefore needs log d joins of at most n rows, regardless of how many paths share a prefix.
    """
    edges = _links(messages)
    rooted_paths, jump_tables = _extend_paths_to_roots(edges)
    leaf_paths = rooted_paths.join(
        edges.select(col("above").alias("message")).distinct(), "message", "anti"
    ).select(
        "message",
        "message.conv_id",
        col("message.message_id").alias("leaf_id"),
        try_divide("score_sum", "scored").alias("score"),
        col("length").alias("position"),
    )
    order = [desc_nulls_last("score"), desc("position"), asc_nulls_last("leaf_id")]
    return _expand_leaf_paths(
        stored(
            top_k(leaf_paths, ["conv_id"], order, per_tree, "branch").drop("conv_id")
        ),
        jump_tables,
    )


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path by binary lifting, largest applicable jump first. Rows double at each level."""
    path_rows = leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        path_rows = path_rows.unionByName(
            leaves.where(col("position").between(2**level + 1, 2 ** (level + 1)))
        )
        stack_expr = f"stack(2, message, position, above, position - {2**level}) AS (message, position)"
        expanded = path_rows.join(jump_table, "message", "left").selectExpr(
            "branch", "leaf_id", "score", stack_expr
        )
        path_rows = expanded.where("position > 0")
    return path_rows.unionByName(leaves.where("position = 1"))


def _links(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and return each as a path of length 1, with its parent's key in ``above``."""
    score = F.max(nanvl(col("score").cast("double"), lit(None))).alias("score")
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.min("parent_id").alias("parent"), score
    )
    return stored(
        deduplicated.select(
            _message_key().alias("message"),
            when(isnotnull("parent"), _message_key("parent")).alias("above"),
            lit(1).cast("long").alias("length"),
            coalesce("score", lit(0.0)).alias("score_sum"),
            isnotnull("score").cast("long").alias("scored"),
        )
    )


def _extend_paths_to_roots(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Extend paths to their roots. Also return jump tables: table k maps ``message`` to its 2^k-th ancestor, ``above``."""
    sum_columns = ["length", "score_sum", "scored"]
    rooted_paths = []
    jump_tables = []
    previous_count = None
    while True:
        rooted_paths.append(paths.where(isnull("above")))
        pending = paths.where(isnotnull("above"))
        # Each iteration completes a tree's shallowest pending path, so no progress means that only cycles remain.
        if (pending_count := pending.count()) in (0, previous_count):
            return reduce(DataFrame.unionByName, rooted_paths), jump_tables
        previous_count = pending_count
        jump_tables.append(pending.select("message", "above"))
        all_paths = reduce(DataFrame.unionByName, rooted_paths, pending)
        ancestor_paths = all_paths.select(
            col("message").alias("above"), struct("above", *sum_columns).alias("upper")
        )
        totals = [
            (col(name) + coalesce(f"upper.{name}", lit(0))).alias(name)
            for name in sum_columns
        ]
        paths = stored(
            pending.join(ancestor_paths, "above", "left").select(
                "message", "upper.above", *totals
            )
        )
