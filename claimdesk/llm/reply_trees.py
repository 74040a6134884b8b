"""Select the best root-to-leaf paths in reply trees by binary lifting, using only native Spark expressions.

Each self-join doubles the distance to a message's known ancestor, so a depth of ``d`` takes about
``log2(d)`` joins. These joins carry only IDs and running scores. Once the leaves are ranked, the same
jump tables reconstruct the selected paths, and message text is joined back for those paths only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)

from claimdesk.llm.tables import top_n_per_group, materialise
from claimdesk.operators.joins import lookup


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert a ``conv_id, turn, role, text`` log into messages whose parent is the previous message.

    Null turns sort last. Rows with the same turn are all kept, ordered by role and text.
    """
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    messages = turns.select(
        "conv_id", position.alias("message_id"), "role", "text", lit(0.0).alias("score")
    )
    return messages.withColumn(
        "parent_id", when(col("message_id") > 1, col("message_id") - 1)
    )


def select_best_branches(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return ``conv_id, branch, branch_score, place, message_id, role, text`` for each tree's top-scoring paths.

    ``messages`` has columns ``conv_id, message_id, parent_id, role, text, score``. A path's score is
    its mean message score, treating null and NaN as 0, and ties are broken by the lowest leaf ID.
    ``branch`` and ``place`` are 0-based. A message with a null or missing parent is a root, and messages
    that cannot reach a root because of a cycle are excluded. Rows are deduplicated on
    ``conv_id, message_id``, keeping the first in sort order. Rows with a null ``conv_id`` form one tree.
    """
    content = struct(
        "parent_id",
        "role",
        "text",
        nanvl(col("score").cast("double"), lit(0.0)).alias("score"),
    )
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.min(content).alias("content")
    )
    # Null struct fields compare as equal, so these join keys do not need null-safe joins.
    nodes = materialise(
        deduplicated.select(struct("conv_id", "message_id").alias("node"), "content.*")
    )
    jump_tables = _build_binary_lifting_tables(nodes)

    rooted_nodes = jump_tables[-1].filter(col("up").isNull())
    leaves = rooted_nodes.join(
        jump_tables[0].select(col("up").alias("node")).distinct(), "node", "anti"
    )
    scored_leaves = leaves.withColumn("branch_score", col("total") / col("depth"))
    paths = top_n_per_group(
        scored_leaves, "node.conv_id", "branch_score", max_branches, "node.message_id"
    ).select(
        (col("rank") - 1).alias("branch"),
        "branch_score",
        "node",
        (col("depth") - 1).alias("place"),
    )
    for level in reversed(range(len(jump_tables) - 1)):
        ancestor = struct(
            col("up").alias("node"), (col("place") - 2**level).alias("place")
        )
        paths = (
            paths.join(
                jump_tables[level].filter(col("up").isNotNull()).select("node", "up"),
                "node",
                "left",
            )
            .select(
                "branch",
                "branch_score",
                inline(array(struct("node", "place"), ancestor)),
            )
            .filter(col("place") >= 0)
        )
    return paths.join(nodes, "node", "left").select(
        "node.conv_id",
        "branch",
        "branch_score",
        "place",
        "node.message_id",
        "role",
        "text",
    )


def _build_binary_lifting_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table ``k`` maps each ``node`` to its ``2**k``-th ancestor ``up`` (null if none).

    ``depth`` and ``total`` are the message count and score sum from the node up to, but excluding,
    that ancestor.
    """
    parent_id = col("parent_id").cast(
        nodes.schema["node"].dataType["message_id"].dataType
    )
    parent_table = nodes.select(
        "node",
        when(
            parent_id.isNotNull(), col("node").withField("message_id", parent_id)
        ).alias("up"),
        lit(1).cast("long").alias("depth"),
        coalesce("score", lit(0.0)).alias("total"),
    )
    jump_tables = [materialise(parent_table)]
    previous_count = None
    while True:
        current_table = jump_tables[-1]
        unresolved = current_table.filter(col("up").isNotNull())
        # Each join resolves at least one node if any can still reach a root. Otherwise the rest lead into cycles.
        if (unresolved_count := unresolved.count()) in (0, previous_count):
            return jump_tables
        ancestors = current_table.toDF("up", "further", "depth_above", "total_above")
        lifted = lookup(
            unresolved, ancestors, "up", spread_by="node", measure=False
        ).select(
            "node",
            "further",
            col("depth") + coalesce("depth_above", lit(0)),
            col("total") + coalesce("total_above", lit(0)),
        )
        jump_tables.append(
            materialise(current_table.filter(col("up").isNull()).union(lifted))
        )
        previous_count = unresolved_count
