"""Connected components of rows that are transitively linked by shared keys.

Each iteration contracts the edges within every partition, then repoints each node to its
grandparent (pointer jumping). These are the small-star and large-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), so the iteration count is logarithmic in the
length of the longest chain. Edges always point from a higher node ID to a lower one and are
partitioned by the higher ID. A node has at most one parent per partition, so the root of a very
large component does not cause skew. The partition count scales with the edge count, and each task
buffers a bounded number of edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from claimdesk.operators.combine import count_by_source
from claimdesk.operators.joins import lookup
from claimdesk.sinks.scratch import delete_checkpoints, checkpoint_to_scratch

# Session config for the number of edges contracted per task. One million edges use about 100 MB.
EDGES_PER_TASK_CONF = "spark.claimdesk.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 1_000_000


def shared_key_edges(node_keys_df: DataFrame) -> DataFrame:
    """Build ``(node, parent)`` edges from each node to the lowest node with the same key.

    ``node_keys_df`` has an integer ``node`` and a ``key``. A key shared by n nodes yields n - 1 edges.
    """
    node_bounds_df = node_keys_df.groupBy("key").agg(
        F.min("node").alias("parent"), F.max("node").alias("highest")
    )
    shared_keys_df = node_bounds_df.filter(col("parent") < col("highest")).drop(
        "highest"
    )
    joined_df = lookup(node_keys_df, shared_keys_df, "key", "inner", spread_by="node")
    return joined_df.filter(col("node") > col("parent")).select("node", "parent")


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the lowest node in its component."""
    edges_per_task = int(
        edges_df.sparkSession.conf.get(EDGES_PER_TASK_CONF, str(DEFAULT_EDGES_PER_TASK))
    )
    edges_df = checkpoint_to_scratch(edges_df)
    while True:
        num_tasks = math.ceil(edges_df.count() / edges_per_task)
        # Linked rows tend to be entered at about the same time, so range partitioning keeps most edges local.
        partitioned_df = (
            edges_df.repartitionByRange(num_tasks, "node")
            if num_tasks > 1
            else edges_df.coalesce(1)
        )
        stars_df = checkpoint_to_scratch(
            partitioned_df.mapInArrow(
                make_contraction_task(2 * edges_per_task), "node long, parent long"
            )
        )
        delete_checkpoints(edges_df)
        if num_tasks <= 1 or _is_star_forest(stars_df):
            return stars_df.withColumnRenamed("parent", "root")
        grandparents_df = checkpoint_to_scratch(
            stars_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined_df = lookup(
            stars_df, grandparents_df, "parent", spread_by="node", measure=False
        )
        edges_df = checkpoint_to_scratch(
            joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))
        )
        delete_checkpoints(stars_df, grandparents_df)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    degrees_df = count_by_source(
        ["node"],
        parents=edges_df,
        children=edges_df.select(col("parent").alias("node")),
    )
    return degrees_df.filter(col("parents") + least("children", lit(1)) > 1).isEmpty()


def make_contraction_task(
    buffer_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that contracts edges into star graphs rooted at their lowest node.

    Edges are processed in chunks of about ``buffer_size``. The function is a closure so that it is
    serialised by value and executors do not need to import this package.
    """

    def contract_to_stars(edge_arrays: list[np.ndarray]) -> list[pa.RecordBatch]:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        has_parent = root != np.arange(len(nodes))
        return pa.table(
            {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
        ).to_batches(65_536)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays, num_buffered = [], 0
        for batch in batches:
            edge_arrays.append(
                np.stack([column.to_numpy() for column in batch.columns])
            )
            num_buffered += batch.num_rows
            if num_buffered >= buffer_size:
                yield from contract_to_stars(edge_arrays)
                edge_arrays, num_buffered = [], 0
        if edge_arrays:
            yield from contract_to_stars(edge_arrays)

    return contract_partition
