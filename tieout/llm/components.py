"""Find the connected components of an arbitrary graph without collecting any component into one task.

Each task contracts the edges in its partition into stars. Every node then looks up its grandparents
(pointer jumping) and the tasks contract again, until only disjoint stars remain. Pointer jumping halves
the length of every chain, and contraction limits a dense component to one edge per node per task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import TASK_ROWS


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` is an adjacency list with a bigint ``node`` and an array of ``neighbours``. A node's
    neighbours may be spread over any number of rows.
    """
    while True:
        parents_df = materialize(
            _contract_edges(edges)
            .groupBy("node")
            .agg(collect_set("parent").alias("parents"))
        )
        roots_df = parents_df.selectExpr("node", "array_min(parents) AS root")
        exploded_df = parents_df.selectExpr(
            "node", "array_min(parents) AS root", "parents"
        ).selectExpr("node", "root", "explode(parents) AS parent")
        grandparents_df = join_lookup(
            exploded_df, roots_df.toDF("parent", "grandparent"), ["parent"]
        )
        if grandparents_df.filter(
            "parent <> root OR grandparent IS NOT NULL"
        ).isEmpty():
            return roots_df
        edges = grandparents_df.selectExpr(
            "parent AS node",
            "array(node, root, coalesce(grandparent, root)) AS neighbours",
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into stars that link each ``node`` to a smaller ``parent``, preserving connectivity."""
    max_buffered_edges = TASK_ROWS.of(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes = parents = empty = np.empty(0, np.int64)
        for batch in batches:
            neighbours = batch["neighbours"]
            sources = np.repeat(
                batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
            )
            nodes, parents = _compute_star_edges(
                np.append(nodes, sources),
                np.append(parents, neighbours.flatten().to_numpy()),
            )
            if len(nodes) >= max_buffered_edges:
                yield pa.record_batch({"node": nodes, "parent": parents})
                nodes = parents = empty
        if len(nodes):
            yield pa.record_batch({"node": nodes, "parent": parents})

    return edges.select("node", "neighbours").mapInArrow(
        contract_partition, "node bigint, parent bigint"
    )


def _compute_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of these edges and their roots, where a root is a component's smallest node."""
    nodes, node_indices = np.unique(np.append(sources, targets), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]
