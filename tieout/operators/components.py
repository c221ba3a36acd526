"""Connected components for graphs whose edges link nodes at nearby one-dimensional positions."""

import pandas as pd
from pyspark.sql import DataFrame

from tieout.runtime.scratch import materialize

BLOCK_WIDTH = 1024


def connected_components(edges: DataFrame, block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b, position)`` with its ``component``, the smallest reachable node.

    Positions must be non-negative, with few edges per position. Each block of positions is contracted in
    its own task. When a node has different roots in neighbouring blocks, a new edge links those roots,
    and this much smaller edge set is contracted the same way in coarser blocks. The number of passes
    therefore depends on the range of positions (four for a trillion) rather than on path length.
    """
    if block_width < 2:
        raise ValueError("blocks must be at least 2 wide")
    levels = []
    while not levels or not edges.isEmpty():
        node_roots = materialize(_contract_blocks(edges, block_width))
        levels.append(
            node_roots.where("is_first").selectExpr("node", "least_root AS component")
        )
        edges = node_roots.where("root <> least_root").selectExpr(
            "root AS a", "least_root AS b", "block AS position"
        )

    # Merge levels top-down, so the rows per join key are bounded by the number of nodes in a block.
    components = levels.pop()
    for level in reversed(levels):
        parent_components = components.selectExpr(
            "node AS component", "component AS merged"
        )
        relabelled = level.join(parent_components, "component", "left")
        components = relabelled.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def _contract_blocks(edges: DataFrame, block_width: int) -> DataFrame:
    """Return each node's ``root`` in every block it appears in, and the minimum of those as ``least_root``."""

    def union_find(block: pd.DataFrame) -> pd.DataFrame:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(block["a"], block["b"]):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
        nodes = list(parent)
        return pd.DataFrame(
            {
                "block": block["block"].iloc[0],
                "node": nodes,
                "root": [find_root(n) for n in nodes],
            }
        )

    node_type = edges.schema["a"].dataType.simpleString()
    blocks = edges.selectExpr("a", "b", f"position DIV {block_width} AS block").groupBy(
        "block"
    )
    node_roots = blocks.applyInPandas(
        union_find, f"block bigint, node {node_type}, root {node_type}"
    )
    window_sql = "OVER (PARTITION BY node ORDER BY root, block)"
    return node_roots.selectExpr(
        "*",
        f"first(root) {window_sql} AS least_root",
        f"row_number() {window_sql} = 1 AS is_first",
    )
