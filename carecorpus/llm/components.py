"""Connected components of a graph given as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.storage import materialize

LINKS_PER_TASK = 1_000_000

_COMPONENTS_SCHEMA = "node bigint, component bigint"


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `(node, component)` for a two-column edge list, labelling components by minimum id.

    The minimum node itself has no output row. Each iteration contracts edges within partitions of
    bounded size and then applies pointer jumping, so long chains shrink geometrically. A node has
    at most one pointer per partition, which prevents skew from high-degree nodes.
    """
    pointers = materialize(
        links.mapInArrow(_contract_batches, _COMPONENTS_SCHEMA), "pointers"
    )
    while True:
        num_partitions = max(1, math.ceil(pointers.count() / links_per_task))
        grouped = derive(
            pointers, part=f"pmod(xxhash64(node), {num_partitions})"
        ).groupBy("part")
        pointers = materialize(
            grouped.applyInArrow(_contract_edges, _COMPONENTS_SCHEMA), "pointers"
        )
        if num_partitions == 1:
            return pointers
        parents = aggregate(pointers, ["node"], onward="min(component)").toDF(
            "component", "onward"
        )
        jumped = pointers.join(
            materialize(parents, "pointers"), "component", "left"
        ).selectExpr(
            "node",
            "coalesce(onward, component) AS component",
            "onward IS NOT NULL AS moved",
        )
        deduplicated = aggregate(jumped, ["node", "component"], moved="any(moved)")
        jumped = materialize(deduplicated, "pointers")
        pointers = jumped.drop("moved")
        node_status = aggregate(
            jumped, ["node"], unsettled="any(moved) OR count(*) > 1"
        )
        if node_status.filter("unsettled").isEmpty():
            return pointers


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _contract_edges(links: pa.Table) -> pa.Table:
    """Map each non-root node to the minimum node id reachable through the given edges."""
    endpoints = np.array([links.column(side).to_numpy() for side in (0, 1)], np.int64)
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := root[endpoints.reshape(2, -1)]).size:
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    is_non_root = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "component": nodes[root[is_non_root]]})
