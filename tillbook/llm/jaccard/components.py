"""Connected components over integer ids, optimised for mostly co-located edges."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.operators.common.graph import connected_components
from tillbook.sources.scratch import staged

# Arrow batches hold 10,000 rows unless overridden in the session config.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its component.

    Each task first contracts its own bounded partition of ``edges`` into star graphs, so the
    distributed passes only have to resolve components that span multiple tasks.
    """
    with staged(edges.sparkSession, edges.toDF("one", "other")) as staged_edges:
        coalesced = staged_edges.coalesce(staged_edges.count() // _EDGES_PER_TASK + 1)
        return connected_components(
            coalesced.mapInArrow(_contract_local_components, "node long, root long")
        )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(pa.Table.from_batches(chunk).columns)
        nodes, edge_index = np.unique(endpoints, return_inverse=True)
        edge_index = edge_index.reshape(2, -1)
        roots = np.arange(len(nodes))
        while np.ptp(roots[edge_index], axis=0).any():
            np.minimum.at(
                roots, roots[edge_index].max(axis=0), roots[edge_index].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
        )
