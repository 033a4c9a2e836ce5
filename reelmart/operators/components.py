"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join
from reelmart.sources.workspace import materialize, scratch_folder, ship_package

LINKS_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node ID in its component. Root nodes are omitted.

    ``edges`` has two bigint columns. Links always point from a higher node ID to a lower one, and each
    iteration moves them towards the root, so a chain of n nodes converges in about log n iterations.
    Every step is an aggregation or a lookup join, so a high-degree node's neighbours are never
    collected in a single task.
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    with scratch_folder(edges.sparkSession) as scratch_dir:
        while True:
            distinct_links = links.filter(F.col("node") != F.col("root")).distinct()
            links = materialize(
                _compress_local_paths(distinct_links, links_per_chunk),
                "links",
                scratch_dir,
            )
            if _find_unconverged_nodes(links).isEmpty():
                return materialize(links, "components")
            links = _small_star(materialize(_large_star(links), "links", scratch_dir))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its target's minimum neighbour, if lower than the target."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    return lookup_join(links, min_neighbours, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the minimum among them."""
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(links, _min_neighbours(links), "node").select(
        source.alias("node"), F.col("lowest").alias("root")
    )


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes with an outgoing link and degree above one. If there are none, every component is a star."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1))


def build_star_links(edges: np.ndarray) -> pa.RecordBatch:
    """Link each non-root ``node`` in a 2 x n edge array to ``root``, the minimum node ID in its component."""
    nodes, indexes = np.unique(edges, return_inverse=True)
    src, dst = indexes.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        root_pairs = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_root_mask = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[roots][non_root_mask]}
    )


def _compress_local_paths(links: DataFrame, links_per_chunk: int) -> DataFrame:
    """Apply path compression within bounded chunks of each partition to reduce the number of iterations."""
    ship_package(links.sparkSession)

    def compress_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_links(
            np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
            )
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= links_per_chunk:
                yield compress_chunk(chunk)
                chunk, row_count = [], 0
        if chunk:
            yield compress_chunk(chunk)

    return links.mapInArrow(compress_partition, "node bigint, root bigint")
