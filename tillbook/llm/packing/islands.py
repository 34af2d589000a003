"""Distributed best-fit bin packing using an island-model genetic algorithm.

Pieces are hash-partitioned into *pools* of bounded size, each a representative sample of lengths.
Several *islands* evolve packings for each pool in separate tasks. Between epochs, a shuffle
migrates each island's best packing to the next island in its ring. The search uses only lengths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.common.workers import prepare_workers
from tillbook.llm.packing.genetic import GeneticPacker
from tillbook.operators.common.frames import get_shuffle_partitions
from tillbook.sources.scratch import materialize

_INDIVIDUAL_SCHEMA = (
    "pool long, island int, rank int, bins long, unevenness long, "
    "lengths array<int>, packing array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings. ``population`` is per island; ``children`` is per island and epoch."""

    islands: int = 3
    population: int = 5
    children: int = 20
    epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.islands, self.population, self.epochs) < 1:
            raise ValueError("islands, population and epochs must be positive")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2_048,
    pool_size: int = 4_096,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, with no gaps.

    Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    No sequence exceeds ``capacity``, and no pool uses more sequences than best-fit decreasing
    would. Rounding up costs about half a sequence per pool of ``pool_size`` pieces.

    Every row is assigned exactly once, including duplicates and rows with nulls in other columns.
    Existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input produces an empty
    result. The output is deterministic for the same rows and partitioning.
    """
    prepare_workers(pieces.sparkSession)
    # Row ids distinguish duplicate rows. Materialize them so they are stable across task retries.
    row_id = monotonically_increasing_id().alias("serial")
    items = materialize(
        pieces.select(struct("*").alias("row"), "length", row_id), "pieces"
    )
    is_valid_length = col("length").between(1, capacity)
    total_count, valid_count = items.agg(
        F.count("*"), count_if(is_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    n_pools = max(math.ceil(total_count / pool_size), 1)
    items = items.withColumn("pool", pmod(xxhash64("serial"), lit(n_pools)))

    assignments = _find_best_packings(items, capacity, evolution).select(
        "pool", posexplode("packing")
    )
    longest_first = Window.partitionBy("pool").orderBy(desc("length"), "serial")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy("item")
    )
    row = (
        col("row")
        .withField("sequence_id", col("bin").cast("long") * n_pools + col("pool"))
        .withField("offset", col("filled") - col("length"))
    )
    return (
        items.withColumn("item", row_number().over(longest_first) - 1)
        .join(assignments.toDF("pool", "item", "bin"), ["pool", "item"])
        .withColumn("filled", cumulative_length)
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_best_packings(
    items: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Run the search and return the best ``packing`` for each ``pool`` across its islands."""
    lengths = sort_array(collect_list(col("length").cast("int")), asc=False)
    individuals = (
        items.groupBy("pool")
        .agg(lengths.alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(evolution.islands - 1))))
    )
    for epoch in range(evolution.epochs):
        if epoch:
            individuals = _migrate(individuals, evolution.islands)
        individuals = _run_epoch(individuals, capacity, evolution, epoch)
    best_packing = min_by("packing", struct("bins", "unevenness", "island")).alias(
        "packing"
    )
    return materialize(
        individuals.filter("rank = 0").groupBy("pool").agg(best_packing), "packings"
    )


def _migrate(individuals: DataFrame, n_islands: int) -> DataFrame:
    """Copy each island's best individual to the next island in the ring."""
    island = col("island")
    destinations = when(
        col("rank") == 0, array(island, (island + 1) % n_islands)
    ).otherwise(array(island))
    return individuals.withColumn("island", explode(destinations))


def _run_epoch(
    individuals: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        pool = group["pool"][0].as_py()
        island = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([evolution.seed, pool, island, epoch])
        packer = GeneticPacker(lengths, capacity, rng)
        if epoch:
            input_packings = (packing.values.to_numpy() for packing in group["packing"])
            packings = sorted(input_packings, key=np.ndarray.tobytes)
        else:
            packings = packer.founders(evolution.population)
        packings = packer.evolve(packings, evolution.population, evolution.children)
        count = len(packings)
        int_list_type = pa.list_(pa.int32())
        bins, unevenness = zip(*map(packer.cost, packings))
        columns = {
            "pool": np.full(count, pool, np.int64),
            "island": np.full(count, island, np.int32),
            "rank": np.arange(count, dtype=np.int32),
            "bins": bins,
            "unevenness": unevenness,
            "lengths": pa.array([lengths, *[None] * (count - 1)], int_list_type),
            "packing": pa.array(
                [packing.astype(np.int32) for packing in packings], int_list_type
            ),
        }
        return pa.table(columns)

    # Islands are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    repartitioned = individuals.repartition(
        get_shuffle_partitions(individuals), "pool", "island"
    )
    return repartitioned.groupBy("pool", "island").applyInArrow(
        evolve_island, _INDIVIDUAL_SCHEMA
    )
