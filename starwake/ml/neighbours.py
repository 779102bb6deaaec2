"""An exact k-nearest-neighbour join that avoids a cross join.

1. Most rows share their feature values, so query points are deduplicated and at most k labelled rows are kept per
   distinct point.
2. A k-d tree built on a bounded sample partitions the space into cells, and Spark groups both tables by cell.
3. Each query point searches its own cell. The k-th distance found there is an upper bound on the true k-th distance.
4. Only the other cells within that radius are then searched, and the results are merged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starwake.ml.examples import as_matrix
from starwake.ml.kdtree import (
    Cut,
    build_tree,
    assign_leaves,
    find_nearest,
    find_leaves_within_radius,
)
from starwake.ml.scaling import Scaler
from starwake.operators.joins import lookup_join
from starwake.operators.ordering import top_n_per_group
from starwake.operators.sampling import ticket
from starwake.rules import ROW_KEY
from starwake.session import cached, checkpoint

NUM_NEIGHBOURS = 5

# Approximate points per task from each table. Larger cells are split into blocks without dropping any points.
BLOCK_ROWS = 100_000

# The sample used to build the tree has at most 8,192 * 32 points, about 20 MB.
_MAX_CELLS = 8_192
_SAMPLES_PER_CELL = 32
_MIN_ROWS_PER_CELL = 200

# Spark sorts points much faster when the key starts with a hash.
_POINT_KEY = ("point_hash", "point")


def _with_point_hash(points: DataFrame) -> DataFrame:
    return points.withColumn("point_hash", xxhash64("point"))


def _sample_labelled_points(
    labelled_df: DataFrame, scaler: Scaler, carry: Sequence[str], k: int
) -> DataFrame:
    """Keep at most ``k`` labelled rows per point, sampled at random to avoid biasing the vote."""
    df = labelled_df.withColumns(
        {"point_hash": xxhash64(*scaler.features), "draw": ticket("neighbours")}
    )
    sampled_df = top_n_per_group(df, ["point_hash", *scaler.features], ["draw"], k)
    neighbour = struct(*ROW_KEY, *carry)
    return sampled_df.select(
        scaler.point().alias("point"), neighbour.alias("neighbour"), "draw"
    )


def _matches_type(reference_df: DataFrame) -> str:
    return f"array<struct<distance double, neighbour {reference_df.schema['neighbour'].dataType.simpleString()}>>"


def _plan_cells(
    reference_df: DataFrame, num_rows: int, k: int, block_rows: int
) -> Cut | int:
    """Build a tree with cells of about half a block. The sample only sets boundaries; all points are searched."""
    cores = reference_df.sparkSession.sparkContext.defaultParallelism
    num_cells = min(
        max(2 * num_rows // block_rows, min(cores, num_rows // _MIN_ROWS_PER_CELL), 2),
        _MAX_CELLS,
    )
    sample_size = num_cells * _SAMPLES_PER_CELL
    sample = reference_df.filter(
        pmod(xxhash64("draw"), lit(num_rows)) < sample_size
    ).select("point", "draw")
    sample = sample.limit(2 * sample_size).toArrow().sort_by("draw")
    # With at least ``k`` sampled points per cell, a point's own cell always yields a finite search radius.
    return build_tree(as_matrix(sample["point"]), math.ceil(len(sample) / num_cells), k)


def _assign_cell(tree: Cut | int) -> Column:
    @arrow_udf("int")
    def find_cell(points: pa.Array) -> pa.Array:
        return pa.array(assign_leaves(tree, as_matrix(points)))

    return find_cell("point")


def _route_to_nearby_cells(tree: Cut | int, query_df: DataFrame) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["point"])
            own_cells = assign_leaves(tree, points)
            for cell, indices in find_leaves_within_radius(
                tree, points, batch["radius"].to_numpy()
            ):
                queries = batch.take(indices[own_cells[indices] != cell])
                yield queries.append_column(
                    "cell", pa.array(np.full(len(queries), cell, np.int32))
                )

    return query_df.select("point", "radius").mapInArrow(
        route_batches, "point array<double>, radius double, cell int"
    )


def _search_cells(
    query_df: DataFrame, reference_df: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """For each ``point`` and ``cell`` pair, find the nearest ``neighbours`` in each block of that cell."""

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / block_rows).alias(f"{block_col}s")
        )

    # Small enough to broadcast: at most one row per point in the tree's sample.
    block_counts_df = broadcast(
        count_blocks(query_df, "visit_block").join(
            count_blocks(reference_df, "known_block"), "cell"
        )
    )

    def assign_blocks(
        df: DataFrame, hash_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        return (
            df.join(block_counts_df, "cell")
            .withColumn(block_col, pmod(xxhash64(hash_col), f"{block_col}s"))
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
            )
            .select(*df.columns, block_col, other_block_col)
        )

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({})
        # Sort so that ties break deterministically across task retries.
        candidates = candidates.sort_by("draw")
        distances, indices = find_nearest(
            as_matrix(candidates["point"]),
            as_matrix(queries["point"]),
            k,
            queries["radius"].to_numpy(),
        )
        is_match = np.isfinite(distances)
        neighbours = candidates["neighbour"].combine_chunks().take(indices[is_match])
        matches = pa.StructArray.from_arrays(
            [distances[is_match], neighbours], ["distance", "neighbour"]
        )
        offsets = np.concatenate([[0], is_match.sum(axis=1).cumsum()])
        return pa.table(
            {
                "point": queries["point"],
                "neighbours": pa.ListArray.from_arrays(offsets, matches),
            }
        )

    block_key = ("cell", "visit_block", "known_block")
    return (
        assign_blocks(query_df, "point", "visit_block", "known_block")
        .groupBy(*block_key)
        .cogroup(
            assign_blocks(reference_df, "draw", "known_block", "visit_block").groupBy(
                *block_key
            )
        )
        .applyInArrow(
            search_block,
            f"point array<double>, neighbours {_matches_type(reference_df)}",
        )
    )


def _merge_nearest_neighbours(matches_df: DataFrame, k: int) -> DataFrame:
    """Merge per-block results, each with at most ``k`` neighbours, into the ``k`` nearest for each point."""
    nearest_first = sort_array(flatten(collect_list("neighbours")))
    return checkpoint(
        _with_point_hash(matches_df)
        .groupBy(*_POINT_KEY)
        .agg(F.slice(nearest_first, 1, k).alias("neighbours"))
    )


def with_neighbours(
    df: DataFrame,
    labelled_df: DataFrame,
    scaler: Scaler,
    carry: Sequence[str] = (),
    k: int = NUM_NEIGHBOURS,
    slack: float = 1.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest rows of ``labelled_df`` by Euclidean distance over the scaled features.

    The column is an array, nearest first, of ``distance`` and ``neighbour``, a struct of that row's key and ``carry``
    columns. It is null if ``labelled_df`` is empty. A ``slack`` above 1 prunes more cells and makes the search
    approximate: every distance is then at most ``slack`` times the exact one.
    """
    with cached(_sample_labelled_points(labelled_df, scaler, carry, k)) as sampled_df:
        num_rows = sampled_df.count()
        if not num_rows:
            return df.withColumn(
                "neighbours", lit(None).cast(_matches_type(sampled_df))
            )
        tree = _plan_cells(sampled_df, num_rows, k, block_rows)
        reference_df = checkpoint(sampled_df.withColumn("cell", _assign_cell(tree)))

    points = (
        df.select(*scaler.features).distinct().select(scaler.point().alias("point"))
    )
    query_df = checkpoint(
        points.withColumns({"radius": lit(math.inf), "cell": _assign_cell(tree)})
    )
    own_cell_df = _merge_nearest_neighbours(
        _search_cells(query_df, reference_df, k, block_rows), k
    )

    bounded_df = own_cell_df.withColumn(
        "radius", element_at("neighbours.distance", -1) / slack
    ).filter(col("radius") > 0)
    other_cells_df = _search_cells(
        checkpoint(_route_to_nearby_cells(tree, bounded_df)),
        reference_df,
        k,
        block_rows,
    )
    neighbours_df = _merge_nearest_neighbours(
        own_cell_df.select(*other_cells_df.columns).unionByName(other_cells_df), k
    )
    keyed_df = _with_point_hash(df.withColumn("point", scaler.point()))
    return lookup_join(keyed_df, neighbours_df, _POINT_KEY, spread_by=ROW_KEY).drop(
        *_POINT_KEY
    )


@dataclass(frozen=True)
class KnnClassifier:
    """Scores a row by the fraction of positive labels among its nearest neighbours."""

    labelled: DataFrame
    label: str
    scaler: Scaler
    count: int = NUM_NEIGHBOURS

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive fraction as ``output_col`` and the distance to the farthest neighbour as ``radius``."""
        neighbours_df = with_neighbours(
            df, self.labelled, self.scaler, [self.label], self.count
        )
        labels = col("neighbours.neighbour")[self.label]
        positive_rate = array_size(array_remove(labels, 0)) / array_size(labels)
        return neighbours_df.select(
            *df.columns,
            positive_rate.alias(output_col),
            array_max("neighbours.distance").alias("radius"),
        )
