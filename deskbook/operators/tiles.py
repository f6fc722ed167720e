"""Many-to-many join that distributes the output of skewed groups across tasks.

Adaptive query execution sizes partitions by input, so it misses groups with small inputs but huge join outputs. Both
sides of such a group are salted into tiles. Each row is assigned to one tile on its own side and replicated for every
tile on the other side, so each pair of rows is joined in exactly one grid cell.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from deskbook.operators.joins import null_safe_anti_join
from deskbook.operators.skew import hot_groups, get_shuffle_partitions

# Target rows per tile on each side of a group. Once MAX_TILES is reached, tile size grows instead of tile count.
TILE_ROWS = 1000
MAX_TILES = 256


def build_tile_grid(df: DataFrame, keys: list[str], is_left: str) -> DataFrame | None:
    """Return `left_tiles` and `right_tiles` per skewed group, or None if there are none. `df` holds both join sides."""
    skewed_groups = hot_groups(
        df, keys, 2 * TILE_ROWS, left_rows=is_left, right_rows=f"NOT ({is_left})"
    )
    tile_count_exprs = [
        f"least(floor({side}_rows / {TILE_ROWS}) + 1, {MAX_TILES}) AS {side}_tiles"
        for side in ("left", "right")
    ]
    return (
        None
        if skewed_groups is None
        else skewed_groups.selectExpr(*keys, *tile_count_exprs)
    )


def build_join_tile_grid(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Apply `build_tile_grid` to separate left and right DataFrames."""
    return build_tile_grid(
        left.selectExpr(*keys, "true AS is_left").union(
            right.selectExpr(*keys, "false")
        ),
        keys,
        "is_left",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], grid: DataFrame | None
) -> DataFrame:
    """Run an inner equi-join. Always shuffles, since a broadcast join would concentrate output in a few scan tasks."""
    if grid is None:
        return left.join(right.hint("merge"), keys)
    non_skewed_df = tiled_join(
        null_safe_anti_join(left, grid, keys),
        null_safe_anti_join(right, grid, keys),
        keys,
        None,
    )
    return non_skewed_df.unionByName(
        join_skewed_groups(left, right, keys, grid).select(*non_skewed_df.columns)
    )


def join_skewed_groups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    grid: DataFrame,
    widen: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join only the skewed groups listed in `grid`.

    `widen` adds columns to the left side between the shuffle and the join, so they are neither shuffled nor replicated.
    """
    left_cells = _assign_tiles(left, keys, grid, "left", "right")
    right_cells = _assign_tiles(right, keys, grid, "right", "left")
    return (
        widen(left_cells)
        .join(right_cells.drop(*keys, "left_tile", "right_tile").hint("merge"), "cell")
        .selectExpr("*", "explode(sequence(1L, left_copies)) AS left_copy")
        .selectExpr("*", "explode(sequence(1L, right_copies)) AS right_copy")
    )


def _assign_tiles(
    df: DataFrame, keys: list[str], grid: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each distinct row of a skewed group to its grid cells, with its duplicate count per cell.

    The row hash selects the first tile and duplicates follow round-robin, so assignment is deterministic on task retry.
    """
    row_counts = (
        df.join(grid, keys).groupBy(*df.columns, "left_tiles", "right_tiles").count()
    )
    exploded_df = row_counts.selectExpr(
        "*", f"explode(sequence(0L, least(count, {own}_tiles) - 1)) AS turn"
    )
    tiled_df = exploded_df.selectExpr(
        *df.columns,
        f"(count - turn - 1) div {own}_tiles + 1 AS {own}_copies",
        f"(pmod(xxhash64({', '.join(df.columns)}), {own}_tiles) + turn) % {own}_tiles AS {own}_tile",
        f"explode(sequence(0L, {other}_tiles - 1)) AS {other}_tile",
    )
    # Use a single join key that the optimizer cannot rewrite, so the join reuses this partitioning.
    cell_key_expr = f"to_json(struct({', '.join(keys)}, left_tile, right_tile)) AS cell"
    return tiled_df.selectExpr("*", cell_key_expr).repartition(
        get_shuffle_partitions(df.sparkSession), "cell"
    )
