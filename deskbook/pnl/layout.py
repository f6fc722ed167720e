"""Co-locate trades with their daily bars and the other trades in their book, using a single shuffle.

A book and its bars share a market key: ticker and desk, plus the trade date on the FX desk. Trades and bars are
partitioned together on that key. Hot markets are salted by trader (the `lane` column), and their bars are replicated
to every salt bucket.
"""

from pyspark.sql import DataFrame

from deskbook.execution.market import BAR_KEY
from deskbook.functions.columns import all_not_null
from deskbook.operators.parallel import run_in_parallel
from deskbook.operators.skew import hot_groups
from deskbook.pnl.books import BOOK_KEY, match_day_expr

# The partition count scales with the input, so each task sorts at most about this many rows and avoids spilling.
ROWS_PER_TASK = 500_000
# Target number of trades per salt bucket within a market.
ROWS_PER_LANE = 20_000

# Windows partitioned by these columns need no additional shuffle.
SALTED_BOOK_KEY = [*BOOK_KEY, "lane"]

_MARKET_KEY = ["ticker", "desk", "match_day"]
_SALTED_MARKET_KEY = [*_MARKET_KEY, "lane"]


class BookPartitioner:
    """Chooses the partition count and salt buckets for trades and their bars. Trades must have the BOOK_KEY columns."""

    def __init__(self, sides: DataFrame, bars: DataFrame):
        spark = sides.sparkSession
        self._busy, row_count = run_in_parallel(
            spark,
            lambda: hot_groups(sides, _MARKET_KEY, ROWS_PER_LANE),
            sides.select().union(bars.select()).count,
        )
        self.tasks = max(
            row_count // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )

    def place(self, sides: DataFrame, bars: DataFrame) -> DataFrame:
        """Repartition without splitting books, adding the `lane` salt and a `bars_of_day` array of (day_open, day_close)."""
        quotes = bars.filter(all_not_null(*BAR_KEY)).selectExpr(
            *BAR_KEY,
            f"{match_day_expr()} AS match_day",
            "struct(day_open, day_close) AS bar",
        )
        salted = self._in_lanes(
            sides, "pmod(xxhash64(trader_name), lanes)"
        ).unionByName(
            self._in_lanes(quotes, "explode(sequence(0L, lanes - 1))"),
            allowMissingColumns=True,
        )
        daily_bars_expr = f"collect_list(bar) OVER (PARTITION BY day_hash, trade_date, {', '.join(_SALTED_MARKET_KEY)}) AS bars_of_day"
        # Spark sorts faster when the leading sort key has high cardinality.
        partitioned = salted.repartition(self.tasks, *_SALTED_MARKET_KEY).selectExpr(
            "*", "xxhash64(ticker, trade_date) AS day_hash"
        )
        return (
            partitioned.selectExpr("*", daily_bars_expr)
            .filter("bar IS NULL")
            .drop("bar", "day_hash")
        )

    def _in_lanes(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self._busy is None:
            return df.selectExpr("*", "0L AS lane")
        bucket_count_expr = f"coalesce(ceil(group_rows / {ROWS_PER_LANE}), 1L) AS lanes"
        with_bucket_count = df.join(self._busy, _MARKET_KEY, "left").selectExpr(
            "*", bucket_count_expr
        )
        return with_bucket_count.selectExpr(*df.columns, f"{salt_expr} AS lane")
