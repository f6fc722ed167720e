"""Cross trade detection: traders taking opposite sides of the same trade, which transfers P&L between books."""

from pyspark.sql import DataFrame

from deskbook.domain import IS_BUY, IS_VALID_FILL, IS_SELL
from deskbook.functions.columns import all_not_null, named_columns, sum_columns
from deskbook.operators.components import connected_components
from deskbook.operators.joins import skew_aware_join
from deskbook.storage.scratch import materialize

_CROSS_MATCH_KEY = ["ticker", "trade_date", "price", "quantity"]


def find_crossing_pairs(trades: DataFrame) -> DataFrame:
    """Count `crosses` per `buyer` and `seller`: match keys with exactly one buyer and one different seller."""
    fills = trades.filter(
        f"{IS_VALID_FILL} AND {all_not_null('trader_name', *_CROSS_MATCH_KEY)}"
    )
    fills = fills.selectExpr("*", f"xxhash64({', '.join(_CROSS_MATCH_KEY)}) AS hashed")
    # Use a hash as a cheap pre-filter for the few keys with both buys and sells, then compare those on the full key.
    two_sided_hashes = (
        fills.groupBy("hashed")
        .agg(*named_columns(both=f"bool_or({IS_BUY}) AND bool_or({IS_SELL})"))
        .filter("both")
    )
    buyer_expr = f"if({IS_BUY}, trader_name, NULL)"
    seller_expr = f"if({IS_SELL}, trader_name, NULL)"
    return (
        fills.join(
            materialize(two_sided_hashes, "two-way-terms"), "hashed", "left_semi"
        )
        .groupBy(*_CROSS_MATCH_KEY)
        .agg(
            *named_columns(
                buyer=f"min({buyer_expr})",
                seller=f"min({seller_expr})",
                alone=f"min({buyer_expr}) = max({buyer_expr}) AND min({seller_expr}) = max({seller_expr})",
            )
        )
        .filter("alone AND buyer != seller")
        .groupBy("buyer", "seller")
        .agg(*named_columns(crosses="count(*)"))
    )


def find_crossing_groups(trades: DataFrame) -> DataFrame:
    """Assign each trader with cross trades to their connected component in the buyer-seller graph."""
    pairs = materialize(find_crossing_pairs(trades), "crossing-pairs")
    traders = pairs.selectExpr(
        "explode(array(buyer, seller)) AS trader_name", "crosses"
    )
    members = connected_components(pairs.select("buyer", "seller")).toDF(
        "trader_name", "group_name"
    )
    group_sizes = members.groupBy("group_name").agg(
        *named_columns(group_size="count(*)")
    )
    cross_counts = traders.groupBy("trader_name").agg(*sum_columns(["crosses"]))
    return cross_counts.join(
        skew_aware_join(members, group_sizes, ["group_name"]), "trader_name"
    )
