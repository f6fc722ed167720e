"""K-means clustering of traders by trading style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from deskbook.domain import (
    BEST_PRICE,
    HAS_VALID_SIDE,
    IS_BUY,
    MARKET_SIGNAL,
    WORST_PRICE,
)
from deskbook.execution.market import compare_with_market
from deskbook.functions.columns import named_columns
from deskbook.notes.lexicon import Lexicon
from deskbook.notes.scoring import score_notes
from deskbook.storage.scratch import materialize

STYLE_FEATURES = {
    "buy_share": IS_BUY,
    "best_share": f"price_performance = '{BEST_PRICE}'",
    "worst_share": f"price_performance = '{WORST_PRICE}'",
    "market_share": f"trade_driver = '{MARKET_SIGNAL}'",
}

# In rare cases k-means produces an empty cluster. The fit is then retried with the next seed.
_KMEANS_SEEDS = range(5)


def trader_shares(
    trades: DataFrame, bars: DataFrame, lexicon: Lexicon, min_trades: int = 10
) -> DataFrame:
    """Compute STYLE_FEATURES over each trader's priced buys and sells, for traders with at least `min_trades`."""
    trade_metrics = compare_with_market(
        trades.filter(f"{HAS_VALID_SIDE} AND trader_name IS NOT NULL"), bars
    )
    scored = score_notes(trade_metrics, lexicon, ["trade_driver"])
    feature_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in STYLE_FEATURES.items()
    }
    features = scored.groupBy("trader_name").agg(
        *named_columns(**feature_exprs, trades="count(*)")
    )
    return features.filter(f"trades >= {min_trades}").drop("trades")


def assign_styles(features: DataFrame, max_clusters: int = 4) -> DataFrame:
    """Add `style`, the trader's zero-based k-means cluster id, fitted on the unscaled features."""
    assembled = VectorAssembler(
        inputCols=list(STYLE_FEATURES), outputCol="features"
    ).transform(materialize(features, "shares"))
    num_clusters = (
        assembled.select(*STYLE_FEATURES).distinct().limit(max_clusters).count()
    )
    if num_clusters < 2:
        return assembled.selectExpr(*features.columns, "0 AS style")
    for seed in _KMEANS_SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=5e-4, predictionCol="style"
        ).fit(assembled)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(assembled).drop("features")


def compute_style_centroids(trader_styles: DataFrame) -> DataFrame:
    """Return the trader count and mean feature values for each style."""
    return trader_styles.groupBy("style").agg(
        *named_columns(
            traders="count(*)", **{name: f"avg({name})" for name in STYLE_FEATURES}
        )
    )
