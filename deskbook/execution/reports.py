"""Execution quality reports by trader and by instrument."""

from pyspark.sql import DataFrame

from deskbook.domain import (
    BAR_DATE_FLOOR,
    BEST_PRICE,
    IS_BUY,
    IS_VALID_FILL,
    IS_SELL,
    IS_EQUITY_DESK,
    WORST_PRICE,
)
from deskbook.execution.market import BAR_KEY, INSTRUMENT_KEY, compare_with_market
from deskbook.functions.columns import aliased_exprs, all_not_null, named_columns
from deskbook.functions.money import safe_divide
from deskbook.operators.joins import skew_aware_join
from deskbook.operators.ordered import (
    WindowFn,
    RunningSum,
    GroupTotal,
    apply_skew_aware_windows,
)
from deskbook.storage.scratch import materialize

_TRADER_KEY = ["desk", "trader_name"]

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Percentages above this magnitude are treated as data entry errors.
_MAX_PLAUSIBLE_PCT = 50

# Relative tolerances below which unexplained variance is rounding noise: between the regressors, and in the residuals.
_COLLINEARITY_TOLERANCE = 1e-11
_PERFECT_FIT_TOLERANCE = 1e-14


def build_scorecard(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute best/worst price shares, weighted mean and median close edge, and rank by median, per desk and trader."""
    trade_metrics = compare_with_market(trades, bars).filter(
        f"quantity > 0 AND {all_not_null('trader_name', 'vs_close_performance_pct')}"
    )
    trade_metrics = trade_metrics.selectExpr(
        *_TRADER_KEY,
        "quantity",
        "vs_close_performance_pct AS pct",
        f"price_performance = '{BEST_PRICE}' AS best",
        f"price_performance = '{WORST_PRICE}' AS worst",
    )
    scores = materialize(
        apply_skew_aware_windows(
            trade_metrics,
            _TRADER_KEY,
            _aggregate_trader_metrics,
            like=trades.join(bars, BAR_KEY),
        ),
        "trader-scores",
    )
    median_counts = scores.groupBy("desk", "median_vs_close_pct").agg(
        *named_columns(traders="count(*)")
    )
    ranks = apply_skew_aware_windows(
        median_counts, ["desk"], _rank_medians, like=scores
    )
    return skew_aware_join(scores, ranks, ["desk", "median_vs_close_pct"]).select(
        *scores.columns, "desk_rank"
    )


def _aggregate_trader_metrics(rated: DataFrame, over: WindowFn) -> DataFrame:
    numbered = over(rated, ["pct"], place=RunningSum("1L"), places=GroupTotal("1L"))
    middle_pct = "if(2 * place BETWEEN places AND places + 2, pct, NULL)"
    return numbered.groupBy(*_TRADER_KEY).agg(
        *named_columns(
            trades="count(*)",
            best_share="count_if(best) / count(*)",
            worst_share="count_if(worst) / count(*)",
            weighted_vs_close_pct=safe_divide("sum(pct * quantity)", "sum(quantity)"),
            median_vs_close_pct=f"CAST((min({middle_pct}) + max({middle_pct})) / 2 AS decimal(18,4))",
        )
    )


def _rank_medians(ties: DataFrame, over: WindowFn) -> DataFrame:
    ranked = over(
        ties.selectExpr("*", "-median_vs_close_pct AS behind"),
        ["behind"],
        so_far=RunningSum("traders"),
    )
    return ranked.selectExpr(
        "desk", "median_vs_close_pct", "so_far - traders + 1 AS desk_rank"
    )


def compute_volume_participation(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the equity desk's buy and sell quantities, VWAPs and share of market volume, per ticker and day."""
    key_cols = ["ticker", "trade_date"]
    fills = trades.filter(
        f"{IS_EQUITY_DESK} AND {IS_VALID_FILL} AND ticker IS NOT NULL"
    )
    quantity_exprs = {
        side: f"sum(if({condition}, quantity, 0))"
        for side, condition in {"buy": IS_BUY, "sell": IS_SELL}.items()
    }
    daily_totals = (
        fills.filter(f"trade_date >= DATE '{BAR_DATE_FLOOR}'")
        .groupBy(*key_cols)
        .agg(
            *named_columns(
                bought=quantity_exprs["buy"],
                sold=quantity_exprs["sell"],
                avg_buy_price=safe_divide(
                    f"sum(if({IS_BUY}, double(price) * quantity, NULL))",
                    quantity_exprs["buy"],
                ),
                avg_sell_price=safe_divide(
                    f"sum(if({IS_SELL}, double(price) * quantity, NULL))",
                    quantity_exprs["sell"],
                ),
            )
        )
    )
    volumes = (
        bars.filter(f"{IS_EQUITY_DESK} AND volume > 0")
        .groupBy(*key_cols)
        .agg(*named_columns(market_volume="max(volume)"))
    )
    return daily_totals.join(volumes, key_cols, "left").selectExpr(
        "*", "(bought + sold) / market_volume AS participation"
    )


def estimate_edge_quantiles(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the close edge per desk and ticker."""
    grouped = compare_with_market(trades, bars).groupBy(*INSTRUMENT_KEY)
    quantiles_expr = f"percentile_approx(vs_close_performance_pct, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})"
    estimates = grouped.agg(
        *named_columns(trades="count(vs_close_performance_pct)", at=quantiles_expr)
    ).filter("trades > 0")
    return estimates.selectExpr(
        *INSTRUMENT_KEY, "trades", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95"
    )


def fit_cost_regression(
    trades: DataFrame, bars: DataFrame, min_trades: int = 30
) -> DataFrame:
    """Fit an OLS regression of the open edge (y) on log size (s) and market move (m) per desk and ticker.

    With two regressors there is a closed-form solution in means and covariances, so one aggregation fits all
    instruments. There is no unique solution if a regressor is constant or the two are collinear.
    """
    observations = compare_with_market(trades.filter("quantity > 0"), bars).selectExpr(
        *INSTRUMENT_KEY,
        "double(vs_open_performance_pct) AS y",
        "ln(quantity) AS s",
        f"if({IS_BUY}, -1, 1) * double(market_daily_performance_pct) AS m",
    )
    moments = (
        observations.filter(
            f"abs(y) <= {_MAX_PLAUSIBLE_PCT} AND abs(m) <= {_MAX_PLAUSIBLE_PCT}"
        )
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            *named_columns(
                trades="count(*)",
                both_vary="min(s) < max(s) AND min(m) < max(m)",
                **{f"mean_{x}": f"avg({x})" for x in "ysm"},
                **{
                    a + b: f"covar_pop({a}, {b})"
                    for a, b in ("ss", "mm", "sm", "sy", "my", "yy")
                },
            )
        )
    )
    residual_variance = "yy - size_slope * sy - market_slope * my"
    fit_exprs = {
        "determinant": f"if(both_vary AND ss * mm - sm * sm > {_COLLINEARITY_TOLERANCE} * ss * mm, ss * mm - sm * sm, NULL)",
        "size_slope": "(sy * mm - my * sm) / determinant",
        "market_slope": "(my * ss - sy * sm) / determinant",
        "intercept": "mean_y - size_slope * mean_s - market_slope * mean_m",
        "rmse": f"if({residual_variance} <= {_PERFECT_FIT_TOLERANCE} * yy, 0D, sqrt({residual_variance}))",
    }
    fitted = moments.filter(f"trades >= {min_trades}").selectExpr(
        "*", *aliased_exprs(fit_exprs)
    )
    return fitted.select(
        *INSTRUMENT_KEY, "trades", "intercept", "size_slope", "market_slope", "rmse"
    )
