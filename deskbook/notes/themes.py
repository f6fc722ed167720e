"""Unsupervised discovery of recurring themes in notes, without labels or word lists.

Individual notes are too short to reveal a theme, and clustering them mostly finds common boilerplate. Word counts are
therefore aggregated per trader, and a theme is a set of words favoured by the same traders. Correspondence analysis of
the trader-word contingency table gives the axes along which traders differ most, and each end of an axis is a theme.

The axes are computed by reciprocal averaging: a trader's score is the mean of their word scores, and vice versa. Each
iteration takes two joins and covers the full vocabulary. Only a few sums per pair of axes are collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from deskbook.functions.columns import aliased_exprs, named_columns, sum_columns
from deskbook.operators.joins import skew_aware_join
from deskbook.storage.scratch import materialize

# A word is assigned to a theme only if the theme's axis explains at least this fraction of its variation across traders.
_MIN_EXPLAINED_RATIO = 0.1
# Extra axes that speed up convergence of the requested ones and provide an estimate of the noise level.
_OVERSAMPLING_AXES = 4
_MIN_SIGNAL_TO_NOISE = 2
_ROUNDING_TOLERANCE = 1e-12
_WORDS_PER_THEME_LABEL = 5

# The distinct Unicode words in a note.
_DISTINCT_WORDS_EXPR = (
    r"array_distinct(regexp_extract_all(lower(notes), r'[\p{L}\p{M}]+', 0))"
)


def compute_theme_mix(
    trades: DataFrame, axes: int = 3, num_iterations: int = 6
) -> DataFrame:
    """Return the theme's top words, the `word_uses` count and its `share` per trader and theme.

    Themes 0 and 1 are the two ends of the strongest axis. Words that do not distinguish traders are counted under a
    null theme, so each trader's shares sum to 1.
    """
    trades_with_notes = trades.filter("notes IS NOT NULL AND trader_name IS NOT NULL")
    word_counts = trades_with_notes.selectExpr(
        "trader_name", f"explode_outer({_DISTINCT_WORDS_EXPR}) AS word"
    ).groupBy("trader_name", "word")
    word_counts = materialize(
        word_counts.agg(*named_columns(word_uses="count(*)")), "word-uses"
    )
    noise_floor = trades_with_notes.selectExpr(
        "coalesce(try_divide(count(DISTINCT trader_name), count(*)), 0D)"
    ).first()[0]
    with_themes = word_counts.join(
        assign_word_themes(
            word_counts.filter("word IS NOT NULL"), axes, num_iterations, noise_floor
        ),
        "word",
        "left",
    )
    theme_counts = with_themes.groupBy("trader_name", "theme", "theme_words").agg(
        *sum_columns(["word_uses"])
    )
    return theme_counts.selectExpr(
        "*", "word_uses / sum(word_uses) OVER (PARTITION BY trader_name) AS share"
    )


def assign_word_themes(
    word_counts: DataFrame, axes: int, num_iterations: int, noise_floor: float
) -> DataFrame:
    """Return `theme` and `theme_words` for each word that has a theme, given `word_uses` per trader and word.

    Even if all traders write alike, random variation in phrasing produces axes with strength up to about `noise_floor`,
    the ratio of traders to notes. Axes after the first are kept only if they exceed it or are clearly stronger than the
    oversampling axes.
    """
    max_loading_expr = f"array_max(transform(slice(loadings, 1, {axes}), (loading, axis) -> (abs(loading), axis, loading)))"
    word_loadings = _compute_loadings(
        word_counts, axes + _OVERSAMPLING_AXES, num_iterations, noise_floor
    )
    axis_words = word_loadings.selectExpr(
        "*", f"inline(array({max_loading_expr})) AS (pull, axis, loading)"
    )
    axis_words = axis_words.filter(
        f"pull * pull > {_MIN_EXPLAINED_RATIO} * variation + {_ROUNDING_TOLERANCE}"
    )
    top_loadings = axis_words.groupBy("axis").agg(
        *named_columns(lead="max_by(loading, struct(round(pull, 9), word))")
    )
    word_themes = skew_aware_join(axis_words, top_loadings, ["axis"]).selectExpr(
        "word", "pull", "2 * axis + int(loading * lead < 0) AS theme"
    )
    rank_expr = "row_number() OVER (PARTITION BY theme ORDER BY round(pull, 9) DESC, word) AS place"
    theme_labels = (
        word_themes.selectExpr("*", rank_expr)
        .filter(f"place <= {_WORDS_PER_THEME_LABEL}")
        .groupBy("theme")
        .agg(
            *named_columns(
                theme_words="array_join(sort_array(collect_list(struct(place, word))).word, ' ')"
            )
        )
    )
    return materialize(
        skew_aware_join(word_themes, theme_labels, ["theme"]).drop("pull"),
        "word-themes",
    )


def _compute_loadings(
    word_counts: DataFrame, axes: int, num_iterations: int, noise_floor: float
) -> DataFrame:
    """Compute each word's `loadings` on the strongest axes and its `variation` (sum of squared loadings on all axes)."""
    traders = word_counts.groupBy("trader_name").agg(
        *named_columns(trader_uses="sum(word_uses)")
    )
    word_counts = materialize(
        skew_aware_join(word_counts, traders, ["trader_name"]), "word-uses"
    )
    total_count, vocab_size = word_counts.selectExpr(
        "coalesce(sum(word_uses), 1L)", "greatest(count(DISTINCT word), 1L)"
    ).first()
    # Smooth each word's weight with the mean count so one trader's rare words cannot form an axis but are still kept.
    stat_exprs = {
        "total": "double(sum(word_uses))",
        "weight": f"sum(word_uses) + {total_count / vocab_size}D",
        "surplus": f"sum(pow(word_uses, 2) / trader_uses) - pow(sum(word_uses), 2) / {total_count}",
    }
    score_columns = [f"score_{axis}" for axis in range(axes)]
    initial_score_exprs = {
        column: f"hash(word, '{column}') / pow(2, 31)" for column in score_columns
    }
    word_scores, eigenvalues = _orthonormalize(
        word_counts.groupBy("word").agg(
            *named_columns(**stat_exprs, **initial_score_exprs)
        ),
        score_columns,
    )
    for _ in range(num_iterations):
        trader_score_exprs = {
            column: f"sum(word_uses * {column}_centred / trader_uses)"
            for column in score_columns
        }
        traders = (
            word_counts.join(word_scores, "word")
            .groupBy("trader_name")
            .agg(*named_columns(**trader_score_exprs))
        )
        word_score_exprs = {
            column: f"sum(word_uses * {column}) / ({stat_exprs['weight']})"
            for column in score_columns
        }
        averaged = (
            skew_aware_join(word_counts, traders, ["trader_name"])
            .groupBy("word")
            .agg(*named_columns(**stat_exprs, **word_score_exprs))
        )
        word_scores, eigenvalues = _orthonormalize(averaged, score_columns)
    eigenvalues = np.where(
        eigenvalues
        >= min(eigenvalues[0], noise_floor, _MIN_SIGNAL_TO_NOISE * eigenvalues[-1]),
        eigenvalues,
        0.0,
    )
    loading_exprs = ", ".join(
        f"{column} * sqrt(weight * {eigenvalue}D)"
        for column, eigenvalue in zip(score_columns, eigenvalues)
    )
    return word_scores.selectExpr(
        "word", "surplus / weight AS variation", f"array({loading_exprs}) AS loadings"
    )


def _orthonormalize(
    word_scores: DataFrame, score_columns: list[str]
) -> tuple[DataFrame, np.ndarray]:
    """Orthonormalize the score columns and return them with their singular values, in descending order.

    Also adds a `<score>_centred` column for each, with its count-weighted mean subtracted.
    """
    word_scores = materialize(word_scores, "word-scores")
    gram_exprs = [
        f"sum(weight * {left} * {right})"
        for left in score_columns
        for right in score_columns
    ]
    mean_exprs = [f"sum(total * {column}) / sum(total)" for column in score_columns]
    moments = np.nan_to_num(
        np.array(word_scores.selectExpr(*gram_exprs, *mean_exprs).first(), float)
    ).reshape(-1, len(score_columns))
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1])
    is_nonzero = eigenvalues > _ROUNDING_TOLERANCE * max(
        eigenvalues.max(), _ROUNDING_TOLERANCE
    )
    singular_values = np.sqrt(np.where(is_nonzero, eigenvalues, 0))
    rotated_exprs = {}
    for column, coefficients in zip(
        score_columns,
        (eigenvectors / np.where(is_nonzero, singular_values, np.inf)).T[::-1],
    ):
        rotated_exprs[column] = " + ".join(
            f"{coefficient}D * {input_column}"
            for coefficient, input_column in zip(coefficients, score_columns)
        )
        rotated_exprs[f"{column}_centred"] = (
            f"{rotated_exprs[column]} - ({coefficients @ moments[-1]}D)"
        )
    return (
        word_scores.selectExpr(
            f"* EXCEPT ({', '.join(score_columns)})", *aliased_exprs(rotated_exprs)
        ),
        singular_values[::-1],
    )
