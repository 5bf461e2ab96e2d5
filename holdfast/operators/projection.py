"""Standardisation, correlations and PCA. Each fit is a single aggregation with a fixed-size result."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import array, number, quoted
from holdfast.operators.reshape import melt_numeric_columns


def log1p_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace x with ln(1 + max(x, 0)), preserving nulls."""
    return df.withColumns(
        {c: F.expr(f"log1p(IF({quoted(c)} < 0, 0, {quoted(c)}))") for c in columns}
    )


@dataclass(frozen=True)
class Standardiser:
    """A z-score scaler using population standard deviations. Constant or empty columns have deviation 0 and map to 0."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardiser":
        stddev_expr = F.expr("IF(min(value) < max(value), stddev_pop(value), 0)")
        stats = (
            melt_numeric_columns(df, [], columns)
            .groupBy("feature")
            .agg(F.avg("value"), stddev_expr)
            .collect()
        )
        means = dict.fromkeys(columns) | {name: mean for name, mean, _ in stats}
        return cls(
            means,
            dict.fromkeys(columns, 0.0) | {name: stddev for name, _, stddev in stats},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores."""

        def build_zscore_sql(column: str) -> str:
            name = quoted(column)
            if column not in self.means:
                return name
            if not self.deviations[column]:
                return f"0D AS {name}"
            return f"coalesce(({name} - {number(self.means[column])}) / {number(self.deviations[column])}, 0) AS {name}"

        return df.selectExpr(*map(build_zscore_sql, df.columns))


@dataclass(frozen=True)
class Components:
    """Principal components by descending variance, each signed so that its largest-magnitude loading is positive."""

    columns: list[str]
    variance_ratios: list[float]
    loadings: list[list[float]]
    kept: int

    @classmethod
    def fit(
        cls, centred_df: DataFrame, columns: Sequence[str], variance_to_keep: float
    ) -> "Components":
        """Fit to zero-mean columns, keeping the fewest components whose total variance ratio exceeds `variance_to_keep`."""
        products = mean_products(
            centred_df, list(combinations_with_replacement(columns, 2))
        )
        covariance = [
            [products.get((a, b), products.get((b, a), 0.0)) for b in columns]
            for a in columns
        ]
        variances, vectors = np.linalg.eigh(covariance)
        variances = np.maximum(variances[::-1], 0)
        vectors = vectors.T[::-1]
        top_loadings = vectors[
            np.arange(len(columns)), np.abs(vectors).round(12).argmax(axis=1)
        ]
        ratios = (
            variances / variances.sum() if variances.any() else np.eye(len(columns))[0]
        )
        num_components = min(
            int(np.searchsorted(ratios.cumsum(), variance_to_keep, side="right")) + 1,
            len(columns),
        )
        return cls(
            list(columns),
            ratios.tolist(),
            (vectors * np.sign(top_loadings)[:, None]).tolist(),
            num_components,
        )

    def coordinates(self, num_components: int | None = None) -> str:
        """Build a SQL array that projects a row onto the retained components, or onto the first `num_components`."""
        return array(
            " + ".join(
                f"{number(weight)} * {quoted(column)}"
                for weight, column in zip(row, self.columns, strict=True)
            )
            for row in self.loadings[: num_components or self.kept]
        )


def mean_products(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> dict[tuple[str, str], float]:
    """Compute the mean product of each column pair, which for centred columns is their covariance."""
    products_df = df.selectExpr(
        f"posexplode({array(f'{quoted(a)} * {quoted(b)}' for a, b in pairs)})"
    )
    return {
        pairs[index]: mean
        for index, mean in products_df.groupBy("pos").avg("col").collect()
    }


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> dict[tuple[str, str], float | None]:
    """Compute Pearson correlations for columns without nulls. A pair maps to None if either column is constant."""
    standardiser = Standardiser.fit(
        df, list(dict.fromkeys(column for pair in pairs for column in pair))
    )
    valid_pairs = [
        pair
        for pair in pairs
        if all(standardiser.deviations[column] for column in pair)
    ]
    products = (
        mean_products(standardiser.transform(df), valid_pairs) if valid_pairs else {}
    )
    clipped = {
        (a, b): 1.0 if a == b else min(max(value, -1.0), 1.0)
        for (a, b), value in products.items()
    }
    return dict.fromkeys(pairs) | clipped
