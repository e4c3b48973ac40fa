"""Predict a file's node count from its size and line count, to plan graph loads before parsing."""

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    least,
    lit,
    log,
)

from codeloom.operators.history import get_latest_metadata
from codeloom.schemas import DOUBLE, FILE_KEY, struct
from codeloom.sources.folders import read_current, replace_table

_FEATURE_COLUMNS = ["file_size_bytes", "line_count"]
_SAVED_MODEL = struct(intercept=DOUBLE, bytes_exponent=DOUBLE, lines_exponent=DOUBLE)


def get_latest_file_metrics(metadata_events: DataFrame) -> DataFrame:
    """Return each file's latest size, line count and node count, keeping only files where all three are positive."""
    fields = [*_FEATURE_COLUMNS, "ast_node_count"]
    return (
        get_latest_metadata(metadata_events, *fields)
        .dropna()
        .filter(least(*fields) > 0)
    )


@dataclass(frozen=True)
class SizeModel:
    """Log-log regression: ln(nodes) = intercept + bytes_exponent * ln(bytes) + lines_exponent * ln(lines)."""

    intercept: float = 0.0
    bytes_exponent: float = 0.0
    lines_exponent: float = 0.0

    @classmethod
    def fit(cls, files: DataFrame) -> "SizeModel":
        """Fit by ordinary least squares from a single aggregation of means and covariances. Handles collinear features."""
        log_columns = [log(name) for name in [*_FEATURE_COLUMNS, "ast_node_count"]]
        covariances = array(
            *(
                array(*(covar_pop(row, column) for column in log_columns))
                for row in log_columns[:-1]
            )
        )
        moments = files.agg(
            count("*"), array(*map(avg, log_columns)), covariances
        ).first()
        if moments[0] == 0:
            return cls()
        means = np.array(moments[1])
        covariance = np.array(moments[2])
        slopes = np.linalg.pinv(covariance[:, :-1], rcond=1e-10) @ covariance[:, -1]
        return cls(float(means[-1] - slopes @ means[:-1]), *slopes.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SizeModel":
        saved = read_current(spark, path, _SAVED_MODEL).first()
        if saved is None:
            raise FileNotFoundError(f"no model has been saved at {path}")
        return cls(*saved)

    def save(self, spark: SparkSession, path: str) -> None:
        replace_table(
            spark.range(1, numPartitions=1)
            .select(*map(lit, astuple(self)))
            .toDF(*_SAVED_MODEL.names),
            path,
        )

    def predicted_nodes(self) -> Column:
        log_bytes, log_lines = map(log, _FEATURE_COLUMNS)
        return exp(
            self.intercept
            + self.bytes_exponent * log_bytes
            + self.lines_exponent * log_lines
        )

    def densities(self, files: DataFrame) -> DataFrame:
        """Return each parsed file's predicted node count and `density`, the ratio of actual to predicted nodes."""
        predicted = self.predicted_nodes()
        density = (col("ast_node_count") / predicted).alias("density")
        return files.select(
            *FILE_KEY, "ast_node_count", predicted.alias("predicted_nodes"), density
        )
