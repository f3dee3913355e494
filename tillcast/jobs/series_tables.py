"""Jobs that process the reported series and write unusable records to separate tables for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.configs import GAMMA
from tillcast.operators.fitting import (
    HAS_FIT_ISSUE,
    explode_coefficients,
    fit_whole_series,
)
from tillcast.operators.series import off_grid_reports
from tillcast.plans.inputs import Inputs
from tillcast.sources.folders import OutputFolder
from tillcast.sources.schemas import SERIES_TABLES


def regular_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align each series to a weekly grid from its first to its last Saturday, keeping the latest load per week.

    Weeks without a report are flagged as gaps and left null. Reports dated on other days are written to
    `off_grid_reports`.
    """
    inputs = Inputs(spark, data_dir).checked("weekly_series")
    OutputFolder(spark, output_dir).write(
        "off_grid_reports", off_grid_reports(inputs.read("weekly_series"))
    )
    return inputs.grid().select("series_id", "ts", "pos", "y", "is_gap")


def gamma_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a gamma GLM with an inverse link to the positive values of each series and return the coefficients.

    Coefficients are reported for the series divided by its maximum value, `scale`. The models are written to
    `gamma_models`; fits that failed or did not converge are listed in `troubled_gamma_fits`.
    """
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    series_stats = {
        "scale": F.array_max("y_adj"),
        "n_nonpositive": F.array_size(F.filter("y_adj", lambda y: y <= 0)),
    }
    histories = inputs.histories().withColumns(series_stats)
    models = output.write(
        "gamma_models", fit_whole_series(histories, [GAMMA], carry=list(series_stats))
    )
    output.write(
        "troubled_gamma_fits",
        models.filter(HAS_FIT_ISSUE).select("series_id", "status", "n_weeks"),
    )
    return explode_coefficients(models).select(
        "series_id",
        "term",
        (F.col("coef") * F.col("scale")).alias("coef"),
        "scale",
        "n_weeks",
        "n_nonpositive",
    )
