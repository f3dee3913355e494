"""Executor-side model fitting: map Arrow batches of series to batches of fit results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.models.configs import ModelConfig
from tillcast.models.fits import SplitFits, History

NUMBER = pa.float64()
NUMBERS = pa.list_(pa.float64())
EVENT_TYPE = pa.struct({"name": pa.string(), "shift": pa.int32()})

# Columns emitted for every split, whether or not it could be fitted.
SPLIT_COLUMNS = {
    "config_name": pa.string(),
    "split_num": pa.int32(),
    "is_latest": pa.bool_(),
    "train_end_date": pa.date32(),
    "n_train": pa.int32(),
    "status": pa.string(),
    "actual": NUMBERS,
}

# Optional per-fit outputs: the Arrow type and a function that computes the values for all splits.
FIT_OUTPUTS = {
    "forecast": (
        NUMBERS,
        lambda fits, task: fits.forecasts(task.gap + task.horizon)[:, task.gap :],
    ),
    "algorithm": (
        pa.string(),
        lambda fits, task: [fits.config.algorithm] * len(fits.stop),
    ),
    "recent": (NUMBERS, lambda fits, task: fits.history.recent(fits.stop, fits.config)),
    "events": (
        pa.list_(EVENT_TYPE),
        lambda fits, task: [list(fits.config.events)] * len(fits.stop),
    ),
    "lags": (
        pa.list_(pa.int32()),
        lambda fits, task: [fits.config.lags] * len(fits.stop),
    ),
    "floor": (NUMBER, lambda fits, task: [fits.config.floor] * len(fits.stop)),
    "knots": (
        pa.list_(pa.date32()),
        lambda fits, task: [fits.knots(i) for i in range(len(fits.stop))],
    ),
    "penalty": (NUMBER, lambda fits, task: fits.penalty),
    "loo_rmse": (NUMBERS, lambda fits, task: fits.loo_rmse),
    "train_mape": (NUMBER, lambda fits, task: fits.train_mape()),
    "train_rmse": (NUMBER, lambda fits, task: fits.train_rmse()),
    "error_quantiles": (
        NUMBERS,
        lambda fits, task: [
            fits.error_quantiles(i, task.coverage) for i in range(len(fits.stop))
        ],
    ),
}

# Optional per-term outputs: the Arrow type and a function that computes the values for one split.
TERM_OUTPUTS = {
    "terms": (pa.list_(pa.string()), SplitFits.term_names),
    "coef": (NUMBERS, SplitFits.coefficients),
    "std_err": (NUMBERS, SplitFits.standard_errors),
    "p_value": (NUMBERS, SplitFits.p_values),
}

# A series can produce a few hundred fits, so results are emitted in chunks rather than once per input batch.
SERIES_PER_OUTPUT_BATCH = 128

DEFAULT_COVERAGE = 0.95


@dataclass(frozen=True)
class FitTask:
    """A `mapInArrow` task that fits configs to the splits of each series and returns one row per fit.

    Each input row has a `series` struct, which is copied to its output rows; `first_day`; weekly arrays of `y_adj`
    and of the configs' events and lag means; and `train_stops`, the exclusive end index of each training window.
    Optional columns are `config_name` to fit only that config, `train_weeks` to limit the training window length,
    and weekly `actuals` to score against instead of `y_adj`.

    A fit's status is 'fitted', 'not_converged', 'too_few_weeks' or 'failed'; for the last two, `knots` is empty
    and the other requested outputs are null. Per-term outputs are populated only for the `summarised_split`.

    If `mape_margin` is set, all configs are fitted, but each series' results are filtered by `prune_configs_by_mape`.
    """

    configs: Sequence[ModelConfig]
    figures: Sequence[str]
    gap: int = 0
    horizon: int = 0
    coverage: float = DEFAULT_COVERAGE
    summarised_split: int = 0
    mape_margin: float | None = None

    def __post_init__(self) -> None:
        validate_coverage(self.coverage)

    @property
    def columns(self) -> dict[str, pa.DataType]:
        """The names and Arrow types of the output columns that follow `series`."""
        return SPLIT_COLUMNS | {
            name: (FIT_OUTPUTS | TERM_OUTPUTS)[name][0] for name in self.figures
        }

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fit all series in one partition."""
        for batch in batches:
            for offset in range(0, batch.num_rows, SERIES_PER_OUTPUT_BATCH):
                with np.errstate(all="ignore"):
                    output_batch = self._fit_batch(
                        batch.slice(offset, SERIES_PER_OUTPUT_BATCH)
                    )
                yield output_batch

    def _fit_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        inputs = {
            name: _unpack(batch[name])
            for name in batch.schema.names
            if name != "series"
        }
        source_rows = []
        outputs = {name: [] for name in self.columns}
        for row in range(batch.num_rows):
            results = self._fit_series(
                {name: values[row] for name, values in inputs.items()}
            )
            if self.mape_margin is not None:
                results = prune_configs_by_mape(list(results), self.mape_margin)
            for result in results:
                nulls = [None] * len(result["split_num"])
                source_rows += [row] * len(nulls)
                for name, values in outputs.items():
                    values.extend(nulls if result.get(name) is None else result[name])
        columns = {
            name: pa.array(outputs[name], dtype, from_pandas=True)
            for name, dtype in self.columns.items()
        }
        return pa.record_batch({"series": batch["series"].take(source_rows), **columns})

    def _fit_series(self, series: dict) -> Iterator[dict]:
        history = History(series["first_day"], series["y_adj"], series)
        stop = series["train_stops"]
        start = stop - (series.get("train_weeks") or stop)
        actual = series.get("actuals", history.y)[
            stop[:, None] + self.gap + np.arange(self.horizon)
        ]
        configs = [
            config
            for config in self.configs
            if config.name == series.get("config_name", config.name)
        ]
        if not configs:
            raise ValueError(
                f"A series asks for the unknown config {series['config_name']!r}"
            )
        for config in configs:
            usable_weeks = history.usable_weeks(config)
            n_train = np.searchsorted(usable_weeks, stop) - np.searchsorted(
                usable_weeks, start
            )
            skipped = np.flatnonzero(n_train < config.min_weeks)
            eligible = np.flatnonzero(n_train >= config.min_weeks)
            outcomes = [(skipped, {"status": ["too_few_weeks"] * len(skipped)})]
            for splits, outcome in outcomes + self._fit_splits(
                history, config, start, stop, eligible
            ):
                yield {
                    "config_name": [config.name] * len(splits),
                    "split_num": splits.tolist(),
                    "is_latest": (splits == len(stop) - 1).tolist(),
                    "train_end_date": history.day(stop[splits] - 1).tolist(),
                    "n_train": n_train[splits].tolist(),
                    "actual": actual[splits],
                    "knots": [[]] * len(splits),
                    **outcome,
                }

    def _fit_splits(
        self,
        history: History,
        config: ModelConfig,
        start: np.ndarray,
        stop: np.ndarray,
        splits: np.ndarray,
    ) -> list[tuple[np.ndarray, dict]]:
        """Fit splits together, retrying them individually on failure so that one bad split does not fail the rest."""
        if not splits.size:
            return []
        try:
            return [
                (
                    splits,
                    self._outcome(
                        SplitFits(history, config, start[splits], stop[splits]), splits
                    ),
                )
            ]
        except np.linalg.LinAlgError:
            if len(splits) == 1:
                return [(splits, {"status": ["failed"]})]
            return [
                self._fit_splits(history, config, start, stop, split)[0]
                for split in splits[:, None]
            ]

    def _outcome(self, fits: SplitFits, splits: np.ndarray) -> dict:
        outcome = {
            "status": np.where(fits.is_converged, "fitted", "not_converged").tolist()
        }
        for name in self.figures:
            if name in FIT_OUTPUTS:
                outcome[name] = FIT_OUTPUTS[name][1](fits, self)
            else:
                split_flags = enumerate(splits == self.summarised_split)
                outcome[name] = [
                    TERM_OUTPUTS[name][1](fits, i) if selected else None
                    for i, selected in split_flags
                ]
        return outcome


def prune_configs_by_mape(results: Sequence[dict], margin: float) -> list[dict]:
    """Drop a series' results for configs whose mean test MAPE exceeds the best by more than the relative `margin`.

    Configs without a MAPE are kept. If any MAPE is NaN, all configs are kept.
    """
    mapes = defaultdict(list)
    for result in results:
        if "forecast" in result:
            mapes[result["config_name"][0]].extend(
                _test_mapes(result["actual"], result["forecast"])
            )
    mean_mapes = {name: np.mean(values) for name, values in mapes.items() if values}
    threshold = np.min([*mean_mapes.values(), np.inf]) * (1 + margin)
    pruned_configs = {name for name, mean in mean_mapes.items() if mean > threshold}
    return [
        result for result in results if pruned_configs.isdisjoint(result["config_name"])
    ]


def validate_coverage(coverage: float) -> None:
    """Raise ValueError unless `coverage` is strictly between 0 and 1."""
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage is a share between 0 and 1, not {coverage}")


def _test_mapes(actual: np.ndarray, forecast: np.ndarray) -> np.ndarray:
    """Return the test MAPE of each split where it is defined. Must match `test_mape` from `with_test_metrics`."""
    is_valid = ~np.isnan(actual) & ~np.isnan(forecast) & (actual != 0)
    error_sums = np.abs((actual - forecast) / actual).sum(axis=1, where=is_valid)
    n_weeks = is_valid.sum(axis=1)
    return 100 * (error_sums[n_weeks > 0] / n_weeks[n_weeks > 0])


def _unpack(column: pa.Array) -> Sequence:
    """Convert an Arrow column to per-row values; lists become NumPy arrays with NaN for null."""
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )
