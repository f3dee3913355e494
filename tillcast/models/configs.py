"""Candidate model configs. Configs are validated on construction, so an invalid one never reaches model fitting."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

DAYS_PER_YEAR = 365.25

# Default lags, in weeks, averaged by the lag mean feature.
LAGS = (1, 2, 3, 4)

# Each week's events are encoded as a bitmask in a single long.
MAX_EVENTS = 63

# Base-10 exponents of the ridge penalty search grid.
LOG_PENALTIES = tuple(range(-5, 6))

ALGORITHMS = ("least_squares", "ridge", "gamma")


class Event(NamedTuple):
    """An indicator term that is 1 `shift` weeks after each date of a listed event; -1 marks the week before."""

    name: str
    shift: int = 0

    @property
    def term(self) -> str:
        """The term name, e.g. `easter`, `easter_before` or `easter_2_after`."""
        offset = f"{abs(self.shift)}_" if abs(self.shift) > 1 else ""
        return (
            f"{self.name}_{offset}{'before' if self.shift < 0 else 'after'}"
            if self.shift
            else self.name
        )


# Default events. The "lead" events are listed as the weeks after the holidays.
HOLIDAYS = tuple(
    map(Event, ("easter", "easterlead", "thanksgiving", "thanksgivinglead"))
)


class Season(NamedTuple):
    """A seasonal period: its length, the highest Fourier order weekly data can resolve, and its term name prefix."""

    months: int
    max_order: int
    prefix: str


SEASONS = {
    "year": Season(12, 26, ""),
    "quarter": Season(3, 6, "quarter_"),
    "month": Season(1, 2, "month_"),
}


@dataclass(frozen=True)
class ChangepointConfig:
    """Settings for trend changepoint detection.

    Candidate changepoints are `spacing_days` apart and at least `tail_days` before the end of training. `strength`
    is the regularisation strength, as a fraction of the penalty that would eliminate all candidates. The yearly
    seasonality fitted alongside them may change every `season_change_days`.
    """

    strength: float
    spacing_days: int = 14
    tail_days: int = 180
    yearly_order: int = 15
    season_change_days: int | None = None

    def __post_init__(self) -> None:
        _require(self, 0 < self.strength <= 1, "strength must be above 0 and at most 1")
        _require(
            self,
            self.spacing_days > 0 and self.tail_days >= 0,
            "spacing or tail is out of range",
        )
        _require(
            self,
            0 <= self.yearly_order <= SEASONS["year"].max_order,
            "yearly order is out of range",
        )
        interval = self.season_change_days
        _require(
            self,
            interval is None or interval > 0,
            "the season must last for a positive number of days",
        )


@dataclass(frozen=True)
class ModelConfig:
    """Settings for a regression of weekly sales on a linear trend and the enabled terms.

    `events` are names from the holiday list, or (name, shift in weeks) pairs. Enabling `lag_mean` adds the mean
    of the values `lags` weeks earlier as a feature. Forecasts are clipped to a minimum of `floor`.

    Fitting is skipped with fewer than `min_weeks` usable training weeks; at least two years are needed to
    separate yearly seasonality from trend.
    """

    name: str
    algorithm: str = "least_squares"
    yearly_order: int = 15
    quarterly_order: int = 0
    monthly_order: int = 0
    events: Sequence[Event] = HOLIDAYS
    changepoints: ChangepointConfig | None = None
    lag_mean: bool = False
    lags: Sequence[int] = LAGS
    floor: float = 0.0
    min_weeks: int = 104

    def __post_init__(self) -> None:
        events = tuple(
            Event(event) if isinstance(event, str) else Event(*event)
            for event in self.events
        )
        for name, value in (
            ("events", events),
            ("lags", tuple(self.lags)),
            ("floor", float(self.floor)),
        ):
            object.__setattr__(self, name, value)
        _require(
            self,
            all(isinstance(shift, int) for _, shift in events),
            "shifts must be whole weeks",
        )
        _require(
            self,
            len(set(events)) == len(events) <= MAX_EVENTS,
            f"name up to {MAX_EVENTS} events, each once",
        )
        _require(
            self,
            all(isinstance(lag, int) and lag > 0 for lag in self.lags),
            "lags must be whole weeks back",
        )
        _require(
            self,
            0 < len(set(self.lags)) == len(self.lags),
            "name at least one lag, and each once",
        )
        _require(
            self,
            self.lag_mean or self.lags == LAGS,
            "lags need the lag mean switched on",
        )
        _require(self, math.isfinite(self.floor), "the floor must be finite")
        _require(self, self.name.isidentifier(), "the name must be a single word")
        _require(
            self,
            self.algorithm in ALGORITHMS,
            f"the algorithm must be one of {ALGORITHMS}",
        )
        for season, order in self.season_orders.items():
            _require(
                self,
                0 <= order <= SEASONS[season].max_order,
                f"the {season}'s order is out of range",
            )
        _require(
            self,
            not (self.lag_mean and self.algorithm == "gamma"),
            "a gamma model takes no lag mean",
        )
        _require(self, self.min_weeks > 0, "min_weeks must be positive")

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> ModelConfig:
        """Build a config from `dataclasses.asdict` output or hand-written JSON. Setting `lags` implies `lag_mean`."""
        try:
            changepoints = settings.get("changepoints") and ChangepointConfig(
                **settings["changepoints"]
            )
            return cls(
                **{
                    "lag_mean": "lags" in settings,
                    **settings,
                    "changepoints": changepoints,
                }
            )
        except TypeError as exc:
            raise ValueError(f"Invalid config, {exc}: {settings}") from None

    @property
    def events_column(self) -> str:
        """The name of the history column that holds this config's event bitmask."""
        if self.events == HOLIDAYS[: len(self.events)]:
            return "holiday_bits"
        return f"holiday_bits_{hashlib.sha256(repr(self.events).encode()).hexdigest()[:12]}"

    @property
    def lags_column(self) -> str:
        """The name of the history column that holds this config's lag mean."""
        return "_".join(["lag_mean", *map(str, sorted(self.lags))])

    @property
    def season_orders(self) -> dict[str, int]:
        """The Fourier order (number of sine and cosine pairs) of each seasonal period."""
        return {
            "year": self.yearly_order,
            "quarter": self.quarterly_order,
            "month": self.monthly_order,
        }

    @property
    def terms(self) -> list[str]:
        """The term names in coefficient order, excluding the hinge terms that follow them."""
        fourier_terms = [
            f"{SEASONS[season].prefix}{func_name}_{k}"
            for season, order in self.season_orders.items()
            for k in range(1, order + 1)
            for func_name in ("sin", "cos")
        ]
        holidays = [event.term for event in self.events]
        return [
            "intercept",
            "growth",
            *holidays,
            *fourier_terms,
            *(["lag_mean"] if self.lag_mean else []),
        ]


def _require(config: object, condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(f"Invalid config, {message}: {config}")


def _index_by_name(*configs: ModelConfig) -> dict[str, ModelConfig]:
    return {config.name: config for config in configs}


LIGHT_CHANGEPOINTS = ChangepointConfig(strength=0.6)
NORMAL_CHANGEPOINTS = ChangepointConfig(strength=0.5, season_change_days=365)

TREND = ModelConfig("SK0", yearly_order=0, events=(), min_weeks=2)
SEASONAL = ModelConfig("SK1")
GAMMA = ModelConfig("SK5", "gamma")
LEAST_SQUARES_MODELS = (TREND, SEASONAL)

# Candidate models for a twelve-week forecast horizon.
MARKET_CONFIGS = _index_by_name(
    TREND,
    SEASONAL,
    ModelConfig("SK2", changepoints=LIGHT_CHANGEPOINTS),
    ModelConfig("SK3", "ridge", yearly_order=25, changepoints=NORMAL_CHANGEPOINTS),
    ModelConfig("SK4", "ridge", yearly_order=25, changepoints=LIGHT_CHANGEPOINTS),
    GAMMA,
    ModelConfig("SK6", "gamma", changepoints=LIGHT_CHANGEPOINTS),
)

# Candidate models for an eight-week forecast horizon. These allow changepoints closer to the end of training.
DISCOUNT_CONFIGS = _index_by_name(
    SEASONAL,
    ModelConfig("SK2", changepoints=replace(LIGHT_CHANGEPOINTS, tail_days=90)),
    ModelConfig(
        "SK3",
        "ridge",
        yearly_order=25,
        changepoints=replace(NORMAL_CHANGEPOINTS, tail_days=90),
    ),
    ModelConfig(
        "SK4",
        "ridge",
        yearly_order=25,
        changepoints=replace(LIGHT_CHANGEPOINTS, tail_days=90),
    ),
    ModelConfig(
        "SK5",
        "ridge",
        yearly_order=25,
        changepoints=replace(LIGHT_CHANGEPOINTS, tail_days=90),
        lag_mean=True,
    ),
)

# Candidate models as plain dicts: one with extra holidays, one autoregressive, and a linear trend floored at 100.
CUSTOM_CONFIGS = (
    {
        "name": "festive",
        "events": [*HOLIDAYS, "christmas", ("easter", -1), ("thanksgiving", -1)],
    },
    {
        "name": "recent",
        "events": ["easter", "thanksgiving", "christmas"],
        "yearly_order": 6,
        "lags": [1, 2, 52],
    },
    {"name": "plain", "events": [], "yearly_order": 0, "floor": 100},
)


def resolve_configs(
    enabled: Iterable[str | Mapping | ModelConfig],
    candidates: Mapping[str, ModelConfig] = MARKET_CONFIGS,
) -> list[ModelConfig]:
    """Resolve candidate names, settings mappings and custom configs into a list of configs sorted by name."""
    parsed = [
        ModelConfig.from_settings(item) if isinstance(item, Mapping) else item
        for item in enabled
    ]
    configs = [
        candidates.get(item, item) if isinstance(item, str) else item for item in parsed
    ]
    unknown = [item for item in configs if not isinstance(item, ModelConfig)]
    if unknown:
        raise ValueError(
            f"Unknown configs {unknown}; the candidates are {list(candidates)}"
        )
    names = [config.name for config in configs]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"Enable at least one config, and each name only once: {names}"
        )
    return sorted(configs, key=lambda config: config.name)
