"""Thresholds and run parameters of a quality check.

All rules read their bounds from a frozen ``CheckConfig``; its defaults are the
documented ones. Run time and ``as_of`` are always explicit, so a job never
reads the clock and reruns give the same run ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime

from .functions.times import as_date, as_utc

# Default bounds of the anomaly rules.
NULL_RATE_WARNING = 0.05
NULL_RATE_CRITICAL = 0.20
VOLUME_DROP_RATIO = 0.70
VOLUME_SPIKE_RATIO = 2.0
IQR_FENCE = 1.5
ZSCORE_THRESHOLD = 3.0
LOW_CARDINALITY_LIMIT = 5
MIN_VOLUME_DAYS = 3
DEFAULT_LOOKBACK_DAYS = 7
MIN_LOOKBACK_DAYS = 1
MAX_LOOKBACK_DAYS = 90
TOP_VALUES = 5
SAMPLE_FRACTION = 0.10
SAMPLE_CAP = 100_000
CHAT_TEXT_LIMIT = 2900
DEFAULT_DATE_COLUMN = "created_at"
DEFAULT_CHANNELS = ("slack", "email")


@dataclass(frozen=True)
class CheckConfig:
    """Parameters of one check run.

    ``run_time`` stamps the run id and profile time; ``as_of`` is the day the
    volume lookback counts back from. ``run_suffix`` tells runs of the same second apart.
    """

    run_time: datetime
    as_of: date
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    null_warning: float = NULL_RATE_WARNING
    null_critical: float = NULL_RATE_CRITICAL
    volume_drop: float = VOLUME_DROP_RATIO
    volume_spike: float = VOLUME_SPIKE_RATIO
    iqr_fence: float = IQR_FENCE
    min_volume_days: int = MIN_VOLUME_DAYS
    date_col: str | None = DEFAULT_DATE_COLUMN
    channels: tuple[str, ...] = field(default=DEFAULT_CHANNELS)
    run_suffix: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_time", as_utc(self.run_time))
        object.__setattr__(self, "as_of", as_date(self.as_of))
        if not MIN_LOOKBACK_DAYS <= self.lookback_days <= MAX_LOOKBACK_DAYS:
            raise ValueError(
                f"lookback_days must lie in {MIN_LOOKBACK_DAYS}..{MAX_LOOKBACK_DAYS}, got {self.lookback_days}"
            )
        if not 0.0 <= self.null_warning <= 1.0:
            raise ValueError(f"null_warning must lie in 0..1, got {self.null_warning}")

    def with_(self, **changes) -> CheckConfig:
        return replace(self, **changes)

    @property
    def run_id(self) -> str:
        return "qc_" + self.run_time.strftime("%Y%m%d_%H%M%S") + self.run_suffix
