"""Tunable detector settings and their defaults."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters; `contamination` is the fraction of rows to flag."""

    trees: int = 50
    sample_size: int = 256
    contamination: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 2:
            raise ValueError("a forest needs at least one tree and two rows per tree")
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")
        if self.seed < 0:
            raise ValueError("seed must not be negative")


@dataclass(frozen=True)
class MonitorSettings:
    """Detector settings for the monitor. `enable_rules` covers the z-score and failure checks."""

    window_n: int = 10
    z_threshold: float = 2.5
    enable_rules: bool = True
    enable_forest: bool = False
    forest: ForestSettings = field(default_factory=ForestSettings)

    def __post_init__(self) -> None:
        if self.window_n < 1 or not self.z_threshold > 0:
            raise ValueError("window_n and z_threshold must be positive")


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds above which the drift monitor reports drift."""

    psi: float = 0.2
    ks_coefficient: float = 1.3581
    null_rise_points: float = 5.0
    mean_shift: float = 0.5
    metric_change: float = 0.2
