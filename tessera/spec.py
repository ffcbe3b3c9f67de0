"""Dataset configuration: zooms, cell areas, time step, measures and columns.

A dataset is described once, as JSON in the catalog, and every job reads the
same frozen `DatasetSpec`.  Layers group datasets whose values are added into
one series of a map request.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

# Nominal cell area in square metres for zooms 0 to 12: the default grid.
DEFAULT_CELL_AREAS = (
    1e11, 5e10, 2e10, 1.25e10, 2e9, 5e8, 1.25e8, 2e7, 5e6, 1.25e6, 2e5, 5e4, 12500.0,
)

# Length of one degree of latitude in metres, used to turn an area into a side.
METERS_PER_DEGREE = 111320.0

# Columns every level row carries and a filter may always name.
BASE_FILTER_COLUMNS = ("timestamp", "lat", "lon", "htime")

# Configuration keys that hold connection secrets and are never stored.
CREDENTIAL_KEYS = ("password", "user", "host")

INTERVAL_SECONDS = {"hour": 3600, "day": 86400, "10days": 864000}


@dataclass(frozen=True)
class Measure:
    """One heatmap measure: `func(column) AS alias`."""

    column: str
    func: str
    alias: str


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    max_zoom: int = 12
    cell_areas: tuple = DEFAULT_CELL_AREAS
    step_seconds: int = 3600
    measures: tuple = (Measure("hours", "sum", "count"),)
    extra_columns: tuple = ()
    search_columns: tuple = ()
    position_columns: tuple = ()
    temporal_aggregation: bool = False
    cache_zooms: tuple = (0, 2)
    partition_time: str = "monthly"

    def __post_init__(self):
        if len(self.cell_areas) < self.max_zoom + 1:
            raise ValueError(f"{self.name}: cell areas missing for zooms up to {self.max_zoom}")
        if self.step_seconds <= 0:
            raise ValueError(f"{self.name}: time step must be positive")

    @property
    def zooms(self) -> tuple:
        return tuple(range(self.max_zoom + 1))

    def side(self, zoom: int) -> float:
        """Nominal cell side in degrees at a zoom."""
        return math.sqrt(self.cell_areas[zoom]) / METERS_PER_DEGREE

    @property
    def filter_columns(self) -> tuple:
        """Columns a layer filter may reference."""
        cols = list(self.search_columns)
        cols += [c for c in BASE_FILTER_COLUMNS if c not in cols]
        return tuple(cols)

    def measure(self, alias: str | None = None) -> Measure:
        """The measure with this alias; by default the one named `count`, else the first."""
        if alias is None:
            for m in self.measures:
                if m.alias == "count":
                    return m
            return self.measures[0]
        for m in self.measures:
            if m.alias == alias:
                return m
        raise KeyError(f"{self.name} has no measure {alias!r}")

    def same_grid(self, other: "DatasetSpec") -> bool:
        return (
            tuple(self.cell_areas[: self.max_zoom + 1]) == tuple(other.cell_areas[: other.max_zoom + 1])
            and self.step_seconds == other.step_seconds
        )

    @classmethod
    def from_config(cls, config) -> "DatasetSpec":
        """Build a spec from a catalog configuration (dict or JSON text)."""
        cfg = json.loads(config) if isinstance(config, str) else dict(config)
        heat = cfg.get("heatmap") or {}
        measures = tuple(
            Measure(c["column"], c["func"], c["alias"]) for c in heat.get("columns", [])
        ) or (Measure("hours", "sum", "count"),)
        target = cfg.get("target") or {}
        return cls(
            name=cfg["name"],
            max_zoom=int(cfg.get("maxZoom", 12)),
            cell_areas=tuple(float(a) for a in cfg.get("cellsByZoom", DEFAULT_CELL_AREAS)),
            step_seconds=int(heat.get("time", 86400)),
            measures=measures,
            extra_columns=tuple(cfg.get("extraColumns", ())),
            search_columns=tuple(cfg.get("searchColumns", ())),
            position_columns=tuple((cfg.get("position") or {}).get("columns", ())),
            temporal_aggregation=bool(heat.get("temporalAggregation", False)),
            cache_zooms=(int(heat.get("fromLevelCache", 0)), int(heat.get("toLevelCache", 2))),
            partition_time=target.get("partitionTime", "monthly"),
        )

    def to_config(self) -> dict:
        """Configuration without credentials, suitable for the catalog."""
        return {
            "name": self.name,
            "maxZoom": self.max_zoom,
            "cellsByZoom": list(self.cell_areas),
            "extraColumns": list(self.extra_columns),
            "searchColumns": list(self.search_columns),
            "position": {"columns": list(self.position_columns)},
            "heatmap": {
                "time": self.step_seconds,
                "columns": [{"column": m.column, "func": m.func, "alias": m.alias} for m in self.measures],
                "temporalAggregation": self.temporal_aggregation,
                "fromLevelCache": self.cache_zooms[0],
                "toLevelCache": self.cache_zooms[1],
            },
            "target": {"partitionTime": self.partition_time},
        }


@dataclass(frozen=True)
class Layer:
    """Datasets whose values are added into one series, with one filter."""

    datasets: tuple
    filter: str | None = None

    @classmethod
    def parse(cls, ids: str, filter: str | None = None) -> "Layer":
        return cls(tuple(i.strip() for i in ids.split(",") if i.strip()), filter)


def check_same_grid(specs) -> None:
    """Layers are only comparable on one grid and time step."""
    specs = list(specs)
    for s in specs[1:]:
        if not specs[0].same_grid(s):
            raise ValueError(
                f"datasets {specs[0].name} and {s.name} differ in grid or time step; "
                "their cells cannot be aligned"
            )


def check_interval(spec: DatasetSpec, interval: str | None) -> int:
    """Seconds of a requested interval; an interval finer than the step is rejected."""
    if interval is None:
        return spec.step_seconds
    if interval not in INTERVAL_SECONDS:
        raise ValueError(f"unknown interval {interval!r}")
    seconds = INTERVAL_SECONDS[interval]
    if seconds < spec.step_seconds:
        raise ValueError(
            f"interval {interval!r} is finer than the {spec.step_seconds} s step of {spec.name}"
        )
    return seconds
