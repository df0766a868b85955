"""Reference SQL (DuckDB dialect) stating what several jobs return, over the raw tables
registered as views under their own names. Used by the tests as an independent check."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL for job ``name`` with its shared fragments filled in."""
    return _text(name).format(
        valid_trips=_text("_valid_trips").split("\n", 1)[1],
        weather_reports_clean=_text("weather_reports_clean"),
        weather_daily=_text("weather_daily"),
        census_tracts=_text("census_tracts"),
        weather_hourly=_text("weather_hourly").format(weather_reports_clean=_text("weather_reports_clean")),
    )


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
