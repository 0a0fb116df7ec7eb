"""Where each zone of the warehouse lives under one configured root."""

from __future__ import annotations

from dataclasses import dataclass, field

# Zones whose location may be set apart from the root, e.g. a stream landing
# written by an external producer or bronze tables kept by another team.
OVERRIDABLE = ("raw_movies", "bronze_users", "bronze_movies", "batch_landing", "stream_landing")


@dataclass(frozen=True)
class Layout:
    """Paths of every table of the warehouse.

    ``root`` holds the raw, bronze, silver and gold zones and the job state;
    ``paths`` may place any zone of :data:`OVERRIDABLE` elsewhere.
    """

    root: str
    paths: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        unknown = set(self.paths) - set(OVERRIDABLE)
        if unknown:
            raise ValueError(f"unknown zone(s): {sorted(unknown)}")

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _zone(self, name: str, *default: str) -> str:
        return self.paths.get(name) or self._p(*default)

    @property
    def raw_movies(self) -> str:
        return self._zone("raw_movies", "raw", "movies")

    @property
    def bronze_users(self) -> str:
        return self._zone("bronze_users", "bronze", "users")

    @property
    def bronze_movies(self) -> str:
        return self._zone("bronze_movies", "bronze", "movies")

    @property
    def batch_landing(self) -> str:
        return self._zone("batch_landing", "bronze", "watch_history")

    @property
    def stream_landing(self) -> str:
        return self._zone("stream_landing", "bronze", "watch_history_stream")

    def silver(self, table: str) -> str:
        return self._p("silver", table)

    def gold(self, mart: str) -> str:
        return self._p("gold", mart)

    def state(self, name: str) -> str:
        return self._p("_state", name)
