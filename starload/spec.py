"""Declarative specs that drive every load.

A feed is a source view delivered as a full snapshot; a table is a dimension,
bridge or fact kept current from that feed.  Operators read these frozen specs
instead of hard-coding column lists, so one merge implementation serves all
ten loads and the archived hierarchy variants.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    """Switches between the legacy behaviour and the corrected one.

    ``legacy()`` reproduces the legacy warehouse results (plain ``<>``
    change detection, keys from the source's largest id, ``NOT IN`` closing).
    ``safe()`` turns on every correction and is the one to run in production.
    """

    null_safe: bool = False
    keys_from_target: bool = False
    reopen: bool = False
    close_open_only: bool = False
    reject_bad_keys: bool = False
    allow_empty: bool = False

    @staticmethod
    def legacy() -> "Policy":
        return Policy()

    @staticmethod
    def safe(allow_empty: bool = False) -> "Policy":
        return Policy(True, True, True, True, True, allow_empty)


@dataclass(frozen=True)
class FeedSpec:
    """A source view: its CSV header names and the typed staging columns.

    ``header`` holds the source's own column names, which drift from the
    staging names; binding between the two is by position only.
    """

    name: str
    header: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]
    text_limits: tuple[tuple[str, int], ...] = ()
    # Integer columns that arrive as decimals and are rounded half away from zero.
    rounded: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def landing_name(self) -> str:
        return self.name.lower()


@dataclass(frozen=True)
class KeyRule:
    """A surrogate key assigned to inserted rows: base + (dense) rank."""

    name: str
    rank_on: str
    dense: bool = False
    base_on: str | None = None

    @property
    def base_column(self) -> str:
        return self.base_on or self.rank_on


@dataclass(frozen=True)
class TableSpec:
    """A target table and how a snapshot is merged into it.

    ``data`` are the columns taken from the snapshot, ``match_on`` the natural
    id, ``tracked`` the columns whose change triggers an update and
    ``updated`` those an update overwrites.  ``flag`` is ``"boolean"`` for
    the live tables and ``"YN"`` for the archived hierarchy loads; ``None``
    means the table carries no audit columns (the fact).
    """

    name: str
    data: tuple[tuple[str, str], ...]
    match_on: tuple[str, ...]
    tracked: tuple[str, ...]
    keys: tuple[KeyRule, ...]
    layout: tuple[str, ...]
    updated: tuple[str, ...] = ()
    flag: str | None = "boolean"
    close_missing: bool = True
    concat_match: bool = False
    reopen_on_change: bool = False
    derived: tuple[tuple[str, str], ...] = field(default=())

    @property
    def data_names(self) -> list[str]:
        return [c for c, _ in self.data]

    @property
    def update_columns(self) -> tuple[str, ...]:
        return self.updated or self.tracked

    @property
    def audit(self) -> bool:
        return self.flag is not None

    def schema_ddl(self) -> str:
        types = dict(self.data)
        for k in self.keys:
            types[k.name] = "bigint"
        for name, _ in self.derived:
            types[name] = "timestamp_ntz"
        if self.audit:
            types["REC_START_TS"] = "timestamp_ntz"
            types["REC_END_TS"] = "timestamp_ntz"
            types["REC_CLOSE_FLG"] = "boolean" if self.flag == "boolean" else "string"
        return ", ".join(f"{c} {types[c]}" for c in self.layout)
