"""Expiry of old table versions, so that repeated refreshes do not fill the storage.

Finding what may go and removing it are two steps: :func:`table_versions` only lists,
and :func:`remove_versions` removes what such a list marks as no longer needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from tripmart.sources.store import WRITTEN_HERE, TableStore

#: A version stays readable for so many days after the next one has replaced it.
KEEP_DAYS = 30


@dataclass(frozen=True)
class TableVersion:
    path: str
    written_at: dt.datetime
    row_count: int
    is_kept: bool


def table_versions(
    store: TableStore, name: str, keep_days: int = KEEP_DAYS, databases: list[str] | None = None
) -> list[TableVersion]:
    """Complete versions of a table, oldest first, each with its rows and whether it is still needed.

    A version is needed if a name in ``databases`` (default: the store's own) reads
    it, or if readers may still hold it: the next version replaced it less than
    ``keep_days`` before the newest version was written.
    """
    versions = []
    for folder in store.complete_versions(name):
        written = dt.datetime.fromtimestamp(store.modified_at(f"{folder}/_SUCCESS") / 1000, dt.timezone.utc)
        versions.append((folder, written))
    named = store.named_versions(databases)
    newest = versions[-1][1] if versions else None
    replaced = [written for _, written in versions[1:]]
    out = []
    for (folder, written), next_written in zip(versions, [*replaced, None]):
        recent = next_written is None or newest - next_written < dt.timedelta(days=keep_days)
        rows = store.spark.read.parquet(folder).count()
        out.append(TableVersion(folder, written, rows, recent or folder.rsplit("/", 1)[-1] in named))
    return out


def remove_versions(store: TableStore, versions: list[TableVersion]) -> list[TableVersion]:
    """Remove the listed versions that are not needed and return them.

    Only folders that this process has written are removed; others stay for whoever keeps
    the warehouse.  Afterwards every version to keep must still have all its rows.
    """
    removed = [v for v in versions if not v.is_kept and v.path in WRITTEN_HERE]
    for version in removed:
        store.remove_folder(version.path)
    for version in versions:
        if version.is_kept and store.spark.read.parquet(version.path).count() != version.row_count:
            raise RuntimeError(f"{version.path} no longer has its {version.row_count} rows")
    return removed
