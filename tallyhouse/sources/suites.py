"""Read and write data quality suites as YAML files, one per table."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import yaml

from tallyhouse.operators.quality.suites import Suite
from tallyhouse.runtime.files import Folder

_SUFFIXES = (".yml", ".yaml")


def load_suites(folder: str | os.PathLike | Folder) -> list[Suite]:
    """Load every ``.yml`` and ``.yaml`` suite in a local path or ``Folder``. Raise if any does not specify a table."""
    if isinstance(folder, Folder):
        yaml_by_path = {
            (folder / name).path: folder.read_text(name)
            for name in folder.names()
            if name.endswith(_SUFFIXES)
        }
    else:
        paths = sorted(
            path for path in Path(folder).iterdir() if path.suffix in _SUFFIXES
        )
        yaml_by_path = {str(path): path.read_text(encoding="utf-8") for path in paths}
    if not yaml_by_path:
        raise FileNotFoundError(f"There are no suite files in {folder}")
    return [
        Suite.of(yaml.safe_load(text), source_path)
        for source_path, text in yaml_by_path.items()
    ]


def write_suites(
    folder: Folder, tables: Sequence[str], expectations: Mapping[str, object]
) -> None:
    """Write a suite file with the given expectations for each table. Raise before writing if any already exists."""
    existing_files = set(folder.names())
    if conflicts := [
        table + suffix
        for table in tables
        for suffix in _SUFFIXES
        if table + suffix in existing_files
    ]:
        raise ValueError(
            f"{folder.path} holds {conflicts} already; suite files are never overwritten"
        )
    for table in dict.fromkeys(tables):
        text = yaml.safe_dump(
            {"table": table, **expectations},
            sort_keys=False,
            default_flow_style=None,
            width=120,
        )
        folder.touch(f"{table}.yml", text)
