"""Ships this package's code to the executors, so that they need no installation."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext

PACKAGE = Path(__file__).resolve().parents[1]


@lru_cache(maxsize=1)
def _archive() -> tuple[str, tempfile.TemporaryDirectory]:
    """A zip of the package. The driver serves it from this folder, which goes when the process ends."""
    folder = tempfile.TemporaryDirectory(prefix="deskmetrics-")
    source = Path(folder.name, "source")
    shutil.copytree(PACKAGE, source / PACKAGE.name, ignore=shutil.ignore_patterns("__pycache__"))
    return shutil.make_archive(str(Path(folder.name, PACKAGE.name)), "zip", source), folder


@lru_cache(maxsize=8)
def _ship(application: str) -> None:
    SparkContext.getOrCreate().addPyFile(_archive()[0])


def ship_package() -> None:
    """Add the package to the active Spark application's Python files, once."""
    if PACKAGE.is_dir():
        _ship(SparkContext.getOrCreate().applicationId)
