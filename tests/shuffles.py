"""Test helper for measuring shuffle write size."""

import os
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the total bytes of new shuffle files left in a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in local_dirs:
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = os.path.getsize(file)
        return sizes

    sizes_before = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )
