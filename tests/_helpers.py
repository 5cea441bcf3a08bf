"""Shared test helpers."""

from __future__ import annotations

import contextlib


@contextlib.contextmanager
def unmerged_partitions(spark):
    """Keep small shuffle partitions apart, as those of a large input are."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.unset(setting)
