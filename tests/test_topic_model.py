"""Topic model: letters' topics, their speed, and the learned prior."""

from __future__ import annotations

import numpy as np
import pytest
from tidepool.plans import letters
from tidepool.session import spread


def test_every_core_gets_as_many_parts(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100).repartition(cores + 1)).rdd.getNumPartitions() == 2 * cores
    assert spread(spark.range(100).coalesce(1)).rdd.getNumPartitions() == cores
