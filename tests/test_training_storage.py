"""Tests for the disk usage of running training jobs."""

from contextlib import ExitStack
from functools import partial
from pathlib import Path

import pytest
from tallyfold.operators.purchases.periods import Period
from tallyfold.sources.tables import read_table
from tallyfold.workspace import SHUFFLE_CLEANUP_SETTING, exists, freeing_shuffles

PERIODS = (Period("m", 3, 0),)
RULES = ({"total": ["sum"]},)


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_fit_ends(spark):
    session = spark.newSession()
    first_fit = ExitStack()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    first_fit.enter_context(freeing_shuffles(session))
    with freeing_shuffles(session):
        first_fit.close()
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
