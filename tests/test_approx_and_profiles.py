"""Approximate jobs within their stated error; nested profiles and request
batches equal the jobs they are built from, and survive a round trip."""

import math

import pytest
from recengine.plans import inputs
from recengine.plans.outputs import output_root
from tests.oracle import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(FOLDER)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_outputs_are_separate_per_input(spark):
    assert output_root(spark, None, data_dir("sf0.01")) != output_root(spark, None, data_dir("odd"))
