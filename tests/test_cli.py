"""The command-line runner resolves job names and writes results."""

import os

import pytest

from reelhouse.__main__ import main, resolve
from reelhouse.plans import analyses
from tests.support import snapshot


def test_resolve_finds_jobs_by_module_and_function():
    assert resolve("analyses.top_episodes_tsv") is analyses.top_episodes_tsv
    with pytest.raises(SystemExit):
        resolve("analyses.no_such_job")
    with pytest.raises(SystemExit):
        resolve("top_episodes_tsv")


def test_main_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "out")
    main(["analyses.performer_ratings_tsv", snapshot("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == analyses.performer_ratings_tsv(spark, snapshot("sf0.001")).count()
