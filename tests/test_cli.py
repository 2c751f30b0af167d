"""The command line publishes every report."""

from __future__ import annotations

import os

from shelfstat.cli import main
from tests.conftest import sf_dir


def test_publish_command_writes_every_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "published")
    main(["publish", sf_dir("sf0.001"), out])
    manifest = spark.read.parquet(os.path.join(out, "_manifest")).collect()
    assert len(manifest) == 54
    for m in manifest:
        assert os.path.exists(os.path.join(out, m.report, m.layout, "_SUCCESS"))
