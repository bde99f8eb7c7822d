"""Where jobs write when the session names no shared folder (a local session without settings)."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

from tests.conftest import DATA_DIR

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    from recordflow.plans import writes
    from recordflow.storage import shared_dir

    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    assert spark.conf.get("spark.checkpoint.dir", None) is None
    first = shared_dir(spark)
    assert shared_dir(spark) == first
    assert writes.roster_partitioned_write(spark, sys.argv[1]).count() > 0
    print("shared", first)
    """
)


def test_local_session_without_settings_gets_its_own_folder(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir), PYTHONPATH=str(Path(__file__).resolve().parents[1]))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, f"{DATA_DIR}/sf0.001"], env=env, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "shared" in done.stdout
