"""A local session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from sensorflow.plans.streams import line_stream_echo
from sensorflow.session import build_session, checkpoint_root, new_run_dir

spark = build_session("local[2]", 2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert checkpoint_root(spark) == checkpoint_root(spark)
assert new_run_dir(spark, "a").startswith(checkpoint_root(spark) + "/a-")
assert spark.range(5).checkpoint().count() == 5
assert line_stream_echo(spark, sys.argv[1]).count() > 0
"""


def test_checkpoints_work_without_a_configured_folder(sf0001, tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf0001], env=env, capture_output=True, text=True,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert done.returncode == 0, done.stderr[-2000:]
