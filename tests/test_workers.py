"""Python-worker code runs when the package is importable only on the submitting side."""

from __future__ import annotations

import ast
import os
import subprocess
import sys
import tempfile

SCRIPT = r"""
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tessella.operators import features, models
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
rows = [(1, -1.0, -1.0, -1.0), (1, -1.0, 1.0, -1.0), (1, 1.0, -1.0, -1.0), (1, 1.0, 1.0, 1.0)]
df = features.with_features(spark.createDataFrame(rows, "run_id long, x1 double, x2 double, label double"), "raw")
print(models.fit_least_squares(df).first().weights)
spark.stop()
"""


def test_udfs_run_from_another_directory():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    elsewhere = tempfile.mkdtemp(prefix="tessella-cwd-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, root], cwd=elsewhere, env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr[-2000:]
    weights = ast.literal_eval(out.stdout.strip().splitlines()[-1])
    assert all(abs(a - b) < 1e-9 for a, b in zip(weights, [-0.5, 0.5, 0.5]))
