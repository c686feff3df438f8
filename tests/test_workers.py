"""Python workers run the grouped-pandas steps without the package on their own import path."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_distance_blocks_run_from_another_working_directory(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from genefold.operators.matrix import column_distances
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2").getOrCreate())
        df = spark.createDataFrame([("E", "g1", "s1", 1.0), ("E", "g1", "s2", 4.0)], "e string, g string, s string, v double")
        row = column_distances(df, "e", "g", "s", "v").first()
        print("distance", row.distance)
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                          timeout=600)
    assert "distance 3.0" in done.stdout, done.stderr[-2000:]
