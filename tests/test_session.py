"""Intermediate tables live until the session is closed."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import os, sys
from salestar.session import build_session, close_session, materialize, store

folder = sys.argv[1]
spark = build_session("local[1]", extra_conf={"spark.checkpoint.dir": folder})
rows = materialize(spark.range(5), "numbers")
store(rows.filter("id > 2"), f"{folder}/output")
assert rows.count() == 5
close_session(spark)
"""


def test_closing_a_session_deletes_intermediate_tables_only():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", SCRIPT, folder], check=True, cwd=root, timeout=120)
    left = [name for _, names, _ in os.walk(folder) for name in names]
    assert "output" in left and not any("numbers" in name for name in left)
