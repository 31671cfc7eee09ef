"""The command-line runner lists every named query and stores a result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from tests.conftest import tables_dir


def test_runner_writes_parquet():
    out = os.path.join(tempfile.mkdtemp(prefix="shoplog-cli-"), "funnel")
    ckpt = tempfile.mkdtemp(prefix="shoplog-cli-ckpt-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    cmd = [sys.executable, "-m", "shoplog", "event_totals", tables_dir("sf0.001"), out, "--checkpoint-dir", ckpt]
    subprocess.run(cmd, check=True, env=env, capture_output=True, timeout=600)
    assert any(name.endswith(".parquet") for name in os.listdir(out))
