"""The command line lists the queries and writes a result."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_list_and_run(data_root, scratch_dir):
    listed = subprocess.run([sys.executable, "-m", "clinicflow", "list"], cwd=ROOT, capture_output=True,
                            text=True, timeout=300)
    assert listed.returncode == 0 and "no_shows_by_coverage" in listed.stdout
    out = os.path.join(scratch_dir, "cancellations")
    ran = subprocess.run([sys.executable, "-m", "clinicflow", "run", "cancellation_reasons",
                          os.path.join(data_root, "sf0.001"), "--out", out, "--master", "local[2]"],
                         cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
