"""The package works from a zip file, the form in which executors get it."""

from __future__ import annotations

import shutil
import subprocess
import sys
from pathlib import Path

from stockflow.plans.reference_sql import all_reference_sql


def test_reference_sql_is_found_in_a_zip(tmp_path):
    root = Path(__file__).resolve().parents[1]
    zipped = shutil.make_archive(str(tmp_path / "stockflow"), "zip", root, "stockflow")
    code = (f"import sys; sys.path.insert(0, {zipped!r}); from stockflow.plans import reference_sql as r; "
            "assert '.zip' in r.__file__; print(len(r.all_reference_sql()))")
    found = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, check=True)
    assert int(found.stdout) == len(all_reference_sql()) > 0
