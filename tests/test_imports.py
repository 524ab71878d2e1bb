import subprocess
import sys
from pathlib import Path

IMPORT_ALL = """
import importlib, pkgutil
import bazaarlens
for module in pkgutil.walk_packages(bazaarlens.__path__, "bazaarlens."):
    if not module.name.endswith("__main__"):
        importlib.import_module(module.name)
"""


def test_every_module_can_be_imported_before_a_session_starts():
    done = subprocess.run([sys.executable, "-c", IMPORT_ALL], cwd=Path(__file__).parents[1], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
