import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from helpers import new_spark


@pytest.fixture(scope="session")
def spark():
    s = new_spark()
    yield s
    s.stop()
