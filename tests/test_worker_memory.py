"""Tests for Python worker memory usage during and after tree fitting and scoring."""

import subprocess
import sys
from pathlib import Path

import pytest

# The last array outlives the task and pins the top of the heap, as a worker's results and imports do.
ALLOCATE_160_MB_SCRIPT = """
import re
from pathlib import Path

import numpy as np

from lentigo.workers import releasing

def held():
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) // 1024

def task(sizes):
    yield [np.ones(size) for size in sizes][-1]

before = held()
(last,) = releasing(task)(iter([10_000] * 2_000))
print(len(last), held() - before)
"""


def test_completed_task_releases_memory():
    stdout = subprocess.check_output(
        [sys.executable, "-c", ALLOCATE_160_MB_SCRIPT], cwd=Path(__file__).parents[1]
    )
    length, retained_mb = map(int, stdout.split())
    assert length == 10_000 and retained_mb < 20
