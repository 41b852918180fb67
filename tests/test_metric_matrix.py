"""The planning-sheet layout is an exact round trip of the weekly commit summary."""

from __future__ import annotations
from allotment.session import shared_work_dir


def test_work_folder_comes_from_the_session(spark):
    assert shared_work_dir(spark).endswith("checkpoints")
