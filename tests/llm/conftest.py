from __future__ import annotations

import os

import pytest

from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def text_tables(request) -> str:
    return os.path.join(data_root(), request.param)


def sorted_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
