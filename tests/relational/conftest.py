"""These operators exist to work across tasks, so their tests always use several."""

import pytest


@pytest.fixture(autouse=True)
def always_many_tasks(many_tasks):
    return many_tasks
