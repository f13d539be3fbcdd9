"""Long-lived worker objects are frozen (excluded from garbage collection), but task-local objects are not."""

import gc

import pytest

from scoreframe.learning import forests


@pytest.fixture(autouse=True)
def frozen_worker():
    gc.freeze()
    yield
    gc.unfreeze()


def is_in_gc_objects(obj):
    return any(tracked is obj for tracked in gc.get_objects())


def test_many_objects_loaded_after_first_task_are_frozen():
    long_lived_objects = [[] for _ in range(50_000)]
    forests._freeze_gc()
    assert not is_in_gc_objects(long_lived_objects)


def test_small_task_allocations_remain_collectable():
    task_objects = [[] for _ in range(500)]
    forests._freeze_gc()
    assert is_in_gc_objects(task_objects)
