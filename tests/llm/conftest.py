from __future__ import annotations

import io
import pickle
from collections.abc import Iterator

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from holdfast.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark) -> Iterator[None]:
    """Use few shuffle partitions: these operators run many small jobs, where extra tasks only add overhead."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


class _ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> object:
        assert not module.startswith(
            "holdfast"
        ), f"A task needs {module}.{name}, which executors may lack."
        # Broadcast variables can only be loaded on a worker, so substitute the broadcast ID.
        return (
            int if module == Broadcast.__module__ else super().find_class(module, name)
        )


@pytest.fixture(scope="package", autouse=True)
def self_contained_tasks() -> Iterator[None]:
    """Check that every function sent to the executors can be unpickled without holdfast installed."""
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_check(serializer: CloudPickleSerializer, task: object) -> bytes:
        pickled = original_dumps(serializer, task)
        _ExecutorUnpickler(io.BytesIO(pickled)).load()
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dump_and_check)
        yield
