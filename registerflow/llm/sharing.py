"""Broadcast instances of classes defined in this package."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledPayload:
    """Wrapper that unpickles directly to the object serialized in `content`."""

    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)
