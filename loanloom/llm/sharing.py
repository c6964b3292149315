"""Broadcast a model of bounded size once to each Python worker."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle.

    Broadcasts use plain pickle, which stores a class by reference, but executors need its code.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast variable whose `value` in tasks is a copy cached by each worker."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
