"""Helpers for executor-side code that must process arbitrarily large inputs in bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class _PickleWithClasses:
    """Serialize a value with cloudpickle to include its classes, which a plain broadcast pickles by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size to all executors, where each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleWithClasses(value))


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
