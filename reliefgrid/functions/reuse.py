"""Helpers that avoid rebuilding and re-evaluating large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds columns from hashable arguments, per SparkContext.

    Every step of building a column is a JVM call, and a streaming query would otherwise repeat
    thousands of these calls for each micro-batch.
    """

    @lru_cache(maxsize=32)
    def cached_build(
        context: SparkContext, *args: Hashable, **kwargs: Hashable
    ) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    This holds even if ``func`` references it repeatedly or inside a higher-order function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
