"""Binary search on sorted array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""
    highest_bit = floor(log2(size(sorted_array) + 1)).cast("int")
    steps = transform(
        sequence(highest_bit, lit(0)),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
