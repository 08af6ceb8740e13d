"""Array expressions that scale near-linearly with array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """Compute the exclusive prefix sums of an array. ``values`` must be a column reference or bound by ``let``.

    Appending to an array copies it, so the sums are built in blocks of about sqrt(n) elements.
    """
    size, zero = F.size(values), F.lit(0).cast("long")
    block_size = F.greatest(F.lit(16), F.sqrt(size).cast("int"))

    def exclusive_scan(numbers: Column, initial: Column) -> Column:
        sums = F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, F.size(numbers))

    def get_block(start: Column) -> Column:
        return F.transform(
            F.sequence(start, F.least(start + block_size, size) - 1),
            lambda i: values[i],
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, zero, lambda acc, x: acc + x)
        )
        return F.flatten(
            F.zip_with(
                blocks,
                let(block_sums, lambda sums: exclusive_scan(sums, zero)),
                exclusive_scan,
            )
        )

    blocks = F.transform(F.sequence(F.lit(0), size - 1, block_size), get_block)
    return F.when(size > 0, let(blocks, scan_blocks)).otherwise(F.array())
