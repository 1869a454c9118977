"""Helpers for building complex expressions from Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per reference and element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(stop: Column, step: int = 1) -> Column:
    """Return the array equivalent of `range(0, stop, step)`. Unlike `sequence`, this can be empty."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def elements(values: Column, start: Column, count: Column | int) -> Column:
    """Return up to `count` elements from the 0-based `start`. Within a lambda, `slice` would copy the whole array."""
    return F.transform(
        indices(F.least(F.lit(count), F.size(values) - start)),
        lambda offset: values[start + offset],
    )


def scan_left(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return `initial` followed by the accumulator after each element. For short arrays only: the cost is quadratic."""
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, value: F.array_append(acc, step(last_element(acc), value)),
    )


def chunked_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute `scan_left` from 0 over a long integer array, in chunks. `combine` must be associative."""

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(
                chunk, F.lit(0), lambda acc, value: combine(acc, value)
            ),
        )

        def scan_from_prefixes(prefixes: Column) -> Column:
            chunk_scans = F.transform(
                chunks, lambda chunk, i: scan_left(chunk, prefixes[i], combine)
            )
            return F.array_prepend(
                F.flatten(
                    F.transform(
                        chunk_scans, lambda states: F.slice(states, 2, _SCAN_CHUNK_SIZE)
                    )
                ),
                0,
            )

        return bind(scan_left(totals, F.lit(0), combine), scan_from_prefixes)

    def split_into_chunks(array: Column) -> Column:
        return F.transform(
            indices(F.size(array), _SCAN_CHUNK_SIZE),
            lambda start: elements(array, start, _SCAN_CHUNK_SIZE),
        )

    return bind(bind(values, split_into_chunks), scan_chunks)


def sorted_by(values: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    """Sort an array in ascending order of the keys returned by `key_func`."""
    keyed = F.transform(
        values,
        lambda value: F.struct(
            F.struct(*key_func(value)).alias("keys"), value.alias("value")
        ),
    )
    return F.sort_array(keyed).value


def last_element(values: Column) -> Column:
    """Return the last element of an array."""
    return F.element_at(values, -1)
