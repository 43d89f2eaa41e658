"""Array expressions for landmarks, class scores and token ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Sequence[str]) -> Column:
    """A literal ``array<string>``, also when ``values`` is empty."""
    return F.lit(list(values)).cast("array<string>")


def is_complete(values: Column, length: int) -> Column:
    """Check that the array has exactly ``length`` elements and no nulls or NaNs. Never returns null."""
    # array_contains returns true if the array has a NaN, and null if it has no NaN but has a null element.
    has_nan = F.array_contains(values, F.lit(float("nan")).cast("float"))
    return F.coalesce((F.size(values) == length) & ~has_nan, F.lit(False))


def flatten_points(points: Column) -> Column:
    """Flatten an array of (x, y, z) structs into ``[x0, y0, z0, x1, ...]``."""
    return F.flatten(
        F.transform(points, lambda point: F.array(point["x"], point["y"], point["z"]))
    )


def argmax_label(scores: Column, classes: Sequence[str]) -> Column:
    """Return the top-scoring class (first on ties), or null unless each class has one non-null, non-NaN score."""
    max_position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.when(
        is_complete(scores, len(classes)),
        F.get(string_array_literal(classes), max_position - 1),
    )


def top_class_columns(
    probabilities: Column, classes: Sequence[str]
) -> dict[str, Column]:
    """Return columns for the ``predicted`` class (first on ties) and its ``probability``."""
    return {
        "predicted": argmax_label(probabilities, classes),
        "probability": F.array_max(probabilities),
    }


def index_of(value: Column, values: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``values``, or null if not found."""
    return (
        F.nullif(F.array_position(string_array_literal(values), value), F.lit(0)).cast(
            "int"
        )
        - 1
    )


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an integer array of length ``size``. A null index yields all zeros."""
    zeros = F.array_repeat(F.lit(0), size)
    return F.slice(
        F.concat(zeros, F.array(F.lit(1)), zeros),
        size + 1 - F.coalesce(index, F.lit(-1)),
        size,
    )


def pad_with_zeros(values: Column, length: int) -> Column:
    """Right-pad ``values`` with zeros to ``length``."""
    return F.concat(values, F.array_repeat(F.lit(0), length - F.size(values)))


def last_elements(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.when(F.size(values) > count, F.slice(values, -count, count)).otherwise(
        values
    )


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    keyed_value = F.named_struct(
        F.lit("order"), F.struct(*order_by), F.lit("value"), value
    )
    return F.sort_array(F.collect_list(keyed_value))["value"]
