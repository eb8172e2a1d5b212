"""Label lists: sets of labels written as sorted, comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def join_labels(labels: Column) -> Column:
    """An array of labels as text sorted by code point; ``''`` when empty."""
    return F.concat_ws(SEPARATOR, F.array_sort(labels))


def label_set(text: Column) -> Column:
    """The distinct non-empty items of a label list."""
    items = F.split(F.coalesce(text, F.lit("")), SEPARATOR)
    return F.array_distinct(F.filter(items, lambda item: item != ""))


def concat_label_lists(old: Column, new: Column) -> Column:
    """Old list, separator, new list, repeats kept."""
    return F.concat_ws(SEPARATOR, old, new)


def union_label_lists(old: Column, new: Column) -> Column:
    """Distinct items of both lists, sorted and joined."""
    return join_labels(F.array_union(label_set(old), label_set(new)))


def dedupe_label_list(text: Column) -> Column:
    """One list's distinct items, sorted and joined."""
    return join_labels(label_set(text))
