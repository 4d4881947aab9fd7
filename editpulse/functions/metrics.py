"""Expressions behind the metric counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-volume bands of the gauge: lower bounds of bands 1, 2 and 3.
BAND_CUTS = (1_000, 1_000_000, 1_000_000_000)


def byte_delta(length: Column) -> Column:
    """|new - old| of a length struct, a missing struct or side counting as 0."""
    new = F.coalesce(length["new"], F.lit(0).cast("long"))
    old = F.coalesce(length["old"], F.lit(0).cast("long"))
    return F.abs(new - old)


def domain_key(server_name: Column) -> Column:
    """Metric key of a server name: every '.' becomes '_'; null becomes ''."""
    return F.translate(F.coalesce(server_name, F.lit("")), ".", "_")


def is_canary(meta_domain: Column) -> Column:
    """Synthetic monitoring event, matched ignoring case; a missing domain is not one."""
    return F.coalesce(F.lower(meta_domain) == F.lit("canary"), F.lit(False))


def is_exact_canary(meta_domain: Column) -> Column:
    """The gateway's case-sensitive canary test."""
    return F.coalesce(meta_domain == F.lit("canary"), F.lit(False))


def threshold_band(value: Column) -> Column:
    """Gauge band 0-3 of a byte volume, lower bounds inclusive; null stays null."""
    lo, mid, hi = BAND_CUTS
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(value >= hi, F.lit(3))
        .when(value >= mid, F.lit(2))
        .when(value >= lo, F.lit(1))
        .otherwise(F.lit(0))
    )


def add_count_maps(a: Column, b: Column) -> Column:
    """Add two count maps over the union of their keys; a null map adds nothing."""
    empty = F.create_map().cast("map<string,bigint>")
    zero = F.lit(0).cast("long")
    added = F.map_zip_with(
        F.coalesce(a, empty),
        F.coalesce(b, empty),
        lambda _k, x, y: F.coalesce(x, zero) + F.coalesce(y, zero),
    )
    return F.map_from_entries(F.array_sort(F.map_entries(added)))


def map_value_sum(m: Column) -> Column:
    """Sum of a count map's values; null for a null map, 0 for an empty one."""
    return F.aggregate(F.map_values(m), F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("long")))


def sorted_count_map(key: Column, count: Column) -> Column:
    """Aggregate expression building a count map with keys in code-point order."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(key.alias("key"), count.alias("value")))))


def percent_change(first: Column, last: Column) -> Column:
    """100 * (last - first) / first; null when first is 0 or null."""
    return F.try_divide((last - first).cast("double") * F.lit(100.0), first.cast("double"))
