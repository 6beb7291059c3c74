"""Feature expressions for individual flats."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all, when

# Age is relative to this fixed year rather than the sale date, so it encodes when a flat was built.
AGE_REFERENCE_YEAR = 2025

# Minimum floor areas, in square metres, for the medium and large size categories.
MEDIUM_MIN_SQM = 70
LARGE_MIN_SQM = 100


def flat_age(lease_year: Column, reference_year: int = AGE_REFERENCE_YEAR) -> Column:
    """Return the years from the lease start to ``reference_year``, or null on 32-bit integer overflow."""
    return (lit(reference_year) - lease_year.cast("bigint")).try_cast("int")


def parse_storey_range(storey_range: Column) -> tuple[Column, Column]:
    """Extract the first two numbers from a label such as ``10 TO 12``, in order of appearance.

    Both are null if there are fewer than two. A number that overflows a 32-bit integer becomes null.
    """
    numbers = regexp_extract_all(storey_range, lit("[0-9]+"), 0)
    low, high = get(numbers, 0), get(numbers, 1)
    return when(high.isNotNull(), low).try_cast("int"), high.try_cast("int")


def storey_median(low: Column, high: Column) -> Column:
    """Return the midpoint of a storey range, falling back to ``low`` if ``high`` is null or 0."""
    return when(high != 0, (low.cast("double") + high) / 2).otherwise(
        low.cast("double")
    )


def area_category(area: Column) -> Column:
    """Bucket a floor area as ``small``, ``medium`` or ``large``. A null area is classified as large."""
    return (
        when(area < MEDIUM_MIN_SQM, "small")
        .when(area < LARGE_MIN_SQM, "medium")
        .otherwise("large")
    )
