"""Trip enrichment: distance, duration, times, rate class and fare.

Each function maps input columns to one output column and propagates
NULL inputs as NULL, never as the floor value of a minimum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.functions.numeric import round_half_away

# Grid distance: miles per degree, used on both axes, and the floor.
MILES_PER_DEGREE = 69
MIN_DISTANCE = 0.1
# Shortest billed trip, in minutes.
MIN_DURATION = 5
# Pickup hours (UTC wall clock) billed at peak rates: 07:00-09:59, 17:00-19:59.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
# A zone name containing this text marks an airport trip (case-sensitive).
AIRPORT_MARK = "Airport"
# Sales tax on fare plus tip.
TAX_RATE = 0.08
# Rate card: rate type -> (base fare, per mile, per minute, surcharge).
RATE_CARD = {
    "standard": (2.50, 2.50, 0.50, 0.00),
    "peak_hours": (2.50, 3.00, 0.75, 0.00),
    "airport": (2.50, 2.50, 0.50, 4.50),
}

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def grid_distance(
    pickup_lat: Column, pickup_lon: Column, dropoff_lat: Column, dropoff_lon: Column
) -> Column:
    """(|dlat| + |dlon|) x 69 miles, rounded to cents, at least 0.1."""
    raw = (F.abs(pickup_lat - dropoff_lat) + F.abs(pickup_lon - dropoff_lon)) * F.lit(
        float(MILES_PER_DEGREE)
    )
    miles = round_half_away(raw, 2)
    return F.when(miles < MIN_DISTANCE, F.lit(MIN_DISTANCE)).otherwise(miles)


def trip_minutes(distance: Column, pace: Column, traffic: Column) -> Column:
    """floor(distance x pace x traffic), at least five minutes."""
    minutes = F.floor(distance * pace * traffic)
    return (
        F.when(minutes < MIN_DURATION, F.lit(MIN_DURATION)).otherwise(minutes).cast("int")
    )


def shift_minutes(ts: Column, minutes: Column) -> Column:
    """A timestamp moved by whole minutes, microseconds kept."""
    return F.timestamp_micros(
        F.unix_micros(ts) + minutes.cast("long") * MICROS_PER_MINUTE
    )


def utc_hour(ts: Column) -> Column:
    """Hour of the day on the UTC clock, whatever the session time zone."""
    return F.call_function(
        "div", F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_HOUR)
    ).cast("int")


def is_peak(pickup_ts: Column) -> Column:
    """Pickup hour is a peak hour, any day of the week."""
    return utc_hour(pickup_ts).isin(*PEAK_HOURS)


def is_airport(pickup_zone: Column, dropoff_zone: Column) -> Column:
    """Either zone names an airport; a NULL zone is not one."""
    return F.coalesce(pickup_zone.contains(AIRPORT_MARK), F.lit(False)) | F.coalesce(
        dropoff_zone.contains(AIRPORT_MARK), F.lit(False)
    )


def rate_class(airport: Column, peak: Column) -> Column:
    """'airport' beats 'peak_hours' beats 'standard'; NULL if peak is unknown."""
    return (
        F.when(airport, F.lit("airport"))
        .when(peak, F.lit("peak_hours"))
        .when(peak.isNotNull(), F.lit("standard"))
    )


def _rate(rate_type: Column, position: int) -> Column:
    expr = None
    for name, rates in RATE_CARD.items():
        expr = (F.when if expr is None else expr.when)(rate_type == name, F.lit(rates[position]))
    return expr


def metered_fare(distance: Column, minutes: Column, rate_type: Column) -> Column:
    """Base + miles x per-mile + minutes x per-minute + surcharge; unrounded."""
    fare = _rate(rate_type, 0) + distance * _rate(rate_type, 1)
    fare = fare + minutes * _rate(rate_type, 2)
    return fare + _rate(rate_type, 3)


def priced_fare(metered: Column, tip_rate: Column) -> Column:
    """Metered fare plus tip, plus tax on both, rounded once to cents."""
    total = metered + metered * tip_rate
    return round_half_away(total + total * F.lit(TAX_RATE), 2)


def fare_text(fare: Column) -> Column:
    """A fare as text with exactly two decimals."""
    return F.when(fare.isNotNull(), F.format_string("%.2f", fare))
