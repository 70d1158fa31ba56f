"""Scalar rules of the analysis, as native column expressions."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Inputs are summed exactly as integers of this many decimal places.
EXACT_SCALE = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` decimals: ``rint(x * 10^d) / 10^d``."""
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    f = float(10**digits)
    return F.rint(c * F.lit(f)) / F.lit(f)


def micro_units(c, scale: int = EXACT_SCALE) -> Column:
    """The value as a whole number of ``10^-scale`` units, for exact sums."""
    return F.rint(_col(c) * F.lit(float(10**scale))).cast("bigint")


def ratio_half_even(num, den, digits: int, scale: int = EXACT_SCALE) -> Column:
    """Exact ``num / den`` rounded half to even at ``digits`` decimals.

    ``num`` is an integer sum in ``10^-scale`` units and ``den`` a positive
    count, so the mean is a rational number; the rounding is done on integers
    and is therefore exact, whatever the order of summation.
    """
    num = _col(num).cast("decimal(38,0)")
    d = (_col(den) * F.lit(10 ** (scale - digits))).cast("decimal(38,0)")
    r = F.pmod(num, d)
    q = ((num - r) / d).cast("decimal(38,0)")
    twice = r * F.lit(2)
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == F.lit(1)))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(_col(den) > 0, rounded.cast("double") / F.lit(float(10**digits)))


def ymd_label(year, month, day) -> Column:
    """Day label ``YYYY/MM/DD`` with month and day zero-padded."""
    return F.format_string("%04d/%02d/%02d", _col(year), _col(month), _col(day))


def quarter_of(month) -> Column:
    """Calendar quarter 1 to 4 of a month number."""
    return F.ceil(_col(month) / F.lit(3)).cast("int")


def wind_sector(drct) -> Column:
    """Right-closed 45-degree sector 1 to 8; a calm 0 counts as sector 8."""
    d = _col(drct)
    return F.when(d == 0, F.lit(8)).otherwise(F.ceil(d / F.lit(45.0))).cast("int")


def degree_distance(lat1, lon1, lat2, lon2, digits: int = 4) -> Column:
    """Planar squared distance in degrees, rounded half to even to ``digits``."""
    dlat = _col(lat1) - _col(lat2)
    dlon = _col(lon1) - _col(lon2)
    return round_half_even(dlat * dlat + dlon * dlon, digits)


def feature_distance(a, b) -> Column:
    """Squared Euclidean distance between two arrays of doubles."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def nearest_label(point, centers) -> Column:
    """1-based index of the centre nearest to ``point``; ties go to the lowest index.

    ``centers`` is an array of arrays. Returns a struct of ``label`` and
    ``distance``.
    """
    dists = F.transform(_col(centers), lambda c: feature_distance(point, c))
    best = F.array_min(dists)
    return F.struct(
        F.array_position(dists, best).cast("int").alias("label"),
        best.alias("distance"),
    )
