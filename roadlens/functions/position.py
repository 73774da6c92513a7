"""Linear position (road + km) and coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions.text import col_of, remove_spaces

# Spatial reference of published points: SIRGAS 2000.
SRID = 4674

# A coordinate written as a plain decimal number: optional sign, digits, optional '.' and digits.
NUMBER_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


def km_decimal(km: Column | str, complement: Column | str) -> Column:
    """The km position as the source system builds it: the text '<km>.<complement>' read as a number.

    Nulls count as 0, so complements 5, 50 and 500 all give .5 and 250 gives .25. A negative complement has no
    meaning and gives null.
    """
    k = F.coalesce(col_of(km), F.lit(0))
    c = F.coalesce(col_of(complement), F.lit(0))
    text = F.concat(k.cast("string"), F.lit("."), c.cast("string"))
    return F.when(c >= 0, text.try_cast("double"))


def km_metres(km: Column | str, complement: Column | str) -> Column:
    """The km position with the complement taken as metres: km + complement / 1000 (null complement is 0)."""
    return col_of(km).cast("double") + F.coalesce(col_of(complement), F.lit(0)).cast("double") / 1000.0


def road_km_label(road: Column | str, km: Column | str) -> Column:
    """Label such as 'SP330 KM 120' from the road as stored and the whole km (null km is 0)."""
    return F.concat(col_of(road), F.lit(" KM "), F.coalesce(col_of(km), F.lit(0)).cast("string"))


def source_extension_id(operator_code: Column | str, road: Column | str) -> Column:
    """Road length id as the source system builds it from the numeric operator code.

    Characters 2 and 3 of the decimal code, '_', then the road: operator 7 gives '_SP330', operator 23 '3_SP330'.
    """
    code = col_of(operator_code).cast("string")
    road = col_of(road)
    return F.when(road.isNotNull(), F.concat(F.substring(code, 2, 2), F.lit("_"), road))


def lot_extension_id(lot: Column | str, road: Column | str) -> Column:
    """Road length id of the network: lot left-padded with '0' to two characters (longer kept whole), '_', road."""
    lot = col_of(lot)
    padded = F.lpad(lot, F.greatest(F.length(lot), F.lit(2)), F.lit("0"))
    return F.concat(padded, F.lit("_"), col_of(road))


def lot_road_id(lot_label: Column | str, road: Column | str) -> Column:
    """Road length id from an operator label 'Lnn-NAME' and a road: the lot as in ``lot_extension_id``, '_', the road
    without spaces; null when the label carries no lot."""
    lot = F.regexp_extract(col_of(lot_label), "^L([0-9]+)-", 1)
    return F.when(lot != F.lit(""), lot_extension_id(lot, remove_spaces(road)))


def is_number_text(c: Column | str) -> Column:
    return col_of(c).rlike(NUMBER_PATTERN)


def number_from_text(c: Column | str) -> Column:
    """The coordinate text as a double when it is a plain decimal number, else null ('-23,5', '', sentinel)."""
    c = col_of(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def _fixed6(text: Column, value: Column) -> Column:
    """A number with exactly six decimals, rounded half away from zero, never in exponent form.

    The seventh decimal alone decides, so the text is cut behind it and rounded once. Text in exponent form or too long
    for a decimal falls back to the double's value.
    """
    cut = F.when(text.rlike(NUMBER_PATTERN), F.regexp_extract(text, "^[+-]?[0-9]+(\\.[0-9]{1,7})?", 0))
    exact = F.round(cut.try_cast("decimal(38,7)"), 6).cast("decimal(38,6)").cast("string")
    return F.coalesce(exact, F.format_string("%.6f", value))


def point_ewkt(lon: Column | str, lat: Column | str, lon_text: Column | str | None = None,
               lat_text: Column | str | None = None) -> Column:
    """Point as EWKT text 'SRID=4674;POINT(x y)' with x the longitude and y the latitude, no reprojection.

    When the original text of the numbers is at hand, rounding uses the text so that a decimal tie rounds away from
    zero exactly as written.
    """
    lon, lat = col_of(lon), col_of(lat)
    lon_t = col_of(lon_text) if lon_text is not None else lon.cast("string")
    lat_t = col_of(lat_text) if lat_text is not None else lat.cast("string")
    x = _fixed6(lon_t, lon)
    y = _fixed6(lat_t, lat)
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat(F.lit(f"SRID={SRID};POINT("), x, F.lit(" "), y, F.lit(")")))


# Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere (haversine form)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# Steps of the curve along each axis, as a power of two, and masks that spread a number's bits to every second place.
CURVE_BITS = 16
SPREAD_MASKS = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))


def curve_position(lat: Column | str, lon: Column | str) -> Column:
    """Place along a curve that passes through all of the map and stays in one area for long (Z-order).

    Rows sorted by it lie beside their neighbours, so files and row groups cover small areas. Values beyond the map count
    as its edge.
    """

    def steps(value: Column | str, limit: int) -> Column:
        share = (col_of(value) + limit) / (2 * limit)
        bits = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * ((1 << CURVE_BITS) - 1))
        for shift, mask in SPREAD_MASKS:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return steps(lon, 180).bitwiseOR(F.shiftleft(steps(lat, 90), 1))
