"""Geographic coordinates from wikitext values, as column expressions.

A value is first cut into tokens — numbers and hemisphere letters — whether
it is a ``{{coord|…}}`` call, slash notation ``52/31/N/13/24/E``, degree
text ``52°31′N 13°24′E`` or a decimal pair ``52.5, 13.4``. The tokens then
give decimal degrees by one rule for all forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgmill.functions.text import col_
from kgmill.functions.values import let

# Hemisphere letters to their sign, per wiki language; "O" is east in German
# and Dutch (Ost, Oost) but west in French (Ouest); "Z" is Dutch south (Zuid).
LATITUDE_LETTERS = {"N": 1, "S": -1, "Z": -1}
LONGITUDE_LETTERS = {"E": 1, "W": -1, "O": 1}
WEST_O_WIKIS = ("fr",)

_TOKENS = "(?<![\\p{L}])(?:[NSEWOZ])(?![\\p{L}])|[-+−]?\\d+(?:[.,]\\d+)?"


def coordinate_tokens(raw) -> Column:
    """Numbers and hemisphere letters of a coordinate value, in order.

    Named template arguments (``display=…``, ``type:city``) and the
    template name are removed first.
    """
    s = col_(raw)
    s = F.regexp_replace(s, "^\\s*\\{\\{\\s*[^|{}]*", "")
    s = F.regexp_replace(s, "\\|\\s*[\\p{L}_ ]+\\s*=[^|{}]*", "")
    s = F.regexp_replace(s, "\\|\\s*[\\p{L}_]+:[^|{}]*", "")
    return F.regexp_extract_all(s, F.lit(_TOKENS), 0)


def _number(t: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(t, "−", "-"), ",", ".").try_cast("double")


def _dms(parts: Column) -> Column:
    """Degrees from up to three numbers ``d m s``; minutes and seconds must be below 60."""
    nums = F.transform(parts, _number)
    d, m, s = F.element_at(nums, 1), F.coalesce(F.try_element_at(nums, F.lit(2)), F.lit(0.0)), F.coalesce(
        F.try_element_at(nums, F.lit(3)), F.lit(0.0)
    )
    ok = (F.size(nums) >= 1) & (F.size(nums) <= 3) & F.forall(nums, lambda x: x.isNotNull()) & (m >= 0) & (m < 60) & (s >= 0) & (s < 60)
    return F.when(ok, F.abs(d) + m / 60 + s / 3600)


def parse_coordinates(raw, wiki) -> Column:
    """``struct<latitude double, longitude double>`` of a value, null when invalid.

    Without hemisphere letters the first two numbers are signed decimal
    degrees. With letters, the numbers before the latitude letter are
    degrees, minutes and seconds of the latitude, those between the two
    letters of the longitude. Latitudes beyond 90 or longitudes beyond 180
    are rejected.
    """
    w = col_(wiki)
    west_o = w.isin(list(WEST_O_WIKIS))

    def from_tokens(t):
        is_lat = F.transform(t, lambda x: x.isin(list(LATITUDE_LETTERS)))
        is_lon = F.transform(t, lambda x: x.isin(list(LONGITUDE_LETTERS)))
        i = F.array_position(is_lat, True).cast("int")
        j = F.array_position(is_lon, True).cast("int")
        lat_letter = F.when(i > 0, F.element_at(t, F.greatest(i, F.lit(1))))
        lon_letter = F.when(j > 0, F.element_at(t, F.greatest(j, F.lit(1))))
        lat_sign = F.when(lat_letter == "N", 1.0).otherwise(-1.0)
        lon_sign = F.when((lon_letter == "W") | ((lon_letter == "O") & west_o), -1.0).otherwise(1.0)
        lettered = F.struct(
            (lat_sign * _dms(F.slice(t, 1, F.greatest(i - 1, F.lit(1))))).alias("latitude"),
            (lon_sign * _dms(F.slice(t, F.greatest(i + 1, F.lit(1)), F.greatest(j - i - 1, F.lit(1))))).alias("longitude"),
        )
        lettered = F.when((i > 1) & (j > i + 1) & (j - i - 1 <= 3), lettered)
        plain = F.when(
            (i == 0) & (j == 0) & (F.size(t) >= 2),
            F.struct(_number(F.element_at(t, 1)).alias("latitude"), _number(F.element_at(t, 2)).alias("longitude")),
        )
        return F.coalesce(lettered, plain)

    def checked(c):
        ok = c["latitude"].between(-90.0, 90.0) & c["longitude"].between(-180.0, 180.0)
        return F.when(ok, c)

    return let(let(coordinate_tokens(raw), from_tokens), checked)
