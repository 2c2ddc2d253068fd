"""Counter positions given as ``"lat, lon"`` text."""

from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_lat_lon(text="geo_point_2d"):
    """Split position text at the first comma, latitude first.

    Returns ``(lat, lon)`` double columns.  Both are null when the text is
    null or empty, lacks a comma, or either part is not a number, so a
    half-parsed position never leaks through.
    """
    t = _col(text)
    comma = F.instr(t, ",")
    first = F.when(comma > 0, F.trim(F.substring_index(t, ",", 1)))
    rest = F.when(comma > 0, F.trim(F.expr("substr({0}, instr({0}, ',') + 1)".format(_sql(text)))))
    lat = first.try_cast("double")
    lon = rest.try_cast("double")
    ok = lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def _sql(text):
    if isinstance(text, str):
        return "`" + text.replace("`", "``") + "`"
    raise TypeError("pass a column name")
