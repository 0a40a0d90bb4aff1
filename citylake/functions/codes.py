"""Code tables of the schedule format and the reporting views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route kinds named by the reporting views: route_type code -> name.
VIEW_ROUTE_TYPES = {"0": "streetcar", "1": "subway", "3": "bus"}

# Vehicle kinds of the schedule format's basic route types.
VEHICLE_KINDS = {"0": "streetcar", "1": "subway", "2": "rail", "3": "bus", "4": "ferry"}

# Documented code sets, used by schedule validation.
ROUTE_TYPE_CODES = [str(i) for i in range(8)] + ["11", "12"]
LOCATION_TYPE_CODES = [0, 1, 2, 3, 4]
ACCESS_CODES = [0, 1, 2]
PICKUP_DROP_OFF_CODES = ["0", "1", "2", "3"]
DIRECTION_CODES = ["0", "1"]


def code_name(col: Column, names: dict[str, str]) -> Column:
    """Map a text code through ``names``; unknown codes give NULL."""
    expr = None
    for code, name in names.items():
        expr = F.when(col == F.lit(code), F.lit(name)) if expr is None else expr.when(col == F.lit(code), F.lit(name))
    return expr


def access_flag(col: Column) -> Column:
    """Accessibility code: 1 -> true, 2 -> false, anything else -> NULL."""
    return F.when(col == 1, F.lit(True)).when(col == 2, F.lit(False))
