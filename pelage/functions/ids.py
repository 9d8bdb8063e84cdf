"""Integer ids of exported predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer id: optional ASCII spaces, an optional sign, ASCII digits and
# optional spaces; its value must fit a signed 64-bit integer.
INTEGER_ID_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def parse_integer_id(id_col: Column) -> Column:
    """The id as a bigint, or null when it is not an integer id."""
    return F.when(id_col.rlike(INTEGER_ID_PATTERN), F.trim(id_col).try_cast("bigint"))
