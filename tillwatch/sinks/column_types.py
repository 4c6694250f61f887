"""Check that values fit the narrower column types of a database table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType


def fits_column_types(
    source_schema: StructType, target_fields: Sequence[StructField]
) -> Column | None:
    """Build a predicate for rows that fit ``target_fields``, or return None if all rows do.

    Nulls always fit. Text length is measured in UTF-16 code units, as in the strictest databases. A
    double may be rounded into a decimal column, but any other value must be unchanged by a
    round-trip cast, so "007" does not fit an integer column.
    """
    conditions = []
    for target_field in target_fields:
        name = target_field.name.lower()
        value = F.col(name)
        source_type = source_schema[name].dataType
        converted = value.try_cast(target_field.dataType)
        if max_length := get_max_text_length(target_field):
            is_valid = F.octet_length(F.encode(converted, "UTF-16LE")) <= 2 * max_length
        elif source_type == DoubleType() and isinstance(
            target_field.dataType, DecimalType
        ):
            is_valid = converted.isNotNull()
        elif source_type != target_field.dataType:
            is_valid = converted.try_cast(source_type).eqNullSafe(value)
        else:
            continue
        conditions.append(value.isNull() | is_valid)
    return reduce(and_, conditions) if conditions else None


def get_max_text_length(column: StructField) -> int | None:
    """Return the declared length of a VARCHAR(n) or CHAR(n) column, or None for other types."""
    length_match = re.search(
        r"\d+", column.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
    )
    return int(length_match[0]) if length_match else None
