"""Column functions: wire decoding, row comparison, ordering and rounding."""

from tidemark.functions.rows import (
    change_id,
    differing_columns,
    earliest_first,
    latest_first,
    mean_2dp,
    rows_differ,
    source_position,
)
from tidemark.functions.wire import (
    decimal_is_valid,
    decode_date,
    decode_decimal,
    decode_timestamp,
    decode_value,
    encode_decimal,
)

__all__ = [
    "change_id",
    "decimal_is_valid",
    "decode_date",
    "decode_decimal",
    "decode_timestamp",
    "decode_value",
    "differing_columns",
    "earliest_first",
    "encode_decimal",
    "latest_first",
    "mean_2dp",
    "rows_differ",
    "source_position",
]
