"""Binary encoding that halves the size of hex string IDs during a shuffle.

Surrogate keys, digests and UUIDs are 32 hex digits, which shuffle compression cannot shrink. These are packed into
16 bytes. Any other string is stored in full after a prefix of zero bytes, which compresses well. The encoding is
lossless and preserves equality and nulls, but not sort order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES = 16
_ZEROS = _BYTES + 1


def pack_sql(expr: str) -> str:
    """Return SQL that encodes a string expression as packed binary."""
    is_hex = rf"{expr} RLIKE r'\A[0-9a-f]{{{2 * _BYTES}}}\z'"
    return f"if({is_hex}, unhex({expr}), concat(X'{'00' * _ZEROS}', binary({expr})))"


def unpack_sql(expr: str) -> str:
    """Return SQL that decodes a packed value to its original string."""
    return f"if(length({expr}) = {_BYTES}, lower(hex({expr})), string(substring({expr}, {_ZEROS + 1})))"


def get_string_columns(df: DataFrame, columns: Collection[str]) -> list[str]:
    return [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type == "string"
    ]


def pack(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.withColumns({column: F.expr(pack_sql(column)) for column in columns})
        if columns
        else df
    )


def unpack(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.withColumns({column: F.expr(unpack_sql(column)) for column in columns})
        if columns
        else df
    )
