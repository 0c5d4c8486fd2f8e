"""Pack hexadecimal ids to half their size to reduce shuffle volume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
)


def _packed(name: str) -> Column:
    """Decode a hexadecimal id to an even number of bytes, or pad any other id to an odd length.

    Length parity identifies the encoding. Spark stores values in 8-byte words, so a marker byte on
    typical ids would cost an extra word.
    """
    is_packable_hex = (
        f"octet_length({name}) % 4 = 0 AND lower(hex(unhex({name}))) = {name}"
    )
    padded = f"concat(binary({name}), if(octet_length({name}) % 2 = 0, x'01', x'0202'))"
    return F.expr(f"string(if({is_packable_hex}, unhex({name}), {padded}))")


def _unpacked(name: str) -> Column:
    padding_length = f"if(endswith(binary({name}), x'01'), 1, 2)"
    unpadded = (
        f"string(substring(binary({name}), 1, octet_length({name}) - {padding_length}))"
    )
    return F.expr(f"if(octet_length({name}) % 2 = 0, lower(hex({name})), {unpadded})")


def with_packed_ids(
    job: Callable[..., DataFrame], *tables: DataFrame, ids: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Run ``job(*tables)`` with the ``ids`` columns packed, and unpack them in the result.

    Ids make up most of a row, and Spark's shuffle compression is ineffective on hexadecimal digits.
    Packing is lossless for every id, hexadecimal or not. ``job`` may join and group by ids, but must
    not order by them or inspect their contents, and must return them in columns listed in ``ids``.
    """
    if any(
        name in ids and dtype != "string"
        for table in tables
        for name, dtype in table.dtypes
    ):
        return job(*tables)

    def convert_ids(df: DataFrame, converter: Callable[[str], Column]) -> DataFrame:
        return df.withColumns(
            {name: converter(name) for name in df.columns if name in ids}
        )

    return convert_ids(
        job(*(convert_ids(table, _packed) for table in tables)), _unpacked
    )
