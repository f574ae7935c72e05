"""Declared schemas of the eight source tables.

Every column is nullable; timestamps are UTC wall-clock time without a zone.
Columns a table has beyond these are ignored by the jobs.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "transactions": _schema(
        ("tx_id", _S), ("block_height", _L), ("block_timestamp", _TS), ("tx_code", _I),
        ("codespace", _S), ("gas_used", _L), ("memo", _S),
    ),
    "tx_messages": _schema(
        ("tx_id", _S), ("block_height", _L), ("block_timestamp", _TS), ("msg_index", _I),
        ("message_type", _S), ("signer", _S), ("message", _S),
    ),
    "message_events": _schema(
        ("tx_id", _S), ("block_height", _L), ("block_timestamp", _TS), ("msg_index", _I),
        ("event_index", _I), ("event_type", _S), ("attribute_key", _S), ("attribute_value", _S),
    ),
    "block_events": _schema(
        ("block_height", _L), ("block_timestamp", _TS), ("event_index", _I), ("event_type", _S),
        ("attribute_key", _S), ("attribute_value", _S),
    ),
    "bridge_transfers": _schema(
        ("tx_id", _S), ("block_timestamp", _TS), ("protocol", _S), ("source_channel", _S),
        ("token_denom", _S), ("token_amount", _L), ("sender", _S), ("receiver", _S),
    ),
    "cctp_transactions": _schema(
        ("tx_id", _S), ("block_timestamp", _TS), ("nonce", _L), ("src_domain", _S), ("dst_domain", _S),
        ("token_denom", _S), ("token_amount", _L), ("sender", _S), ("receiver", _S),
    ),
    "swaps": _schema(
        ("tx_id", _S), ("block_timestamp", _TS), ("pool_id", _L), ("sender", _S),
        ("token_denom_in", _S), ("token_denom_out", _S), ("token_amount_in", _L), ("token_amount_out", _L),
    ),
    "chain_transactions": _schema(
        ("hash", _S), ("block_number", _L), ("block_time", _TS), ("block_date", T.DateType()),
        ("gas_used", _L),
    ),
}
