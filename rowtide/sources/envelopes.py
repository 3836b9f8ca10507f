"""Parse Debezium-format change envelopes from raw message text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.functions.json_text import (
    is_object,
    get_member,
    parse_members,
    string_value,
)
from rowtide.functions.sql import let, literal, struct
from rowtide.functions.temporal import FIRST_MILLI, LAST_MILLI
from rowtide.operators.rows import extend, unpack

# SQL expressions that decode a field's JSON text. Each returns null on a type mismatch.
_STRING = string_value("_text")
_INTEGER = "try_cast(_text AS bigint)"
_INSTANT = f"if({_INTEGER} >= {FIRST_MILLI} AND {_INTEGER} <= {LAST_MILLI}, timestamp_millis({_INTEGER}), NULL)"
_OBJECT = f"if(startswith(_text, '{{'), {parse_members('_text')}, NULL)"
_JSON_TEXT = "if(_text = 'null', NULL, _text)"


def parse_messages(messages: DataFrame, *, binlog_positions: bool = False) -> DataFrame:
    """Add change feed columns and ``is_envelope`` to messages (``msg_no``, ``arrived_at``, ``payload``).

    An envelope is a JSON object with ``source.db``, ``source.table``, ``source.pos``, ``ts_ms`` and an
    ``op`` or ``ddl``. Row images are extracted from the payload verbatim. Tombstones (null payloads that
    follow deletes) are dropped. Snapshot reads share one position, so ``seq`` is not unique per event here.

    ``seq`` defaults to ``source.pos``. With ``binlog_positions`` it is computed from MySQL's three-part
    position: the numeric suffix of ``source.file`` * 2^44 + ``source.pos`` * 2^12 + ``source.row``.
    """
    feed_struct = struct(
        {
            "seq": (
                _binlog_position()
                if binlog_positions
                else _field("_source", "pos", _INTEGER)
            ),
            "db_name": _field("_source", "db", _STRING),
            "table_name": _field("_source", "table", _STRING),
            "op": _field("_envelope", "op", _STRING),
            "before_image": _field("_envelope", "before", _JSON_TEXT),
            "after_image": _field("_envelope", "after", _JSON_TEXT),
            "ddl": _field("_envelope", "ddl", _STRING),
            "committed_at": _field("_envelope", "ts_ms", _INSTANT),
        }
    )
    source_expr = _field("_envelope", "source", _OBJECT)
    envelope_expr = f"if({is_object('payload')}, {parse_members('payload')}, NULL)"
    parsed_df = unpack(
        messages.filter("payload IS NOT NULL"),
        let("_envelope", envelope_expr, let("_source", source_expr, feed_struct)),
    )
    required_exprs = (
        "seq",
        "db_name",
        "table_name",
        "committed_at",
        "coalesce(op, ddl)",
    )
    return extend(
        parsed_df,
        is_envelope=" AND ".join(f"{expr} IS NOT NULL" for expr in required_exprs),
    )


def parse_envelopes(
    messages: DataFrame, *, binlog_positions: bool = False
) -> DataFrame:
    """Parse messages into a change feed, keeping only valid envelopes."""
    return (
        parse_messages(messages, binlog_positions=binlog_positions)
        .filter("is_envelope")
        .drop("is_envelope")
    )


def _binlog_position() -> str:
    file_number = _field(
        "_source", "file", f"try_cast(substring_index({_STRING}, '.', -1) AS bigint)"
    )
    offset, row = (_field("_source", name, _INTEGER) for name in ("pos", "row"))
    return f"{file_number} * {2**44} + {offset} * {2**12} + coalesce({row}, 0)"


def _field(fields: str, name: str, decode_expr: str) -> str:
    return let("_text", get_member(fields, literal(name)), decode_expr)
