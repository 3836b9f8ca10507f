"""Table schemas for the courier database, defined manually because it is newer than the catalog."""

from __future__ import annotations

from rowtide.catalog import SourceColumn, SourceTable

DATABASE = "courier"


def _build_trip_table(
    name: str, date_type: str, time_type: str, timestamp_type: str
) -> SourceTable:
    """Build a courier table definition. The schemas differ only in the logical types of their temporal columns."""
    columns = (
        SourceColumn("id", "BIGINT", is_primary=True),
        SourceColumn("state", "VARCHAR", default="queued"),
        SourceColumn("tries", "INT", default="0"),
        SourceColumn("fare", "DECIMAL", 12, 2, default="4.50"),
        SourceColumn("due_on", "DATE", logical_type=date_type),
        SourceColumn("slot", "TIME", default="09:00:00", logical_type=time_type),
        SourceColumn(
            "left_at",
            "DATETIME",
            default="2000-01-01 00:00:00",
            logical_type=timestamp_type,
        ),
        SourceColumn("carrier", "VARCHAR", is_required=True),
    )
    return SourceTable(DATABASE, name, columns)


TABLES = (
    *(
        _build_trip_table(name, "Date", "MicroTime", "MicroTimestamp")
        for name in ("trip_east", "trip_east_bak", "Trip_east")
    ),
    _build_trip_table("trip_west", "Date", "NanoTime", "NanoTimestamp"),
    _build_trip_table("handover", "IsoDate", "IsoTime", "IsoTimestamp"),
)
