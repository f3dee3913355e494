"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

SCHEMAS = {
    "sales_daily": "scan_cd string, site_num string, trans_dt date, amt decimal(18,2), posted_ts timestamp",
    "article": "article_num bigint, scan_cd bigint, mch_0_cd string, article_desc string",
    "mch_hierarchy": "mch_0_cd string, mch_2_desc string, mch_3_desc string",
    "site_hierarchy": (
        "site_num string, opn_dt date, cls_dt date, banner string, profile string, cust_grp string"
    ),
    "banner_profiles": "banner string, profile string",
    "corp_calendar": (
        "cal_dt date, cal_yr_num int, cal_wk_end_dt date, "
        "corp_yr_num int, corp_wk_num int, corp_pd_num int, corp_qtr_num int"
    ),
    "weekly_series": "series_id bigint, ts date, y double, loaded_ts timestamp",
    "anomaly_windows": (
        "start_date date, end_date date, adjustment_delta double, metric string, series_id bigint"
    ),
    "holiday_events": "event_name string, event_date date, event_label string",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
}

WAREHOUSE_TABLES = (
    "sales_daily",
    "corp_calendar",
    "article",
    "mch_hierarchy",
    "site_hierarchy",
)
DIMENSION_TABLES = (
    "corp_calendar",
    "article",
    "mch_hierarchy",
    "site_hierarchy",
    "banner_profiles",
)
SALES_TABLES = ("sales_daily", *DIMENSION_TABLES)
SERIES_TABLES = ("weekly_series", "anomaly_windows", "holiday_events")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def declared_schema(table: str) -> StructType:
    """Return the schema used to read a table."""
    return StructType.fromDDL(SCHEMAS[table])


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatch` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): _type_name(field.dataType) for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {_type_name(field.dataType)} but is {actual_types.get(field.name, 'missing')}"
        for field in declared_schema(table)
        if actual_types.get(field.name) != _type_name(field.dataType)
    ]
    if mismatches:
        raise SchemaMismatch(f"Table {table}: {'; '.join(mismatches)}")


def _type_name(data_type: DataType) -> str:
    """Return the type name, normalizing `timestamp_ntz` to `timestamp` because it is read as UTC."""
    return (
        TimestampType() if isinstance(data_type, TimestampNTZType) else data_type
    ).simpleString()
