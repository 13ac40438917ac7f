"""Source table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from screentally.errors import SchemaError

_LISTING = {
    "parent_name": "string",
    "sort_name": "string",
    "app_name": "string",
    "appname": "string",
}

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "plays": {
        "partition_day": "string",
        "mac": "string",
        "start_time": "timestamp_ntz",
        "stop_time": "timestamp_ntz",
        "dur": "bigint",
        "partner": "string",
    },
    "device_accounts": {"dt": "string", "mac": "string", "third_open_id": "string"},
    "cohort_days": {"dt": "string", "utype": "string", "open_id": "string"},
    "movie_orders": {
        "order_id": "bigint",
        "dt": "string",
        "third_open_id": "string",
        "pay_time": "timestamp_ntz",
        "order_type": "int",
        "source_sign": "string",
        "appcode": "string",
        "test_flag": "int",
        "flag": "int",
        "product_type": "string",
    },
    "vip_orders": {
        "dt": "string",
        "qq_openid": "string",
        "wx_openid": "string",
        "vip_pay_time": "string",
        "order_no": "string",
        "price": "decimal(18,2)",
    },
    "client_log": {
        "log_day": "string",
        "productid": "string",
        "event_name": "string",
        "mac": "string",
        "event_time": "timestamp_ntz",
        "payload": "map<string,string>",
    },
    "app_info": {"snapshot_day": "string", "app_id": "bigint", **_LISTING},
    "app_download_days": {
        "start_date": "string",
        "partner": "string",
        "app_id": "bigint",
        "app_name": "string",
        "download_user_num": "bigint",
        "download_num": "bigint",
        "install_user_num": "bigint",
        "install_num": "bigint",
        "start_num": "bigint",
    },
    "app_user_days": {
        "start_dt": "string",
        **_LISTING,
        "accumulated_user": "bigint",
        "new_user": "bigint",
        "active_user": "bigint",
        "active_rate": "double",
    },
    "app_retention_days": {
        "dt": "string",
        **_LISTING,
        "re_2": "double",
        "re_7": "double",
    },
    "app_revenue_days": {
        "update_date": "string",
        "app_code": "bigint",
        "app_name": "string",
        "app_real_name": "string",
        "app_type_code": "string",
        "sum_user": "bigint",
        "new_user": "bigint",
        "user_success": "bigint",
        "order_success": "bigint",
        "actual_amount_success": "decimal(18,2)",
    },
}


def ddl(table: str) -> str:
    """Return a source table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def require_columns(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks the columns: {', '.join(missing)}")


def require_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaError` unless ``df`` has every declared column with its exact type."""
    expected, actual = SCHEMAS[table], dict(df.dtypes)
    require_columns(df, table, list(expected))
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"{table} has columns of the wrong type: {'; '.join(mismatches)}"
        )


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (default: all declared columns) and cast them to their declared types.

    Warehouses often store timestamps or codes as strings. Values that cannot be cast become null
    instead of failing the job.
    """
    expected, actual = SCHEMAS[table], dict(df.dtypes)
    columns = list(expected if columns is None else columns)
    require_columns(df, table, columns)
    return df.select(
        *(
            (
                name
                if actual[name] == expected[name]
                else col(name).try_cast(expected[name])
            )
            for name in columns
        )
    )
