"""Schemas of the source tables and the column lists the jobs produce."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(19,4)": T.DecimalType(19, 4),
    "decimal(29,4)": T.DecimalType(29, 4),
    "decimal(38,4)": T.DecimalType(38, 4),
    "decimal(38,6)": T.DecimalType(38, 6),
    "decimal(9,4)": T.DecimalType(9, 4),
    "array<string>": T.ArrayType(T.StringType()),
}


def struct(columns: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."`` using the simple type
    names of ``_TYPES``."""
    fields = []
    for item in re.split(r",(?![^()]*\))", columns):
        name, kind = item.strip().split(" ", 1)
        fields.append(T.StructField(name.strip("`"), _TYPES[kind.strip()], True))
    return T.StructType(fields)


ORDER_HEADER = struct(
    "SalesOrderID bigint, OrderDate timestamp_ntz, DueDate timestamp_ntz, ShipDate timestamp_ntz, "
    "Status int, OnlineOrderFlag boolean, SalesOrderNumber string, CustomerID bigint, "
    "TerritoryID bigint, TotalDue decimal(19,4)"
)
ORDER_DETAIL = struct(
    "SalesOrderID bigint, SalesOrderDetailID bigint, ProductID bigint, OrderQty int, "
    "UnitPrice decimal(19,4), LineTotal decimal(38,6)"
)
CUSTOMER_ACCOUNT = struct(
    "CustomerID bigint, PersonID bigint, StoreID bigint, TerritoryID bigint, AccountNumber string"
)
PERSON = struct("BusinessEntityID bigint, FirstName string, LastName string, Title string")
ENTITY_ADDRESS = struct("BusinessEntityID bigint, AddressID bigint, AddressTypeID int")
ADDRESS = struct(
    "AddressID bigint, AddressLine1 string, City string, StateProvinceID bigint, PostalCode string"
)
STATE_PROVINCE = struct(
    "StateProvinceID bigint, StateProvinceCode string, Name string, CountryRegionCode string, TerritoryID bigint"
)
SALES_TERRITORY = struct(
    "TerritoryID bigint, Name string, CountryRegionCode string, `Group` string"
)
SALES_TRANSACTIONS = struct(
    "order_id bigint, customer_id bigint, sale_date timestamp_ntz, amount decimal(19,4), "
    "campaign_id int, status string, updated_at timestamp_ntz"
)
BUYERS = struct("customer_id bigint, customer_name string, region string")
WEATHER_DAILY = struct(
    "StationID bigint, latitude double, longitude double, Year int, Month int, Day int, "
    "DryBulbCelsius double, WetBulbFarenheit int, WetBulbCelsius double, DewPointFarenheit int, "
    "DewPointCelsius double, RelativeHumidity int, WindSpeed int, WindDirection int"
)
DEMOGRAPHICS = struct(
    "AreaID bigint, AreaName string, Notes string, Population bigint, Households bigint, "
    "MedianAge double, MedianIncome double"
)

# Source tables by name, in the order the load checks list them.
SOURCE_TABLES = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "customer_account": CUSTOMER_ACCOUNT,
    "person": PERSON,
    "entity_address": ENTITY_ADDRESS,
    "address": ADDRESS,
    "state_province": STATE_PROVINCE,
    "sales_territory": SALES_TERRITORY,
    "sales_transactions": SALES_TRANSACTIONS,
    "buyers": BUYERS,
    "weather_daily": WEATHER_DAILY,
}

HEADER_COLUMNS = ORDER_HEADER.fieldNames()
DETAIL_COLUMNS = ORDER_DETAIL.fieldNames()
LINE_COLUMNS = [c for c in DETAIL_COLUMNS if c != "SalesOrderID"]
PROFILE_COLUMNS = ["CustomerID", "FirstName", "LastName", "City", "StateProvinceID", "Territory"]
SALE_COLUMNS = ["order_id", "customer_id", "sale_date", "amount", "campaign_id"]
WEATHER_COLUMNS = WEATHER_DAILY.fieldNames()

# The wide sales table: ten header columns, five line columns, five profile columns.
SALES_WIDE_COLUMNS = HEADER_COLUMNS + LINE_COLUMNS + PROFILE_COLUMNS[1:]
# With weather: the day key, the fourteen weather columns and the two derived dates.
ANALYTICS_READY_COLUMNS = SALES_WIDE_COLUMNS + ["OrderDate_date"] + WEATHER_COLUMNS + ["date", "date_only"]
