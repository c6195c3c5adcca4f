"""Declared schemas and rules of the nine rental tables.

The rules are data: keys, required columns, allowed values, value domains and
references between tables. The loaders and the data-quality jobs read them from
here, so a rule is stated once.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Sums of money over many rows.
MONEY_TOTAL = T.DecimalType(20, 2)

SCHEMAS: dict[str, T.StructType] = {
    "shop": T.StructType([
        T.StructField("shop_id", T.LongType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("maintenance_cost", T.LongType()),
    ]),
    "staff": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
    ]),
    "gear": T.StructType([
        T.StructField("equipment_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("price_per_day", MONEY),
        T.StructField("stock", T.LongType()),
    ]),
    "gear_price_change": T.StructType([
        T.StructField("equipment_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("price_per_day", MONEY),
    ]),
    "renter": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
    ]),
    "rental": T.StructType([
        T.StructField("rental_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("employee_id", T.LongType()),
    ]),
    "rental_line": T.StructType([
        T.StructField("rental_id", T.LongType()),
        T.StructField("equipment_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]),
    "rating": T.StructType([
        T.StructField("rental_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("rating", T.ShortType()),
        T.StructField("review", T.StringType()),
    ]),
    "return_log": T.StructType([
        T.StructField("time_stamp", T.TimestampNTZType()),
        T.StructField("rental_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)

# Payments, which are derived from bookings or entered by hand.
PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("payment_date", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
])

# Primary keys of the seven keyed tables, in key order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop": ("shop_id",),
    "staff": ("employee_id",),
    "gear": ("equipment_id",),
    "renter": ("customer_id",),
    "rental": ("rental_id",),
    "rental_line": ("rental_id", "equipment_id"),
    "rating": ("rental_id", "employee_id"),
}

# Columns the schema declares NOT NULL (key columns included).
REQUIRED: dict[str, tuple[str, ...]] = {
    "shop": ("shop_id",),
    "staff": ("employee_id", "first_name", "last_name"),
    "gear": ("equipment_id", "category", "brand", "price_per_day"),
    "renter": ("customer_id", "first_name", "last_name", "email"),
    "rental": ("rental_id", "customer_id", "start_date", "return_date", "employee_id"),
    "rental_line": ("rental_id", "equipment_id", "quantity"),
    "rating": ("rental_id", "employee_id"),
    "return_log": ("time_stamp", "event_type"),
}

# Allowed values of the enumerated columns, in declared spelling and order.
CATEGORIES = ("HELMET", "GOGGLES", "SKIS", "SKI BOOTS", "SNOWBOARD", "SNOWBOARD BOOTS")
BRANDS = ("SALOMON", "ATOMIC", "HEAD", "ROSSIGNOL")
EVENT_TYPES = ("RENTAL", "RETURN", "PAYMENT")

ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("gear", "category"): CATEGORIES,
    ("gear", "brand"): BRANDS,
    ("return_log", "event_type"): EVENT_TYPES,
}

# Longest text allowed, in characters.
TEXT_LIMITS: dict[tuple[str, str], int] = {
    ("staff", "first_name"): 25,
    ("staff", "last_name"): 25,
    ("renter", "first_name"): 25,
    ("renter", "last_name"): 25,
    ("renter", "email"): 100,
    ("renter", "phone_number"): 15,
    ("gear", "size"): 50,
    ("shop", "shop_name"): 50,
    ("rating", "review"): 100,
}

UNSIGNED_32 = (0, 4294967295)
SIGNED_32 = (-2147483648, 2147483647)

# Integer columns and the range their declared type allows.
INT_DOMAINS: dict[tuple[str, str], tuple[int, int]] = {
    ("shop", "shop_id"): UNSIGNED_32,
    ("shop", "manager_id"): UNSIGNED_32,
    ("shop", "maintenance_cost"): UNSIGNED_32,
    ("staff", "employee_id"): SIGNED_32,
    ("staff", "manager_id"): UNSIGNED_32,
    ("staff", "shop_id"): UNSIGNED_32,
    ("gear", "equipment_id"): UNSIGNED_32,
    ("gear", "stock"): UNSIGNED_32,
    ("renter", "customer_id"): UNSIGNED_32,
    ("rental", "rental_id"): UNSIGNED_32,
    ("rental", "customer_id"): UNSIGNED_32,
    ("rental", "employee_id"): SIGNED_32,
    ("rental_line", "rental_id"): UNSIGNED_32,
    ("rental_line", "equipment_id"): UNSIGNED_32,
    ("rental_line", "quantity"): UNSIGNED_32,
    ("rating", "rental_id"): UNSIGNED_32,
    ("rating", "employee_id"): SIGNED_32,
    ("rating", "rating"): UNSIGNED_32,
}

# Declared references: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("staff", "shop_id", "shop", "shop_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("rental", "employee_id", "staff", "employee_id"),
    ("rental_line", "rental_id", "rental", "rental_id"),
    ("rental_line", "equipment_id", "gear", "equipment_id"),
    ("rating", "rental_id", "rental", "rental_id"),
    ("rating", "employee_id", "staff", "employee_id"),
    ("return_log", "rental_id", "rental", "rental_id"),
    ("gear_price_change", "equipment_id", "gear", "equipment_id"),
)

# The two ski seasons the reports compare, ends included.
SEASONS: dict[int, tuple[str, str]] = {
    1: ("2022-12-01", "2023-05-31"),
    2: ("2023-12-01", "2024-05-31"),
}

# Rating scores allowed.
RATING_RANGE = (0, 5)

NOW = object()  # stands for the time at which rows are added

# Column defaults for rows that omit a column; every other column defaults to NULL.
DEFAULTS: dict[tuple[str, str], object] = {
    ("staff", "employee_id"): 0,
    ("payment", "payment_date"): NOW,
}
