"""Declared schemas of the document collections, the API feed and the results.

Collections are append-only: every poll of the shop's REST API adds one
document per returned object, so keys repeat and only ``_id`` is unique.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("user_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signed_up_at", T.TimestampType()),
        T.StructField("tier", T.StringType()),
    ]
)

PRODUCT_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

PURCHASE_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("coupon", T.StringType()),
    ]
)

API_BODIES = T.StructType(
    [
        T.StructField("body_id", T.LongType(), False),
        T.StructField("endpoint", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("body", T.StringType()),
    ]
)

COLLECTION_SCHEMAS = {
    "user_docs": USER_DOCS,
    "product_docs": PRODUCT_DOCS,
    "purchase_docs": PURCHASE_DOCS,
    "api_bodies": API_BODIES,
}

# Collection names as the document store knows them, keyed by table name.
COLLECTION_NAMES = {
    "user_docs": "user",
    "product_docs": "product",
    "purchase_docs": "transaction",
}

# Declared fields of each API endpoint, in the order the API documents them.
ENDPOINT_FIELDS = {
    "users": [("user_id", "bigint"), ("address", "string")],
    "products": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("price", "decimal(18,2)"),
    ],
    "transactions": [
        ("purchase_id", "bigint"),
        ("user_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "int"),
    ],
}

# Entity stored for each endpoint.
ENDPOINT_ENTITY = {"users": "user", "products": "product", "transactions": "transaction"}

# Typed columns of an ingested object, whatever its endpoint.
INGESTED_FIELDS = [
    ("user_id", "bigint"),
    ("address", "string"),
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("price", "decimal(18,2)"),
    ("purchase_id", "bigint"),
    ("quantity", "int"),
]

SPEND = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("total_purchase_value", T.DoubleType()),
    ]
)

SPEND_PER_PRODUCT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("total_purchase_value", T.DoubleType()),
    ]
)

PLATINUM_TABLE = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("total_purchase_value", T.DoubleType(), False),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def require_columns(df, columns, what: str = "input") -> None:
    """Fail early, with the missing names, when a frame lacks needed columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
