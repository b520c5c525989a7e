"""Declared schemas of the shopper tables and the column groups jobs use.

Reading with a declared schema (never by inference) keeps types stable across
files and lets Spark prune columns and push filters into the Parquet scan.
"""

from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()

# Amounts spent per product group, in table order.
SPEND_COLUMNS = [
    "mnt_wines",
    "mnt_fruits",
    "mnt_meat_products",
    "mnt_fish_products",
    "mnt_sweet_products",
    "mnt_gold_prods",
]
# Purchases by discount and by channel, then web visits, in table order.
PURCHASE_COLUMNS = [
    "num_deals_purchases",
    "num_web_purchases",
    "num_catalog_purchases",
    "num_store_purchases",
    "num_web_visits_month",
]
# Campaign flags as the raw feed orders them.
FEED_CAMPAIGN_COLUMNS = [
    "accepted_cmp3",
    "accepted_cmp4",
    "accepted_cmp5",
    "accepted_cmp1",
    "accepted_cmp2",
]
# Campaign flags as the prepared tables order them.
CAMPAIGN_COLUMNS = [
    "accepted_cmp1",
    "accepted_cmp2",
    "accepted_cmp3",
    "accepted_cmp4",
    "accepted_cmp5",
]
# The four behaviour measures compared across segments and income classes.
CHANNEL_MEASURES = [
    "num_catalog_purchases",
    "num_store_purchases",
    "num_web_purchases",
    "num_web_visits_month",
]

SHOPPERS_SCHEMA = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("year_birth", _I),
        T.StructField("education", _S),
        T.StructField("marital_status", _S),
        T.StructField("income", _D),
        T.StructField("kidhome", _I),
        T.StructField("teenhome", _I),
        T.StructField("dt_customer", _S),
        T.StructField("recency", _I),
    ]
    + [T.StructField(c, _I) for c in SPEND_COLUMNS + PURCHASE_COLUMNS + FEED_CAMPAIGN_COLUMNS]
    + [
        T.StructField("complain", _I),
        T.StructField("z_cost_contact", _I),
        T.StructField("z_revenue", _I),
        T.StructField("response", _I),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SHOPPER_COLUMNS = [f.name for f in SHOPPERS_SCHEMA.fields]
# Every numeric shopper column except the key: the 25 profiled columns.
SHOPPER_NUMERIC_COLUMNS = [
    f.name
    for f in SHOPPERS_SCHEMA.fields
    if f.name != "id" and isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
]
# Integer behaviour columns of the feed that preparation fills and keeps.
SHOPPER_COUNT_COLUMNS = ["kidhome", "teenhome", "recency"] + SPEND_COLUMNS + PURCHASE_COLUMNS

# Prepared classification table: every column is an integer, income is the label.
CLASSIFICATION_FEATURES = (
    ["year_birth_bin", "education", "marital_status", "kidhome", "teenhome", "recency"]
    + SPEND_COLUMNS
    + PURCHASE_COLUMNS
    + CAMPAIGN_COLUMNS
    + ["response"]
)
INCOME_CLASSES_SCHEMA = T.StructType(
    [T.StructField("row_id", _L)]
    + [T.StructField(c, _I) for c in CLASSIFICATION_FEATURES]
    + [T.StructField("income", _I)]
)

# Prepared clustering table: income class is a feature here, no campaign flags.
CLUSTERING_FEATURES = (
    ["year_birth_bin", "education", "marital_status", "income", "kidhome", "teenhome", "recency"]
    + SPEND_COLUMNS
    + PURCHASE_COLUMNS
    + ["response"]
)
SEGMENT_FEATURES_SCHEMA = T.StructType(
    [T.StructField("row_id", _L)] + [T.StructField(c, _I) for c in CLUSTERING_FEATURES]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", _L),
        T.StructField("model", _S),
        T.StructField("label", _I),
        T.StructField("prediction", _D),
        T.StructField("probability", T.ArrayType(_D)),
    ]
)

SEGMENT_ASSIGNMENTS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", _L),
        T.StructField("algorithm", _S),
        T.StructField("cluster", _I),
        T.StructField("probability", T.ArrayType(_D)),
    ]
)

CATEGORY_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("attribute", _S),
        T.StructField("value", _S),
        T.StructField("rank", _I),
    ]
)

SCHEMAS = {
    "shoppers": SHOPPERS_SCHEMA,
    "income_classes": INCOME_CLASSES_SCHEMA,
    "segment_features": SEGMENT_FEATURES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "segment_assignments": SEGMENT_ASSIGNMENTS_SCHEMA,
    "category_orders": CATEGORY_ORDERS_SCHEMA,
}
