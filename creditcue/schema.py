"""Schemas for the bank's tables, and the column groups used by the jobs."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMER_KEY = ("customer_id",)
# A null open_date is a valid key value.
ACCOUNT_KEY = ("customer_id", "open_date")
ACCOUNT_MONTH_KEY = (*ACCOUNT_KEY, "period")

# Numeric columns that arrive as padded strings.
AGE_COLUMNS = ("age", "account_age")
CODE_COLUMNS = (
    "customer_region",
    "gender",
    "relation_type",
    "customer_type",
    "residence",
    "birthplace",
    "join_channel",
    "internal_rating",
    "area_name",
    "segment",
    "staff_flag",
)
# High-cardinality codes, target encoded by purchase rate instead of one-hot encoded.
RATE_COLUMNS = ("join_channel", "area_name")
# Constant, redundant or nearly always null; dropped during cleaning.
UNUSED_COLUMNS = ("address_type", "area_code", "spouse_index", "last_active_date")

# CORE_PRODUCTS are used by the model; PRODUCTS lists every product present in both logs.
CORE_PRODUCTS = (
    "current",
    "payroll",
    "special_1",
    "special_2",
    "special_3",
    "e_account",
    "funds",
    "tax",
    "credit_card",
    "securities",
)
PRODUCTS = (*CORE_PRODUCTS, "savings", "derivative", "junior", "home")


def flag_of(product: str) -> str:
    """Return the name of the log column that is 1 while ``product`` is held."""
    return f"has_{product}"


CORE_PRODUCT_FLAGS = tuple(map(flag_of, CORE_PRODUCTS))
PRODUCT_FLAGS = tuple(map(flag_of, PRODUCTS))


def get_flag_columns(log_columns: Sequence[str]) -> list[str]:
    """Return a log's product flags: all non-key columns, including those for unknown products."""
    return [
        name for name in log_columns if name not in ("split", "customer_id", "period")
    ]


def build_log_schema(flags: Sequence[str]) -> StructType:
    """Build the schema of a product log with the given flag columns."""
    flag_types = dict.fromkeys(flags, IntegerType())
    return _build_schema(customer_id=LongType(), period=StringType(), **flag_types)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SNAPSHOT_COLUMN_TYPES = {
    "customer_id": LongType(),
    "open_date": DateType(),
    "period": StringType(),
    "age": StringType(),
    "account_age": StringType(),
    "customer_region": StringType(),
    "gender": StringType(),
    "new_customer_index": IntegerType(),
    "customer_level": IntegerType(),
    "relation_type": StringType(),
    "customer_type": StringType(),
    "residence": StringType(),
    "birthplace": StringType(),
    "join_channel": StringType(),
    "internal_rating": StringType(),
    "area_name": StringType(),
    "segment": StringType(),
    "staff_flag": StringType(),
    "activity_index": IntegerType(),
    "address_type": IntegerType(),
    "area_code": IntegerType(),
    "spouse_index": StringType(),
    "last_active_date": DateType(),
}
# Account snapshot columns, in the order they appear in profile files.
SNAPSHOT_COLUMNS = tuple(_SNAPSHOT_COLUMN_TYPES)

TABLE_SCHEMAS = {
    "train_profile": _build_schema(
        row_id=LongType(), **_SNAPSHOT_COLUMN_TYPES, remark=StringType()
    ),
    "test_profile": _build_schema(
        row_id=LongType(), **_SNAPSHOT_COLUMN_TYPES, mailing_wave=StringType()
    ),
    "train_label": _build_schema(row_id=LongType(), label=IntegerType()),
    "train_log": build_log_schema([*PRODUCT_FLAGS, "has_legacy_plan"]),
    "test_log": build_log_schema(PRODUCT_FLAGS),
    "delivery_lines": _build_schema(
        line_id=LongType(),
        delivery_id=LongType(),
        file_kind=StringType(),
        line_text=StringType(),
    ),
    "offer_impressions": _build_schema(
        impression_id=LongType(),
        customer_id=LongType(),
        shown_at=TimestampNTZType(),
        offer_code=StringType(),
        placement=StringType(),
        click=DoubleType(),
    ),
    "campaign_scores": _build_schema(
        score_id=LongType(),
        customer_id=LongType(),
        open_date=DateType(),
        period=StringType(),
        fold=IntegerType(),
        score=DoubleType(),
        label=IntegerType(),
    ),
}

# The five input tables of a propensity run.
PROFILE_TABLES = ("train_profile", "test_profile")
LOG_TABLES = ("train_log", "test_log")
EXTRACT_TABLES = (*PROFILE_TABLES, "train_label", *LOG_TABLES)
