"""Read extracts in the core banking system's export format: CSV files without a ``row_id``.

Labels are matched to training snapshots by position, so rows are numbered on read. Columns are
resolved by header name, in Chinese or English and in any order. A line with a wrong field count is
an error: padding it would fabricate values, and dropping it would misalign the labels.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import IntegerType, StringType, StructField

from creditcue.errors import DataError
from creditcue.functions.text import strip_space
from creditcue.schema import (
    CORE_PRODUCT_FLAGS,
    LOG_TABLES,
    SNAPSHOT_COLUMNS,
    TABLE_SCHEMAS,
    UNUSED_COLUMNS,
    get_flag_columns,
    build_log_schema,
)
from creditcue.sources.extracts import ParquetExtracts
from creditcue.sources.large_files import number_lines

# Source file name for each extract.
FILE_NAMES = {
    "train_profile": "train_profile.csv",
    "train_label": "train_flag.csv",
    "train_log": "train_log.csv",
    "test_profile": "A_profile.csv",
    "test_log": "A_log.csv",
}

# Maps the export's Chinese headers to schema column names.
HEADER_TO_COLUMN = {
    "客户编号": "customer_id",
    "开户日期": "open_date",
    "统计日期": "period",
    "年龄": "age",
    "帐龄": "account_age",
    "客户所在地区": "customer_region",
    "性别": "gender",
    "新客户指数": "new_customer_index",
    "客户等级": "customer_level",
    "客户关系类型": "relation_type",
    "客户类型": "customer_type",
    "当前居住地区信息": "residence",
    "出生地信息": "birthplace",
    "客户加入的渠道": "join_channel",
    "内部评价指数": "internal_rating",
    "地区名称": "area_name",
    "客户分段": "segment",
    "员工标识": "staff_flag",
    "活跃度指标": "activity_index",
    "地址类型": "address_type",
    "地区代码": "area_code",
    "配偶指数": "spouse_index",
    "最近活跃日期": "last_active_date",
    "标签": "label",
    "是否开办活期账户": "has_current",
    "是否开办工资帐户": "has_payroll",
    "是否开办特定帐户种类1": "has_special_1",
    "是否开办特定帐户种类2": "has_special_2",
    "是否开办特定帐户种类3": "has_special_3",
    "是否开办电子账户": "has_e_account",
    "是否办理基金业务": "has_funds",
    "是否办理税务业务": "has_tax",
    "是否办理信用卡业务": "has_credit_card",
    "是否办理证券业务": "has_securities",
    "是否开办储蓄账户": "has_savings",
    "是否开办衍生账号": "has_derivative",
    "是否开办初级帐户": "has_junior",
    "是否开办家庭帐户": "has_home",
}

# All other schema columns are optional and become null if missing or unparseable.
_REQUIRED_COLUMNS = frozenset(
    (*SNAPSHOT_COLUMNS, "label", *CORE_PRODUCT_FLAGS)
).difference(UNUSED_COLUMNS)


@dataclass(frozen=True)
class KeylessExtracts(ParquetExtracts):
    """Reader for a directory containing the five ``FILE_NAMES`` files, with one record per line."""

    def path(self, name: str) -> str:
        """Return the path of an extract: a single file or a directory of files ordered by name."""
        return f"{self.folder}/{FILE_NAMES[name]}"

    def read(self, name: str) -> DataFrame:
        """Read an extract with its declared schema, using row position as ``row_id``."""
        schema, df = TABLE_SCHEMAS[name], self._read_text(name)
        if missing_columns := sorted(
            _REQUIRED_COLUMNS.intersection(schema.names).difference(df.columns)
        ):
            raise DataError(f"{self.path(name)} lacks the columns {missing_columns}")
        if name in LOG_TABLES:
            schema = build_log_schema(
                get_flag_columns(list(dict.fromkeys(schema.names + df.columns)))
            )
        else:
            df = number_lines(df.select("*", "_metadata"))
        if name == "train_label":
            self._check_alignment(df)
        return df.select(
            [_cast_field(field, field.name in df.columns) for field in schema]
        )

    def _read_text(self, name: str) -> DataFrame:
        # Disable column pruning: Spark only validates the field count when it parses every field.
        df = self.spark.read.options(mode="FAILFAST", columnPruning=False).csv(
            self.path(name),
            header=True,
            escape='"',
            nullValue="NA",
            enforceSchema=False,
        )
        return df.withColumnsRenamed(HEADER_TO_COLUMN)

    def _check_alignment(self, labels: DataFrame) -> None:
        n_labels = labels.count()
        n_snapshots = self._read_text("train_profile").count()
        if n_labels != n_snapshots:
            raise DataError(
                f"{n_labels} labels cannot be matched to {n_snapshots} snapshots"
            )


def _cast_field(field: StructField, is_present: bool) -> Column:
    value = col(field.name) if is_present else lit(None)
    if field.name == "period" or field.dataType != StringType():
        trimmed = strip_space(value)
        value = when(~trimmed.isin("", "NA"), trimmed)
    # Integer columns with missing values are exported as decimals, such as 1.0.
    cast_types = (
        ["double", "int"] if field.dataType == IntegerType() else [field.dataType]
    )
    for data_type in cast_types:
        value = (
            value.cast(data_type)
            if field.name in _REQUIRED_COLUMNS
            else value.try_cast(data_type)
        )
    return value.alias(field.name)
