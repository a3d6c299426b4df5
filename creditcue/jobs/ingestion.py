"""Ingestion jobs for CSV extracts and files delivered by branches."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from creditcue.errors import DataError
from creditcue.functions.csv_fields import parse_index
from creditcue.functions.outcomes import count_matching_cells
from creditcue.operators.grouping import Grouping
from creditcue.operators.imputation import fill_constants
from creditcue.operators.recency import holdings_by_product
from creditcue.plans.cleaning import BIN_COUNTS, INDEX_DEFAULTS, ProfileCleaner
from creditcue.plans.ingest import ingest
from creditcue.schema import CUSTOMER_KEY, PROFILE_TABLES, get_flag_columns
from creditcue.sources import deliveries
from creditcue.sources.extracts import ParquetExtracts, export_as_csv
from creditcue.sources.scratch import materialize, resolve_output_dir, scratch_scope
from creditcue.sources.store import SnapshotStore, StoredTable
from creditcue.sources.tables import read_log, read_table
from creditcue.timeline import FeatureWindow


def ingest_and_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the five extracts to CSV, then read, clean and store them as tables.

    Returns a summary of the stored tables, one row per table and period, for reconciliation.
    """
    store = SnapshotStore(spark, resolve_output_dir(spark, out_dir, "ingest_and_store"))
    ingested = ingest(export_as_csv(ParquetExtracts(spark, data_dir), store), store)
    summaries = [_summarise_by_period(name, df) for name, df in ingested.tables.items()]
    summary_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    )
    return summary_df.select(
        "table_name", "period", "n_rows", "n_customers", "n_areas", "n_ones"
    )


def parse_profile_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered profile files, storing valid rows and quarantining malformed lines.

    Returns every data line with its ``status``. Malformed lines do not fail the job.
    """
    parsed_df = deliveries.parse_profile_lines(
        read_table(spark, data_dir, "delivery_lines")
    )
    output_dir = resolve_output_dir(spark, out_dir, "parse_profile_files")
    return deliveries.store_parsed_lines(
        parsed_df, StoredTable(spark, f"{output_dir}/profile_lines")
    )


def parse_log_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered log files, whose columns vary, into a common schema.

    Returns every data line with its ``status``. Malformed lines are quarantined and do not fail
    the job.
    """
    parsed_df = deliveries.parse_log_lines(
        read_table(spark, data_dir, "delivery_lines")
    )
    output_dir = resolve_output_dir(spark, out_dir, "parse_log_files")
    return deliveries.store_parsed_lines(
        parsed_df, StoredTable(spark, f"{output_dir}/log_lines")
    )


def match_labels_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match label lines, which have no join key, to profile lines by position."""
    return deliveries.pair_labels(read_table(spark, data_dir, "delivery_lines"))


def ingest_keyless_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    bin_counts: Mapping[str, int] = BIN_COUNTS,
) -> DataFrame:
    """Load delivered profile and label files into a cleaned, labelled table partitioned by month.

    Malformed lines, and deliveries whose two files differ in length, are quarantined with their raw
    text and excluded from imputation and binning. Returns every profile line with its ``status``.
    The table is published only if the loaded and quarantined counts sum to the input line count.
    """
    lines = read_table(spark, data_dir, "delivery_lines")
    output_dir = resolve_output_dir(spark, out_dir, "ingest_keyless_deliveries")
    table = StoredTable(spark, f"{output_dir}/labelled_profiles")
    metadata_columns = ["line_id", "delivery_id", "status"]
    is_loaded = col("status") == "loaded"

    def validate_row_count(stored_df: DataFrame) -> None:
        actual = stored_df.count()
        expected = deliveries.count_data_lines(lines, "profile")
        if actual != expected:
            raise DataError(
                f"{actual} lines were loaded or quarantined, out of {expected}"
            )

    with scratch_scope():
        labelled_df = materialize(deliveries.label_profile_lines(lines))
        parsed_indexes = {name: parse_index(col(name)) for name in INDEX_DEFAULTS}
        loaded_df = labelled_df.where(is_loaded).withColumns(
            {"row_id": col("line_id"), **parsed_indexes}
        )
        cleaned_df = ProfileCleaner.fit(loaded_df, bin_counts).clean(
            loaded_df, keep=[*metadata_columns, "label"]
        )
        quarantined_df = labelled_df.where(~is_loaded).select(
            *metadata_columns, "line_text"
        )
        output_df = cleaned_df.drop("row_id").unionByName(
            quarantined_df, allowMissingColumns=True
        )
        return deliveries.store_parsed_lines(
            output_df, table, "loaded", ["period"], validate_row_count
        )


def ingest_all_products(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
) -> DataFrame:
    """Union the delivered log files with the stored log and build features for all its products.

    Products are inferred from the stored log's flag columns. In the combined log, an empty flag is
    0 and a flag column missing from a file is null. Malformed lines are quarantined. Returns one
    row per customer and product, cached by window and product list.
    """
    log = read_log(spark, data_dir, "train_log")
    flags = get_flag_columns(log.columns)
    store = SnapshotStore(
        spark, resolve_output_dir(spark, out_dir, "ingest_all_products")
    )
    input_version = ParquetExtracts(spark, data_dir).version(
        ["train_log", "delivery_lines"]
    )

    def union_logs() -> DataFrame:
        parsed_df = deliveries.parse_log_lines(
            read_table(spark, data_dir, "delivery_lines"), flags
        )
        lines = deliveries.store_parsed_lines(
            parsed_df, store.table("delivered_log", inputs=input_version)
        )
        valid_df = lines.where(col("status") == "ok").select(log.columns)
        return fill_constants(log, dict.fromkeys(flags, 0)).union(valid_df)

    log_table = store.table("stacked_log", inputs=input_version)
    history_df = log_table.read_or_write(union_logs, partition_by=["period"]).where(
        horizon.before_cutoff()
    )
    feature_table = store.table(
        "product_holdings", inputs=input_version, products=flags, **asdict(horizon)
    )
    build_holdings = partial(holdings_by_product, flags=flags, cutoff=horizon.cutoff)
    return feature_table.read_or_write(
        lambda: Grouping.of(history_df, CUSTOMER_KEY).aggregate(
            history_df, build_holdings
        )
    )


def _summarise_by_period(name: str, df: DataFrame) -> DataFrame:
    base_aggs = [lit(name).alias("table_name"), count("*").alias("n_rows")]
    if name == "train_label":
        return df.agg(*base_aggs, count_matching_cells(["label"], 1).alias("n_ones"))
    if name in PROFILE_TABLES:
        table_metric = count_distinct("area_name").alias("n_areas")
    else:
        table_metric = count_matching_cells(get_flag_columns(df.columns), 1).alias(
            "n_ones"
        )
    n_customers = count_distinct("customer_id").alias("n_customers")
    return df.groupBy("period").agg(*base_aggs, n_customers, table_metric)
