"""Feature encoding for categorical and numeric columns: indicators, slots and scaling.

A one-hot feature is stored as a single *slot* column: the index of its active indicator, or null if
all are 0. The vocabulary remains a DataFrame and the indicators become a sparse vector, so features
of any cardinality are supported.
"""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    expr,
    isnan,
    lit,
    raise_error,
    when,
)

from creditcue.functions.text import indicator_name
from creditcue.operators.counting import CATEGORY_KEYS
from creditcue.operators.ordering import number_rows

# Above this many features, writing out all the zeros costs more than using a sparse vector.
_MAX_DENSE_WIDTH = 1000


def vocabulary(counts_df: DataFrame) -> DataFrame:
    """Build a vocabulary from category counts, with an ``indicator`` name for each category."""
    indicator = indicator_name(col("column_name"), col("category"))
    return counts_df.select(*CATEGORY_KEYS, indicator.alias("indicator"))


def with_slots(vocabulary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-based ``slot`` to a vocabulary of any size, in ``columns`` then code point order."""
    column_position = array_position(lit(list(columns)), col("column_name"))
    numbered_df = number_rows(vocabulary_df, [column_position, "category"])
    return numbered_df.select(
        *vocabulary_df.columns, (col("position") - 1).cast("int").alias("slot")
    )


def as_one_hot(
    slot: Column, name: str, slots: range, vocabulary_version: str = ""
) -> Column:
    """Alias a slot column and record its slot range and vocabulary version in the metadata."""
    metadata = {
        "first_slot": slots.start,
        "n_slots": len(slots),
        "vocabulary": vocabulary_version,
    }
    return slot.alias(name, metadata=metadata)


def vectorise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the numeric and one-hot ``columns``, in order, into a ``features`` vector."""
    schema = df.schema
    input_columns, category_indices = [], {}
    for name in columns:
        metadata = schema[name].metadata
        if "n_slots" not in metadata:
            input_columns.append(name)
        elif n_slots := metadata["n_slots"]:
            # Map nulls to the last category, which the encoder drops.
            index = coalesce(col(name) - metadata["first_slot"], lit(n_slots))
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_slots + 1}}
            category_indices[f"_{name}_indicators"] = index.alias(
                f"_{name}_place", metadata=nominal_metadata
            )
            input_columns.append(f"_{name}_indicators")
    encoded_df = df.select("*", *category_indices.values())
    if category_indices:
        index_columns = encoded_df.columns[-len(category_indices) :]
        encoder = OneHotEncoder(
            inputCols=index_columns, outputCols=list(category_indices)
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    assembled_df = VectorAssembler(
        inputCols=input_columns, outputCol="features"
    ).transform(encoded_df)
    # The assembler lists every indicator in the metadata; only the feature count is needed.
    n_features = assembled_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    features = col("features").alias(
        "features", metadata={"ml_attr": {"num_attrs": n_features}}
    )
    return assembled_df.select(*schema.names, features)


def vectorise_for_scoring(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``vectorise``, but may build dense vectors, as they are used at once and never stored.

    A dense vector is built in one step instead of one per one-hot feature, and tree models can
    index into it without a search. A large vocabulary falls back to sparse vectors.
    """
    metadata = {name: df.schema[name].metadata for name in columns}
    if sum(metadata[name].get("n_slots", 1) for name in columns) > _MAX_DENSE_WIDTH:
        return vectorise(df, columns)
    features, numeric_features = [], []
    for name in columns:
        if "n_slots" in metadata[name]:
            first_slot, n_slots = (
                metadata[name]["first_slot"],
                metadata[name]["n_slots"],
            )
            features += [
                expr(f"double(`{name}` <=> {first_slot + offset})")
                for offset in range(n_slots)
            ]
        else:
            numeric_features.append(col(name).cast("double"))
            features.append(numeric_features[-1])
    # ``exists`` also excludes this step from whole-stage codegen, whose generated method would grow
    # too large for the JVM to compile.
    has_invalid_value = exists(
        array(*numeric_features), lambda x: x.isNull() | isnan(x)
    )
    raise_if_invalid = when(
        has_invalid_value, raise_error("a model input is null or NaN")
    )
    return df.withColumn(
        "features", array_to_vector(raise_if_invalid.otherwise(array(*features)))
    )


def interval_indicators(
    value: Column, prefix: str, intervals: Sequence[tuple[float, float]]
) -> list[Column]:
    """Return a 0/1 column ``<prefix>_<low>_<high>`` for each half-open interval [low, high).

    Intervals may overlap or leave gaps. A null value gives all zeros.
    """
    return [
        when((value >= low) & (value < high), 1)
        .otherwise(0)
        .alias(f"{prefix}_{low}_{high}".replace(".", "p").replace("-", "m"))
        for low, high in intervals
    ]


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column to the range 0 to 1. A constant column becomes 0; nulls are preserved."""
    ranges = df.agg(*[array(F.min(name), F.max(name)) for name in columns]).first()
    return df.withColumns(
        {
            name: (col(name) - (low or 0)) / (high - low if high != low else 1)
            for name, (low, high) in zip(columns, ranges)
        }
    )
