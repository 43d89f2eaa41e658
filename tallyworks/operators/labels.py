"""Label encoding backed by a lookup table, so that it scales to any number of classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import one_hot
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import with_position


def build_class_table(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct non-null ``label`` in ``columns`` with a zero-based ``class_index`` in code point order."""
    labels = df.select(F.explode(F.array(*columns)).alias("label")).dropna().distinct()
    return with_position(labels, ["label"]).select(
        "label", (F.col("position") - 1).cast("int").alias("class_index")
    )


def with_class_index(df: DataFrame, label_col: str, classes: DataFrame) -> DataFrame:
    """Add the ``class_index`` for ``label_col``, or null if the label is not in ``classes``."""
    return lookup_join(df, classes.withColumnRenamed("label", label_col), [label_col])


def with_label(
    df: DataFrame, index_col: str, classes: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``index_col`` with the corresponding class label, named ``output_col``."""
    return lookup_join(
        df,
        classes.select("label", "class_index").toDF(output_col, index_col),
        [index_col],
    ).drop(index_col)


def encode_labels(df: DataFrame, label_col: str, classes: DataFrame) -> DataFrame:
    """Add the label's ``class_index`` and its ``one_hot`` array."""
    return with_class_index(df, label_col, classes).withColumn(
        "one_hot", one_hot(F.col("class_index"), classes.count())
    )
