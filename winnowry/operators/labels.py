"""Encode class names as numeric labels and decode them again."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from winnowry.operators.joins import lookup_join
from winnowry.operators.ordering import with_row_number
from winnowry.workspace import checkpoint


def build_label_index(df: DataFrame, class_col: str) -> DataFrame:
    """Return each distinct ``class_col`` value with ``n_rows`` and a ``label`` assigned from 0.0 in sort order."""
    class_counts_df = df.groupBy(class_col).agg(
        count("*").alias("n_rows"), lit(class_col).alias("dictionary")
    )
    numbered_df = with_row_number(
        checkpoint(class_counts_df), ["dictionary"], [class_col], "place"
    )
    return numbered_df.selectExpr(class_col, "double(place - 1) AS label", "n_rows")


def encode_labels(
    df: DataFrame, label_index_df: DataFrame, class_col: str
) -> DataFrame:
    """Add the ``label`` for each row's class. Classes missing from the label index get null."""
    return lookup_join(
        df, checkpoint(label_index_df.select(class_col, "label")), [class_col], "left"
    )


def decode_labels(
    df: DataFrame, label_index_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the class name for the label in ``label_col`` as ``output_col``."""
    classes_df = label_index_df.select("label", label_index_df.columns[0]).toDF(
        label_col, output_col
    )
    return lookup_join(df, checkpoint(classes_df), [label_col], "left")
