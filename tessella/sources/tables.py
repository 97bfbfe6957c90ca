"""Declared schemas and readers for the input tables.

Every reader passes an explicit schema, so no file footer is sampled for
inference and a drifted file fails loudly instead of changing types. Column
selection and filters applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", _TS),
        T.StructField("ingested_at", _TS),
    ]),
    "basket_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", _TS),
        T.StructField("ingested_at", _TS),
    ]),
    "experiment_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("n_train", T.IntegerType()),
        T.StructField("n_test", T.IntegerType()),
        T.StructField("anchor_p_x", T.DoubleType()),
        T.StructField("anchor_p_y", T.DoubleType()),
        T.StructField("anchor_q_x", T.DoubleType()),
        T.StructField("anchor_q_y", T.DoubleType()),
        T.StructField("noise_rate", T.DoubleType()),
        T.StructField("radius_sq", T.DoubleType()),
        T.StructField("created_at", _TS),
    ]),
    "labeled_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("is_train", T.BooleanType()),
        T.StructField("loaded_at", _TS),
    ]),
    "coin_tosses": T.StructType([
        T.StructField("experiment_id", T.LongType()),
        T.StructField("coin_id", T.LongType()),
        T.StructField("toss_no", T.IntegerType()),
        T.StructField("heads", T.BooleanType()),
        T.StructField("tossed_at", _TS),
    ]),
    "hypothesis_labels": T.StructType([
        T.StructField("candidate", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "target_labels": T.StructType([
        T.StructField("target_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))

