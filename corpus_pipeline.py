"""From raw documents to a training mix, in five stages that each read what the stage before has written.

    python -c "import corpus_pipeline as p; from tessella.session import build_session; p.run(build_session(), '/path/to/tables').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import line_dedup, mixing, phrase_index, quality, set_join
from tessella.operators.joins import join_bounded
from tessella.session import fresh_folder
from tessella.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that meet the quality rules of their host."""
    return quality.keep_good(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Passages that an earlier document has are cut out; a document of which nothing is left goes."""
    cut = line_dedup.drop_repeated_passages(docs).where(r"removed_lines = 0 or text rlike '[^ \\t-\\r]'")
    return cut.withColumn("n_chars", F.expr("if(removed_lines > 0, length(text), n_chars)").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, the one with the smallest id stays."""
    others = set_join.link_components(docs, words=5, percent=80).where("doc_id != component_id").select("doc_id").distinct()
    return join_bounded(docs, others, ["doc_id"], "left_anti").select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(table_path(base_dir, "benchmark"))
    tainted = phrase_index.find_contamination(docs, items).where("n_hit > 0").select("doc_id").distinct()
    return join_bounded(docs, tainted, ["doc_id"], "left_anti").select(docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents drawn for the mix, with their topic and the number of copies to train on."""
    drawn = mixing.mix_documents(docs).select("doc_id", "topic", "copies")
    return join_bounded(docs.drop("topic", "copies"), drawn, ["doc_id"])


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_passages),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_text),
    ("source mix", training_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
