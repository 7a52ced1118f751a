"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains `documents.parquet` (doc_id, text, lang, source, n_chars) and `labels.parquet`
(doc_id, quality). Every stage except the last preserves its input columns, including any extra
ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from riskloom.llm import mixing, recipes, simhash
from riskloom.llm.frames import unused_column_prefix
from riskloom.session import build_session
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.tables import read_table, write_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fitted on the labels. Null text is scored as empty."""
    return recipes.fit_quality_model(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines and boilerplate and recompute `n_chars`. Rows left empty are kept."""
    removed_col = unused_column_prefix(docs)
    cleaned_df = recipes.deduplicate_lines(docs, removed_col=removed_col).drop(
        removed_col
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. Nulls keep their proportion."""
    _, mixture = recipes.calibrate_mixture(docs)
    topic = mixing.keyword_topic("text").alias("topic")
    tagged_df = docs.select(
        struct("*").alias("document"), "doc_id", "source", "lang", topic
    )
    return mixture.sample(tagged_df).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Empty texts produce no rows."""
    return recipes.pack_corpus(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result to shared storage and reading it back."""
    scratch_dir = create_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the table of packed pieces")
    args = parser.parse_args()
    write_parquet(run(build_session("corpus pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
