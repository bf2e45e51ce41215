"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing
the labels and benchmark. All stages except the last preserve every input column, including extras.
See each stage's operator for how it handles nulls, empty texts, duplicate rows and empty tables.

When run as a script, it checkpoints every stage and resumes from the checkpoints on restart.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from lotkeeper.llm import queries
from lotkeeper.llm.decontamination import drop_contaminated
from lotkeeper.llm.line_dedup import drop_repeated_lines
from lotkeeper.llm.simhash import drop_near_duplicates
from lotkeeper.llm.stages import run_stages, run_stages_with_checkpoints
from lotkeeper.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels."""
    return queries.fit_corpus_quality_model(spark, sf_dir).keep(
        docs, queries.MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across documents and recompute ``n_chars`` for modified texts.

    Every document is retained, even if its text ends up empty.
    """
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, text_length).otherwise(col("row.n_chars"))
        updated_row = updated_row.withField("n_chars", n_chars)
    deduplicated_df = drop_repeated_lines(nested_df, queries.MIN_LINE_DOCUMENTS)
    return deduplicated_df.select(updated_row.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, queries.WINDOW_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    return run_stages(
        STAGES, queries.read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with checkpoints and print each stage's row count and output path."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of a run to resume")
    args = parser.parse_args(argv)
    spark = build_session()
    docs = queries.read_corpus_table(spark, args.corpus, "documents")
    for (name, _), path in zip(
        STAGES, run_stages_with_checkpoints(STAGES, docs, args.corpus, args.output)
    ):
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
