"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns. Handling of nulls, duplicate rows and empty input is defined by each stage's operator.
"""

import argparse
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.boilerplate import strip_boilerplate
from supplymart.llm.corpus import Corpus, get_training_vocabulary
from supplymart.llm.decontamination import drop_contaminated
from supplymart.llm.frames import configure_arrow_batch_size
from supplymart.llm.packing import assemble_sequences, pack_documents
from supplymart.llm.simhash import drop_near_duplicates
from supplymart.llm.toxicity import drop_toxic, train_toxicity
from supplymart.operators.sizing import spread
from supplymart.session import build_session
from supplymart.sources.filesystem import RunFolder
from supplymart.sources.scratch import scratch_scope, get_scratch_root, write_and_reload

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Limit the Arrow batch size before a stage runs, as all stages share the same executors' off-heap memory."""

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        configure_arrow_batch_size(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus. Null text is treated as empty."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, train_toxicity(corpus.read("documents"), corpus.training_labels("toxic"))
    )


@in_small_batches
def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source and recompute `n_chars`. No rows are dropped."""
    return strip_boilerplate(docs, host=F.col("source")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


@in_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).read("benchmark"))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids, their checksum and its position. Null text is treated as empty."""
    return pack_documents(docs, get_training_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet under the session's checkpoint directory, read back for the next stage,
    and deleted once that stage has written its own. Intermediate results are also deleted, so only the final output
    remains.
    """
    docs = Corpus(spark, sf_dir).read("documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = RunFolder(spark, get_scratch_root(spark), name)
        with scratch_scope():
            docs = write_and_reload(
                stage(spark, spread(docs, "doc_id"), sf_dir), folder.path
            )
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.output)


if __name__ == "__main__":
    main()
