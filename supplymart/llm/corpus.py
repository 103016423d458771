"""Read a corpus folder of documents, labels, embeddings and a benchmark, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.learning import is_held_out
from supplymart.llm.tokens import Vocabulary
from supplymart.operators.sizing import spread
from supplymart.sources import filesystem


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in a corpus folder. Each table is a Parquet file or directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named table."""
        path = f"{self.folder}/{name}.parquet"
        filesystem.require_path(self.spark, path, f"table {name}")
        return self.spark.read.parquet(filesystem.literal(path))

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text`, `lang`, `source` and `n_chars`, repartitioned across all cores if there are few files."""
        return spread(self.read("documents"), "doc_id")

    def training_labels(self, column: str) -> DataFrame:
        """Return `doc_id` and the given label column as `label`, excluding held-out documents."""
        return (
            self.read("labels")
            .filter(~is_held_out())
            .select("doc_id", F.col(column).alias("label"))
        )


def get_training_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the vocabulary used to pack the corpus. It lowercases text and drops whitespace."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1, word_wise=True, folder=folder)
