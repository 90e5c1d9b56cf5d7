"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and its result is materialised as Parquet in shared
storage before the next one starts. Losing an executor therefore recomputes only part of one stage.

Every stage treats null text as empty, never truncates text, and returns an empty table for empty
input. All stages except the last pass through all other columns, regardless of name or value.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from editpulse.llm import bpe, exact_dedup, near_dedup, packing, quality, secret_scan
from editpulse.llm.queries import VOCABULARY, read_corpus_table, read_training_labels
from editpulse.session import build_session
from editpulse.sources.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop low-quality documents.

    Rows are scored on text alone, so duplicate rows and null ids get no special handling.
    """
    model = quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id.

    Duplicate rows collapse to one. A row with a null id is kept only if no duplicate has an id.
    """
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Blank texts form one cluster. Duplicate rows and null ids are handled as in `drop_exact_copies`.
    """
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`, keeping all rows, including duplicates."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and split documents, then assign each piece a position in a training sequence.

    Empty text yields a single end token. Duplicate rows and null ids get no special handling.
    """
    packed = packing.pack(
        packing.tokenize_and_split(docs, bpe.get_vocabulary_path(VOCABULARY))
    )
    return packed.withColumn("ids_crc32", crc32("tokens"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`, and return the packed pieces."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.finish(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    args = parser.parse_args(argv)
    packed = run(build_session("corpus pipeline"), args.data)
    packing.assemble_sequences(packed).write.parquet(args.output)


if __name__ == "__main__":
    main()
