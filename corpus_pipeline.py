"""Preprocess raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Each result is materialized to shared storage
before the next stage reads it, so losing an executor does not recompute earlier stages.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import bpe
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.expressions import WHITE_SPACE
from shoptrail.llm.frames import StagingArea, pack_passthrough, unpack_passthrough
from shoptrail.llm.jaccard import drop_near_duplicates
from shoptrail.llm.language import fit_language_model, identify_languages
from shoptrail.llm.queries import multilingual_codec, read_table
from shoptrail.llm.substrings import remove_repeated_spans
from shoptrail.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are dropped. The result is empty if there are no labels.
    """
    identified = identify_languages(
        pack_passthrough(docs, "text"), fit_language_model(docs)
    )
    return unpack_passthrough(identified.filter(~F.col("rejected")), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word spans and drop documents that lose all their words.

    If present, ``n_chars`` is recomputed for modified texts.
    """
    is_modified = F.col("n_removed") > 0
    length_cols = [name for name in docs.columns if name == "n_chars"]
    cleaned = remove_repeated_spans(
        pack_passthrough(docs, "doc_id", "text", *length_cols)
    )
    lengths = {
        name: F.when(is_modified, F.length("text")).otherwise(F.col(name))
        for name in length_cols
    }
    has_words = F.col("text").rlike(f"[^{WHITE_SPACE}]")
    return unpack_passthrough(cleaned.filter(~is_modified | has_words), docs, **lengths)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode into ``doc_id``, ``token_ids``, ``n_tokens`` and a hash of the decoded bytes."""
    return bpe.encode(docs, multilingual_codec(), with_decoded=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is valid until ``release_scratch``."""
    docs = read_table(spark, sf_dir, "documents")
    staging_area = StagingArea(spark)
    for name, transform in STAGES:
        with staging_area:
            staging_area = StagingArea(spark)
            docs = staging_area.stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)
