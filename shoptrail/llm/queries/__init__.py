"""Predefined queries that run the text operators on a directory of Parquet tables, with audit hashes.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality). Queries expressible in SQL have a DuckDB reference in ``<name>.sql``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import bpe, chat
from shoptrail.llm.byte_pairs import BytePairCodec, read_vocabulary_file
from shoptrail.llm.cross_entropy import cross_entropy_difference
from shoptrail.llm.decontamination import mark_contamination
from shoptrail.llm.edit_counts import apply_edits, count_tokens
from shoptrail.llm.expressions import split_words
from shoptrail.llm.frames import fits_broadcast
from shoptrail.llm.jaccard import similarity_components
from shoptrail.llm.json_tokenizer import JsonTokenizer
from shoptrail.llm.language import fit_language_model, identify_languages
from shoptrail.llm.quality import remove_frequent_lines, text_metrics
from shoptrail.llm.substrings import remove_repeated_spans
from shoptrail.llm.token_shards import write_token_shards
from shoptrail.queries import Query
from shoptrail.sources.scratch import new_scratch_path, stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def multilingual_codec(vocabulary_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec(
        read_vocabulary_file("byte_bpe_multi_50k.tiktoken", vocabulary_dir)
    )


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if there is none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain ``conv_id, turn, role, text`` rows, parse them back and hash the result.

    Each section is formatted and parsed independently. Hashes cover an entire conversation, so the
    ``lines`` and ``loss`` strings of multi-section conversations are first concatenated in order.
    """
    parts = F.array(chat.part("text", text="text")).alias("parts")
    messages = conversations.select("conv_id", "turn", "role", parts)
    multi_section_ids = _multi_section_ids(messages)
    id_matches = F.col("conv_id").eqNullSafe(F.col("divided_id"))
    single_section = _round_trip_messages(
        messages.join(multi_section_ids, id_matches, "left_anti")
    ).drop("section")
    sections = _round_trip_messages(
        messages.join(multi_section_ids, id_matches, "left_semi")
    )

    def concat_sections(name: str) -> Column:
        # Rows with a null turn form the null section, which sorts last.
        section_values = F.collect_list(F.struct(F.isnull("section"), "section", name))
        return F.array_join(F.sort_array(section_values)[name], "").alias(name)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    multi_section = sections.groupBy("conv_id").agg(
        concat_sections("lines"), concat_sections("loss"), *sums
    )
    return single_section.unionByName(multi_section).select(
        "conv_id",
        "n_turns",
        _sha256("lines").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256("loss").alias("loss_sha256"),
        "formatted_chars",
    )


def _multi_section_ids(messages: DataFrame) -> DataFrame:
    """Return the ids of multi-section conversations. Only their text needs a second shuffle."""
    sections = messages.select(
        F.col("conv_id").alias("divided_id"), chat.section_index("turn")
    )
    counts = sections.distinct().groupBy("divided_id").count()
    ids = stage(
        counts.filter(F.col("count") > 1).drop("count"), "divided-conversations"
    )
    return F.broadcast(ids) if fits_broadcast(ids, row_bytes=48) else ids


def _round_trip_messages(messages: DataFrame) -> DataFrame:
    parsed = chat.format_conversations(messages).withColumn(
        "turns", chat.parse_turns("formatted")
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        "section",
        F.array_join(lines, "").alias("lines"),
        chat.extract_loss_text("formatted", "loss_spans").alias("loss"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated spans of 20 or more words, and hash the rest."""
    cleaned = remove_repeated_spans(_read_documents(spark, data_dir), min_words=20)
    return cleaned.withColumn("kept", split_words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.array_join("kept", " ")).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, counts of removed source boilerplate and ``kept`` flag.

    A document fails the base check if it has under 50 words or over half are in repeated trigrams.
    """
    with_metrics = _read_documents(spark, data_dir, "source").withColumn(
        "own", text_metrics("text")
    )
    n_words = F.col("own.n_words")
    n_repeat_words = F.col("own.n_repeat_words")
    base_failed = (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
    return remove_frequent_lines(with_metrics, host="source").select(
        "doc_id",
        "own.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_lines_removed",
        "n_words_removed",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    codec = multilingual_codec()
    return bpe.encode(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(bpe.to_little_endian_bytes("token_ids")).alias("ids_sha256"),
        _sha256(bpe.decode("token_ids", codec)).alias("decoded_sha256"),
    )


def edited_token_counts(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Count each document's tokens before and after its edits, and the characters re-encoded."""
    codec = multilingual_codec()
    return apply_edits(count_tokens(documents, codec), edits, codec).select(
        "doc_id",
        "n_tokens_before",
        "n_tokens",
        "n_chars_encoded",
        _sha256("text").alias("edited_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_components(_read_documents(spark, data_dir)).drop("text")


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus."""
    high_quality_ids = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    high_quality_ids = stage(
        high_quality_ids.distinct().withColumn("is_good", F.lit(True)), "good-documents"
    )
    if fits_broadcast(high_quality_ids, row_bytes=48):
        high_quality_ids = F.broadcast(high_quality_ids)
    documents = _read_documents(spark, data_dir).join(
        high_quality_ids, "doc_id", "left"
    )
    return cross_entropy_difference(documents, F.col("is_good"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 13-grams, and count and hash the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's offset, length and checksum."""
    tokenizer = JsonTokenizer(read_vocabulary_file("byte_bpe_50k.json"))
    path = new_scratch_path(spark, "token-shards")
    stored = write_token_shards(
        _read_documents(spark, data_dir), path, tokenizer, end_id=0
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).drop("text", "lang")
