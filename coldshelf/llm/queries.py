"""Entry points that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``embeddings`` and ``conversations``. Where an operator returns
text or token ids, the query returns their digests instead, which are easier to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.llm.chat_format import (
    TURNS_PER_PART,
    format_conversations,
    extract_trained_texts,
    parse_turns,
)
from coldshelf.llm.exact_dedup import find_duplicate_groups
from coldshelf.llm.frames import text_bytes
from coldshelf.llm.jaccard_join import find_similar_groups
from coldshelf.llm.mixing import compute_mixture, default_marginals
from coldshelf.llm.neighbours import nearest_neighbours
from coldshelf.llm.packing import assemble_sequences, pack_segments
from coldshelf.llm.quality import classify_quality, train_quality_model
from coldshelf.llm.sharding import shard_by_bytes
from coldshelf.llm.suffix_dedup import remove_repeated_spans

SHARDS = 24
NEIGHBOURS = 20
QUERY_ID_STEP = 20
SEQUENCE_LENGTH = 2_048
END_OF_DOCUMENT_ID = 1
PADDING_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similar_groups(read_table(spark, data_dir), width=3, threshold=0.9)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it was selected.

    The sample targets half of the tokens, balanced across sources, languages and topics.
    """
    mixture_df = compute_mixture(read_table(spark, data_dir), default_marginals())
    return mixture_df.select("doc_id", "cell.*", "tokens", "probability", "selected")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of nearly equal byte size.

    ``grown_shard`` is null because adding a shard moves every boundary, so assignments are not stable.
    """
    return shard_by_bytes(
        read_table(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all vectors, of each vector whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % QUERY_ID_STEP == 0),
        embeddings_df,
        NEIGHBOURS,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the size of its exact-duplicate group and the id of the retained copy."""
    groups_df = find_duplicate_groups(read_table(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus and return each document's score and ``kept`` flag."""
    docs_df = read_table(spark, data_dir)
    return classify_quality(docs_df, train_quality_model(docs_df)).select(
        "doc_id", "quality_score", "kept"
    )


def conversation_digests(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations, parse the output back, and return counts and digests of the turns and loss-masked text.

    Long conversations are formatted and parsed in parts. Only the two digests, which cannot be computed per part,
    require the plain text of all parts to be collected into one row.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    examples_df = format_conversations(turns_df, turns_per_part).withColumn(
        "turns", parse_turns(formatted)
    )
    parsed_df = examples_df.select(
        "conv_id",
        "is_cut",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("said"),
        F.array_join(extract_trained_texts(formatted, F.col("loss_mask")), "").alias(
            "trained"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )

    def concat_parts(name: str) -> Column:
        parts = F.sort_array(F.collect_list(F.struct("part", name)))
        return F.array_join(parts[name], "").alias(name)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    merged_df = (
        parsed_df.filter("is_cut")
        .groupBy("conv_id")
        .agg(*sums, *map(concat_parts, ("said", "trained")))
    )
    unsplit_df = parsed_df.filter(~F.col("is_cut")).select(*merged_df.columns)
    return unsplit_df.union(merged_df).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_segments(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and return their segments, packed into sequences of 2,048 tokens.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_segments(docs_df, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)


def packing_manifest(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the :func:`document_segments` with their token ids replaced by a CRC32 checksum."""
    segments_df = document_segments(docs_df, tokenizer_dir)
    return segments_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def training_sequences(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the :func:`document_segments` into padded sequences of token ids with their segment boundaries."""
    return assemble_sequences(
        document_segments(docs_df, tokenizer_dir), SEQUENCE_LENGTH, PADDING_ID
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return packing_manifest(read_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100 or more bytes and return per-document counts and a digest of the remaining text."""
    return remove_repeated_spans(read_table(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
