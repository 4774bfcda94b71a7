"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length.

The first pass tokenizes each partition and stores every document with its offset in the partition. A prefix sum
over the partition totals then gives each document its global offset, and the second pass splits documents at
multiples of the sequence length. Neither pass shuffles token data, and only the last sequence can be short.

Token ids are stored as little-endian unsigned 32-bit integers.
"""

import itertools

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.llm.frames import Batches, map_batches, text_bytes, values_of
from coldshelf.llm.tokenizing import Vocabulary
from coldshelf.sources.scratch import materialize, create_local_dataframe

TOKEN_ID_DTYPE = np.dtype("<u4")

_DOCUMENTS_PER_BATCH = 1_024


def pack_segments(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    Each segment has its ``doc_id``, its ``start`` in the document, its ``length``, its token ``ids``, the document's
    total ``doc_tokens``, its ``sequence_id`` and its ``offset`` in that sequence. Documents keep their input order,
    and each is terminated by ``end_id``.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Every row is a separate
    document, even if its id is null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized = materialize(
        _tokenize_documents(docs, Vocabulary.from_file(tokenizer_path), end_id),
        "tokens",
    )
    with_offsets = tokenized.join(
        F.broadcast(_partition_offsets(tokenized)), "partition"
    )

    doc_start = F.col("partition_start") + F.col("local_start")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(sequence_length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    ids = F.col("ids").substr(
        (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, non-padding ``tokens`` count and ordered ``boundaries``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    segment = F.struct(
        F.struct("offset", "length", "doc_id", "start").alias("boundary"), "ids"
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(segment)).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    pad_length = (
        F.when(F.bit_count("tokens") == 1, 0)
        .otherwise(sequence_length - F.col("tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    boundaries = F.col("pieces.boundary").alias("boundaries")
    return sequences.select(
        "sequence_id", F.concat(ids, padding).alias("ids"), "tokens", boundaries
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def tokenize(batches: Batches):
        encode = Vocabulary(**broadcast_vocabulary.value).encoder()
        end_id_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for row_offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                doc_ids, texts = batch.slice(row_offset, _DOCUMENTS_PER_BATCH).columns
                encoded = (
                    encode(text.decode(errors="replace")) for text in values_of(texts)
                )
                ids = [
                    token_ids.astype(TOKEN_ID_DTYPE, copy=False).tobytes()
                    + end_id_bytes
                    for token_ids in encoded
                ]
                token_counts = [
                    len(token_bytes) // TOKEN_ID_DTYPE.itemsize for token_bytes in ids
                ]
                *starts, token_offset = itertools.accumulate(
                    token_counts, initial=token_offset
                )
                yield doc_ids, [partition_id] * len(ids), starts, token_counts, ids

    schema = "doc_id BIGINT, partition INT, local_start BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes()), tokenize, schema
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return each partition's global starting token offset, with one row per task of the first pass."""
    totals = dict(sorted(tokenized.groupBy("partition").sum("doc_tokens").collect()))
    offsets = zip(
        totals, itertools.accumulate(totals.values(), initial=0), strict=False
    )
    return create_local_dataframe(
        tokenized.sparkSession, offsets, "partition INT, partition_start BIGINT"
    )
