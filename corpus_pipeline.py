"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.

:func:`run` returns the packing manifest. When run as a script, this module writes the sequences themselves.
"""

import argparse
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from coldshelf.llm.exact_dedup import drop_exact_duplicates
from coldshelf.llm.jaccard_join import drop_near_duplicates
from coldshelf.llm.mixing import sample_mixture, default_marginals
from coldshelf.llm.quality import drop_low_quality, train_quality_model
from coldshelf.llm.queries import packing_manifest, read_table, training_sequences
from coldshelf.session import build_session
from coldshelf.sources.scratch import materialize, scratch_scope, temporary

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those it rejects, including null and blank texts."""
    return drop_low_quality(docs, train_quality_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (five-word shingles, Jaccard 0.8). Blank texts never match."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balancing sources, languages and topics. A null source or language is its own group."""
    return sample_mixture(docs, default_marginals())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. An empty text contributes only its end-of-text token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    with _run_stages(STAGES, spark, sf_dir) as manifest:
        return materialize(manifest, "pipeline")


def main(arguments: Sequence[str] | None = None) -> None:
    """Filter, deduplicate and mix a corpus, and write it as sequences of token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder to write the sequences to as Parquet",
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="folder of the tokenizer's file; by default $TOKENIZER_DIR",
    )
    args = parser.parse_args(arguments)
    with scratch_scope(), _run_stages(
        STAGES[:-1], build_session(), args.data_dir
    ) as docs:
        training_sequences(docs, args.tokenizer_dir).write.parquet(args.output)


@contextmanager
def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> Iterator[DataFrame]:
    """Yield the last stage's materialized output. Each stage's tables are deleted once the next has read them."""
    docs = read_table(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for name, stage in stages:
            with cleanup_stack.pop_all(), scratch_scope():
                docs = cleanup_stack.enter_context(
                    temporary(stage(spark, docs, sf_dir), name)
                )
        yield docs


if __name__ == "__main__":
    main()
