"""End-to-end tests that every pipeline stage takes effect and clean documents pass the filters."""

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from coldshelf.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_LENGTH, TOKENIZER_FILE
from coldshelf.session import scoped_setting
from coldshelf.sources.scratch import scratch_scope, create_local_dataframe
from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.support import values

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean_docs = dict(enumerate(generate_prose(rng, 25) for _ in range(120)))
    # The low-quality documents and the duplicates are synthetic test data.
    low_quality_docs = {
        200 + n: "!! ".join(generate_prose(rng, 9).upper().split()) for n in range(20)
    } | {220: None, 221: ""}
    duplicates = {-1 - n: clean_docs[n].replace("the", "The", 1) for n in range(10)}
    near_duplicates = {
        300 + n: clean_docs[n] + " One more sentence." for n in range(5, 15)
    }
    docs = [
        *(clean_docs | low_quality_docs | duplicates | near_duplicates).items(),
        (7, clean_docs[7]),
        (None, generate_prose(rng, 25)),
    ]
    rows = [
        (*doc, rng.choice(["en", "en", "de", None]), rng.choice(["web", "web", None]))
        for doc in docs
    ]
    docs_df = add_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    input_ids_by_stage = {}

    def spy_on_stage(name, stage):
        def run_stage(session, input_df, directory):
            assert input_df.columns == docs_df.columns
            input_ids_by_stage[name] = values(input_df, "doc_id")
            return stage(session, input_df, directory)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    with scratch_scope():
        packed_doc_ids = values(
            corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0"), "doc_id"
        )

    assert input_ids_by_stage["exact_dedup"] == [
        None,
        *sorted([*clean_docs, *duplicates, *near_duplicates, 7]),
    ]
    assert input_ids_by_stage["jaccard_join"] == [None, *clean_docs, *near_duplicates]
    assert input_ids_by_stage["source_mixing"] == [None, *clean_docs]
    assert 40 < len(input_ids_by_stage["packing"]) < 80
    assert packed_doc_ids == input_ids_by_stage["packing"]
    assert set(checkpoint_dir.glob("*")) == paths_before


def test_main_writes_token_ids_of_complete_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_prose(rng, 25) for _ in range(40)]
    rows = [(n, text, "en", "web") for n, text in enumerate(texts * 2)]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with scoped_setting(spark, "spark.sql.session.timeZone", "UTC"):
        corpus_pipeline.main(
            ["--data-dir", str(tmp_path), "--output", str(tmp_path / "out")]
        )

    sequences = (
        spark.read.parquet(str(tmp_path / "out")).orderBy("sequence_id").collect()
    )
    packed_doc_ids = [
        segment.doc_id
        for sequence in sequences
        for segment in sequence.boundaries
        if segment.start == 0
    ]
    assert 10 < len(packed_doc_ids) < 30 and min(packed_doc_ids) >= len(texts)
    assert {sequence.tokens for sequence in sequences[:-1]} == {SEQUENCE_LENGTH}

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoded_docs = (
        tokenizer.encode(rows[doc_id][1], add_special_tokens=False).ids
        for doc_id in packed_doc_ids
    )
    written_tokens = np.concatenate(
        [
            np.frombuffer(sequence.ids, "<u4")[: sequence.tokens]
            for sequence in sequences
        ]
    )
    assert written_tokens.tolist() == [
        token
        for token_ids in encoded_docs
        for token in (*token_ids, END_OF_DOCUMENT_ID)
    ]


def test_empty_input(spark, tmp_path):
    create_local_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
