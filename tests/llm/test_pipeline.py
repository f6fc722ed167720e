import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from deskbook.llm import jobs
from deskbook.llm.tokenizing import tokenizer_path
from deskbook.operators.parallel import run_in_parallel
from deskbook.storage.scratch import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    write_corpus,
    random_prose,
    with_edge_case_rows,
)

REPORTS = [
    jobs.source_mix,
    jobs.token_files,
    jobs.language_id,
    jobs.repeated_spans,
    jobs.near_duplicates,
    jobs.sentence_pieces,
    jobs.secret_scan,
    jobs.license_scan,
    jobs.nearest_neighbours,
    jobs.quality_rules,
]


def test_stage_outputs_propagate_downstream(spark):
    rng = random.Random(0)
    clean_texts = [random_prose(rng, 12) for _ in range(40)]
    # The credential and the corrupted text are synthetic test data.
    texts = [
        *clean_texts,
        f"{clean_texts[0]} The end.",
        clean_texts[1],
        random_prose(rng, 12).replace(" ", "$$$ "),
        None,
    ]
    texts[2] += ' token = "made-up-value"'
    docs = make_documents_df(
        spark,
        [(n, text, "north", "a" if n < 10 else "b") for n, text in enumerate(texts)],
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs[name] = sorted(docs.collect())

    assert [row.doc_id for row in stage_outputs["quality_rules"]] == list(range(42))
    assert [row.doc_id for row in stage_outputs["near_duplicates"]] == list(range(40))
    clean_texts[2] += ' token = "[REDACTED]"'
    assert [(row.text, row.n_chars) for row in stage_outputs["secret_scan"]] == [
        (text, len(text)) for text in clean_texts
    ]
    copy_counts = Counter(row.doc_id for row in stage_outputs["source_mix"])
    assert {copy_counts[n] for n in range(10)} == {2} and {
        copy_counts[n] for n in range(10, 40)
    } == {1, 2}
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    assert [tokenizer.decode(row.ids) for row in stage_outputs["sentence_pieces"]] == [
        row.text for row in stage_outputs["source_mix"]
    ]


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(1)
    extra_columns = ("kept", "row", "size", "copies", "secrets", "n_words")
    docs = make_documents_df(
        spark,
        with_edge_case_rows(
            [(0, random_prose(rng, 3000), "north", "a"), (1, random_prose(rng, 9))]
        ),
        *extra_columns,
    )

    def check_stage(stage) -> list[str]:
        result = stage(spark, docs, "unused")
        assert_extra_columns_preserved(result.collect(), *extra_columns)
        return result.columns

    *stage_columns, _ = run_in_parallel(
        spark, *[partial(check_stage, stage) for _, stage in corpus_pipeline.STAGES]
    )
    assert stage_columns == [docs.columns] * 4


def test_empty_tables_return_empty_results(spark, tmp_path):
    source_dir = write_corpus(tmp_path, [])
    embeddings = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ).empty_table()
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    tasks = [
        lambda job=job: job(spark, source_dir).collect()
        for job in [*REPORTS, corpus_pipeline.run]
    ]
    assert run_in_parallel(spark, *tasks) == [[]] * len(tasks)
