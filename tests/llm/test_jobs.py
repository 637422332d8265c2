"""Integration tests for the jobs and the corpus pipeline, run against directories of input tables."""

import os
import random
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import bpe, jobs
from starmart.llm.steps import working_tables, written
from starmart.runtime import run_concurrently, get_checkpoint_dir
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text
from tests.support import collect_sorted_rows, collect_sorted_values

SCHEMAS = {
    jobs.line_dedup: "doc_id bigint, n_lines bigint, n_removed bigint, text string",
    jobs.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.secret_report: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string",
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.similar_vector_groups: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.language_model_scores: "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint",
    jobs.passage_dedup: "doc_id bigint, removed_words bigint",
    jobs.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.benchmark_contamination: "doc_id bigint, contaminated boolean, item_ids array<bigint>, containment double",
}


def table(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_empty_inputs_return_empty_results_with_expected_schema(
    spark, sample_extract, tmp_path
):
    for table_name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample_extract}/{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )
    schemas = SCHEMAS | {
        corpus_pipeline.run: "doc_id bigint, token_ids array<int>, n_tokens bigint"
    }

    result_dfs = run_concurrently(spark, lambda job: job(spark, str(tmp_path)), schemas)

    for result_df, schema in zip(result_dfs, schemas.values()):
        assert (
            ", ".join(map(" ".join, result_df.dtypes)).startswith(schema)
            and not result_df.collect()
        )


@pytest.mark.parametrize(
    ("job", "predicted", "source", "truth"),
    [
        (jobs.document_languages, "lang_pred", "documents", "lang"),
        (jobs.document_quality, "predicted", "labels", "quality"),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_extract, job, predicted, source, truth
):
    labels = table(sample_extract, source, "doc_id", truth)
    rows = job(spark, sample_extract).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row[predicted] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_token_digests_match_tokenizers_library(spark, sample_extract):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )
    texts = table(sample_extract, "documents", "doc_id", "text")
    token_ids = {
        doc_id: reference_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }

    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            digest(",".join(map(str, token_ids[doc_id]))),
            digest(texts[doc_id]),
        )
        for doc_id in sorted(texts)
    ]
    assert collect_sorted_rows(jobs.token_digests(spark, sample_extract)) == expected


def test_secret_report_digest_includes_only_known_patterns(spark, tmp_path):
    # These are fake test credentials.
    rows = [(1, f"token={'a' * 24} i0VpEBOWfbZAVaBSo63bbH6x"), (2, None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    assert collect_sorted_rows(jobs.secret_report(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            digest("assign:0:30,hex:6:30"),
            "assign:0:30,hex:6:30,random:31:55",
        ),
        (2, 0, 0, 0, digest(""), ""),
    ]


def test_secret_report_spans_full_assignment_but_checks_only_value_length(
    spark, tmp_path
):
    # These are fake test credentials.
    rows = [
        (1, '😀 "API_Key" : "sesame" password = short'),
        (2, f"my_secret=AKIA{'Z' * 16}"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    assert collect_sorted_rows(jobs.secret_report(spark, str(tmp_path))) == [
        (1, 1, 0, 0, digest("assign:3:21"), "assign:3:21"),
        (2, 1, 1, 0, digest("assign:3:30,access:10:30"), "assign:3:30,access:10:30"),
    ]


def test_each_pipeline_stage_removes_its_target_document(spark, sample_extract):
    texts = table(sample_extract, "documents", "doc_id", "text")
    labels = table(sample_extract, "labels", "doc_id", "quality")
    benchmark_text = max(
        table(sample_extract, "benchmark", "item_id", "text").values(), key=len
    ).replace("\n", " ")
    contaminated_ids = collect_sorted_values(
        jobs.benchmark_contamination(spark, sample_extract).filter("contaminated"),
        "doc_id",
    )
    clean_texts = [
        texts[doc_id]
        for doc_id, is_good in labels.items()
        if is_good and doc_id not in contaminated_ids and texts[doc_id].count("\n") > 5
    ]
    target_row_by_stage = {
        "quality": (
            2,
            next(texts[doc_id] for doc_id, is_good in labels.items() if not is_good),
        ),
        "line_dedup": (3, clean_texts[0]),
        "near_dedup": (4, clean_texts[0].replace("\n", " ")),
        "decontamination": (5, f"{clean_texts[1]} {benchmark_text}"),
    }
    docs_df = create_documents_df(
        spark,
        [
            (1, clean_texts[0]),
            (1, clean_texts[0]),
            *target_row_by_stage.values(),
            *edge_case_rows(),
        ],
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(None).cast("long"))

    for stage_index, (stage_name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        filtered_df = written(stage(spark, docs_df, sample_extract))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and stage_name == list(target_row_by_stage)[stage_index]
        )
        assert set(
            collect_sorted_values(
                filtered_df.filter("doc_id BETWEEN 1 AND 5"), "doc_id"
            )
        ) == {1, *range(stage_index + 3, 6)}
        docs_df = filtered_df

    assert (
        docs_df.filter("n_chars <> length(text) OR doc_id IS NULL").isEmpty()
        and docs_df.filter("doc_id = 1").count() == 1
    )
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_extract)
    assert collect_sorted_rows(
        bpe.decode(tokens_df, bpe.load_vocabulary()), "doc_id", "text"
    ) == collect_sorted_rows(docs_df, "doc_id", "text")


def test_pipeline_drops_documents_with_partial_contamination_after_line_dedup(
    spark, tmp_path
):
    # The benchmark item and the documents are synthetic test data.
    rng = random.Random(3)
    first_line, middle_line, last_line = (
        random_text(rng, length) for length in (20, 25, 8)
    )
    benchmark_text = f"{first_line}\n{middle_line}\n{last_line}"
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    contaminated_rows = [
        (doc_id, f"{random_text(rng, 60)} {benchmark_text} {random_text(rng, 60)}")
        for doc_id in (1, 2)
    ]
    docs_df = create_documents_df(
        spark, [*contaminated_rows, (3, random_text(rng, 100))]
    )

    for stage_name, stage in corpus_pipeline.STAGES[1:]:
        if stage_name == "decontamination":
            (remaining_text,) = collect_sorted_values(
                docs_df.filter("doc_id = 2"), "text"
            )
            assert first_line in remaining_text and middle_line not in remaining_text
        docs_df = written(stage(spark, docs_df, str(tmp_path)))

    assert collect_sorted_rows(docs_df, "doc_id") == [(3,)]


def test_working_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with working_tables(spark) as materialize:
        intermediate_df = materialize(spark.range(5))
        result_df, (path, *_) = written(intermediate_df), [
            uri.removeprefix("file://") for uri in intermediate_df.inputFiles()
        ]
        assert (
            os.path.exists(path)
            and get_checkpoint_dir(spark).removeprefix("file:") in path
        )

    assert not os.path.exists(path) and result_df.count() == 5
