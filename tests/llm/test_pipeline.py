"""Test the pipeline stages end to end on synthetic documents, and every query on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dryspell.llm import queries
from dryspell.llm.rows import materialize
from dryspell.session import run_concurrently
from tests.llm import made_up
from tests.made_up import to_arrow_table
from tests.support import read_input_rows, rows_of, runs

EXPECTED_SCHEMAS = {
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.training_mix: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,epoch:int",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.substring_removals: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.shard_manifest: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.line_deduplicated: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint",
    queries.embedding_groups: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


def test_each_stage_output_propagates_downstream(spark):
    clean_docs = [
        made_up.make_document(
            doc_id, "\n".join(made_up.lines(doc_id, 15, lang)), lang, f"src{doc_id % 7}"
        )
        for doc_id, lang in enumerate(["en", "de", "fr"] * 20)
    ]
    single_line_text = made_up.prose("one line", 3000)
    extended_text = f"{clean_docs[3]['text']}\n{made_up.prose('more', 99)}"
    injected_docs = made_up.make_documents(
        [
            clean_docs[0]["text"],
            extended_text,
            single_line_text,
            f"{single_line_text} too",
            "猫" * 50,
        ],
        100,
        lang=None,
    )
    docs_df = made_up.corpus(
        spark,
        [*made_up.EDGE_CASE_DOCUMENTS, *clean_docs, *injected_docs],
        clashing=True,
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs_df, ""))
        )
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])

    lang_identified, line_deduplicated, deduplicated, mixed, pieces = map(
        rows_of, outputs
    )
    ids = [
        {row["doc_id"] for row in rows}
        for rows in (lang_identified, line_deduplicated, deduplicated, mixed)
    ]
    assert ids[0] > ids[1] > ids[2] >= ids[3] and ids[2] >= set(range(len(clean_docs)))
    remaining_injected_ids = [
        sorted(stage_ids & set(range(100, 105))) for stage_ids in ids[:3]
    ]
    assert remaining_injected_ids == [[100, 101, 102, 103], [101, 102, 103], [101, 102]]
    assert not ids[0] & {-1, -2, -3}
    assert all(
        row["n_chars"] == len(row["text"]) < len(extended_text)
        for row in line_deduplicated
        if row["doc_id"] == 101
    )
    made_up.assert_columns_preserved(mixed)
    assert Counter(
        piece["doc_id"] for piece in pieces if not piece["start"]
    ) == Counter(row["doc_id"] for row in mixed)


@runs(corpus_pipeline.run, "sf0.001")
def test_packed_sample_corpus_has_no_duplicate_texts(result, folder):
    texts = {row["doc_id"]: row["text"] for row in read_input_rows("documents", folder)}
    packed_ids = set(result["doc_id"].to_pylist())
    assert (
        len(texts) / 3
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
    )


@pytest.fixture(scope="module")
def results_without_rows(spark, tmp_path_factory) -> dict:
    data_dir = tmp_path_factory.mktemp("no documents")
    schemas = {
        "documents": made_up.DOCUMENT_SCHEMA,
        "labels": "doc_id bigint, toxic int",
        "embeddings": "vec_id bigint, embedding array<float>, label int",
    }
    for name, schema in schemas.items():
        pq.write_table(to_arrow_table([], schema), data_dir / f"{name}.parquet")
    tasks = (
        lambda query=query: query(spark.newSession(), str(data_dir))
        for query in EXPECTED_SCHEMAS
    )
    return dict(zip(EXPECTED_SCHEMAS, run_concurrently(spark, *tasks)))


@pytest.mark.parametrize("function", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    results_without_rows, function
):
    df = results_without_rows[function]
    assert (
        df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[function]}")
        and not df.collect()
    )
