"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import edge_case_documents, sample_dir, sample_rows
from uncrate.llm import queries, tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in tables.TABLE_NAMES:
        pq.write_table(
            pq.read_schema(f"{sample_dir()}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, tmp_path, monkeypatch
):
    edge_case_rows = [
        {"doc_id": doc_id and -abs(doc_id), "text": text}
        for doc_id, text in edge_case_documents()
    ]
    for name in tables.TABLE_NAMES:
        table = pq.read_table(f"{sample_dir()}/{name}.parquet")
        if name == "documents":
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
            table = documents = table.append_column(
                "identity", table["lang"]
            ).append_column("token_ids", table["lang"])
        pq.write_table(table, tmp_path / f"{name}.parquet")
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, documents_df, sf_dir):
            assert documents_df.columns == documents.column_names
            stage_inputs.append(
                list(map(tuple, documents_df.select("doc_id", "text").collect()))
            )
            return stage(spark, documents_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    _, quality_filtered, exact_deduped, near_deduped, decontaminated = stage_inputs

    is_correct = [
        (doc_id in dict(quality_filtered)) == quality
        for doc_id, quality in sample_rows("labels", "doc_id", "quality")
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    duplicate_groups = group_by(
        quality_filtered, lambda row: brute_force.folded(row[1])
    )
    assert {brute_force.folded(text): doc_id for doc_id, text in exact_deduped} == {
        text: max((doc_id for doc_id, _ in rows if doc_id is not None), default=None)
        for text, rows in duplicate_groups.items()
    }
    components = brute_force.simhash_components(
        [(doc_id, brute_force.simhash(text)) for doc_id, text in exact_deduped]
    )
    assert set(near_deduped) == {
        row
        for row, (doc_id, _, component) in zip(exact_deduped, components)
        if doc_id == component
    }
    findings = brute_force.contamination(
        near_deduped, sample_rows("benchmark", "item_id", "text")
    )
    assert set(decontaminated) == {
        row for row, finding in zip(near_deduped, findings) if not finding[-1]
    }
    assert (
        len(quality_filtered)
        > len(exact_deduped)
        == len(duplicate_groups)
        > len(near_deduped)
        > len(decontaminated)
    )
    encoded = brute_force.tokenizer().encode_ordinary_batch(
        [text or "" for _, text in decontaminated]
    )
    assert_same_rows(
        tokens_df,
        [(doc_id, ids, len(ids)) for (doc_id, _), ids in zip(decontaminated, encoded)],
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_bytes,
        queries.repeated_passages,
        queries.secret_spans,
        queries.token_round_trip,
        queries.toxicity_scores,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
