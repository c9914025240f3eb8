import corpus_pipeline
from hailgrid.llm.byte_bpe import with_decoded
from hailgrid.llm.queries import read_corpus_table
from hailgrid.schemas import LONG, STRING, make_schema
from hailgrid.sources.tables import read_results
from tests.llm.corpora import (
    ITEM_SCHEMA,
    LABELLED_DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted, write_rows

CORPUS_SCHEMA = make_schema(LABELLED_DOCUMENT_SCHEMA, source=STRING, n_chars=LONG)


def add_default_metadata(rows) -> list[tuple]:
    return [
        (doc_id, text, "north", None, None if text is None else len(text))
        for doc_id, text in rows
    ]


def write_corpus(corpus_dir, rows, benchmark_items) -> str:
    write_rows(
        corpus_dir / "documents.parquet", add_default_metadata(rows), CORPUS_SCHEMA
    )
    write_rows(corpus_dir / "benchmark.parquet", benchmark_items, ITEM_SCHEMA)
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic.
    clean_rows = [(doc_id, generate_text(2000, doc_id)) for doc_id in range(4)]
    pii_text = "write to ka@example.com " + generate_text(30, 20)
    dirty_rows = [
        (10, "12 34"),
        (11, None),
        (12, generate_text(2000, 1) + " ka"),
        (13, generate_text(100, 30)),
        (14, pii_text),
        clean_rows[0],
    ]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + dirty_rows, [(1, generate_text(20, 30))]
    )
    output_dir = str(tmp_path / "out")
    encoded_df = corpus_pipeline.run_pipeline(spark, corpus_dir, output_dir)

    stage_dfs = [
        read_results(spark, output_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == read_corpus_table(spark, corpus_dir).schema for df in stage_dfs
    )
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted(df, "doc_id")] for df in stage_dfs
    ]
    assert ids_by_stage == [
        [0, 0, 1, 2, 3, 12, 13, 14],
        [0, 1, 2, 3, 13, 14],
        [0, 1, 2, 3, 14],
        [0, 1, 2, 3, 14],
    ]
    expected = [*clean_rows, (14, pii_text.replace("ka@example.com", "[EMAIL]"))]
    assert collect_sorted(stage_dfs[-1]) == add_default_metadata(expected)
    assert collect_sorted(
        with_decoded(encoded_df), "doc_id", "decoded", "round_trip"
    ) == [(doc_id, text.encode(), True) for doc_id, text in expected]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [], [(1, "one")])
    docs_df = with_conflicting_columns(
        make_df(spark, add_default_metadata(make_edge_case_rows()), CORPUS_SCHEMA)
    )
    results = {
        name: stage(spark, docs_df, corpus_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    row_counts = {name: len(df.collect()) for name, df in results.items()}
    assert row_counts == {
        "language_id": 8,
        "near_dedup": 8,
        "decontamination": 11,
        "pii": 12,
        "byte_bpe": 12,
    }
    assert all(
        df.columns == docs_df.columns
        for name, df in results.items()
        if name != "byte_bpe"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], [])).collect()
        == []
    )
