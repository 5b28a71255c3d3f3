"""Tests for the corpus pipeline, deriving each stage's expected output from its actual input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from coplay.llm.queries import PIECE_MODEL, read_table
from coplay.llm.vocabularies import resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.tables import make_edge_case_docs, read_table_rows, table


@pytest.fixture(scope="module")
def corpus(spark, medium, tmp_path_factory):
    """Return the path to a copy of the corpus with edge-case rows and colliding columns added."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{medium}/{name}.parquet"), data_dir / f"{name}.parquet"
        )
    edge_cases_df = table(spark, make_edge_case_docs(first_id=10**6))
    docs = (
        read_table(spark, medium, "documents")
        .unionByName(edge_cases_df, True)
        .toArrow()
    )
    for name in ("_row", "score", "spans", "fingerprint"):
        docs = docs.append_column(name, pa.array(["own"] * len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def steps(spark, corpus):
    """Run the pipeline and map each stage name to its input and output rows."""
    snapshots = []

    def capture_input(stage):
        def wrapper(spark, docs_df, data_dir):
            snapshots.append(docs_df.collect())
            return stage(spark, docs_df, data_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        snapshots.append(corpus_pipeline.run(spark, corpus).collect())
    return {name: rows for (name, _), *rows in zip(stages, snapshots, snapshots[1:])}


def test_all_but_last_stage_preserve_columns(steps):
    for before, after in list(steps.values())[:-1]:
        assert after[0].__fields__ == before[0].__fields__
        assert {row[-4:] for row in after} == {("own",) * 4}


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(steps, corpus):
    output_ids = {row.doc_id for row in steps["toxicity"][1]}
    labels = read_table_rows(corpus, "labels", "doc_id", "toxic")
    clean, toxic = (
        {doc_id for doc_id, label in labels if label == target} for target in (0, 1)
    )
    assert len(clean & output_ids) > 0.97 * len(clean) and len(
        toxic & output_ids
    ) < 0.2 * len(toxic)


def test_toxicity_filter_gives_same_result_for_unlabelled_ids(spark, steps, corpus):
    unlabelled_df = read_table(spark, corpus, "documents").selectExpr(
        "-1 - doc_id AS doc_id", "text"
    )
    filtered_df = corpus_pipeline.filter_toxic(spark, unlabelled_df, corpus)
    assert_same_rows(
        filtered_df.select("text"), [(row.text,) for row in steps["toxicity"][1]]
    )


def test_near_dedup_keeps_one_document_per_group(steps):
    before, after = (
        [plain.simhash(r.text) for r in rows] for rows in steps["simhash_near_dedup"]
    )
    groups = plain.hamming_groups(before)
    assert (
        len({groups[key] for key in after}) == len(after) == len(set(groups.values()))
    )


def test_suffix_array_dedup_removes_repeated_spans(steps):
    before, after = steps["suffix_array_dedup"]
    expected = []
    for row, (spans, _) in zip(
        before, plain.remove_repeated_spans([row.text for row in before], 200)
    ):
        content = bytearray((row.text or "").encode())
        for start, stop in spans:
            content[start:stop] = b"\xff" * (stop - start)
        text = content.decode(errors="ignore")
        expected.append((row.doc_id, text, len(text)))
    assert_same_rows([(row.doc_id, row.text, row.n_chars) for row in after], expected)


def test_decontamination_drops_only_contaminated_documents(steps, corpus):
    before, after = steps["benchmark_decontamination"]
    items = read_table_rows(corpus, "benchmark", "item_id", "text")
    overlaps = plain.contamination([row.text for row in before], items)
    assert_same_rows(
        after, [row for row, (_, spans, _, _) in zip(before, overlaps) if not spans]
    )
    assert len(after) < len(before)


def test_sentencepiece_stage_encodes_remaining_documents(steps):
    before, after = steps["sentencepiece"]
    processor = SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_MODEL))
    expected = [
        (row.doc_id, processor.encode(row.text), "▁" not in row.text) for row in before
    ]
    assert_same_rows([(row.doc_id, row.ids, row.lossless) for row in after], expected)


def test_resumable_pipeline_matches_direct_run(spark, steps, corpus, output):
    expected = [(row.doc_id, row.ids) for row in steps["sentencepiece"][1]]
    for _ in ("computed", "resumed"):
        encoded_df = corpus_pipeline.resume(spark, corpus, output)
        assert_same_rows(encoded_df.select("doc_id", "ids"), expected)
    row_counts = [(name, len(after)) for name, (_, after) in steps.items()]
    assert_same_rows(
        spark.read.json(f"{output}/receipts").select("stage", "rows"), row_counts[:-1]
    )


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), corpus).collect() == []
