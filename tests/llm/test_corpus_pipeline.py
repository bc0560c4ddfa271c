"""End-to-end tests for the five-stage pipeline. The corpus, including its toxic text and addresses, is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.texts import generate_prose
from tests.support import collect_sorted_rows


@pytest.fixture
def corpus(odd_docs, table):
    clean_rows = [(100 + n, generate_prose(120, 100 + n)) for n in range(60)]
    toxic_rows = [
        (200 + n, generate_prose(120, 200 + n) + " You idiot, you scum!")
        for n in range(20)
    ]
    duplicate_and_pii_rows = [
        (300, clean_rows[0][1].upper()),
        (301, clean_rows[1][1] + " Bye."),
    ]
    duplicate_and_pii_rows += [(302, generate_prose(70, 302) + " Write to a@b.example")]
    docs = table(
        "doc_id bigint, text string", *clean_rows, *toxic_rows, *duplicate_and_pii_rows
    )
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in clean_rows[10:] + toxic_rows[5:]
    ]
    return odd_docs.unionByName(docs, allowMissingColumns=True), table(
        "doc_id bigint, toxic int", *labels
    )


def run_pipeline(spark, corpus_dir, docs, labels):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_pipeline.run(spark, str(corpus_dir), f"{corpus_dir}/out")


def test_each_stage_removes_only_expected_documents(spark, corpus, tmp_path):
    packed = run_pipeline(spark, tmp_path, *corpus)
    stages = [
        corpus[0],
        *(
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    assert all(stage.columns == corpus[0].columns for stage in stages)

    ids = [
        {doc_id for doc_id, in collect_sorted_rows(stage, "doc_id")} for stage in stages
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(200, 220)),
        {1, 100},
        {3, 301},
        set(),
    ]
    masked = stages[-1].filter("doc_id = 302").first()
    assert masked.text.endswith("Write to [EMAIL]") and masked.n_chars == len(
        masked.text
    )
    assert collect_sorted_rows(
        packed.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stages[-1], "doc_id")


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    assert run_pipeline(spark, tmp_path, *(df.limit(0) for df in corpus)).count() == 0
