import pytest

import corpus_pipeline
from tests.comparison import rows
from tests.llm.corpora import abuse, corpus, sort_rows, junk, prose, write_corpus
from tillhouse.sources.scratch import ScratchSpace

CLEAN_DOCS = [(n, prose(n)) for n in range(400) if n % 4 > 1]
LOW_QUALITY_DOCS = [(n, junk(n)) for n in range(0, 400, 4)] + [(500, None), (501, "")]
TOXIC_DOCS = [(n, abuse(n)) for n in range(1, 400, 4)]
DUPLICATE_DOCS = [(600, prose(2)), (601, prose(3) + " The end."), (6, prose(6))]
NULL_ID_DOC = (None, prose(700))
# The email address is fictitious.
PII_DOC = (800, f"{prose(800)} kit@example.org {prose(801, 3_000)}")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    labels = [(n, int(n % 4 != 0), int(n % 4 == 1)) for n in range(300)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            NULL_ID_DOC,
            PII_DOC,
        ],
        labels,
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    retained_docs = [*CLEAN_DOCS, NULL_ID_DOC]
    expected_by_stage = [
        [*retained_docs, PII_DOC, *DUPLICATE_DOCS, *TOXIC_DOCS],
        [*retained_docs, PII_DOC, *DUPLICATE_DOCS],
        [*retained_docs, PII_DOC],
        [*retained_docs, (800, PII_DOC[1].replace("kit@example.org", "[EMAIL]"))],
    ]
    input_df = docs_df = corpus(
        spark, [*expected_by_stage[0], *LOW_QUALITY_DOCS]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    with ScratchSpace(spark) as scratch:
        for (name, stage), expected_docs in zip(
            corpus_pipeline.STAGES, expected_by_stage
        ):
            docs_df = scratch.store(stage(spark, docs_df, folder))
            assert docs_df.dtypes == input_df.dtypes, name
            expected_rows = sort_rows(
                (doc_id, text, len(text), "extra") for doc_id, text in expected_docs
            )
            assert (
                rows(docs_df, "doc_id", "text", "n_chars", "score") == expected_rows
            ), name


def test_pipeline_packs_clean_documents_despite_task_failures(
    spark, folder, dying_tasks
):
    packed_df = corpus_pipeline.run_pipeline(spark, folder).filter("piece = 0")
    assert rows(packed_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in [*CLEAN_DOCS, NULL_ID_DOC, PII_DOC]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, []))) == []
