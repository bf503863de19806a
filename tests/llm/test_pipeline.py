from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starstream.llm import corpus
from tests.llm.samples import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    """Collect the pipeline's input rows, followed by the output rows of each stage."""
    dfs = [corpus.read_documents(spark, corpus_dir)]
    for _, apply in corpus_pipeline.STAGES:
        dfs.append(corpus.stage(apply(spark, dfs[-1], corpus_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def test_quality_filter_agrees_with_labels(spark, corpus_dir, stages):
    retained_ids = {row.doc_id for row in stages[1]}
    labels = corpus.read_labels(spark, corpus_dir).collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) >= 0.97 * len(labels)


def test_removes_duplicates(stages):
    assert len({row.text for row in stages[2]}) == len(stages[2]) < len(stages[1])
    assert set(stages[2]) <= set(stages[1])


def test_redacts_secrets_and_preserves_other_rows(stages):
    changed = set(stages[3]) - set(stages[2])
    assert changed and len(stages[3]) == len(stages[2])
    assert all(
        "[REDACTED]" in row.text and row.n_chars == len(row.text) for row in changed
    )
    assert not any("AKIA" in row.text for row in stages[3])


def test_resamples_documents_and_packs_every_sampled_row(stages):
    doc_counts = Counter(row.doc_id for row in stages[4])
    assert set(stages[4]) < set(stages[3]) and 1 < max(doc_counts.values()) <= 3
    assert (
        Counter(piece.doc_id for piece in stages[5] if piece.start == 0) == doc_counts
    )


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, corpus_dir, name, apply
):
    # The password is a dummy test value.
    texts = [*EDGE_CASE_TEXTS, *["A plain sentence with password=example1 in it."] * 3]
    edge_case_docs = documents(
        spark, texts, [None, *range(5), 7, 7, None], source=[None] * len(texts)
    )
    extra_columns = [
        "score",
        "predicted",
        "fingerprint",
        "secrets",
        "shard",
        "position",
        "document",
    ]
    docs = edge_case_docs.withColumns({column: lit("mine") for column in extra_columns})
    result = apply(spark, docs, corpus_dir)
    assert result.dtypes == docs.dtypes
    assert {row[3:] for row in result.collect()} == {("mine",) * len(extra_columns)}


def test_empty_corpus_produces_empty_output(spark, corpus_dir, tmp_path):
    for table in ("documents", "labels"):
        empty_df = spark.read.parquet(f"{corpus_dir}/{table}.parquet").filter("false")
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
