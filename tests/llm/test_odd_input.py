"""Edge-case input tests that apply to every document operator."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from starstream.llm.language_model import ModelSettings, score_documents
from starstream.llm.line_quality import fit_quality_model, score_quality
from starstream.llm.mixing import plan_mix
from starstream.llm.packing import pack_documents
from starstream.llm.queries import held_out, standard_weights
from starstream.llm.repetition import evaluate_repetition
from starstream.llm.secret_scan import scan_secrets
from starstream.llm.simhash import near_duplicate_groups
from starstream.llm.substring_dedup import remove_repeated_passages
from starstream.llm.winnowing import fingerprint_texts
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose

CONFLICTING_COLUMNS = (
    "key digest row size start data score Fingerprint kept secrets n_words held_out shard offset"
).split()


def classify(docs):
    return score_quality(
        docs, fit_quality_model(docs, docs.selectExpr("doc_id", "1 AS quality"))
    )


def mix(docs):
    return plan_mix(docs, standard_weights())


def score(docs):
    return score_documents(docs, held_out(10), ModelSettings(rounds=1))


SHUFFLE_FREE_OPERATORS = [
    fingerprint_texts,
    evaluate_repetition,
    scan_secrets,
    pack_documents,
    classify,
]
OPERATORS = [
    *SHUFFLE_FREE_OPERATORS,
    remove_repeated_passages,
    mix,
    score,
    near_duplicate_groups,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_returns_one_result_per_row_with_edge_cases_and_conflicting_columns(
    spark, operator
):
    texts = [*EDGE_CASE_TEXTS, *[generate_prose(1, 60)] * 3, None, "broken"]
    ids = [None, -(2**63), 2**63 - 1, 0, 0, 1, 7, 7, 8, None, 9]
    docs = documents(spark, texts, ids, source=[None, "a"] * len(texts))
    # Synthetic text with deliberately invalid UTF-8.
    invalid_utf8 = when(col("doc_id") == 9, lit(b"a\xff\xc3 b").cast("string"))
    docs = docs.withColumn("text", invalid_utf8.otherwise(col("text")))
    result = operator(
        docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    non_null_columns = set(result.columns) - {
        "doc_id",
        "text",
        "source",
        "redacted_text",
    }
    assert all(row[name] is not None for row in rows for name in non_null_columns)


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, operator, texts):
    assert len(operator(documents(spark, texts, source=texts)).collect()) == len(texts)


@pytest.mark.parametrize("operator", SHUFFLE_FREE_OPERATORS)
def test_row_wise_operators_call_python_once_and_do_not_shuffle(spark, operator):
    result = operator(documents(spark, ["text"]))
    plan = (
        result.filter(col(result.columns[-1]).isNotNull())
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert len(re.findall("ArrowEvalPython|MapInArrow|Exchange", plan.toString())) == 1
