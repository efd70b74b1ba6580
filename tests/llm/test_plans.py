"""Tests for the LLM plans and the corpus pipeline, using the sample tables."""

import html
import random
import re

import duckdb
import pytest
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from tallymill.llm import plans, plans_sql
from tallymill.llm.__main__ import main
from tallymill.sources.tables import read_table
from tallymill.storage import materialize
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)


def conversation_digests(spark, data_dir):
    return plans.compute_chat_digests(read_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.near_duplicate_components, plans_sql.SHINGLE_COMPONENTS),
        (plans.quality_rule_verdicts, plans_sql.BASE_TEXT_MEASURES),
        (plans.repeated_passage_removal, plans_sql.WORDS_OUTSIDE_REPEATED_PASSAGES),
        (conversation_digests, plans_sql.TURN_AND_ANSWER_DIGESTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        result_df = plan(spark, sample_dir).select(expected.columns)
        assert sorted_rows(result_df) == sorted_rows(expected.fetchall())


@pytest.mark.parametrize(
    ("plan", "kind"),
    [(plans.quality_scores, "quality"), (plans.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, plan, kind
):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = materialize(plan(spark, sample_dir))
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    recall_df = held_out_df.groupBy(kind).agg(
        avg((col("predicted") == col(kind)).cast("int"))
    )
    assert [recall >= 0.8 for _, recall in recall_df.collect()] == [True, True]

    flipped_label = (
        when(col("held_out"), 1 - col(kind)).otherwise(col(kind)).alias(kind)
    )
    flipped_labels_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_df = plan(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(rescored_df.collect()) == pytest.approx(
        dict(scores_df.select(rescored_df.columns).collect())
    )


def test_page_texts_match_article_element(spark, sample_dir):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page_id, url, text := extract_article(page), len(text))
        for page_id, url, page in pages
    ]
    assert sorted_rows(plans.page_texts(spark, sample_dir)) == sorted_rows(expected)


def test_flags_documents_quoting_benchmark_items_as_contaminated(spark, sample_dir):
    items = [item.text for item in read_table(spark, sample_dir, "benchmark").collect()]
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    contaminated = (
        plans.benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    )

    def find_matching_ids(passages):
        return {
            doc_id
            for doc_id, text in texts.items()
            if any(passage in text for passage in passages)
        }

    excerpts = [excerpt for item in items for excerpt in (item[:40], item[-40:])]
    assert (
        set()
        < find_matching_ids(items)
        <= {row.doc_id for row in contaminated}
        <= find_matching_ids(excerpts)
    )


@pytest.mark.parametrize(
    "plan", [plans.source_mix, plans.quality_rule_verdicts, conversation_digests]
)
def test_native_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, capsys, plan
):
    plan(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_plan_runs_from_cli(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]


def test_every_stage_takes_effect_and_handles_edge_cases(spark, sample_dir, documents):
    sample_df = read_table(spark, sample_dir, "documents")
    scores_df = plans.quality_scores(spark, sample_dir).where("score > 0.9")
    high_quality_text = (
        sample_df.join(scores_df, "doc_id")
        .where("n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    words = high_quality_text.split(" ")
    random.Random(13).shuffle(words)
    injected_docs = {
        5001: " ".join(words),
        5002: " ".join(
            word + "###" for word in generate_text(random.Random(13), 90).split()
        ),
        5003: " ".join(words[1:]),
        5004: " ".join([*reversed(words), benchmark_text]),
    }
    extra_df = documents(*injected_docs.items(), *edge_case_rows())
    docs_df = input_df = with_conflicting_columns(
        sample_df.unionByName(extra_df, allowMissingColumns=True)
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])
    assert [injected_docs.keys() & doc_ids for doc_ids in ids_by_stage[:3]] == [
        {5001, 5003, 5004},
        {5001, 5004},
        {5001},
    ]
    assert set(ids_by_stage[3]) < set(ids_by_stage[2]) and len(
        set(ids_by_stage[3])
    ) < len(ids_by_stage[3])
    manifest_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert sorted_rows(manifest_df.select("doc_id")) == sorted_rows(
        docs_df.select("doc_id")
    )


def test_every_stage_returns_no_rows_for_empty_input(spark, sample_dir):
    empty_df = materialize(read_table(spark, sample_dir, "documents").limit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, sample_dir).collect() == []


def test_pipeline_writes_contiguous_token_stream(spark, sample_dir, tmp_path):
    manifest_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path / "tokens"))
    rows = manifest_df.orderBy("start").collect()
    assert len(rows) > 500
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
