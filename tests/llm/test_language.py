"""Tests for language identification on three synthetic languages and the sample data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from courselake.llm.language import (
    identify_languages,
    filter_by_language_share,
    select_mixture,
    train_language_model,
)
from courselake.llm.queries import document_languages, read_documents
from tests.llm.corpus import make_documents_df, random_text
from tests.support import assert_same_rows, get_executed_plan, collect_rows

SYLLABLES_BY_LANGUAGE = {
    "ka": "ka ki ku ta mo ri".split(),
    "sch": "sch ung ei ber ß ach".split(),
    "ru": "жи ло ст ка не".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (1, random_text(rng, 300, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(5)
    ]
    rows += [(None, None, "ka"), (2, "", "ru"), (3, "not labelled", None)]
    return train_language_model(make_documents_df(spark, rows, ", lang string"))


@pytest.fixture(scope="module")
def texts():
    rng = Random(2)
    ka, sch, ru = SYLLABLES_BY_LANGUAGE.values()
    return {
        1: random_text(rng, 60_000, ka),
        2: random_text(rng, 20, ru).upper(),
        3: f"{random_text(rng, 140, sch)}\n{random_text(rng, 60, ka)}",
        4: " ".join(
            [
                random_text(rng, 80, ru),
                random_text(rng, 70, sch),
                random_text(rng, 50, ka),
            ]
        ),
        5: f"{random_text(rng, 500, ka)} ei",
        6: "これは学習していない言語で書かれた長い文章です" * 5,
        7: None,
        8: "",
        9: "123 -- ½ 🙂 \u0301",
        None: random_text(rng, 9, sch),
    }


def test_estimates_language_shares_and_handles_edge_cases(spark, model, texts):
    predictions_df = identify_languages(
        make_documents_df(spark, [*texts.items(), (2, texts[2])]), model
    )
    assert "Exchange" not in get_executed_plan(predictions_df)
    rows = collect_rows(predictions_df)
    assert len(rows) == len(texts) + 1
    top_language = {doc_id: (lang, score) for doc_id, lang, score, _ in rows}
    shares = {
        doc_id: {component["lang"]: component["share"] for component in mixture}
        for doc_id, *_, mixture in rows
    }
    assert [top_language[i] for i in (1, 2, 5, None)] == [
        ("ka", 1.0),
        ("ru", 1.0),
        ("ka", 1.0),
        ("sch", 1.0),
    ]
    assert shares[3] == pytest.approx({"sch": 0.7, "ka": 0.3}, abs=0.02)
    assert shares[4] == pytest.approx({"ru": 0.4, "sch": 0.35, "ka": 0.25}, abs=0.02)
    assert top_language[6][0] in SYLLABLES_BY_LANGUAGE and top_language[6][1] == 0
    assert top_language[7] == top_language[8] == top_language[9] == ("und", 0.0)


def test_filter_keeps_mixtures_of_known_languages_unchanged(spark, model, texts):
    docs_df = make_documents_df(spark, texts.items())
    assert_same_rows(
        filter_by_language_share(docs_df, model),
        docs_df.where("doc_id <= 5 OR doc_id IS NULL"),
    )


def test_filter_rejects_unknown_language_in_known_script(spark, model):
    rng = Random(3)
    unknown_syllables = "hab ums irt bo ne sug ech ak".split()
    ka = SYLLABLES_BY_LANGUAGE["ka"]
    rows = [
        (n, f"{random_text(rng, n, unknown_syllables)} {random_text(rng, 100 - n, ka)}")
        for n in (0, 20, 80, 100)
    ]
    assert_same_rows(
        filter_by_language_share(make_documents_df(spark, rows), model).select(
            "doc_id"
        ),
        [(0,), (20,)],
    )


def test_model_is_independent_of_partitioning(spark, small):
    docs_df = read_documents(spark, small)
    baseline_model, repartitioned_model = (
        train_language_model(df) for df in (docs_df, docs_df.repartition(7))
    )
    assert np.array_equal(
        baseline_model.log_probabilities, repartitioned_model.log_probabilities
    )


def test_higher_penalty_selects_fewer_languages():
    word_log_likelihoods = np.log([[0.9, 0.001, 0.01]] * 90 + [[0.001, 0.9, 0.01]] * 10)
    assert select_mixture(word_log_likelihoods, penalty=2) == pytest.approx(
        {0: 0.9, 1: 0.1}, abs=0.01
    )
    assert select_mixture(word_log_likelihoods, penalty=20) == {0: 1.0}


def test_handles_untrained_model_null_text_and_empty_input(spark, model):
    empty_df = make_documents_df(spark, [], ", lang string")
    untrained_model = train_language_model(empty_df)
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "words")]), untrained_model)
    ) == [(1, "und", 0.0, [])]
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, None)]), model)
    ) == [(1, "und", 0.0, [])]
    assert collect_rows(identify_languages(empty_df, model)) == []


def test_classifies_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    docs_df = read_documents(spark, medium)
    predictions_df = document_languages(spark, medium)
    held_out_df = predictions_df.join(docs_df, "doc_id").where(
        "held_out AND lang_pred <> 'und'"
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.98

    mislabelled_df = docs_df.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 3 = 1, 'wrong', lang)")
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        document_languages(spark, str(tmp_path)).drop("mixture"),
        predictions_df.drop("mixture"),
    )
