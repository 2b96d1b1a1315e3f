import random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df
from tomelens.llm import mixing, queries
from tomelens.llm.training import SampleLimit

SYLLABLES = {"north": "ka lo mi ne", "south": "zu wy xe qo", "east": "bri sta plo dre"}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    domains = ["north"] * 300 + ["south"] * 100 + ["east"] * 50
    texts = [
        generate_text(rng, rng.randint(20, 60), SYLLABLES[domain]) for domain in domains
    ]
    texts += [generate_text(rng, 40, "ka lo mi ne zu wy xe qo") for _ in range(30)] + [
        generate_text(rng, 5_000, SYLLABLES["north"])
    ]
    docs = create_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
    labels = create_df(
        spark,
        "doc_id bigint, label string",
        [*enumerate(domains), (451, None), (None, "west")],
    )
    return docs, mixing.fit_domain_model(docs, labels)


def expected_shares(rows):
    total_tokens = sum(row.n_tokens for row in rows)
    return {
        name: sum(row.rate * row.n_tokens * row.posteriors[name] for row in rows)
        / total_tokens
        for name in SYLLABLES
    }


@pytest.mark.parametrize(
    ("targets", "size", "shares"),
    [
        (
            {"north": 1, "south": 2, "east": 1, "absent": 5},
            1.0,
            {"north": 0.25, "south": 0.5, "east": 0.25},
        ),
        ({}, 0.3, dict.fromkeys(SYLLABLES, 0.1)),
    ],
)
def test_expected_token_shares_match_targets(corpus, targets, size, shares):
    docs, model = corpus
    result = collect_in_input_order(
        mixing.compute_mixing_rates(docs, model, targets, size)
    )
    assert expected_shares(result) == pytest.approx(shares, abs=2e-4)
    assert (
        len(result) == docs.count()
        and len({(row.doc_id, row.text, row.copies) for row in result})
        == len(result) - 1
    )
    assert all(
        row.rate >= 0
        and abs(row.copies - row.rate) < 1
        and (row.n_tokens or not row.rate)
        for row in result
    )
    assert any(
        0.1 < row.posteriors["south"] < 0.9 for row in result if row.n_tokens == 40
    )


def test_infeasible_targets_are_approximated_within_rate_bounds(corpus, caplog):
    rates_df = mixing.compute_mixing_rates(
        *corpus, {"east": 1}, max_rate=3, max_steps=8
    )
    rates = {row.doc_id: row.rate for row in rates_df.collect()}
    assert (rates[0], rates[449]) == (
        pytest.approx(0, abs=0.05),
        3,
    ) and "misses a target" in caplog.text
    assert sorted(
        row.copy
        for row in mixing.resample_documents(rates_df).where("doc_id = 449").collect()
    ) == [1, 2, 3]


def test_language_with_one_percent_of_tokens_reaches_target(spark):
    rng = random.Random(2)
    syllables = dict(
        zip(queries.LANGUAGE_TARGETS, [*SYLLABLES.values(), "fug hac juv gef"])
    )
    languages = ["en", "de", "fr"] * 165 + ["es"] * 5
    rows = [
        (doc_id, generate_text(rng, 60, syllables[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    result = queries.compute_language_rates(
        create_df(spark, "doc_id bigint, text string, lang string", rows)
    ).toPandas()
    shares = (result.rate * result.n_tokens).groupby(
        result.lang
    ).sum() / result.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(queries.LANGUAGE_TARGETS, abs=0.01)


def test_small_sample_includes_single_document_domain(corpus):
    docs, _ = corpus
    labels = docs.where("doc_id <= 400").selectExpr(
        "doc_id", "if(doc_id = 400, 'rare', 'common') as label"
    )
    assert mixing.fit_domain_model(docs, labels, SampleLimit(texts=10)).domains == (
        "common",
        "rare",
    )


def test_unknown_target_domain_is_logged(corpus, caplog):
    mixing.compute_mixing_rates(
        *corpus, {**dict.fromkeys(SYLLABLES, 1), "absent": 1, "unwanted": 0}
    )
    assert "the model lacks: absent\n" in caplog.text


def test_sampled_mix_matches_target_shares_by_true_language(spark, large_dir):
    docs = queries.read_table(spark, large_dir, "documents").select("doc_id", "lang")
    result = queries.domain_mix(spark, large_dir).join(docs, "doc_id").toPandas()
    shares = (result.copies * result.n_tokens).groupby(
        result.lang
    ).sum() / result.n_tokens.sum()
    assert (result.domain == result.lang).mean() >= 0.98
    assert shares.to_dict() == pytest.approx(queries.LANGUAGE_TARGETS, abs=0.02)
