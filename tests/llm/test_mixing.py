import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.llm import queries, recipes
from riskloom.llm.mixing import keyword_topic, rake, collect_tempered_shares
from riskloom.llm.tempering import rake_tempered
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import get_physical_plan, values

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": {"web": 0.4, "books": 0.35},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"0": 0.2, "1": 0.3, "2": 0.5},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(14)
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(1, 300)))
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "value", "tokens"
    )


def sum_weighted_tokens(df, dimension, weight=1.0):
    group_key = col(dimension).cast("string")
    return dict(df.groupBy(group_key).agg(F.sum(col("n_tokens") * weight)).collect())


def test_expected_and_sampled_tokens_match_target_marginals(docs):
    mixture = rake(docs, TARGETS, keep_share=0.4)
    token_budget = 0.4 * sum(values(docs, "n_tokens"))
    sample_df = mixture.sample(docs)
    assert mixture.converged and sample_df.columns == docs.columns
    assert "Exchange" not in get_physical_plan(sample_df)
    for dimension, shares in TARGETS.items():
        expected_tokens = sum_weighted_tokens(docs, dimension, mixture.probability())
        sampled_tokens = sum_weighted_tokens(sample_df, dimension)
        for value, share in shares.items():
            assert expected_tokens[value] == pytest.approx(share * token_budget)
            assert sampled_tokens[value] == pytest.approx(
                share * token_budget, rel=0.06
            )
    repartitioned_sample_df = rake(docs.repartition(3), TARGETS, 0.4).sample(
        docs.repartition(5)
    )
    assert sorted(values(repartitioned_sample_df, "doc_id")) == sorted(
        values(sample_df, "doc_id")
    )


def test_scarce_source_is_fully_sampled_and_untargeted_sources_are_excluded(docs):
    mixture = rake(
        docs, {"source": {"code": 0.6, "absent": 0.2, "web": 0.2}}, keep_share=0.5
    )
    probabilities = dict(
        docs.select("source", mixture.probability()).distinct().collect()
    )
    assert (
        probabilities["code"] == pytest.approx(1)
        and probabilities["books"] == probabilities[None] == 0
    )
    total_tokens = sum(values(docs, "n_tokens"))
    assert mixture.margins["source"].expected_tokens.sum() == pytest.approx(
        total_tokens / 2
    )


def test_conflicting_targets_report_non_convergence(spark):
    df = create_local_df(
        spark, [(1, "a", "en", 0, 100), (2, "b", "de", 0, 100)], SCHEMA
    )
    mixture = rake(df, {"source": {"a": 0.9}, "lang": {"en": 0.1}}, keep_share=0.5)
    assert not mixture.converged
    assert mixture.margins["lang"].expected_tokens == pytest.approx([10, 90])


def test_tempering_flattens_shares_including_rare_values(spark):
    token_counts = {"a": 6400, "b": 1600, "thin": 1, None: 1999}
    df = create_local_df(
        spark, [(0, name, "en", 0, n) for name, n in token_counts.items()], SCHEMA
    )
    expected = {
        name: sqrt_tokens / 121 * 0.8001
        for name, sqrt_tokens in {"a": 80, "b": 40, "thin": 1}.items()
    }
    assert collect_tempered_shares(df, "source", 0.5) == pytest.approx(expected)


def test_many_small_sources_are_sampled_at_higher_rate_than_large_source(
    spark, tmp_path
):
    source_expr = "if(id < 1000, string(id), 'large') AS source"
    df = spark.range(1500).selectExpr(
        "id AS doc_id", "'planets' AS text", "'en' AS lang", source_expr
    )
    df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    sample_df = queries.mixed_sample(spark, str(tmp_path))
    probabilities = dict(sample_df.select("source", "probability").collect())
    small_rate = recipes.MIX_KEEP_SHARE * 1500 / (1000 + 500**0.5)
    assert probabilities.pop("large") == pytest.approx(small_rate / 500**0.5)
    assert len(probabilities) > 800 and list(probabilities.values()) == pytest.approx(
        [small_rate] * len(probabilities)
    )


def test_rare_language_is_fully_sampled_by_in_memory_and_distributed_raking(spark):
    sources = {"a": 9, "b": 4, None: 2}
    langs = {"en": 9981, "rare": 19}
    rows = [
        (0, s, lang, 0, sources[s] * langs[lang]) for s in sources for lang in langs
    ]
    df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "value", "log_factor"
    )
    probabilities = []
    for max_cells in (len(rows), 0):
        exponents = {"source": 0.5, "lang": 0.7}
        mixture = rake_tempered(
            df, exponents, 0.6, tolerance=1e-4, cells_in_memory=max_cells
        )
        targets = dict(
            mixture.margins["lang"].select("value", "target_tokens").collect()
        )
        assert mixture.converged and targets == pytest.approx(
            {"en": 90_000 - 285, "rare": 285}
        )
        assert mixture.sample(df).columns == df.columns
        probabilities.append(
            values(mixture.with_probability(df).orderBy("n_tokens"), "probability")
        )
    assert probabilities[0] == pytest.approx(probabilities[1])


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)] * 2 + [(1, "a", "x", 0, 0)]]
)
def test_keeps_all_rows_when_total_tokens_is_zero(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    targets = {**TARGETS, "lang": collect_tempered_shares(df, "lang", 0.5)}
    assert rake(df, targets, keep_share=0.5).sample(df).count() == len(rows)
    assert rake_tempered(df, {"lang": 0.5}, 0.5).sample(df).count() == len(rows)


def test_texts_with_same_keyword_get_same_topic(spark):
    texts = [None, "a b c", "Planets orbits planets", "the planets " * 100_000]
    topics_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", keyword_topic("text")
    )
    rows = sorted(topics_df.collect())
    assert (
        [topic for _, topic in rows]
        == [None, None, rows[2][1], rows[2][1]]
        != [None] * 4
    )


def test_query_samples_configured_share_of_tokens(spark, small_data):
    profile_df, mixture = recipes.calibrate_mixture(
        read_table(spark, small_data, "documents")
    )
    sampled_tokens = sum(values(queries.mixed_sample(spark, small_data), "n_tokens"))
    assert mixture.converged
    share = sampled_tokens / sum(values(profile_df, "n_tokens"))
    assert share == pytest.approx(recipes.MIX_KEEP_SHARE, abs=0.06)
