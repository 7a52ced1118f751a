"""Corpus queries that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lower, lpad

from riskloom.llm import extraction, quality, recipes, search, simhash
from riskloom.llm.url_filter import apply_url_rules, create_rules_df
from riskloom.sources.tables import read_table

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector, ranked by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise_vector("embedding").alias("vector")
    )
    return search.top_k_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = extraction.fit_weights(
        extraction.label_pages_from_markup(pages, id_cols=["page_id"])
    )
    extracted = pages.select(
        "page_id", "url", extraction.extract_main_text("html", weights).alias("main")
    )
    return extracted.selectExpr(
        "page_id", "url", "main.text", "bigint(length(main.text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines and boilerplate, and report the lines removed from each document."""
    cleaned = recipes.deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    return recipes.pack_corpus(read_table(spark, data_dir, "documents"))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to rebalance token shares across sources, languages and topics."""
    profile, mixture = recipes.calibrate_mixture(
        read_table(spark, data_dir, "documents")
    )
    return mixture.with_probability(mixture.sample(profile))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = recipes.fit_quality_model(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", quality.is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL and return the allow/block verdict and matching rule."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls, create_rules_df(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT located.*, winner.rule, coalesce(winner.verdict, 'allow') AS verdict
FROM located LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || located.host, '.' || rules.host)
      AND starts_with(located.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) winner ON true
"""
