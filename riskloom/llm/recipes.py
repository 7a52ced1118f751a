"""Production settings shared by the standalone queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from riskloom.llm import line_dedup, mixing, packing, quality, tempering
from riskloom.llm.tokens import Tokenizer
from riskloom.sources.scratch import materialise

# Exponent applied to each dimension's token shares, and the fraction of tokens to keep.
MIX_POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.8}
MIX_KEEP_SHARE = 0.6

# Minimum occurrences for a line to count as boilerplate. A short line can occur twice by chance.
BOILERPLATE_COPIES = 3


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    """Fit the quality model, excluding the held-out labels."""
    return quality.fit_rule_ensemble(docs, labels.filter(~quality.is_held_out()))


def deduplicate_lines(docs: DataFrame, removed_col: str = "removed_lines") -> DataFrame:
    """Remove repeated runs of lines and boilerplate lines, keeping the first occurrence."""
    return line_dedup.remove_repeated_runs(
        docs, removed_col=removed_col, boilerplate_copies=BOILERPLATE_COPIES
    )


def calibrate_mixture(docs: DataFrame) -> tuple[DataFrame, tempering.TemperedMixture]:
    """Return each document's source, language, topic and token count, and the raked mixture."""
    topic = mixing.keyword_topic("text")
    token_count = Tokenizer().count("text")
    profile = materialise(
        docs.select(
            "doc_id",
            "source",
            "lang",
            topic.alias("topic"),
            token_count.alias("n_tokens"),
        )
    )
    return profile, tempering.rake_tempered(profile, MIX_POWERS, MIX_KEEP_SHARE)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences using the default tokenizer and sequence lengths."""
    token_counts = docs.select("doc_id", Tokenizer().count("text").alias("n_tokens"))
    return packing.pack_documents(token_counts)
