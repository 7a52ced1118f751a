"""Extract the main text of web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability that each kind of word and tag, in each page
zone, belongs to the main text. A word's score is that probability and a tag's score is twice its
logarithm, so words always score positive and tags negative. A single linear scan finds the
contiguous region with the highest sum.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, regexp_count, split

from riskloom.llm.frames import uniform_hash
from riskloom.llm.html_tokens import Page, Token, tokenize_page
from riskloom.llm.texts import map_text, sanitize_text

Feature = tuple[str, str]

ZONES = ("article", "beside article", "core", "beside core")
# Prior probability that each kind of token is main text, in `ZONES` order.
PRIOR_PROBABILITIES = {
    "word": (0.99, 0.001, 0.98, 0.30),
    "headline word": (0.99, 0.90, 0.99, 0.90),
    "link word": (0.50, 0.001, 0.20, 0.02),
    "inline tag": (0.95, 0.10, 0.80, 0.30),
    "paragraph tag": (0.98, 0.20, 0.95, 0.30),
    "table tag": (0.98, 0.05, 0.95, 0.05),
    "box tag": (0.90, 0.05, 0.90, 0.05),
    "container tag": (0.80, 0.05, 0.60, 0.05),
    "furniture tag": (0.90, 0.05, 0.80, 0.05),
}
_PRIOR_TOKENS = 50
_MIN_TAG_PROBABILITY = 0.02


def fit_weights(labelled_df: DataFrame | None = None) -> dict[Feature, float]:
    """Fit a per-token score for each (zone, kind) from token counts over all labelled pages.

    `content_start` (0-based) and `content_stop` (exclusive) are the character offsets of the main
    text in `html`. Rows with a null are ignored, and duplicate rows are counted. Unseen features
    fall back to `PRIOR_PROBABILITIES`, as do all features when no labelled pages are given.
    """
    counts = {}
    if labelled_df is not None:
        pages_df = labelled_df.select("html", "content_start", "content_stop").dropna()
        partition_counts_df = pages_df.withColumn(
            "html", sanitize_text("html")
        ).mapInArrow(
            _count_tokens, "zone string, kind string, inside bigint, seen bigint"
        )
        totals = (
            partition_counts_df.groupBy("zone", "kind").sum("inside", "seen").collect()
        )
        counts = {
            (zone, kind): (n_content, n_total)
            for zone, kind, n_content, n_total in totals
        }

    weights = {}
    for kind, priors in PRIOR_PROBABILITIES.items():
        for zone, prior in zip(ZONES, priors, strict=True):
            n_content, n_total = counts.get((zone, kind), (0, 0))
            probability = (n_content + prior * _PRIOR_TOKENS) / (
                n_total + _PRIOR_TOKENS
            )
            tag_score = 2 * math.log(max(probability, _MIN_TAG_PROBABILITY))
            weights[zone, kind] = probability if kind.endswith("word") else tag_score
    return weights


def label_pages_from_markup(
    pages_df: DataFrame, max_pages: int = 20_000, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive training labels from pages that contain exactly one `<article>` element.

    The input is first sampled down to roughly `max_pages` rows by a hash of `id_cols` and `html`.
    Without ids, duplicate pages are sampled together, so many duplicates can exceed the limit.
    """
    open_tag = lit(r"(?i)<article[\s>]")
    close_tag = lit(r"(?i)</article\s*>")
    sampled_df = pages_df.filter(
        uniform_hash(*id_cols, "html") * pages_df.count() < max_pages
    )
    spans_df = sampled_df.filter(regexp_count("html", open_tag) == 1).select(
        "html",
        (length(split("html", open_tag, 2)[0]) + 1).alias("content_start"),
        length(split("html", close_tag, 2)[0]).alias("content_stop"),
    )
    return spans_df.filter(
        "content_start < content_stop AND content_stop < length(html)"
    )


def extract_main_text(source: Column | str, weights: Mapping[Feature, float]) -> Column:
    """Return a struct of a full page's main `text` and its `start` and `stop` offsets in the page.

    The highest-scoring region is expanded to block boundaries, and boilerplate inside it, such as
    an advert between paragraphs, is omitted. Character references are decoded, whitespace is
    collapsed, and blocks are joined with a space. Ties go to the first region. A null page, or one
    without main text, such as a plain list of links, returns empty text with both offsets 0.
    """
    extract = partial(_extract_main_region, weights=dict(weights))
    return map_text(extract, source, "text string, start int, stop int")


def find_max_score_region(scores: Sequence[float]) -> range:
    """Return the first, shortest maximum-sum subarray as a range; empty if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, position + 1)
            best_sum = running_sum
    return best_region


def _extract_features(page: Page, trust_article: bool) -> list[Feature]:
    def get_article_zone(offset: int) -> str:
        return "article" if offset in page.article else "beside article"

    def get_core_zone(offset: int) -> str:
        if offset in page.core:
            return "core"
        return "beside core" if offset in page.main else "beside article"

    get_zone = (
        get_article_zone
        if trust_article and page.article is not None
        else get_core_zone
    )
    return [(get_zone(token.offset), token.kind) for token in page.tokens]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for source, start, stop in zip(*batch.columns):
            page = tokenize_page(source.as_py())
            content_span = range(start.as_py(), stop.as_py())
            # Also count each page ignoring its article element, to fit weights for pages without one.
            for trust_article in {False, page.article is not None}:
                for token, feature in zip(
                    page.tokens, _extract_features(page, trust_article)
                ):
                    total_counts[feature] += token.count
                    content_counts[feature] += token.count * (
                        token.offset in content_span
                    )
    if total_counts:
        rows = [
            (*feature, content_counts[feature], count)
            for feature, count in total_counts.items()
        ]
        yield pa.record_batch(list(zip(*rows)), ["zone", "kind", "inside", "seen"])


def _extract_main_region(
    source: str, weights: Mapping[Feature, float]
) -> tuple[str, int, int]:
    page = tokenize_page(source)
    tokens = page.tokens
    features = _extract_features(page, trust_article=True)
    region = find_max_score_region(
        [weights[feature] * t.count for t, feature in zip(tokens, features)]
    )
    only_links = all(
        tokens[i].kind == "link word" for i in region if tokens[i].text.strip()
    )
    if not region or (only_links and page.article is None):
        return "", 0, 0
    start, stop = region.start, region.stop
    while start > 0 and not tokens[start - 1].ends_block:
        start -= 1
    while stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    end_offset = tokens[stop].offset if stop < len(tokens) else len(source)
    return _join_blocks(tokens[start:stop]), tokens[start].offset, end_offset


def _join_blocks(tokens: Sequence[Token]) -> str:
    return " ".join(
        "".join(" " if token.ends_block else token.text for token in tokens).split()
    )
