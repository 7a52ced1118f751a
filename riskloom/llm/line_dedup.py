"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

A window is the shortest qualifying run that starts or ends at a given line. Its minimum line hash
is its fingerprint, so two copies of a run are guaranteed to share one. Each later occurrence of a
fingerprint is joined to the first, and the match is extended in both directions to the bounds of
its windows. The next fingerprint continues from there, so row size is independent of run length.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from riskloom.llm.frames import join_lookup, document_key, bind_once
from riskloom.llm.texts import map_text
from riskloom.sources.scratch import materialise

# `before` and `after` hold the hashes of neighbouring lines, nearest first. A window includes
# `back` and `forward` of them respectively, and covers line numbers [`start`, `stop`).
_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: bigint, line: int, before: array<bigint>, after: array<bigint>,
    windows: array<struct<back: int, forward: int, start: int, stop: int>>
>>"""
_LINES_SCHEMA = "array<struct<content: bigint, line: int, stop: int>>"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 100,
    removed_col: str = "removed_lines",
    boilerplate_copies: int | None = None,
) -> DataFrame:
    """Remove from `text` every run of lines that also occurs earlier in any document.

    A run qualifies if it has at least `min_lines` lines or `min_chars` characters. Lines are split
    on line feeds, stripped, and compared by 64-bit hash. Blank lines neither count towards nor
    interrupt a run, and are removed with the preceding line. Occurrences are ordered by `doc_id`
    (nulls last, ties by text hash) and then line number, so each line's first occurrence is kept.

    If `boilerplate_copies` is set, lines are also counted exactly. Any line that occurs at least
    that many times in the corpus has its later copies removed, regardless of length or context.

    All rows and other columns are preserved, even if the text becomes empty. `removed_col` is
    added or replaced and lists the zero-based numbers of the removed lines. Null text stays null.
    Rows with the same `doc_id` and `text` are treated as one document and get the same result.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    winnow = partial(_winnow, min_lines=min_lines, min_chars=min_chars)
    hash_cols = [map_text(winnow, "text", _FINGERPRINTS_SCHEMA).alias("fingerprints")]
    if boilerplate_copies is not None:
        hash_cols.append(map_text(_hash_lines, "text", _LINES_SCHEMA).alias("lines"))
    hashed = materialise(docs.select(document_key().alias("document"), *hash_cols))
    duplicates = _find_repeated_windows(
        hashed.select("document", inline("fingerprints"))
    )
    if boilerplate_copies is not None:
        lines = (
            hashed.select("document", "lines")
            .distinct()
            .select("document", inline("lines"))
        )
        boilerplate = _join_first_occurrence(
            lines, "content", min_copies=boilerplate_copies
        )
        duplicates = duplicates.union(boilerplate.select("document", "line", "stop"))
    removals = (
        duplicates.selectExpr("document", "explode(sequence(start, stop - 1)) AS line")
        .groupBy("document")
        .agg(sort_array(collect_set("line")).alias(removed_col))
    )
    # A shuffle hash join holds only the line numbers in memory and avoids sorting the texts.
    joined = join_lookup(
        docs, removals.hint("shuffle_hash"), {"document": document_key()}
    )
    removed_lines = col(removed_col)
    text = col("text")
    return joined.withColumns(
        {
            "text": when(removed_lines.isNull(), text).otherwise(
                _remove_lines(text, removed_lines)
            ),
            removed_col: coalesce(removed_lines, array().cast("array<int>")),
        }
    )


def _find_repeated_windows(fingerprints: DataFrame) -> DataFrame:
    """Return (`document`, `start`, `stop`) for exactly those windows that also occur earlier.

    A frequent line may have different neighbours at its first occurrence. Windows that the
    extended match misses for this reason can only duplicate each other, so they are matched in a
    second pass by content hash. Each occurrence is therefore joined to at most one row.
    """
    matches = _join_first_occurrence(
        fingerprints, "fingerprint", carried=["before", "after"]
    )
    extended = matches.withColumns(
        {
            "matched_back": _common_prefix_length(col("before"), col("first.before")),
            "matched_forward": _common_prefix_length(col("after"), col("first.after")),
        }
    )
    windows = extended.select("*", inline("windows")).selectExpr(
        "document",
        "line",
        "start",
        "stop",
        "back <= matched_back AND forward <= matched_forward AS covered",
        "xxhash64(back, slice(before, 1, back), fingerprint, slice(after, 1, forward)) AS content",
    )
    windows = materialise(windows)
    content_matches = _join_first_occurrence(
        windows.filter("NOT covered"), "content"
    ).drop("first")
    return (
        windows.filter("covered")
        .unionByName(content_matches)
        .select("document", "start", "stop")
    )


def _join_first_occurrence(
    occurrences: DataFrame, key: str, carried: Sequence[str] = (), min_copies: int = 2
) -> DataFrame:
    """Join later occurrences to the `first` one, for keys with at least `min_copies` rows."""
    first_occurrences = (
        occurrences.groupBy(key)
        .agg(
            F.min(struct("document", "line", *carried)).alias("first"),
            count("*").alias("n"),
        )
        .filter(col("n") >= min_copies)
        .drop("n")
    )
    joined = join_lookup(occurrences, first_occurrences, key, "inner")
    return joined.filter("document != first.document OR line != first.line")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(matches, False), False) - 1


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return transform(kept_indices, lambda index: lines[index])

    return array_join(bind_once(split(text, "\n"), filter_lines), "\n")


def _windows(
    line_lengths: Sequence[int], min_lines: int, min_chars: int
) -> list[range]:
    """Return the shortest qualifying runs that start or end at each line.

    Any qualifying run is fully covered by the windows it contains.
    """
    reversed_runs = _shortest_runs(line_lengths[::-1], min_lines, min_chars)
    ending_runs = (
        range(len(line_lengths) - run.stop, len(line_lengths) - run.start)
        for run in reversed_runs
    )
    return list(
        dict.fromkeys(
            [*_shortest_runs(line_lengths, min_lines, min_chars), *ending_runs]
        )
    )


def _shortest_runs(
    line_lengths: Sequence[int], min_lines: int, min_chars: int
) -> Iterator[range]:
    stop = char_count = 0
    for start, length in enumerate(line_lengths):
        while stop - start < min_lines and char_count < min_chars:
            if stop == len(line_lengths):
                return
            char_count += line_lengths[stop]
            stop += 1
        yield range(start, stop)
        char_count -= length


def _scan_non_blank_lines(text: str) -> tuple[list[int], list[int], list[int]]:
    """Return the hashes, lengths and line numbers of the non-blank lines.

    The total line count is appended to the line numbers as a sentinel.
    """
    lines = [line.strip() for line in text.split("\n")]
    line_numbers = [i for i, line in enumerate(lines) if line]
    hashes = [xxh3_64_intdigest(lines[i].encode()) - 2**63 for i in line_numbers]
    return hashes, [len(lines[i]) for i in line_numbers], [*line_numbers, len(lines)]


def _hash_lines(text: str) -> list[tuple]:
    """Hash each non-blank line, returning tuples that match `_LINES_SCHEMA`."""
    hashes, _, line_numbers = _scan_non_blank_lines(text)
    return list(zip(hashes, line_numbers, line_numbers[1:]))


def _winnow(text: str, min_lines: int, min_chars: int) -> list[tuple]:
    """Select the rightmost minimum hash of each window as its fingerprint.

    Returns one tuple per selected line, matching `_FINGERPRINTS_SCHEMA`.
    """
    hashes, line_lengths, line_numbers = _scan_non_blank_lines(text)
    windows_by_min_index = defaultdict(list)
    for window in _windows(line_lengths, min_lines, min_chars):
        windows_by_min_index[min(reversed(window), key=hashes.__getitem__)].append(
            window
        )
    return [
        (
            hashes[i],
            line_numbers[i],
            hashes[min(w.start for w in windows) : i][::-1],
            hashes[i + 1 : max(w.stop for w in windows)],
            [
                (
                    i - w.start,
                    w.stop - 1 - i,
                    line_numbers[w.start],
                    line_numbers[w.stop],
                )
                for w in windows
            ],
        )
        for i, windows in windows_by_min_index.items()
    ]
