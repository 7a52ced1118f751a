import random
from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm import queries, recipes
from riskloom.llm.line_dedup import _winnow, remove_repeated_runs
from riskloom.sources.tables import read_table
from tests.llm.corpus import make_documents, prose, with_conflicting_columns
from tests.support import collect_by_key


def brute_force_dedup(rows, min_lines=3, min_chars=100, boilerplate_copies=None):
    """Remove repeats of sufficiently long runs or frequent lines, keeping the first occurrence."""
    line_counts = Counter(
        (line.strip(),) for _, text in rows for line in text.split("\n")
    )
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()] + [
            len(lines)
        ]
        removed = set()
        for start in range(len(nonblank_indices)):
            for stop in range(
                start + 1, min(start + min_lines + 2, len(nonblank_indices))
            ):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:stop])
                is_boilerplate = (
                    boilerplate_copies and line_counts[run] >= boilerplate_copies
                )
                if (
                    len(run) >= min_lines
                    or len("".join(run)) >= min_chars
                    or is_boilerplate
                ):
                    if run in seen:
                        removed.update(
                            range(nonblank_indices[start], nonblank_indices[stop])
                        )
                    seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id] = (deduped_text, sorted(removed))
    return results


def collect_dedup_results(deduped_df):
    return {
        doc_id: (row.text, row.removed_lines)
        for doc_id, row in collect_by_key(deduped_df, "doc_id").items()
    }


@pytest.mark.parametrize("min_lines, min_chars", [(1, 100), (3, 12), (5, 1000)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "ccc", "dddddddd", "a line that is long", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 25))))
        for doc_id in range(80)
    ]
    deduped_df = remove_repeated_runs(make_documents(spark, rows), min_lines, min_chars)
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        rows, min_lines, min_chars
    )


def test_winnowing_is_sparse_and_covers_every_window():
    fingerprints = _winnow(
        "\n".join(map(str, range(3000))), min_lines=9, min_chars=1000
    )
    selected_lines = [line for _, line, *_ in fingerprints]
    assert (
        len(selected_lines) < 750
        and max(b - a for a, b in zip(selected_lines, selected_lines[1:])) <= 9
    )


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    passage = prose(random.Random(9), 6)
    rows = [(None, passage), (2, f"Yes.\n{passage}\nown"), (1, passage), (1, passage)]
    rows += [(3, None), (4, ""), (5, "Yes.\n\n")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "document", "line", "removed_lines"
    )
    deduped_df = remove_repeated_runs(docs)
    assert deduped_df.columns == docs.columns
    actual = [
        (row.doc_id, row.text, row.removed_lines, row.document)
        for row in deduped_df.collect()
    ]
    expected = [
        (None, "", [0]),
        (2, "Yes.\nown", [1]),
        *((*row, []) for row in rows[2:]),
    ]
    assert sorted(actual, key=repr) == sorted(
        ((*row, "theirs") for row in expected), key=repr
    )
    assert remove_repeated_runs(make_documents(spark, [])).isEmpty()


def test_deduplicates_very_long_texts(spark):
    long_text = "\n".join(map(str, range(60_000)))
    rows = [(1, long_text), (2, f"start\n{long_text}\nend"), (3, "again\n" * 30_000)]
    actual = collect_dedup_results(remove_repeated_runs(make_documents(spark, rows)))
    assert [actual[doc_id][0] for doc_id in (1, 2, 3)] == [
        long_text,
        "start\nend",
        "again",
    ]


def test_query_and_pipeline_stage_remove_short_boilerplate_lines(spark, tmp_path):
    # The notices are synthetic test data.
    rows = [
        (1, "First.\nAll rights reserved.\nShare\nPrint"),
        (2, "All rights reserved.\nSecond."),
        (3, "Third.\nShare\nPrint\n\nEnd.\nThird."),
        (4, "Print\nFourth.\nAll rights reserved.\nShare"),
    ]
    docs = make_documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for deduped_df in (
        queries.deduplicated_lines(spark, str(tmp_path)),
        corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path)),
    ):
        actual = sorted(deduped_df.select("doc_id", "text").collect())
        assert actual == [
            rows[0],
            (2, "Second."),
            (3, "Third.\nEnd.\nThird."),
            (4, "Fourth."),
        ]


def test_query_matches_brute_force(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    deduped_df = queries.deduplicated_lines(spark, small_data)
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        rows, boilerplate_copies=3
    )
    assert deduped_df.filter("n_chars != length(text)").isEmpty()


def test_lines_occurring_twice_are_removed_only_within_a_run(spark):
    rows = [(1, "a\nb\nc\nd\nYes."), (2, "Yes.\nown\na\nb\nc\nd\nend")]
    deduped_df = recipes.deduplicate_lines(make_documents(spark, rows))
    assert collect_dedup_results(deduped_df) == {
        1: (rows[0][1], []),
        2: ("Yes.\nown\nend", [2, 3, 4, 5]),
    }


def test_duplicate_rows_count_once_towards_boilerplate_threshold(spark):
    rows = [(1, "Yes."), (2, "own\nYes."), (2, "own\nYes.")]
    deduped_df = recipes.deduplicate_lines(make_documents(spark, rows))
    assert sorted(deduped_df.select("doc_id", "text").collect()) == rows
