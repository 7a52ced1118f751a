import pytest

from riskloom.llm import queries
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, configured
from tests.test_lost_outputs import losing_outputs

pytestmark = pytest.mark.slow


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.packed_sequences,
        queries.quality_scores,
    ],
)
def test_results_are_unchanged_when_lost_outputs_are_recomputed(
    spark, small_data, query
):
    with configured(spark, LARGE_DATA_SETTINGS):
        baseline = query(spark, small_data).toArrow()
        with losing_outputs(spark) as lost_outputs:
            recomputed = query(spark, small_data).toArrow()
    assert lost_outputs
    assert_same_rows(recomputed, baseline)
