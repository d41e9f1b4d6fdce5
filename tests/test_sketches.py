"""The most frequent labels per year against exact counts."""

from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from tallyline.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_labels_are_the_most_frequent(spark, scale):
    exact = defaultdict(Counter)
    for r in jobs.report_top_counts(spark, data_dir(scale)).collect():
        exact[r.year][r.transaction_description] = r.count_transactions
    found = defaultdict(dict)
    for r in jobs.approx_top_labels(spark, data_dir(scale)).collect():
        found[r.year][r.rank] = r
    assert set(found) == set(exact)
    for year, counts in exact.items():
        most = [n for _, n in counts.most_common(20)]
        top = [found[year][rank] for rank in range(1, len(most) + 1)]
        assert len(found[year]) == len(most)
        assert [r.est_count for r in top] == most == [counts[r.transaction_description] for r in top]
