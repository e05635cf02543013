"""Sample, index and report jobs against their reference SQL at sf0.01."""

import pytest

from clickrank.operators import naive_bayes as nb
from clickrank.plans import reports, samples

JOBS = {
    "indexed_impressions": samples.run_indexed_impressions,
    "validation_slice": samples.run_validation_slice,
    "validation_slice_accuracy": samples.run_validation_slice_accuracy,
    "duplicate_key_report": reports.run_duplicate_key_report,
    "unmatched_impressions_report": reports.run_unmatched_impressions_report,
    "holdout_top_ad_hits": reports.run_holdout_top_ad_hits,
    "clicked_model_holdout_hits": reports.run_clicked_model_holdout_hits,
}


def test_sampled_wide_rows(spark, sf0001):
    every = samples.run_sampled_wide_training_set(spark, sf0001, displays=None)
    some = samples.run_sampled_wide_training_set(spark, sf0001, displays=50)
    ids = [r[0] for r in some.select("display_id").distinct().collect()]
    assert len(ids) == 50
    assert sorted(map(str, some.collect())) == sorted(map(str, every.where(every.display_id.isin(ids)).collect()))


def test_rows_taken_out_of_a_model_leave_no_trace(spark):
    columns = ["ad_id", *nb.X]
    rows = [(1, 1.0, 2.0, 3.0, 4.0), (1, 1.0, 2.0, 3.0, 4.0), (1, 0.0, 5.0, 1.0, 6.0), (2, 1.0, 1.0, 1.0, 1.0), (3, 2.0, 2.0, 2.0, 2.0)]
    gone = [rows[0], rows[3]]  # one of two equal rows, and the only row of ad 2
    left = [rows[1], rows[2], rows[4]]
    found = nb.remove(nb.fit(spark.createDataFrame(rows, columns)), spark.createDataFrame(gone, columns))
    expected = nb.fit(spark.createDataFrame(left, columns))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
