"""Model and ranking jobs against their reference SQL at sf0.01."""

import pytest

from clickrank.plans import model, ranking

JOBS = {
    "clean_feature_values": model.run_clean_feature_values,
    "feature_vectors": model.run_feature_vectors,
    "reject_invalid_features": model.run_reject_invalid_features,
    "train_model": model.run_train_model,
    "fit_model_declared_classes": model.run_fit_model_declared_classes,
    "update_model_with_batch": model.run_update_model_with_batch,
    "fit_model_epochs": model.run_fit_model_epochs,
    "merge_model_update": model.run_merge_model_update,
    "clicked_only_model": model.run_clicked_only_model,
    "count_model_classes": model.run_count_model_classes,
    "model_accuracy": model.run_model_accuracy,
    "best_ad_per_context": model.run_best_ad_per_context,
    "ad_label_domain": model.run_ad_label_domain,
    "count_training_classes": model.run_count_training_classes,
    "events_for_requests": ranking.run_events_for_requests,
    "scoring_context": ranking.run_scoring_context,
    "parse_candidate_lists": ranking.run_parse_candidate_lists,
    "requests_with_context": ranking.run_requests_with_context,
    "known_candidates": ranking.run_known_candidates,
    "score_candidates": ranking.run_score_candidates,
    "candidate_probabilities": ranking.run_candidate_probabilities,
    "rank_submission": ranking.run_rank_submission,
    "rank_submission_ascending": ranking.run_rank_submission_ascending,
    "rank_submission_drop_unknown": ranking.run_rank_submission_drop_unknown,
}


def test_several_passes_multiply_statistics(spark, sf001):
    import math

    once = {r.ad_id: r for r in model.run_fit_model_epochs(spark, sf001, epochs=1).collect()}
    thrice = {r.ad_id: r for r in model.run_fit_model_epochs(spark, sf001, epochs=3).collect()}
    assert set(once) == set(thrice)
    for ad, r in thrice.items():
        assert r.class_count == 3 * once[ad].class_count
        assert r.feature_sums == [3 * s for s in once[ad].feature_sums]
        assert math.isclose(r.log_prior, once[ad].log_prior, abs_tol=1e-12)
        total = sum(r.feature_sums)
        assert r.log_theta == pytest.approx([math.log(s + 1) - math.log(total + 4) for s in r.feature_sums])
