import numpy as np
import pytest
from reefline.plans import scoring as P


def test_requests_and_checksums_match_sql(spark, sf001, odd):
    from tests.oracle import assert_matches_sql
    for data_dir in (sf001, odd):
        assert_matches_sql(P.validate_scoring_requests(spark, data_dir), P.VALIDATE_REQUESTS_SQL, data_dir)
    assert_matches_sql(P.model_bundle_round_trip(spark, sf001), P.PARAMETER_CHECKSUMS_SQL, sf001)


def test_predictions_cover_every_request(spark, sf001):
    answers = P.predict_bleaching_batch(spark, sf001)
    status = {r.request_id: r.status for r in P.validate_scoring_requests(spark, sf001).collect()}
    rows = answers.collect()
    assert {r.request_id: r.status for r in rows} == status
    for r in rows:
        if r.status == "ready":
            assert 0.0 <= r.score <= 1.0
            assert sum(r.probabilities.values()) == pytest.approx(1.0)
            assert (r.insight == "bleaching_warning") == (r.score > 0.5)
        else:
            assert r.score is None
    explained = {r.request_id: r for r in P.explain_predictions(spark, sf001).collect()}
    assert set(explained) == {k for k, v in status.items() if v == "ready"}


def test_missing_bundle_names_its_location(spark, tmp_path):
    from reefline.sources.bundle import BundleNotFoundError, load_bundle
    where = str(tmp_path / "no-such-bundle")
    with pytest.raises(BundleNotFoundError, match="no-such-bundle"):
        load_bundle(spark, where)
