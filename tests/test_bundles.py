from tests.fixtures import BUNDLE_EXPECTED, bundle_frames
from txclock.operators.bundles import build_bundles, bundle_lit_stats
from txclock.operators.reports import browse_class, mev_report


def test_bundle_features_and_classes(spark):
    m, t = bundle_frames(spark)
    b = build_bundles(m, t, n=1)
    got = {r["bundle"]: (r["tx_count"], r["is_first_dark"], r["is_last_dark"], r["not_dark_count"],
                         r["is_within_n"], r["mev_class"]) for r in b.collect()}
    assert got == BUNDLE_EXPECTED
    b4 = b.filter("bundle = 4").first()
    assert (b4["min_delay_ms"], b4["max_delay_ms"], b4["sum_delay_ms"]) == (200, 400, 600)
    for k in (3, 7, 8, 10):
        r = b.filter(f"bundle = {k}").first()
        assert (r["min_delay_ms"], r["max_delay_ms"], r["sum_delay_ms"]) == (0, 0, 0)


def test_mev_report_and_browsers(spark):
    m, t = bundle_frames(spark)
    b = build_bundles(m, t, n=1)
    r = mev_report(b).first()
    assert tuple(r)[1:] == (11, 2, 2, 2, 8, 1, 2, 1)
    assert browse_class(b, m, t, "sandwich").count() == 7
    assert browse_class(b, m, t, "backrun").count() == 4


def test_lit_stats_only_qualifying(spark):
    m, t = bundle_frames(spark)
    s = {r["bundle"]: r["not_dark_count"] for r in bundle_lit_stats(m, t).collect()}
    assert s == {0: 1, 1: 1, 2: 1, 4: 2, 5: 1, 6: 1, 9: 1}


def test_empty_inputs(spark):
    m, t = bundle_frames(spark)
    b = build_bundles(m.limit(0), t.limit(0))
    assert b.count() == 0
