import pytest

from hitcount.plans import core, visits
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (visits.hit_sessions, visits.SESSIONIZE_HITS_SQL),
    (visits.hit_steps, visits.NUMBER_VISIT_STEPS_SQL),
    (visits.hit_stays, visits.TIME_ON_PAGE_SQL),
    (core.page_views, visits.BUILD_PAGE_VIEWS_SQL),
    (visits.visitor_summary, visits.VISITOR_VISIT_SUMMARY_SQL),
    (visits.entry_page_counts, visits.ENTRY_PAGES_SQL),
    (visits.exit_page_counts, visits.EXIT_PAGES_SQL),
    (visits.landing_page_bounces, visits.BOUNCE_RATE_BY_LANDING_PAGE_SQL),
    (visits.visit_depths, visits.VISIT_DEPTH_DISTRIBUTION_SQL),
    (visits.visit_durations, visits.VISIT_DURATION_STATS_SQL),
    (visits.time_on_page_by_path, visits.AVG_TIME_ON_PAGE_SQL),
    (visits.transitions, visits.PAGE_TRANSITIONS_SQL),
    (visits.funnel, visits.FUNNEL_CONVERSION_SQL),
    (visits.stored_visits, visits.BUILD_VISITS_SQL),
    (visits.referrer_attribution, visits.VISIT_REFERRER_ATTRIBUTION_SQL),
    (visits.busiest_moments, visits.CONCURRENT_VISITS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_visit_reports_match_sql(spark, odd_dir, query, sql):
    got = rows_of(query(spark, odd_dir))
    assert got == sql_rows(duck(odd_dir), sql)


def test_click_paths_match_sql(spark, small_dir, odd_dir):
    from hitcount.plans import visits as plans
    from tests.conftest import duck, rows_of, sql_rows
    for folder in (small_dir, odd_dir):
        assert rows_of(plans.click_paths(spark, folder)) == sql_rows(duck(folder), plans.CLICK_PATHS_SQL)
