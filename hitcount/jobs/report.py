"""Run a named report over a data folder and store its result as Parquet.

Usage::

    python -m hitcount.jobs.report NAME --data FOLDER --output OUT [--overwrite]
    python -m hitcount.jobs.report --list

``FOLDER`` holds the input tables as ``<table>.parquet``.  The result is
written atomically (staging folder, then rename).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitcount.plans import (approx, bots, conversions, core, enriched, geo, history, ingest, navigation, text,
                            traffic, visits)
from hitcount.session import build_session
from hitcount.sources.storage import write_atomically

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hits": ingest.parsed_hits,
    "copies": ingest.shipped_twice_lines,
    "late-lines": ingest.late_lines,
    "collection-health": ingest.collection_health,
    "page-views": core.page_views,
    "visitor-summary": visits.visitor_summary,
    "entry-pages": visits.entry_page_counts,
    "exit-pages": visits.exit_page_counts,
    "bounces": visits.landing_page_bounces,
    "visit-depths": visits.visit_depths,
    "visit-durations": visits.visit_durations,
    "time-on-page": visits.time_on_page_by_path,
    "transitions": visits.transitions,
    "click-paths": visits.click_paths,
    "funnel": visits.funnel,
    "page-rank": navigation.navigation_rank,
    "related-pages": navigation.related_pages,
    "credited-orders": conversions.credited_orders,
    "enriched-page-views": enriched.enriched_page_views,
    "daily-traffic": traffic.traffic_by_day,
    "hourly-traffic": traffic.page_views_visitors_by_hour,
    "top-pages": traffic.most_viewed_pages,
    "referrers": traffic.referrer_hosts,
    "status-codes": traffic.status_codes,
    "errors-by-hour": traffic.errors_by_hour,
    "bandwidth": traffic.bandwidth_by_path,
    "agents": traffic.agent_traffic,
    "browsers": traffic.browsers_and_systems,
    "rollup": traffic.page_views_rollup,
    "top-visitors": traffic.busiest_visitors,
    "hit-classes": traffic.hit_classes,
    "bot-share": traffic.bot_share,
    "broken-links": traffic.broken_internal_links,
    "search-terms": traffic.search_terms,
    "history-visits": history.history_visits,
    "month-over-month": history.month_over_month,
    "new-vs-returning": history.new_and_returning,
    "retention": history.retention_sets,
    "geolocation": geo.located_visitors,
    "countries": geo.traffic_by_country,
    "bots-by-country": geo.bot_traffic_by_country,
    "sections": geo.traffic_by_section,
    "unvisited-pages": geo.unvisited_pages,
    "verdicts": bots.visitor_verdicts,
    "bot-scores": bots.bot_scores,
    "word-totals": text.text_word_totals,
    "top-words": text.frequent_words,
    "words-by-file": text.word_totals_per_file,
    "word-idf": text.word_file_frequency,
    "distinct-words": text.approximate_distinct_words,
    "visitors-per-day": approx.approximate_visitors_per_day,
    "heavy-pages": approx.heavy_pages,
    "stay-quantiles": approx.stay_quantiles,
}


def run(spark: SparkSession, name: str, data_dir: str, output: str, overwrite: bool = False) -> str:
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(sorted(REPORTS))}")
    return write_atomically(REPORTS[name](spark, data_dir), output, "overwrite" if overwrite else "error")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("name", nargs="?")
    ap.add_argument("--data")
    ap.add_argument("--output")
    ap.add_argument("--overwrite", action="store_true")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(sorted(REPORTS)))
        return
    if not (args.data and args.output):
        ap.error("--data and --output are required")
    run(build_session(f"report-{args.name}"), args.name, args.data, args.output, args.overwrite)


if __name__ == "__main__":
    main()
