"""Each deterministic job against an independent DuckDB statement of its result,
over the smallest scale and over the table copy with odd rows."""

from __future__ import annotations

import pytest

from cabcorpus.plans import complaints, daily_table, fleet, rides, stands, trip_lines, trip_quality, trip_tables, trips
from cabcorpus.streaming import demand
from cabcorpus.streaming import trips as streaming_trips
from helpers import assert_same_rows, duckdb_over

CASES = {
    "clean_trips": (trips.run_clean_trips, trips.CLEAN_TRIPS_SQL),
    "trip_metrics": (trips.run_trip_metrics, trips.TRIP_METRICS_SQL),
    "trip_vendor_join": (trips.run_trip_vendor_join, trips.TRIP_VENDOR_JOIN_SQL),
    "hourly_pickup_centroid": (trips.run_hourly_pickup_centroid, trips.HOURLY_PICKUP_CENTROID_SQL),
    "longest_trip_per_vendor": (trips.run_longest_trip_per_vendor, trips.LONGEST_TRIP_PER_VENDOR_SQL),
    "longest_trip_per_vendor_single": (trips.run_longest_trip_per_vendor_single,
                                       trips.LONGEST_TRIP_PER_VENDOR_SINGLE_SQL),
    "longest_trip_per_vendor_unconverted": (trips.run_longest_trip_per_vendor_unconverted,
                                            trips.LONGEST_TRIP_PER_VENDOR_UNCONVERTED_SQL),
    "top_longest_trips_per_vendor": (trips.run_top_longest_trips_per_vendor, trips.TOP_LONGEST_TRIPS_PER_VENDOR_SQL),
    "trip_speed_outliers": (trips.run_trip_speed_outliers, trips.TRIP_SPEED_OUTLIERS_SQL),
    "hourly_trip_stats": (trips.run_hourly_trip_stats, trips.HOURLY_TRIP_STATS_SQL),
    "fare_per_km_by_hour": (trips.run_fare_per_km_by_hour, trips.FARE_PER_KM_BY_HOUR_SQL),
    "vendor_daily_share": (trips.run_vendor_daily_share, trips.VENDOR_DAILY_SHARE_SQL),
    "vendor_trip_summary": (trips.run_vendor_trip_summary, trips.VENDOR_TRIP_SUMMARY_SQL),
    "hourly_pickup_centroid_by_vendor": (trips.run_hourly_pickup_centroid_by_vendor,
                                         trips.HOURLY_PICKUP_CENTROID_BY_VENDOR_SQL),
    "daily_trip_counts": (trips.run_daily_trip_counts, trips.DAILY_TRIP_COUNTS_SQL),
    "pickup_grid_density": (trips.run_pickup_grid_density, trips.PICKUP_GRID_DENSITY_SQL),
    "busiest_pickup_points": (trips.run_busiest_pickup_points, trips.BUSIEST_PICKUP_POINTS_SQL),
    "peak_trips_under_way": (fleet.run_peak_trips_under_way, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
    "wait_for_next_pickup": (fleet.run_wait_for_next_pickup, fleet.WAIT_FOR_NEXT_PICKUP_SQL),
    "trip_flows": (rides.run_trip_flows, rides.TRIP_FLOWS_SQL),
    "shareable_trips": (rides.run_shareable_trips, rides.SHAREABLE_TRIPS_SQL),
    "trips_near_busiest_points": (stands.run_trips_near_busiest_points, stands.TRIPS_NEAR_BUSIEST_POINTS_SQL),
    "refresh_daily_trip_counts": (daily_table.run_refresh_daily_trip_counts, daily_table.REFRESH_DAILY_TRIP_COUNTS_SQL),
    "pickup_spells": (demand.run_pickup_spells, demand.PICKUP_SPELLS_SQL),
    "trip_filter_breakdown": (trip_quality.run_trip_filter_breakdown, trip_quality.TRIP_FILTER_BREAKDOWN_SQL),
    "repeated_trip_ids": (trip_quality.run_repeated_trip_ids, trip_quality.REPEATED_TRIP_IDS_SQL),
    "trips_without_vendor": (trip_quality.run_trips_without_vendor, trip_quality.TRIPS_WITHOUT_VENDOR_SQL),
    "vendor_rows_without_trip": (trip_quality.run_vendor_rows_without_trip,
                                 trip_quality.VENDOR_ROWS_WITHOUT_TRIP_SQL),
    "conflicting_vendors": (trip_quality.run_conflicting_vendors, trip_quality.CONFLICTING_VENDORS_SQL),
    "trip_line_validation": (trip_lines.run_trip_line_validation, trip_lines.TRIP_LINE_VALIDATION_SQL),
    "ingest_trip_vendors": (trip_lines.run_ingest_trip_vendors, trip_lines.INGEST_TRIP_VENDORS_SQL),
    "trip_upsert_from_lines": (trip_lines.run_trip_upsert_from_lines, trip_lines.TRIP_UPSERT_FROM_LINES_SQL),
    "trip_line_corrections": (trip_lines.run_trip_line_corrections, trip_lines.TRIP_LINE_CORRECTIONS_SQL),
    "hourly_pickup_centroid_from_lines": (trip_lines.run_hourly_pickup_centroid_from_lines,
                                          trip_lines.HOURLY_PICKUP_CENTROID_FROM_LINES_SQL),
    "vendor_trip_lookup_broadcast": (trip_tables.run_vendor_trip_lookup_broadcast, trip_tables.VENDOR_TRIP_LOOKUP_SQL),
    "vendor_trip_lookup_sort_merge": (trip_tables.run_vendor_trip_lookup_sort_merge,
                                      trip_tables.VENDOR_TRIP_LOOKUP_SQL),
    "trips_by_pickup_date": (trip_tables.run_trips_by_pickup_date, trip_tables.TRIPS_BY_PICKUP_DATE_SQL),
    "streaming_hourly_pickup_centroid": (streaming_trips.run_streaming_hourly_pickup_centroid,
                                         trips.HOURLY_PICKUP_CENTROID_SQL),
    "hourly_trip_windows": (streaming_trips.run_hourly_trip_windows, streaming_trips.HOURLY_TRIP_WINDOWS_SQL),
    "streaming_longest_trip_per_vendor": (streaming_trips.run_streaming_longest_trip_per_vendor,
                                          trips.LONGEST_TRIP_PER_VENDOR_SQL),
    "streaming_trip_line_ingest": (streaming_trips.run_streaming_trip_line_ingest,
                                   trip_lines.FIRST_LINE_PER_TRIP_SQL),
    "parsed_complaints": (complaints.run_parsed_complaints, complaints.PARSED_COMPLAINTS_SQL),
    "complaint_line_rejects": (complaints.run_complaint_line_rejects, complaints.COMPLAINT_LINE_REJECTS_SQL),
    "complaint_word_counts": (complaints.run_complaint_word_counts, complaints.COMPLAINT_WORD_COUNTS_SQL),
    "complaint_vocabulary": (complaints.run_complaint_vocabulary, complaints.COMPLAINT_VOCABULARY_SQL),
    "vocabulary_restricted_docs": (complaints.run_vocabulary_restricted_docs, complaints.VOCABULARY_RESTRICTED_DOCS_SQL),
    "complaint_document_count": (complaints.run_complaint_document_count, complaints.COMPLAINT_DOCUMENT_COUNT_SQL),
    "complaint_document_frequency": (complaints.run_complaint_document_frequency, complaints.COMPLAINT_DOCUMENT_FREQUENCY_SQL),
    "complaint_idf": (complaints.run_complaint_idf, complaints.COMPLAINT_IDF_SQL),
    "complaint_term_frequency": (complaints.run_complaint_term_frequency, complaints.COMPLAINT_TERM_FREQUENCY_SQL),
    "complaint_tfidf_weights": (complaints.run_complaint_tfidf_weights, complaints.COMPLAINT_TFIDF_WEIGHTS_SQL),
    "complaint_label_index": (complaints.run_complaint_label_index, complaints.COMPLAINT_LABEL_INDEX_SQL),
    "complaint_duplicate_lines": (complaints.run_complaint_duplicate_lines, complaints.COMPLAINT_DUPLICATE_LINES_SQL),
    "category_top_terms": (complaints.run_category_top_terms, complaints.CATEGORY_TOP_TERMS_SQL),
    "complaint_length_by_category": (complaints.run_complaint_length_by_category, complaints.COMPLAINT_LENGTH_BY_CATEGORY_SQL),
    "monthly_complaints_by_category": (complaints.run_monthly_complaints_by_category, complaints.MONTHLY_COMPLAINTS_BY_CATEGORY_SQL),
    "monthly_term_trend": (complaints.run_monthly_term_trend, complaints.MONTHLY_TERM_TREND_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql_statement(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir).execute(sql).df())
