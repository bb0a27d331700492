"""Named jobs over a folder of recorded tables, each a function of ``(spark, data_dir)``."""

from isobar.plans import archive_jobs, serving_jobs, stream_jobs

JOBS = {
    "read_topic_stream": stream_jobs.read_topic_stream_job,
    "land_observations_parquet": stream_jobs.land_observations_parquet,
    "archive_observations_by_day": stream_jobs.archive_observations_by_day,
    "analyze_landed_observations": stream_jobs.analyze_landed_observations,
    "preview_observations": stream_jobs.preview_observations,
    "live_event_counts": stream_jobs.live_event_counts,
    "live_city_means": stream_jobs.live_city_means,
    "live_window_job": stream_jobs.live_window_job,
    "read_archive_objects": archive_jobs.read_archive_objects,
    "archive_day_mismatch": archive_jobs.archive_day_mismatch,
    "compact_archive_objects": archive_jobs.compact_archive_objects,
    "archive_source_audit": archive_jobs.archive_source_audit,
    "archive_city_means": archive_jobs.archive_city_means,
    "list_cities": serving_jobs.list_cities,
    "dashboard_kpis": serving_jobs.dashboard_kpis,
    "dashboard_refresh": serving_jobs.dashboard_refresh,
    "recent_event_windows": serving_jobs.recent_event_windows,
    "recent_city_windows": serving_jobs.recent_city_windows,
    "recent_city_windows_for_city": serving_jobs.recent_city_windows_for_city,
    "filter_city_windows": serving_jobs.filter_city_windows,
    "latest_per_city": serving_jobs.latest_per_city,
    "latest_per_city_for_city": serving_jobs.latest_per_city_for_city,
    "hottest_cities": serving_jobs.hottest_cities,
    "hottest_cities_for_city": serving_jobs.hottest_cities_for_city,
    "forward_fill_city_means": serving_jobs.forward_fill_city_means,
    "backward_fill_city_means": serving_jobs.backward_fill_city_means,
    "city_trend": serving_jobs.city_trend,
    "city_trend_for_city": serving_jobs.city_trend_for_city,
    "city_trend_full": serving_jobs.city_trend_full,
    "pivot_city_series": serving_jobs.pivot_city_series,
    "scan_city_window_store": serving_jobs.scan_city_window_store,
}
