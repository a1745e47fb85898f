"""Every job by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.streaming import jobs as streams
from sluice.plans import (
    activity, collections_report, iot, loads, marts, models, nutrition, pets, replication, reviews,
    support)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # sensor readings
    "readings_clean": iot.readings_clean,
    "readings_rejects": iot.readings_rejects,
    "temp_quantile_bounds": iot.temp_quantile_bounds,
    "iot_extremes_calendar": iot.iot_extremes_calendar,
    "iot_extreme_days": iot.iot_extreme_days,
    "iot_extreme_days_guessed_format": iot.iot_extreme_days_guessed_format,
    "daily_coldest_reading": iot.daily_coldest_reading,
    "daily_hottest_reading": iot.daily_hottest_reading,
    "iot_full_load": iot.iot_full_load,
    "iot_incremental_load": iot.iot_incremental_load,
    "readings_repeat_ids": iot.readings_repeat_ids,
    "room_daily_temperature_stats": iot.room_daily_temperature_stats,
    "room_daily_extremes": iot.room_daily_extremes,
    "room_quantile_bounds": iot.room_quantile_bounds,
    "room_hourly_profile": iot.room_hourly_profile,
    "indoor_outdoor_gap_daily": iot.indoor_outdoor_gap_daily,
    "room_hot_streaks": iot.room_hot_streaks,
    "approx_temp_quantiles": iot.approx_temp_quantiles,
    "readings_quality_daily": iot.readings_quality_daily,
    "room_sensor_gaps": iot.room_sensor_gaps,
    # loads and replays
    "iot_incremental_daily_replay": loads.iot_incremental_daily_replay,
    "sessions_daily_replay": loads.sessions_daily_replay,
    "replication_run": loads.replication_run,
    "nutrition_ingest": loads.nutrition_ingest,
    "iot_calendar_all_loads": loads.iot_calendar_all_loads,
    "scheduled_jobs_replay": loads.scheduled_jobs_replay,
    "support_stats_history": loads.support_stats_history,
    "replication_missed_changes": loads.replication_missed_changes,
    # replication
    "replicate_sessions": replication.replicate_sessions,
    "replicate_events": replication.replicate_events,
    "replicate_tickets": replication.replicate_tickets,
    "replicate_recommendations": replication.replicate_recommendations,
    "replicate_reviews": replication.replicate_reviews,
    "replication_rejects": replication.replication_rejects,
    "tickets_since_cursor": replication.tickets_since_cursor,
    "user_erasure_run": loads.user_erasure_run,
    "sessions_upsert_batch": loads.sessions_upsert_batch,
    "events_upsert_batch": loads.events_upsert_batch,
    "recommendations_upsert_batch": loads.recommendations_upsert_batch,
    "tickets_partial_upsert": loads.tickets_partial_upsert,
    "reviews_partial_upsert": loads.reviews_partial_upsert,
    # marts
    "support_stats_mart": marts.support_stats_mart,
    "user_activity_mart": marts.user_activity_mart,
    "user_activity_per_session": marts.user_activity_per_session,
    "session_pages_actions_unnest": marts.session_pages_actions_unnest,
    # session and event analytics
    "daily_active_users": activity.daily_active_users,
    "approx_daily_active_users": activity.approx_daily_active_users,
    "top_pages": activity.top_pages,
    "approx_top_pages": activity.approx_top_pages,
    "session_duration_by_device": activity.session_duration_by_device,
    "user_session_gaps": activity.user_session_gaps,
    "session_funnel_daily": activity.session_funnel_daily,
    "event_type_daily_counts": activity.event_type_daily_counts,
    "purchase_revenue_daily": activity.purchase_revenue_daily,
    "session_bounce_rate_daily": activity.session_bounce_rate_daily,
    "event_error_codes_daily": activity.event_error_codes_daily,
    "event_log_visits": activity.event_log_visits,
    "user_retention_weekly": activity.user_retention_weekly,
    "revenue_by_device": activity.revenue_by_device,
    "recommended_purchases_daily": activity.recommended_purchases_daily,
    # tickets
    "ticket_backlog_daily": support.ticket_backlog_daily,
    "ticket_status_transitions": support.ticket_status_transitions,
    "ticket_reopen_rate": support.ticket_reopen_rate,
    "approx_resolution_quantiles": support.approx_resolution_quantiles,
    "ticket_first_response_time": support.ticket_first_response_time,
    # reviews and recommendations
    "product_rating_summary": reviews.product_rating_summary,
    "review_moderation_summary": reviews.review_moderation_summary,
    "review_duplicate_texts": reviews.review_duplicate_texts,
    "recommendation_product_reach": reviews.recommendation_product_reach,
    "recommended_then_reviewed": reviews.recommended_then_reviewed,
    "review_language_mix": reviews.review_language_mix,
    # across collections
    "document_version_stats": collections_report.document_version_stats,
    "document_history": collections_report.document_history,
    "late_document_report": collections_report.late_document_report,
    "user_360": collections_report.user_360,
    # landed documents
    "pets_ingest": pets.pets_ingest,
    "pet_doc_rejects": pets.pet_doc_rejects,
    "pets_species_counts": pets.pets_species_counts,
    "nutrition_daily_values": nutrition.nutrition_daily_values,
    "nutrition_foods": nutrition.nutrition_foods,
    "nutrition_food_nutrients": nutrition.nutrition_food_nutrients,
    "nutrition_food_micros": nutrition.nutrition_food_micros,
    "nutrition_doc_rejects": nutrition.nutrition_doc_rejects,
    "foods_by_manufacturer": nutrition.foods_by_manufacturer,
    "food_daily_value_percent": nutrition.food_daily_value_percent,
    # streaming
    "stream_room_daily_extremes": streams.stream_room_daily_extremes,
    "stream_event_type_hourly_counts": streams.stream_event_type_hourly_counts,
    "stream_sessions_upsert": streams.stream_sessions_upsert,
    "stream_tickets_upsert": streams.stream_tickets_upsert,
    # learned
    "review_moderation_model": models.review_moderation_model,
    "ticket_resolution_model": models.ticket_resolution_model,
    "room_temperature_forecast": models.room_temperature_forecast,
}
