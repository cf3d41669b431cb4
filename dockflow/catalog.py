"""Names of the queries and write jobs, for the command line."""

from __future__ import annotations

from dockflow.plans import (demand, feed, locations, network, patterns, readings, recovery, warehouse,
                            weather)
from dockflow.streaming import feed as stream_feed
from dockflow.streaming import rollup as stream_rollup
from dockflow.streaming import upsert as stream_upsert


def _public(module, names):
    return {n: getattr(module, n) for n in names}


QUERIES = {
    **_public(readings, ["filter_known_station", "filter_hours_back", "floor_to_interval", "date_parts",
                         "scan_table", "last_write_wins", "dedupe_readings", "orphan_readings",
                         "collated_status", "rollup_15min", "join_stations", "join_locations",
                         "join_hourly_weather", "weather_between_hours"]),
    **_public(demand, ["hourly_demand", "station_status_changes", "rebalancing_candidates", "forecast_bikes"]),
    **_public(network, ["nearest_stations", "neighborhood_flows"]),
    **_public(patterns, ["availability_quantiles", "empty_spell_survival", "unusual_demand"]),
    "rebuild_from_landing": recovery.rebuild_from_landing,
    **_public(feed, ["read_station_feed", "json_documents", "explode_station_list", "project_stations",
                     "project_docks", "enforce_schema", "ingest_station_feed", "archive_raw",
                     "latest_snapshot_id", "append_with_ids", "upsert_stations", "audit_timestamps",
                     "replay_feed_archive", "station_history"]),
    **_public(locations, ["read_geocodes", "flatten_components", "component_has_type", "first_component",
                          "second_neighborhood", "location_fallbacks", "enrich_station_locations",
                          "anti_join_unlocated", "count_locations", "geocode_request_keys", "lookup_keys",
                          "lookup_enrich"]),
    **_public(weather, ["read_weather", "explode_hourly_weather", "epoch_to_local", "fixed_scale",
                        "weather_rejects", "days_ago_epoch", "ingest_weather", "upsert_weather",
                        "weather_status", "distinct_zips", "sample_station_per_zip", "join_zip_coordinates",
                        "weather_request_keys", "filter_stale_forecasts", "join_weather_revisions",
                        "filter_changed_weather", "correct_weather", "update_from_join",
                        "weather_forecast_error", "weather_to_refetch"]),
    "stream_station_feed": stream_feed.stream_station_feed,
    "stream_rollup_15min": stream_rollup.stream_rollup_15min,
    "stream_upsert_late": stream_upsert.stream_upsert_late,
}

JOBS = {
    "import": warehouse.import_tables,
    "rebuild_from_landing": warehouse.run_rebuild_from_landing,
    "ingest_station_feed": warehouse.run_ingest_station_feed,
    "enrich_station_locations": warehouse.run_enrich_station_locations,
    "ingest_weather": warehouse.run_ingest_weather,
    "correct_weather": warehouse.run_correct_weather,
    "geocode_lookups": warehouse.run_geocode_lookups,
    "weather_lookups": warehouse.run_weather_lookups,
}
