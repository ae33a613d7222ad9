"""Map every job with an exactly defined result to its reference SQL query."""

from pitchtrace.plans import (
    attack_and_defence,
    attack_and_defence_sql,
    cleaning,
    cleaning_sql,
    dimensions,
    dimensions_sql,
    feed_report,
    feed_report_sql,
    inbox_checks,
    inbox_checks_sql,
    intensity,
    intensity_sql,
    physical,
    physical_sql,
    possession,
    possession_sql,
    quality,
    quality_sql,
    redelivery,
    redelivery_sql,
    season,
    season_sql,
    spread,
    spread_sql,
    strict_load,
    strict_load_sql,
    tactics,
    tactics_sql,
    views,
    views_sql,
)
from pitchtrace.streaming import deliveries, deliveries_sql, positions, positions_sql

REFERENCE_SQL_BY_JOB = {
    attack_and_defence.pass_events: attack_and_defence_sql.PASS_EVENTS,
    attack_and_defence.final_third_entries: attack_and_defence_sql.FINAL_THIRD_ENTRIES,
    attack_and_defence.defensive_line_height: attack_and_defence_sql.DEFENSIVE_LINE_HEIGHT,
    attack_and_defence.ball_recovery_time: attack_and_defence_sql.BALL_RECOVERY_TIME,
    cleaning.fill_short_gaps: cleaning_sql.FILL_SHORT_GAPS,
    cleaning.resample_per_second: cleaning_sql.RESAMPLE_PER_SECOND,
    cleaning.stitch_tracks: cleaning_sql.STITCH_TRACKS,
    cleaning.filter_track_noise: cleaning_sql.FILTER_TRACK_NOISE,
    dimensions.deduplicate_dimensions: dimensions_sql.DEDUPLICATE_DIMENSIONS,
    dimensions.player_team_history: dimensions_sql.PLAYER_TEAM_HISTORY,
    feed_report.raw_feed_match_report: feed_report_sql.RAW_FEED_MATCH_REPORT,
    inbox_checks.manifest_file_check: inbox_checks_sql.MANIFEST_FILE_CHECK,
    inbox_checks.quarantine_tracking_lines: inbox_checks_sql.QUARANTINE_TRACKING_LINES,
    inbox_checks.validate_metadata_files: inbox_checks_sql.VALIDATE_METADATA_FILES,
    inbox_checks.metadata_field_census: inbox_checks_sql.METADATA_FIELD_CENSUS,
    intensity.most_intense_five_minutes: intensity_sql.MOST_INTENSE_FIVE_MINUTES,
    intensity.player_positions_with_clock: intensity_sql.PLAYER_POSITIONS_WITH_CLOCK,
    intensity.step_distance: intensity_sql.STEP_DISTANCE,
    intensity.rolling_distance: intensity_sql.ROLLING_DISTANCE,
    intensity.peak_demand_curve: intensity_sql.PEAK_DEMAND_CURVE,
    intensity.post_peak_drop: intensity_sql.POST_PEAK_DROP,
    intensity.top_intense_intervals: intensity_sql.TOP_INTENSE_INTERVALS,
    physical.player_match_report: physical_sql.PLAYER_MATCH_REPORT,
    physical.speed_zone_distance: physical_sql.SPEED_ZONE_DISTANCE,
    physical.sprint_detection: physical_sql.SPRINT_DETECTION,
    physical.acceleration_efforts: physical_sql.ACCELERATION_EFFORTS,
    physical.distance_by_possession: physical_sql.DISTANCE_BY_POSSESSION,
    physical.running_by_quarter_hour: physical_sql.RUNNING_BY_QUARTER_HOUR,
    possession.possession_share: possession_sql.POSSESSION_SHARE,
    possession.possession_spells: possession_sql.POSSESSION_SPELLS,
    possession.pass_network: possession_sql.PASS_NETWORK,
    possession.ball_flights: possession_sql.BALL_FLIGHTS,
    possession.pass_network_rank: possession_sql.PASS_NETWORK_RANK,
    possession.zone_progress_value: possession_sql.ZONE_PROGRESS_VALUE,
    quality.match_coverage_report: quality_sql.MATCH_COVERAGE_REPORT,
    quality.frame_gap_report: quality_sql.FRAME_GAP_REPORT,
    quality.clock_breaks: quality_sql.CLOCK_BREAKS,
    quality.identity_conflicts: quality_sql.IDENTITY_CONFLICTS,
    quality.track_quality: quality_sql.TRACK_QUALITY,
    quality.lineup_tracking_check: quality_sql.LINEUP_TRACKING_CHECK,
    quality.camera_view_check: quality_sql.CAMERA_VIEW_CHECK,
    quality.player_screen_time: quality_sql.PLAYER_SCREEN_TIME,
    season.season_intensity_leaders: season_sql.SEASON_INTENSITY_LEADERS,
    season.distance_rollup: season_sql.DISTANCE_ROLLUP,
    season.acute_chronic_load: season_sql.ACUTE_CHRONIC_LOAD,
    spread.highest_spread_two_minutes: spread_sql.HIGHEST_SPREAD_TWO_MINUTES,
    spread.pair_distance: spread_sql.PAIR_DISTANCE,
    spread.sliding_highest_spread: spread_sql.SLIDING_HIGHEST_SPREAD,
    spread.team_spread_by_possession: spread_sql.TEAM_SPREAD_BY_POSSESSION,
    spread.spread_intensity_correlation: spread_sql.SPREAD_INTENSITY_CORRELATION,
    strict_load.resume_strict_load: strict_load_sql.RESUME_STRICT_LOAD,
    tactics.team_shape_by_frame: tactics_sql.TEAM_SHAPE_BY_FRAME,
    tactics.marking_pairs: tactics_sql.MARKING_PAIRS,
    tactics.pressure_on_carrier: tactics_sql.PRESSURE_ON_CARRIER,
    tactics.player_heatmap: tactics_sql.PLAYER_HEATMAP,
    tactics.average_positions: tactics_sql.AVERAGE_POSITIONS,
    tactics.space_control: tactics_sql.SPACE_CONTROL,
    tactics.player_groups_by_frame: tactics_sql.PLAYER_GROUPS_BY_FRAME,
    attack_and_defence.passing_options: attack_and_defence_sql.PASSING_OPTIONS,
    redelivery.compare_redelivered_matches: redelivery_sql.COMPARE_REDELIVERED_MATCHES,
    redelivery.refresh_player_totals: redelivery_sql.REFRESH_PLAYER_TOTALS,
    views.query_undeclared_fields: views_sql.QUERY_UNDECLARED_FIELDS,
    views.window_spread_sql: views_sql.WINDOW_SPREAD_SQL,
    deliveries.stream_tracking_ingest: deliveries_sql.STREAM_TRACKING_INGEST,
    deliveries.stream_metadata_upsert: deliveries_sql.STREAM_METADATA_UPSERT,
    deliveries.stream_late_frames: deliveries_sql.STREAM_LATE_FRAMES,
    deliveries.stream_window_spread: deliveries_sql.STREAM_WINDOW_SPREAD,
    positions.stream_player_intensity: positions_sql.STREAM_PLAYER_INTENSITY,
    positions.stream_visibility_sessions: positions_sql.STREAM_VISIBILITY_SESSIONS,
    positions.stream_ball_territory: positions_sql.STREAM_BALL_TERRITORY,
}
