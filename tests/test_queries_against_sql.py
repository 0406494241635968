"""Compare every batch query that can be expressed in SQL with its reference SQL."""

import pytest

from fathomark.plans import (
    clusters,
    clusters_sql,
    delivery,
    delivery_sql,
    grids,
    grids_sql,
    ingest,
    ingest_sql,
    regression,
    regression_sql,
    signals,
    signals_sql,
)
from tests.support import assert_results_equal, run_sql

SQL_BY_QUERY = {
    delivery.rank_delivery_sites: delivery_sql.BEST_NEARBY_SITES,
    delivery.create_distance_table: delivery_sql.NEARBY_CUSTOMERS,
    delivery.geocode: delivery_sql.CUSTOMER_LOCATIONS,
    delivery.sphere_distance: delivery_sql.CUSTOMER_DISTANCES,
    delivery.within_radius: delivery_sql.NEARBY_CUSTOMERS,
    delivery.customer_order_lines: delivery_sql.CUSTOMER_ORDER_LINES,
    delivery.demand_by_zip: delivery_sql.RANKED_DEMAND,
    delivery.top_sites: delivery_sql.BEST_SITES,
    delivery.unserved_demand_audit: delivery_sql.DEMAND_AUDIT,
    delivery.demand_by_distance_ring: delivery_sql.DEMAND_BY_RING,
    delivery.monthly_top_sites: delivery_sql.MONTHLY_BEST_SITES,
    delivery.site_catchment_demand: delivery_sql.CATCHMENT_DEMAND,
    delivery.assign_customers_to_sites: delivery_sql.NEAREST_SITES,
    delivery.greedy_depot_cover: delivery_sql.GREEDY_DEPOTS,
    ingest.ingest_detection_files: ingest_sql.DETECTION_LINES,
    ingest.infer_detection_schemas: ingest_sql.DETECTION_COLUMN_TYPES,
    ingest.ingest_point_files: ingest_sql.ACCEPTED_POINTS,
    ingest.read_feature_csv: ingest_sql.FEATURE_ROWS,
    ingest.ingest_training_csv: ingest_sql.PAIRED_SAMPLES,
    ingest.audit_training_files: ingest_sql.TRAINING_FILE_AUDIT,
    ingest.merge_new_detections: ingest_sql.MERGED_CELL_STATISTICS,
    signals.mine_radio_signals: signals_sql.SIGNAL_SUMMARY,
    signals.discover_radio_sources: signals_sql.DISCOVERED_SOURCES,
    signals.crossmatch_new_detections: signals_sql.NEAREST_KNOWN_SOURCES,
    signals.quantize: signals_sql.FINE_DETECTIONS,
    signals.cell_counts: signals_sql.CELL_COUNTS,
    signals.rank_cells: signals_sql.RANKED_CELLS,
    signals.top_cell: signals_sql.BUSIEST_CELL,
    signals.select_group: signals_sql.FIRST_CANDIDATE_TIMES,
    signals.cell_periods: signals_sql.CELL_PERIODS,
    signals.mean_gap: signals_sql.FINE_CELL_GAPS,
    signals.cell_times: signals_sql.FINE_CELL_TIMES,
    signals.cell_time_pages: signals_sql.CELL_TIME_PAGES,
    signals.explode_times: signals_sql.FINE_DETECTIONS,
    signals.arrival_gaps: signals_sql.ARRIVAL_GAPS,
    signals.find_repeating_source: signals_sql.BUSIEST_CELL_PULSES,
    signals.format_cell_line: signals_sql.FINE_CELL_LINES,
    signals.write_cell_count_report: signals_sql.CELL_COUNT_REPORT,
    signals.write_box_reports: signals_sql.BOX_REPORTS,
    signals.box_filter: signals_sql.FIRST_CANDIDATE_BOX,
    signals.sort_by_time: signals_sql.SECOND_CANDIDATE_TIMELINE,
    signals.refine_candidates: signals_sql.REFINED_CANDIDATES,
    signals.source_catalog: signals_sql.SOURCE_CATALOG,
    signals.merge_split_sources: signals_sql.MERGED_SOURCES,
    signals.unboxed_candidates: signals_sql.CANDIDATES_OUTSIDE_BOXES,
    signals.box_totals: signals_sql.BOX_TOTALS,
    signals.box_timelines: signals_sql.BOX_TIMELINES,
    signals.box_medians: signals_sql.BOX_MEDIANS,
    signals.sigma_box_counts: signals_sql.SIGMA_BOX_COUNTS,
    signals.recentre_boxes: signals_sql.RECENTRED_BOXES,
    signals.robust_box_periods: signals_sql.ROBUST_BOX_PERIODS,
    clusters.assemble_features: clusters_sql.FEATURE_VECTORS,
    clusters.assign_to_centres: clusters_sql.NEAREST_CENTRES,
    clusters.silhouette: clusters_sql.SILHOUETTES,
    clusters.cluster_extents: clusters_sql.CLOUD_EXTENTS,
    clusters.write_per_group: clusters_sql.CLUSTER_MEMBERS,
    regression.tail_holdout: regression_sql.HOLDOUT_SPLIT,
    regression.predict_mlp: regression_sql.DEEP_PREDICTIONS,
    regression.mean_absolute_error: regression_sql.NETWORK_ERRORS,
    regression.savgol_smooth: regression_sql.SMOOTHED_CURVES,
    regression.learning_curve_summary: regression_sql.RUN_SUMMARIES,
    grids.neighbor_mean: grids_sql.NEIGHBOR_MEANS,
    grids.max_abs_change: grids_sql.SCAN_CHANGES,
    grids.find_grid_spikes: grids_sql.SPIKES,
    grids.fill_grid_gaps: grids_sql.FILLED_GRIDS,
    signals.create_table_as: signals_sql.CELL_PERIODS,
}
MAIN_QUERIES = [
    delivery.rank_delivery_sites,
    delivery.site_catchment_demand,
    ingest.ingest_training_csv,
    signals.mine_radio_signals,
    signals.crossmatch_new_detections,
    signals.find_repeating_source,
    signals.refine_candidates,
    signals.box_medians,
    clusters.silhouette,
    regression.mean_absolute_error,
    regression.savgol_smooth,
    grids.fill_grid_gaps,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, query):
    assert_results_equal(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", MAIN_QUERIES, ids=lambda query: query.__name__)
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_results_equal(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query",
    [
        delivery.customer_order_lines,
        delivery.site_catchment_demand,
        delivery.rank_delivery_sites,
        delivery.greedy_depot_cover,
        signals.crossmatch_new_detections,
        signals.box_timelines,
        signals.unboxed_candidates,
        signals.robust_box_periods,
        signals.source_catalog,
        signals.recentre_boxes,
        grids.max_abs_change,
    ],
    ids=lambda query: query.__name__,
)
def test_matches_sql_with_skewed_groups_and_large_lookups(
    spark, odd_dir, tight_limits, query
):
    assert_results_equal(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))
