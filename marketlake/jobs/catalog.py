"""Every job by name, for the command line runner and for tests."""

from __future__ import annotations

from marketlake.jobs import api, documents, exports, hourly, matrices, spend, streams, tables

JOBS = {
    # spend
    "platinum_customers": spend.platinum_customers,
    "platinum_customers_per_product": spend.platinum_customers_per_product,
    "spend_by_user": spend.spend_by_user,
    "spend_by_user_product": spend.spend_by_user_product,
    "enriched_line_totals": spend.enriched_line_totals,
    "platinum_customers_latest_dims": spend.platinum_customers_latest_dims,
    "platinum_per_product_latest_dims": spend.platinum_per_product_latest_dims,
    "platinum_threshold_scan": spend.platinum_threshold_scan,
    "spend_at_sale_price": spend.spend_at_sale_price,
    "top_spenders": spend.top_spenders,
    "repoll_inflation": spend.repoll_inflation,
    "orphan_lines": spend.orphan_lines,
    "approx_spend_quantiles": matrices.approx_spend_quantiles,
    # matrices and baskets
    "basket_matrix": matrices.basket_matrix,
    "user_product_matrix": matrices.user_product_matrix,
    "basket_line_counts": matrices.basket_line_counts,
    "user_product_cells": matrices.user_product_cells,
    "basket_matrix_map": matrices.basket_matrix_map,
    "user_product_matrix_map": matrices.user_product_matrix_map,
    "basket_matrix_mean": matrices.basket_matrix_mean,
    "matrix_slice": matrices.matrix_slice,
    "windowed_matrices": matrices.windowed_matrices,
    "published_matrices": matrices.published_matrices,
    "product_cooccurrence": matrices.product_cooccurrence,
    "product_support": matrices.product_support,
    "basket_association_rules": matrices.basket_association_rules,
    "user_product_recommendations": matrices.user_product_recommendations,
    "recommendation_backtest": matrices.recommendation_backtest,
    "frequent_product_sets": matrices.frequent_product_sets,
    "similar_products": matrices.similar_products,
    "matrix_time_ranges": matrices.matrix_time_ranges,
    "hot_key_share": matrices.hot_key_share,
    # feed monitoring
    "repeated_lines": matrices.repeated_lines,
    "natural_join": matrices.repeated_line_copies,
    "approx_buyers_per_product": matrices.approx_buyers_per_product,
    "approx_top_products": matrices.approx_top_products,
    # documents
    "id_timestamp": documents.id_timestamp,
    "malformed_id_quarantine": documents.malformed_id_quarantine,
    "documents_per_poll": documents.documents_per_poll,
    "lookback_filter": documents.lookback_filter,
    "collection_scan": documents.collection_scan,
    "window_bounds": documents.window_bounds_job,
    "clean_address": documents.clean_address,
    "rows_to_documents": documents.rows_to_documents,
    "latest_user_snapshot": documents.latest_user_snapshot,
    "latest_product_snapshot": documents.latest_product_snapshot,
    "price_history": documents.price_history,
    "window_dropped_lines": documents.window_dropped_lines,
    # API ingest
    "rest_json_scan": api.rest_json_scan,
    "api_body_quarantine": api.api_body_quarantine,
    "api_key_drift": api.api_key_drift,
    "assign_document_id": api.assign_document_id,
    "api_ingest": api.api_ingest,
    "incremental_ingest": api.incremental_ingest,
    # exports
    "csv_roundtrip": exports.csv_roundtrip,
    "csv_schema_inference": exports.csv_schema_inference,
    "key_order_export": exports.key_order_export,
    "load_timestamp": exports.load_timestamp,
    "jdbc_append": exports.jdbc_append,
    "jdbc_replace": exports.jdbc_replace,
    "platinum_table_load": exports.platinum_table_load,
    # hourly runs
    "hourly_refresh": hourly.hourly_refresh,
    "hourly_backfill": hourly.hourly_backfill,
    "backfill_partial_rerun": hourly.backfill_partial_rerun,
    "hourly_refresh_current_dims": hourly.hourly_refresh_current_dims,
    "windowed_spend_all_entities": hourly.windowed_spend_all_entities,
    # keyed tables and appends
    "current_users_merge": tables.current_users_merge,
    "current_products_merge": tables.current_products_merge,
    "collection_append": tables.collection_append,
    # streams
    "stream_ingest": streams.stream_ingest,
    "stream_hourly_spend": streams.stream_hourly_spend,
    "stream_hourly_spend_per_product": streams.stream_hourly_spend_per_product,
    "stream_basket_counts": streams.stream_basket_counts,
    "stream_user_product_totals": streams.stream_user_product_totals,
    "stream_dedup_documents": streams.stream_dedup_documents,
    "stream_late_documents": streams.stream_late_documents,
    "stream_platinum_running": streams.stream_platinum_running,
    "stream_window_refresh": streams.stream_window_refresh,
    "stream_ingest_volume": streams.stream_ingest_volume,
    "live_spend": streams.live_spend,
    "stream_restart_equivalence": streams.stream_restart_equivalence,
}
