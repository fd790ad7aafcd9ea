"""Every named job of the library, by name.

Each value is a function of ``(spark, data_dir)`` returning a DataFrame. The
command line (``python -m shelfwise``) and scheduling code look jobs up here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import (
    activity, blocks, catalog, categories, changes, encoding, listings, models, recommend, related, reports,
    reviews, runs, text)
from shelfwise.streaming import bursts, reviews as review_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "catalog_overview": reports.catalog_overview,
    "rating_features": reports.rating_features,
    "rating_report": reports.rating_report,
    "category_rank_features": reports.category_rank_features,
    "category_rank_report": reports.category_rank_report,
    "related_price_features": reports.related_price_features,
    "related_price_report": reports.related_price_report,
    "imputed_product_features": reports.imputed_product_features,
    "imputation_report": reports.imputation_report,
    "product_feature_table": reports.product_feature_table,
    "catalog_preview": catalog.catalog_preview,
    "product_lookup": catalog.product_lookup,
    "catalog_null_profile": catalog.catalog_null_profile,
    "product_validation": catalog.product_validation,
    "duplicate_products": catalog.duplicate_products,
    "catalog_dedup_merge": catalog.catalog_dedup_merge,
    "sales_rank_entries": categories.sales_rank_entries,
    "category_path_names": categories.category_path_names,
    "category_path_counts": categories.category_path_counts,
    "sales_category_rank_stats": categories.sales_category_rank_stats,
    "sales_rank_percentile": categories.sales_rank_percentile,
    "price_quartiles_by_sales_category": categories.price_quartiles_by_sales_category,
    "price_median_approx": categories.price_median_approx,
    "related_edges": related.related_edges,
    "also_viewed_edges": related.also_viewed_edges,
    "related_price_by_relation": related.related_price_by_relation,
    "also_viewed_in_degree": related.also_viewed_in_degree,
    "also_viewed_page_rank": related.also_viewed_page_rank,
    "mutual_also_viewed_pairs": related.mutual_also_viewed_pairs,
    "bought_together_price": related.bought_together_price,
    "rating_distribution": reviews.rating_distribution,
    "review_length_by_rating": reviews.review_length_by_rating,
    "brand_rating_summary": reviews.brand_rating_summary,
    "category_rating_summary": reviews.category_rating_summary,
    "price_band_ratings": reviews.price_band_ratings,
    "monthly_rating_trend": reviews.monthly_rating_trend,
    "reviewer_activity": reviews.reviewer_activity,
    "top_reviewed_products": reviews.top_reviewed_products,
    "top_rated_products": reviews.top_rated_products,
    "product_helpfulness": reviews.product_helpfulness,
    "most_helpful_reviews": reviews.most_helpful_reviews,
    "orphan_reviews": reviews.orphan_reviews,
    "unreviewed_products": reviews.unreviewed_products,
    "duplicate_reviews": reviews.duplicate_reviews,
    "review_validation": reviews.review_validation,
    "review_partitioned_store": reviews.review_partitioned_store,
    "saved_version_retention": reviews.saved_version_retention,
    "approx_distinct_reviewers": reviews.approx_distinct_reviewers,
    "approx_top_products": reviews.approx_top_products,
    "late_review_detection": reviews.late_review_detection,
    "review_receipt_delays": reviews.review_receipt_delays,
    "reviewer_rating_bias": reviews.reviewer_rating_bias,
    "title_tokens": text.title_tokens,
    "title_vocabulary": text.title_vocabulary,
    "title_word_vectors": text.title_word_vectors,
    "title_synonym_report": text.title_synonym_report,
    "category_title_top_words": text.category_title_top_words,
    "embedding_cosine_top_k": text.embedding_cosine_top_k,
    "category_index": encoding.category_index,
    "category_one_hot": encoding.category_one_hot,
    "category_pca_projection": encoding.category_pca_projection,
    "category_pca_variance": encoding.category_pca_variance,
    "category_encoding_report": encoding.category_encoding_report,
    "keyed_train_valid_split": models.keyed_train_valid_split,
    "baseline_mean_rmse": models.baseline_mean_rmse,
    "features_mean_vector": models.features_mean_vector,
    "feature_table_validation": models.feature_table_validation,
    "tree_regression_report": models.tree_regression_report,
    "tree_test_predictions": models.tree_test_predictions,
    "tree_tuning_report": models.tree_tuning_report,
    "feature_label_correlation": models.feature_label_correlation,
    "tree_feature_importance": models.tree_feature_importance,
    "rating_history_features": recommend.rating_history_features,
    "co_reviewed_products": recommend.co_reviewed_products,
    "review_core": recommend.review_core,
    "latest_rating_prediction": recommend.latest_rating_prediction,
    "rating_model_run": recommend.rating_model_run,
    "feature_reports_run": runs.feature_reports_run,
    "model_reports_run": runs.model_reports_run,
    "rating_stats_stream": review_streams.rating_stats_stream,
    "review_dedup_stream": review_streams.review_dedup_stream,
    "daily_review_stream": review_streams.daily_review_stream,
    "top_products_stream": review_streams.top_products_stream,
    "catalog_changes": changes.catalog_changes,
    "catalog_refresh_run": changes.catalog_refresh_run,
    "catalog_record_linkage": listings.catalog_record_linkage,
    "price_from_other_columns": listings.price_from_other_columns,
    "embedding_index_search": text.embedding_index_search,
    "review_text_search": text.review_text_search,
    "frequent_product_sets": recommend.frequent_product_sets,
    "reviewer_recommendations": recommend.reviewer_recommendations,
    "also_viewed_triangles": related.also_viewed_triangles,
    "rating_shift_points": activity.rating_shift_points,
    "distinct_reviewers_by_period": activity.distinct_reviewers_by_period,
    "review_bursts": bursts.review_bursts,
}

#: Single building blocks run over the real tables (see ``plans.blocks``).
BLOCKS: dict[str, Job] = {
    "load_table": blocks.load_table,
    "cache_group": blocks.cache_group,
    "write_report": blocks.write_report,
    "select_columns": blocks.select_columns,
    "derive_columns": blocks.derive_columns,
    "filter_nulls": blocks.filter_nulls,
    "cast_columns": blocks.cast_columns,
    "unmatched_count": blocks.unmatched_count,
    "row_count": blocks.row_count,
    "column_mean": blocks.column_mean,
    "column_variance": blocks.column_variance,
    "null_count": blocks.null_count,
    "distinct_count": blocks.distinct_count,
    "match_count": blocks.match_count,
    "group_mean_count": blocks.group_mean_count,
    "also_viewed_lists": blocks.also_viewed_lists,
    "explode_list": blocks.explode_list,
    "vector_mean": blocks.vector_mean,
}
