"""Every job with a SQL statement of its result must equal that SQL run by DuckDB over the same tables.

Each job runs on the smallest scale folder and on the odd-row copies (NULLs,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from framewright.plans import bills, homes, overview, register, steps, subscribers

CASES = {
    "histogram": (register.histogram, register.HISTOGRAM_SQL),
    "pair_density": (bills.pair_density, bills.PAIR_DENSITY_SQL),
    "pair_densities": (bills.pair_densities, bills.PAIR_DENSITIES_SQL),
    "pair_regressions": (bills.pair_regressions, bills.PAIR_REGRESSIONS_SQL),
    "category_means": (subscribers.category_means, subscribers.CATEGORY_MEANS_SQL),
    "category_boxes": (bills.category_boxes, bills.CATEGORY_BOXES_SQL),
    "residual_profile": (bills.residual_profile, bills.RESIDUAL_PROFILE_SQL),
    "fit_curve": (bills.fit_curve, bills.FIT_CURVE_SQL),
    "drop_nulls": (register.drop_nulls, register.DROP_NULLS_SQL),
    "impute_median": (register.impute_median, register.IMPUTE_MEDIAN_SQL),
    "remove_outliers": (register.remove_outliers, register.REMOVE_OUTLIERS_SQL),
    "drop_duplicates": (subscribers.drop_duplicates, subscribers.DROP_DUPLICATES_SQL),
    "to_numeric": (subscribers.to_numeric, subscribers.TO_NUMERIC_SQL),
    "months_to_years": (subscribers.months_to_years, subscribers.MONTHS_TO_YEARS_SQL),
    "one_hot": (subscribers.one_hot, subscribers.ONE_HOT_SQL),
    "one_hot_drop_first": (subscribers.one_hot_drop_first, subscribers.ONE_HOT_DROP_FIRST_SQL),
    "scale_minmax": (register.scale_minmax, register.SCALE_MINMAX_SQL),
    "scale_standard": (register.scale_standard, register.SCALE_STANDARD_SQL),
    "scale_robust": (register.scale_robust, register.SCALE_ROBUST_SQL),
    "scale_inverse": (register.scale_inverse, register.SCALE_INVERSE_SQL),
    "ols_simple": (bills.ols_simple, bills.OLS_SIMPLE_SQL),
    "fit_and_evaluate": (bills.fit_and_evaluate, bills.FIT_AND_EVALUATE_SQL),
    "predict": (bills.predict, bills.PREDICT_SQL),
    "baseline_predict": (bills.baseline_predict, bills.BASELINE_PREDICT_SQL),
    "f_scores": (register.f_scores, register.F_SCORES_SQL),
    "select_kbest": (register.select_kbest, register.SELECT_KBEST_SQL),
    "ratio_features": (bills.ratio_features, bills.RATIO_FEATURES_SQL),
    "residuals": (bills.residuals, bills.RESIDUALS_SQL),
    "regression_errors": (bills.regression_errors, bills.REGRESSION_ERRORS_SQL),
    "r2_scores": (bills.r2_scores, bills.R2_SCORES_SQL),
    "baseline_mean_errors": (bills.baseline_mean_errors, bills.BASELINE_MEAN_ERRORS_SQL),
    "better_than_baseline": (bills.better_than_baseline, bills.BETTER_THAN_BASELINE_SQL),
    "baseline_comparison": (bills.baseline_comparison, bills.BASELINE_COMPARISON_SQL),
    "acquire_sold_homes": (homes.acquire_sold_homes, homes.ACQUIRE_SOLD_HOMES_SQL),
    "acquire_all_homes": (homes.acquire_all_homes, homes.ACQUIRE_ALL_HOMES_SQL),
    "cached_acquire": (homes.cached_acquire, homes.CACHED_ACQUIRE_SQL),
    "clean_homes": (homes.clean_homes, homes.CLEAN_HOMES_SQL),
    "clean_homes_imputed": (homes.clean_homes_imputed, homes.CLEAN_HOMES_IMPUTED_SQL),
    "split_shapes": (homes.split_shapes, homes.SPLIT_SHAPES_SQL),
    "logerror_by_month": (homes.logerror_by_month, homes.LOGERROR_BY_MONTH_SQL),
    "quarantine_sales": (homes.quarantine_sales, homes.QUARANTINE_SALES_SQL),
    "compare_assessments": (homes.compare_assessments, homes.COMPARE_ASSESSMENTS_SQL),
    "csv_sink": (subscribers.csv_sink, subscribers.CSV_SINK_SQL),
    "table_shape": (overview.table_shape, overview.TABLE_SHAPE_SQL),
    "count_where": (register.count_where, register.COUNT_WHERE_SQL),
    "mean_where": (subscribers.mean_where, subscribers.MEAN_WHERE_SQL),
    "share_where": (subscribers.share_where, subscribers.SHARE_WHERE_SQL),
    "value_counts": (register.value_counts, register.VALUE_COUNTS_SQL),
    "value_shares": (subscribers.value_shares, subscribers.VALUE_SHARES_SQL),
    "column_mode": (register.column_mode, register.COLUMN_MODE_SQL),
    "count_distinct": (register.count_distinct, register.COUNT_DISTINCT_SQL),
    "quantiles": (register.quantiles, register.QUANTILES_SQL),
    "corr_matrix": (register.corr_matrix, register.CORR_MATRIX_SQL),
    "target_correlations": (register.target_correlations, register.TARGET_CORRELATIONS_SQL),
    "head": (register.head, register.HEAD_SQL),
    "counts_by_value": (register.counts_by_value, register.COUNTS_BY_VALUE_SQL),
    "filter_contains": (register.filter_contains, register.FILTER_CONTAINS_SQL),
    "filter_compare": (subscribers.filter_compare, subscribers.FILTER_COMPARE_SQL),
    "profile_table": (register.profile_table, register.PROFILE_TABLE_SQL),
    "table_info": (register.table_info, register.TABLE_INFO_SQL),
    "null_counts": (register.null_counts, register.NULL_COUNTS_SQL),
    "column_range": (register.column_range, register.COLUMN_RANGE_SQL),
    "column_mean": (register.column_mean, register.COLUMN_MEAN_SQL),
    "select_columns": (steps.select_columns, steps.SELECT_COLUMNS_SQL),
    "rename_columns": (steps.rename_columns, steps.RENAME_COLUMNS_SQL),
    "drop_columns": (steps.drop_columns, steps.DROP_COLUMNS_SQL),
    "filter_range": (steps.filter_range, steps.FILTER_RANGE_SQL),
    "filter_in": (steps.filter_in, steps.FILTER_IN_SQL),
    "filter_date_prefix": (steps.filter_date_prefix, steps.FILTER_DATE_PREFIX_SQL),
    "cast_int": (steps.cast_int, steps.CAST_INT_SQL),
    "cast_category": (steps.cast_category, steps.CAST_CATEGORY_SQL),
    "join_lookup": (steps.join_lookup, steps.JOIN_LOOKUP_SQL),
    "join_transactions": (steps.join_transactions, steps.JOIN_TRANSACTIONS_SQL),
    "join_star": (steps.join_star, steps.JOIN_STAR_SQL),
    "align_columns": (steps.align_columns, steps.ALIGN_COLUMNS_SQL),
    "sse": (steps.sse, steps.SSE_SQL),
    "mse": (steps.mse, steps.MSE_SQL),
    "rmse": (steps.rmse, steps.RMSE_SQL),
    "ess": (steps.ess, steps.ESS_SQL),
    "tss": (steps.tss, steps.TSS_SQL),
    "r2_explained": (steps.r2_explained, steps.R2_EXPLAINED_SQL),
    "r2_standard": (steps.r2_standard, steps.R2_STANDARD_SQL),
    "acquire_subscribers": (subscribers.acquire_subscribers, subscribers.ACQUIRE_SUBSCRIBERS_SQL),
    "tidy_subscribers": (subscribers.tidy_subscribers, subscribers.TIDY_SUBSCRIBERS_SQL),
    "clean_subscribers": (subscribers.clean_subscribers, subscribers.CLEAN_SUBSCRIBERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale_matches_sql(spark, small_dir, matches_sql, name):
    job, sql = CASES[name]
    matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_sql(spark, odd_dir, matches_sql, name):
    job, sql = CASES[name]
    matches_sql(job(spark, odd_dir), sql, odd_dir)
