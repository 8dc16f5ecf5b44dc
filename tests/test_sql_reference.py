"""Single-operator jobs against plain SQL run in DuckDB over the same tables."""

import pytest

from helpers import diff_rows, duck_rows, same_rows, spark_rows
from starload.plans import jobs as J
from starload.plans import primitives as P
from starload.plans import profiling as R

CASES = {
    "fn_timestamps": (P.fn_timestamps, P.FN_TIMESTAMPS_SQL),
    "fn_operators": (P.fn_operators, P.FN_OPERATORS_SQL),
    "duplicate_source_keys": (R.duplicate_source_keys, R.DUPLICATE_SOURCE_KEYS_SQL),
    "late_sales_lines": (R.late_sales_lines, R.LATE_SALES_LINES_SQL),
    "location_conformed_view": (R.location_conformed_view, R.LOCATION_CONFORMED_VIEW_SQL),
    "preview_rows": (P.preview_rows, P.PREVIEW_ROWS_SQL),
    "positional_conform": (P.positional_conform, P.POSITIONAL_CONFORM_SQL),
    "typed_cast": (P.typed_cast, P.TYPED_CAST_SQL),
    "max_key_base": (P.max_key_base, P.MAX_KEY_BASE_SQL),
    "distinct_keys": (P.distinct_keys, P.DISTINCT_KEYS_SQL),
    "global_rank": (P.global_rank_job, P.GLOBAL_RANK_SQL),
    "global_dense_rank": (P.global_dense_rank_job, P.GLOBAL_DENSE_RANK_SQL),
    "fn_upper": (P.fn_upper, P.FN_UPPER_SQL),
    "fn_concat": (P.fn_concat, P.FN_CONCAT_SQL),
    "fn_null_handling": (P.fn_null_handling, P.FN_NULL_HANDLING_SQL),
    "named_projection": (P.named_projection, P.NAMED_PROJECTION_SQL),
    "nonnegative_filter": (P.nonnegative_filter, P.NONNEGATIVE_FILTER_SQL),
    "change_detect": (P.change_detect, P.CHANGE_DETECT_SQL),
    "audit_stamp": (P.audit_stamp_job, P.AUDIT_STAMP_SQL),
    "day_key": (P.day_key_job, P.DAY_KEY_SQL),
    "merge_match": (P.merge_match, P.MERGE_MATCH_SQL),
    "merge_new_rows": (P.merge_new_rows, P.MERGE_NEW_ROWS_SQL),
    "concat_key_match": (P.concat_key_match, P.CONCAT_KEY_MATCH_SQL),
    "not_in_anti": (P.not_in_anti, P.NOT_IN_ANTI_SQL),
    "scalar_subquery": (P.scalar_subquery, P.SCALAR_SUBQUERY_SQL),
    "surrogate_key": (J.surrogate_key, J.SURROGATE_KEY_SQL),
    "surrogate_key_from_target": (J.surrogate_key_from_target, J.SURROGATE_KEY_FROM_TARGET_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    src = f"{data_root}/{scale}"
    got, cols = spark_rows(job(spark, src))
    want, wcols = duck_rows(src, sql)
    assert [c.upper() for c in cols] == wcols
    assert same_rows(got, want, cols), diff_rows(got, want, cols)
