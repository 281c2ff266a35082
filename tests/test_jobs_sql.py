"""Every job that has SQL stating its result matches that SQL on DuckDB."""

import pytest

from enginesense.plans import evaluation as E
from enginesense.plans import preparation as P
from enginesense.plans import profiling as R

from conftest import duck_query
from helpers import assert_same_rows

JOBS = [
    (R.column_info_report, R.COLUMN_INFO_SQL),
    (R.describe_readings, R.DESCRIBE_SQL),
    (R.means_report, R.MEANS_SQL),
    (R.medians_report, R.MEDIANS_SQL),
    (R.modes_report, R.MODES_SQL),
    (R.stddevs_report, R.STDDEVS_SQL),
    (R.variances_report, R.VARIANCES_SQL),
    (R.skewness_report, R.SKEWNESS_SQL),
    (R.kurtosis_report, R.KURTOSIS_SQL),
    (R.correlation_report, R.CORRELATION_SQL),
    (R.histogram_report, R.HISTOGRAM_SQL),
    (R.box_stats_report, R.BOX_STATS_SQL),
    (R.pair_density_report, R.PAIR_DENSITY_SQL),
    (R.row_series_report, R.ROW_SERIES_SQL),
    (R.auto_profile_report, R.AUTO_PROFILE_SQL),
    (P.impute_mean_readings, P.IMPUTE_MEAN_SQL),
    (P.winsorize_readings, P.WINSORIZE_SQL),
    (P.minmax_scale_readings, P.MINMAX_SCALE_SQL),
    (P.fit_feature_prep_readings, P.FIT_FEATURE_PREP_SQL),
    (P.serving_order_prep_readings, P.SERVING_ORDER_PREP_SQL),
    (P.capping_box_report, P.CAPPING_BOX_REPORT_SQL),
    (P.features_and_label, P.FEATURES_AND_LABEL_SQL),
    (P.select_numeric_readings, P.SELECT_NUMERIC_SQL),
    (P.attach_inspection_labels, P.ATTACH_LABEL_SQL),
    (P.parse_score_requests, P.PARSE_REQUESTS_SQL),
    (P.decode_label_readings, P.DECODE_LABEL_SQL),
    (P.ingest_readings_job, P.CANONICAL_READINGS_SQL),
    (E.accuracy_report, E.ACCURACY_SQL),
    (E.confusion_report, E.CONFUSION_SQL),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL),
    (E.binary_f1_report, E.BINARY_F1_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, small, job, sql):
    got = job(spark, small).toPandas()
    want = duck_query(small, sql)
    for c in got.columns:
        if str(got[c].dtype).startswith("datetime64") and getattr(got[c].dt, "tz", None) is None:
            got[c] = got[c].dt.tz_localize("UTC")
    assert_same_rows(got, want)


def test_odd_rows(spark, data_dir):
    """Nulls, repeated rows and repeated keys of the odd tables."""
    import os
    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) \
        else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    for job, sql in [(R.describe_readings, R.DESCRIBE_SQL), (R.modes_report, R.MODES_SQL),
                     (P.parse_score_requests, P.PARSE_REQUESTS_SQL),
                     (P.attach_inspection_labels, P.ATTACH_LABEL_SQL)]:
        assert_same_rows(job(spark, odd).toPandas(), duck_query(odd, sql))
