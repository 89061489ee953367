"""Each job against an independent SQL statement of its result, on the real tables and on the odd copy."""

import os

import pytest

from helpers import duck_rows, rows_of
from sheetwise import jobs
from sheetwise.operators import documents, exports, lexicon_jobs, recognitions

CASES = [
    ("latest_recognitions", jobs.latest_recognitions, recognitions.LATEST_RECOGNITIONS_SQL),
    ("capture_errors", jobs.capture_errors, recognitions.CAPTURE_ERRORS_SQL),
    ("token_confidence", jobs.token_confidence, recognitions.TOKEN_CONFIDENCE_SQL),
    ("classify_form", jobs.classify_form, documents.CLASSIFY_FORM_SQL),
    ("name_variants", jobs.name_variants, lexicon_jobs.NAME_VARIANTS_SQL),
    ("read_results_json", jobs.read_results_json, exports.READ_RESULTS_JSON_SQL),
    ("visit_totals", jobs.visit_totals, exports.VISIT_TOTALS_SQL),
    ("latest_export", jobs.latest_export, exports.LATEST_EXPORT_SQL),
    ("discover_exports", jobs.discover_exports, exports.DISCOVER_EXPORTS_SQL),
    ("scan_images", jobs.scan_images, jobs.SCAN_IMAGES_SQL),
    ("normalize_whitespace", jobs.normalize_whitespace, documents.NORMALIZE_WHITESPACE_SQL),
    ("repair_digits", jobs.repair_digits, documents.REPAIR_DIGITS_SQL),
    ("normalize_names", jobs.normalize_names, lexicon_jobs.NORMALIZE_NAMES_SQL),
    ("extend_lexicon_from_submissions", jobs.extend_lexicon_from_submissions, lexicon_jobs.EXTEND_LEXICON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    root = os.path.join(data_root, folder)
    assert rows_of(job(spark, root)) == duck_rows(root, sql)
