"""The quarantine summary, on made-up runs and against a plain count."""

from collections import Counter
from matchframe.plans import jobs


def test_job_counts_every_rejected_row(spark, small_dir):
    rejected = Counter()
    for row in jobs.quarantine_summary(spark, small_dir).collect():
        rejected[row["source"]] += row["rejected"]
        assert row["rejected"] <= row["judged"]
    assert rejected == {
        "raw_matches": jobs.drop_malformed_matches(spark, small_dir).filter("reason is not null").count(),
        "result_pages": jobs.filter_result_pages(spark, small_dir).filter("reason is not null").count(),
        "api_requests": jobs.parse_api_requests(spark, small_dir).filter("error is not null").count()}
