"""Tests for text generation service calls. The services, their responses and the API token are fakes."""

import io
import json
import urllib.request
import uuid

import pytest

from tests.helpers import collect_sorted_rows, run_sql
from ticketmill.plans import replies, replies_sql


def test_replies_quote_sources_when_no_service_is_configured(spark, mixed_dir):
    expected_sources = {
        row[0]: row[2] for row in run_sql(replies_sql.SUGGEST_RESOLUTIONS, mixed_dir)[1]
    }
    generated = replies.generate_replies(spark, mixed_dir).collect()
    assert len(generated) == len(expected_sources) and {
        row.no_solution for row in generated
    } == {True, False}
    for row in generated:
        assert row.sources == expected_sources[row.complaint_id] and row.error is None
        assert row.no_solution or any(
            row.answer.partition(": ")[2] in source for source in row.sources
        )


def test_online_service_is_called_after_offline_run(spark, awkward_dir, tmp_path):
    def online_service(prompt):
        return "a real answer"

    offline_df = replies.generate_replies(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(offline_df.select("service").distinct()) == [
        ("fallback",),
        ("quote_nearest_resolution",),
    ]
    online_df = replies.generate_replies(
        spark, awkward_dir, str(tmp_path), online_service
    ).where("service != 'fallback'")
    assert collect_sorted_rows(online_df.select("service", "answer").distinct()) == [
        (online_service.__qualname__, "a real answer")
    ]
