"""Tests for the post-run output check. The scoring job and the stream are stubs synchronized by a barrier."""

from threading import Barrier
from unittest.mock import Mock

from curbcast.queries import live


def test_stream_and_scoring_job_run_concurrently(spark, monkeypatch):
    barrier = Barrier(2, timeout=20)

    def make_stub_job(result):
        def run(*_):
            barrier.wait()
            return result

        return run

    monkeypatch.setattr(live, "score_latest_day", make_stub_job("predictions"))
    monkeypatch.setattr(live, "_closed_hours", make_stub_job("folder"))
    monkeypatch.setattr(
        live, "read_closed_hours", lambda _, folder: f"rows of {folder}"
    )
    monkeypatch.setattr(live, "output_heads", Mock())
    live.published_output_heads(spark, "tables")
    live.output_heads.assert_called_once_with("predictions", "rows of folder")
