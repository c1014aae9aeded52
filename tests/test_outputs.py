"""What jobs write, where they read it from, and how a failing job ends."""

import subprocess
import sys

import pytest

from tabrisk import storage
from tabrisk.models import stroke
from tabrisk.plans import training
from tabrisk.sources.patients import write_patient_csv
from tabrisk.sources.tables import read_table
from tests.conftest import ROOT


def test_dashboard_reads_csv_only_when_parquet_is_missing(spark, tiny, tmp_path):
    expected = training.refresh_risk_dashboard(spark, tiny).collect()
    assert len(expected) == 30
    folder = str(tmp_path)
    model = storage.latest(spark, stroke.MODEL_KIND, training._key(tiny))
    storage.register(spark, stroke.MODEL_KIND, training._key(folder), model)
    write_patient_csv(read_table(spark, tiny, "patients"), f"{folder}/patients.csv")
    # The mean that fills bmi is summed in another order, so its last digits may differ.
    assert [r.asDict() for r in training.refresh_risk_dashboard(spark, folder).collect()] == [
        pytest.approx(r.asDict()) for r in expected]
    # A file made unreadable for the test must not be taken for a missing one.
    (tmp_path / "patients.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="patients.parquet"):
        training.refresh_risk_dashboard(spark, folder).collect()


def test_score_table_replaces_the_earlier_one(spark, tiny):
    first = training.score_patient_table(spark, tiny)
    path = storage.latest(spark, "scored_patients", training._key(tiny))
    again = training.score_patient_table(spark, tiny)
    assert storage.latest(spark, "scored_patients", training._key(tiny)) != path
    rows = sorted(again.collect())
    assert rows == sorted(first.collect())
    assert len(rows) == read_table(spark, tiny, "patients").select("id").distinct().count()


def test_failing_job_has_a_failure_status(tmp_path):
    run = subprocess.run([sys.executable, "-m", "tabrisk", "class_share", str(tmp_path / "absent")],
                         cwd=ROOT, capture_output=True, timeout=120)
    assert run.returncode != 0
