"""Test the analysis end to end on synthetic CSV exports."""

import csv

import numpy as np
import pytest
from hydroprofile.operators import statistics
from hydroprofile.operators.cleaning import clean
from hydroprofile.plans.exports import analyze_exports
from hydroprofile.schema import CORE, FLAGS
from hydroprofile.sources.versioned import read_published
from tests.builders import EDGE_ROWS, generate_ocean_measures
from tests.comparison import collect_rows

CHARTS = (
    "temp_distribution",
    "pressure_temp_relationship",
    "geo_distribution",
    "temp_time_series",
    "water_mass_clusters",
    "temp_pressure_clusters",
)
MEASUREMENTS = generate_ocean_measures(1500)
N_USABLE = len(MEASUREMENTS) + 7


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    unflagged = [
        ("2021-06-01", *row) for row in [*MEASUREMENTS.tolist(), (1, 2, 3, "inf")]
    ]
    files = {
        "edge.csv": [("obs_id", *CORE, *FLAGS), *EDGE_ROWS],
        "bulk.csv": [CORE, *unflagged],
    }
    for name, rows in files.items():
        with open(export_dir / name, "w", newline="") as file:
            csv.writer(file).writerows(rows)
    return str(export_dir)


def test_duplicate_records_are_split_and_sampled_independently(spark, tmp_path):
    records = [
        ("2021-06-01", *row)
        for row in [*generate_ocean_measures(4000).tolist(), *[(1, 2, 3, 25)] * 2000]
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([CORE, *records])
    analyze_exports(
        spark, str(tmp_path / "a.csv"), str(tmp_path / "out"), cluster_sample=3000
    )
    stage_counts = dict(
        collect_rows(read_published(spark, str(tmp_path / "out"), "stage_counts"))
    )
    assert abs(stage_counts["train"] - 0.7 * 6000) < 5 * (0.21 * 6000) ** 0.5
    assert abs(stage_counts["clustered"] - 3000) < 5 * (0.25 * 6000) ** 0.5


def test_publishes_audit_when_exports_have_no_valid_readings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("time,latitude\nnow,north\n")
    output_dir = str(tmp_path / "output")
    summary = analyze_exports(spark, str(tmp_path / "a.csv"), output_dir).first()
    assert (summary.n_rows, summary.forest_auc, summary.linear_r2) == (0, None, None)
    assert ("latitude", 1, 0, 0, 0, 1) in collect_rows(
        read_published(spark, output_dir, "measure_audit")
    )
