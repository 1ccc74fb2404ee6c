"""Test the command-line interface and JSON configuration."""

import json
import logging

import pandas as pd
import pytest

from tallyfold import cli
from tallyfold.catalogue import discover_jobs
from tests.support import query, read_csv_folder


def test_every_job_is_a_documented_command():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "somewhere"]).job is job
        assert name in parser.format_help()


def test_command_preserves_log_level(spark, tiny_dir):
    original_level = logging.getLogger("tallyfold").level
    cli.main(["monthly_cancellations", tiny_dir])
    assert logging.getLogger("tallyfold").level == original_level


def test_propensity_runs_from_csv_files_and_keeps_earlier_submissions(
    spark, tiny_dir, tmp_path
):
    purchase_log = query(
        "SELECT * EXCLUDE (line_no) REPLACE (customer_id::TEXT AS customer_id), 'X' AS country "
        "FROM purchase_log ORDER BY line_no",
        tiny_dir,
    )
    purchase_log.to_csv(tmp_path / "train.csv", index=False)
    known_customer_id = purchase_log.customer_id.dropna().iloc[0]
    (tmp_path / "template.csv").write_text(
        f"customer_id,probability\n{known_customer_id},0\n-1,0\n"
    )
    config = {
        "log_csv": str(tmp_path / "train.csv"),
        "template_csv": str(tmp_path / "template.csv"),
        "periods": [["m", 6, 0]],
        "rules": [{"total": ["sum", "median"]}],
        "model": {"folds": 2, "max_trees": 2, "patience": 1},
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    for _ in range(2):
        cli.main(
            [
                "propensity",
                "--config",
                str(tmp_path / "config.json"),
                "--output-dir",
                str(tmp_path / "out"),
            ]
        )
    first, second = (
        read_csv_folder(run_dir / "submission").set_index("customer_id").sort_index()
        for run_dir in (tmp_path / "out").iterdir()
    )
    assert first.probability.notna().to_dict() == {
        -1: False,
        int(known_customer_id): True,
    }
    pd.testing.assert_frame_equal(first, second)
    ranked_features = read_csv_folder(
        next((tmp_path / "out").iterdir()) / "feature_importance"
    ).feature
    assert set(ranked_features) == {
        "w0_total_sum",
        "w0_total_median",
        "count_m",
        "sum_m",
        "mean_m",
        "mean_cat",
    }


def test_evaluate_joins_files_on_customer_id(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("customer_id,label\n1,0\n2,0\n3,1\n4,1\n")
    (tmp_path / "submission.csv").write_text(
        "customer_id,probability\n4,0.9\n3,0.5\n2,0.5\n1,0.1\n1,0.1\n5,0.3\n"
    )
    cli.main(
        [
            "evaluate",
            str(tmp_path / "labels.csv"),
            str(tmp_path / "submission.csv"),
            "--result-dir",
            str(tmp_path / "out"),
        ]
    )
    report = pd.read_parquet(tmp_path / "out").iloc[0]
    assert (report.n, report.n_skipped, report.auc) == (4, 1, 0.875)


def test_cli_options_are_passed_to_job(spark, rough_dir, tmp_path, capsys):
    cli.main(
        [
            "mask_submission_ensemble",
            rough_dir,
            "--heads-per-fold",
            '{"0": 4}',
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "t1.jpg" in capsys.readouterr().out
    assert list(read_csv_folder(tmp_path / "submission").columns) == [
        "image_id",
        "PredictionString",
    ]
    with pytest.raises(ValueError, match="heads"):
        cli.main(
            ["mask_submission_ensemble", rough_dir, "--heads-per-fold", '{"0": 6}']
        )
