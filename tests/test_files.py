"""Tests for the CSV, JSON and image readers and for job output files."""

import json
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyfold import workspace
from tallyfold.plans.abuse.events import session_event_sequences
from tallyfold.plans.photos.classifiers import photo_submission_job
from tallyfold.plans.photos.datasets import photo_dataset_labels, photo_preprocessing
from tallyfold.plans.segmentation import submissions
from tallyfold.plans.segmentation.annotations import (
    annotation_fold_export,
    annotation_ingest,
    build_ground_truth_masks,
)
from tallyfold.plans.segmentation.validation import segmentation_validation_miou
from tallyfold.plans.shop.ingest import purchase_export_ingest
from tallyfold.plans.shop.products import cluster_monthly_sales
from tallyfold.sources.annotations import read_coco
from tallyfold.sources.csv_files import read_purchase_log, read_side_table, side_records
from tallyfold.sources.images import scan_image_files
from tallyfold.sources.sinks import append_new_keys, write_and_read_table, write_csv
from tallyfold.sources.tables import read_table
from tests.rough_tables import write_tables
from tests.support import query, read_csv_folder, collect_sorted_rows


def test_purchase_log_csv_round_trip(spark, rough_dir, tmp_path):
    log = read_table(spark, rough_dir, "purchase_log")
    write_csv(log, str(tmp_path / "log"))
    assert collect_sorted_rows(
        read_purchase_log(spark, str(tmp_path / "log"))
    ) == collect_sorted_rows(log)
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(log, str(tmp_path / "log"))


def test_csv_round_trip_preserves_quoted_line_breaks(spark, rough_dir, tmp_path):
    texts = ["two\nlines", "crlf\r\nend", "lone\rreturn", ' "quoted",\n', "\n", "#\\"]
    log = (
        read_table(spark, rough_dir, "purchase_log")
        .limit(2)
        .withColumn("description", F.explode(F.lit(texts)))
    )
    write_csv(log, str(tmp_path / "log"))
    assert collect_sorted_rows(
        read_purchase_log(spark, str(tmp_path / "log"), multi_line=True)
    ) == collect_sorted_rows(log)


def test_side_records_reads_user_supplied_files(spark, tmp_path):
    (tmp_path / "clusters.csv").write_text(
        'cluster_id,prod_id\n3,00042\n,"a, ""b""\n é"\n3,00042\n', encoding="utf-8"
    )
    (tmp_path / "template.csv").write_text(
        "customer_id,probability\n9007199254740993,0.1234567890123456\n2,NaN\n"
    )
    assert collect_sorted_rows(side_records(spark, str(tmp_path))) == [
        *[("clusters", "00042", 3.0)] * 2,
        ("clusters", 'a, "b"\n é', None),
        ("template", "2", None),
        ("template", "9007199254740993", 0.1234567890123456),
    ]


def test_rows_are_numbered_in_file_order_across_splits(spark, tmp_path):
    for name, numbers in [("b.csv", range(300, 700)), ("a.csv", range(300))]:
        (tmp_path / name).write_text(
            "cluster_id,note,prod_id\n" + "".join(f"{n},x,{n:05}\n" for n in numbers)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert collect_sorted_rows(read_side_table(session, str(tmp_path), "clusters")) == [
        (n + 1, f"{n:05}", n) for n in range(700)
    ]


def test_read_side_table_rejects_schema_mismatch_and_unknown_table(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text("customer_id,label\n1,yes\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_side_table(spark, str(path), "predictions")
    with pytest.raises(ValueError, match="Unknown side table"):
        read_side_table(spark, str(path), "prices")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_side_table(spark, str(path), "labels").collect()


def test_image_files_are_matched_to_manifest(spark, tmp_path):
    (tmp_path / "images" / "01 é%20").mkdir(parents=True)
    (tmp_path / "images" / "01 é%20" / "mask.jpg").write_bytes(b"\x00\xff")
    (tmp_path / "list.csv").write_text(
        "ImageID,ans\n01 é%20/mask.jpg,0\nlost.jpg,0\n", encoding="utf-8"
    )
    manifest = read_side_table(spark, str(tmp_path / "list.csv"), "images").toDF("file")
    images_df = scan_image_files(manifest, str(tmp_path / "images"))
    assert collect_sorted_rows(images_df) == [
        ("01 é%20/mask.jpg", True, b"\x00\xff"),
        ("lost.jpg", False, None),
    ]


def test_later_json_file_overrides_image_annotations(spark, tmp_path):
    for name, counts in [("1.json", [0, 6]), ("2.json", [1, 2, 3])]:
        document = {
            "images": [{"id": 4, "file_name": "a.jpg", "height": 2, "width": 3}],
            "categories": [{"id": 9, "name": "Glass"}, {"id": 0, "name": "Paper"}],
            "annotations": [
                {
                    "id": 1,
                    "image_id": 4,
                    "category_id": 0,
                    "segmentation": {"counts": counts},
                }
            ],
        }
        (tmp_path / name).write_text(json.dumps(document, indent=2))
    masks = build_ground_truth_masks(read_coco(spark, str(tmp_path)))
    assert collect_sorted_rows(masks) == [
        ("a.jpg", 2, 3, [0, 2, 0, 2, 0, 0], [1, 1] + [0] * 10)
    ]


def test_unsupported_segmentation_format_does_not_affect_other_annotations(
    spark, tmp_path
):
    def make_upload_row(file_id, segmentations):
        document = {
            "images": [{"id": 4, "file_name": "a.jpg", "height": 2, "width": 3}],
            "categories": [{"id": 0, "name": "Paper"}],
            "annotations": [
                {"id": i, "image_id": 4, "category_id": 0, "segmentation": s}
                for i, s in enumerate(segmentations)
            ],
        }
        return file_id, "a.json", json.dumps(document)

    mixed_formats = [
        {"counts": [1, 2, 3]},
        [[0.5, 0, 2, 0, 2, 1]],
        {"size": [2, 3], "counts": "06"},
        None,
    ]
    table_dir = write_tables(
        tmp_path,
        {
            "annotation_files": [
                make_upload_row(1, [{"counts": [0, 6]}]),
                make_upload_row(2, mixed_formats),
            ]
        },
    )
    ingested_df = annotation_ingest(spark, table_dir, output_dir=table_dir).where(
        "file_id = 2"
    )
    assert collect_sorted_rows(ingested_df, "annotation_id", "area") == [
        (0, 2),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert sorted(pd.read_parquet(tmp_path / "unsupported_outlines").annotation_id) == [
        1,
        2,
    ]
    assert collect_sorted_rows(
        build_ground_truth_masks(read_table(spark, table_dir, "annotation_files")),
        "mask",
    ) == [([0, 1, 0, 1, 0, 0],)]


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_fold_export_partitions_images_and_preserves_masks(
    spark, request, tmp_path, tables
):
    table_dir = request.getfixturevalue(tables)
    exported = annotation_fold_export(
        spark, table_dir, output_dir=str(tmp_path)
    ).toPandas()
    ground_truth = query(
        "-- uses: segmentation_training_samples\nFROM segmentation_training_samples",
        table_dir,
    )
    mask_sums = {
        row.file_name: sum(map(int, row.mask.split()))
        for row in ground_truth.itertuples()
    }
    held_out = exported[exported.side == "valid"]
    assert (
        sorted(held_out.file_name) == sorted(mask_sums)
        and np.ptp(np.bincount(held_out.fold, minlength=5)) <= 1
    )
    assert sorted(zip(exported.fold, exported.file_name, exported.mask_sum)) == [
        (fold, *entry) for fold in range(5) for entry in sorted(mask_sums.items())
    ]
    assert all(
        sorted(ids) == list(range(len(ids)))
        for _, ids in exported.groupby(["fold", "side"]).image_id
    )
    train_masks = build_ground_truth_masks(
        read_coco(spark, str(tmp_path / "sets" / "fold=0" / "side=train"))
    )
    original = collect_sorted_rows(
        build_ground_truth_masks(read_table(spark, table_dir, "annotation_files"))
    )
    assert collect_sorted_rows(train_masks) == [
        row
        for row in original
        if row[0] not in set(held_out.file_name[held_out.fold == 0])
    ]


def test_append_inserts_only_new_keys(spark, tmp_path):
    append_new_keys(spark.range(3), str(tmp_path / "table"), ["id"])
    assert collect_sorted_rows(
        append_new_keys(spark.range(2, 5), str(tmp_path / "table"), ["id"])
    ) == [(n,) for n in range(5)]


def test_ingest_is_idempotent_and_row_counts_reconcile(spark, rough_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(
            purchase_export_ingest(spark, rough_dir, output_dir=str(tmp_path))
        )
        for _ in range(2)
    )
    lines = query("FROM purchase_exports", rough_dir)
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert first_run == second_run
    assert len(first_run) + len(quarantine) + lines.csv_line.str.startswith(
        "line_no"
    ).sum() == len(lines)
    assert {
        "empty line",
        "wrong number of fields",
        "missing order_id",
        "malformed order_date",
    } < set(quarantine.reason)


def test_annotation_ingest_writes_tables_and_reports_unreadable_uploads(
    spark, rough_dir, tmp_path
):
    annotation_ingest(spark, rough_dir, output_dir=str(tmp_path))
    row_counts = {
        name: len(pd.read_parquet(tmp_path / name))
        for name in ("images", "categories", "annotations")
    }
    assert row_counts == {"images": 11, "categories": 36, "annotations": 42}
    assert sorted(pd.read_parquet(tmp_path / "unreadable").file_id) == list(
        range(40, 110, 10)
    )


def test_clustered_and_unmapped_sales_reconcile_with_purchase_log(
    spark, rough_dir, tmp_path
):
    clustered = cluster_monthly_sales(
        spark, rough_dir, output_dir=str(tmp_path)
    ).toPandas()
    unmapped = pd.read_parquet(tmp_path / "unmapped_products")
    assert "10003" in set(unmapped["product"])
    expected = float(
        query("FROM purchase_log", rough_dir).total.sum() - unmapped.total.sum()
    )
    assert clustered.total.sum() == pytest.approx(expected, abs=1e-6)


def test_every_photo_is_either_processed_or_reported(spark, rough_dir, tmp_path):
    photo_ids = sorted(query("FROM face_photos", rough_dir).photo_id)
    cases = [
        (photo_dataset_labels, "unlabelled_paths", 3),
        (photo_preprocessing, "skipped_photos", 2),
    ]
    for job, report, n_reasons in cases:
        processed_ids = set(
            job(spark, rough_dir, output_dir=str(tmp_path)).toPandas().photo_id
        )
        reported = pd.read_parquet(tmp_path / report)
        assert (
            sorted([*processed_ids, *reported.photo_id]) == photo_ids
            and reported.reason.nunique() == n_reasons
        )


def test_outputs_that_cannot_be_validated_are_reported(spark, rough_dir, tmp_path):
    segmentation_validation_miou(spark, rough_dir, output_dir=str(tmp_path))
    expected = [
        ("a.jpg", 4, "size mismatch"),
        ("b.jpg", 4, "broken lists"),
        ("unknown.jpg", 4, "no annotations"),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "left_out_outputs")))
        == expected
    )


def test_submission_files_match_returned_rows(spark, rough_dir, tmp_path):
    submission_df = submissions.mask_submission_single(
        spark, rough_dir, output_dir=str(tmp_path / "single")
    )
    written = read_csv_folder(tmp_path / "single" / "submission" / "fold=1", dtype=str)
    assert list(written.columns) == ["image_id", "PredictionString"]
    assert sorted(map(tuple, written.to_numpy())) == collect_sorted_rows(
        submission_df.where("fold = 1"), "image_id", "prediction_string"
    )

    predictions = photo_submission_job(
        spark, rough_dir, output_dir=str(tmp_path / "photos")
    ).toPandas()
    written = read_csv_folder(tmp_path / "photos" / "submission", keep_default_na=False)
    assert list(written.columns) == ["ImageID", "ans"] and sorted(
        written.ImageID
    ) == sorted(predictions.image_id)


def test_exported_scores_are_partitioned_by_fold(spark, rough_dir, tmp_path):
    scores = submissions.head_averaged_logit_export(
        spark, rough_dir, heads=4, output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scores" / "fold=2"))
    ) == collect_sorted_rows(scores.where("fold = 2").drop("fold"))


def test_written_sequences_contain_all_features_and_one_padding_row(
    spark, rough_dir, either_way, tmp_path
):
    session_event_sequences(spark, rough_dir, output_dir=str(tmp_path))
    scaled = query(
        "-- uses: scaled_ui_events\nFROM scaled_ui_events ORDER BY seq", rough_dir
    )
    written = pd.read_parquet(tmp_path / "sequences").sort_values("piece")
    for (session_id, channel), chunks in written.groupby(["session_id", "channel"]):
        events = pd.DataFrame(
            [event for chunk in chunks.events for event in chunk], dtype=float
        )
        expected = scaled[
            (scaled.session_id == session_id) & (scaled.channel == channel)
        ][events.columns]
        assert (chunks.n_events == len(expected)).all() and (events.iloc[-1] == 0).all()
        pd.testing.assert_frame_equal(
            events.iloc[:-1], expected.astype(float).reset_index(drop=True)
        )


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    [file] = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.qualify_path(spark, file).startswith(
        workspace.qualify_path(spark, workspace.get_checkpoint_folder(spark))
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = workspace.materialize(spark.range(1, numPartitions=1))
    user_df = write_and_read_table(spark.range(1), str(tmp_path / "mine"))
    [file] = scratch_df.inputFiles()
    workspace.release_scratch_tables(scratch_df, user_df)
    assert not workspace.exists(spark, file) and user_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(session)


def test_write_csv_limits_records_per_file(spark, tmp_path):
    input_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "concat('line\\nbreak ', id) AS ImageID"
    )
    write_csv(input_df, str(tmp_path / "images"))
    reloaded_df = read_side_table(
        spark, str(tmp_path / "images"), "images", multi_line=True
    )
    rows_per_file = collect_sorted_rows(
        reloaded_df.groupBy(F.input_file_name()).count(), "count"
    )
    assert (
        max(rows_per_file) <= (250_000,)
        and reloaded_df.exceptAll(input_df).isEmpty()
        and reloaded_df.count() == 600_000
    )
