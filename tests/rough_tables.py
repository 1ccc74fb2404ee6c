"""Small test tables with edge-case rows. All data, including the malformed lines and documents, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.tables import PURCHASE_FIELDS, SCHEMAS

NAN, INF = math.nan, math.inf


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def build_all_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    builders = [
        purchase_log,
        purchase_exports,
        spend_scores,
        product_clusters,
        face_photos,
        photo_scores,
        photo_features,
        annotation_files,
        segmenter_outputs,
        metric_history,
        ui_events,
        session_scores,
        embeddings,
    ]
    return {
        builder.__name__: builder(random.Random(builder.__name__))
        for builder in builders
    }


def make_purchase_line(
    line_no,
    order_id,
    product_id,
    timestamp,
    customer_id,
    total,
    quantity=1,
    price="1",
    description="THING",
):
    """Build one row of the purchase log."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (
        line_no,
        order_id,
        product_id,
        description,
        quantity,
        timestamp,
        Decimal(price),
        customer_id,
        Decimal(total),
    )


def purchase_log(rng: random.Random) -> list[tuple]:
    products = [
        "10001",
        "10001A",
        "10001a",
        "10002 ",
        "10003",
        "1,0",
        "post",
        "POST",
        "M",
        "D",
        "TEST001",
        "ADJUST",
    ]
    products += [
        "ADJUST2",
        "BANK CHARGES",
        "M ",
        "😀😀😀😀😀😀",
        "～",
        "",
        *[str(20000 + n) for n in range(25)],
    ]
    lines = []
    for order in range(130):
        timestamp = datetime(2010, 1, 20) + timedelta(
            hours=rng.choice([24, 7]) * rng.randrange(700)
        )
        timestamp = (
            max(timestamp, datetime(2011, 8, 20) + timedelta(hours=rng.randrange(2500)))
            if order % 2
            else timestamp
        )
        customer = (
            None
            if f"{timestamp:%Y-%m}" == "2011-05"
            else rng.choice([None, 1, 1, 1, 1, *range(2, 14)])
        )
        for _ in range(rng.randrange(1, 6) * (f"{timestamp:%Y-%m}" != "2011-03")):
            total, price = (
                Decimal(rng.randrange(-9000, 50000)) / 100 for _ in range(2)
            )
            description = rng.choice([None, "", "A", 'SAY "HI", OK', " A"])
            order_id = ["", "", "C", "c"][order % 4] + str(order)
            lines.append(
                (
                    order_id,
                    rng.choice(products),
                    timestamp,
                    customer,
                    total,
                    rng.randrange(-5, 50),
                    price,
                    description,
                )
            )
    lines += [
        ("900", str(30000 + i % 570), "2011-09-09 09:00", 1, "0.10")
        for i in range(1150)
    ]
    lines += [
        ("901", "10001", "2011-10-01 00:00", 20, "1000.00"),
        ("902", "10001", "2011-11-01 00:00", 20, "100.10"),
        ("902", "10003", "2011-11-30 23:59:59.999999", 20, "199.90"),
        ("903", "10003", "2011-10-16 00:30", 21, "-0.25"),
        ("904", "10003", "2011-06-01 00:00", 22, "40.00"),
        ("904", "10003", "2011-06-01 00:00:00.000001", 22, "0.00"),
        ("905", "10003", "2011-12-01 00:00", 23, "500.00"),
        ("906", "CRUK", "2012-02-10 10:00", None, "-77.00"),
        ("907", "20001", "2011-10-25 12:00", 24, "300.01"),
        ("908", "20001", "2011-11-03 12:00", 25, "300.00"),
        ("909", "20002", "2011-08-03 12:00", 2**62 + 1, "987654321.99", 3_000_000_000),
        ("909", "20002", "2011-08-03 12:00", 2**62, "-987654321.98"),
        ("910", "20003", "2011-05-05 12:00", None, "5.00"),
        *[("911", "20004", "2011-10-28 08:00", -7, "0.10")] * 3,
    ]
    rng.shuffle(lines)
    return [make_purchase_line((i - 5) ** 3, *fields) for i, fields in enumerate(lines)]


def purchase_exports(rng: random.Random) -> list[tuple]:
    valid_row = [
        "1",
        "A1",
        "10001",
        "NAME",
        "2",
        "2011-12-02 10:00:00",
        "1.5",
        "7",
        "3.00",
    ]
    variants = {
        0: [
            "",
            "8",
            "-27",
            "007",
            "+1",
            " 1",
            "1.0",
            "9223372036854775807",
            "9223372036854775808",
            '"5"',
            "١",
        ],
        1: ["", '""', " ", "#1"],
        2: ["", "post "],
        3: [
            "",
            '""',
            "NULL",
            "\\N",
            "a\\",
            '"a,""b"",c"',
            '"\\""x"',
            "  é😀  ",
            '""""',
            "x" * 30000,
        ],
        4: ["", "-0", "1e2", "two", "2 "],
        5: [
            "2011-02-29 10:00:00",
            "2012-02-29 00:00:00",
            "2011-12-02",
            "2011-12-02T10:00:00",
            "2011-12-2 10:00:00",
        ]
        + [
            "2011-12-02 24:00:00",
            "2011-12-02 10:00:60",
            "2011-10-16 00:30:00",
            "2011-12-02 10:00:00.5",
        ],
        6: ["", "1.555", "-3", "NaN", "9999999999999999.99", "10000000000000000.00"],
        7: ["", '""', "guest", "7.0"],
        8: ["", "3.00,", "3.00,x", "3.00 "],
    }
    lines = [
        ",".join([*valid_row[:i], value, *valid_row[i + 1 :]])
        for i, values in variants.items()
        for value in values
    ]
    lines += [
        None,
        "",
        " ",
        ",,,,,,,,",
        ",".join(PURCHASE_FIELDS),
        ",".join(valid_row[:8]),
    ]
    rng.shuffle(lines)
    return [
        (3 * i, f"day{i % 4}.csv", datetime(2011, 12, 3), text)
        for i, text in enumerate(lines)
    ]


def spend_scores(rng: random.Random) -> list[tuple]:
    rows = [
        (customer, "template", "2011-12", "none", 0, 0.0)
        for customer in [1, 2, 3, 23, 25, 99]
    ]
    files = [
        ("oof", "2011-09"),
        ("test", "2011-10"),
        ("test", "2011-11"),
        ("test", "2009-01"),
        ("Test", "2011-10"),
    ]
    for kind, month in files:
        for customer in [*range(1, 14), 20, 24, 25, 99]:
            for model, fold in rng.sample(
                [(model, fold) for model in "ab" for fold in range(3)], 4
            ):
                rows.append(
                    (
                        customer,
                        kind,
                        month,
                        model,
                        fold,
                        rng.choice([None, NAN, 0.0, 0.5, 0.5, 1.0, rng.random()]),
                    )
                )
    return rows + rows[::7] + [rows[10]] * 100


def product_clusters(rng: random.Random) -> list[tuple]:
    assignments = [(str(20000 + n), rng.randrange(1, 8)) for n in range(20)]
    assignments += [
        ("10001", 1),
        ("10001", 2),
        ("10003", 3),
        ("10003", None),
        ("POST", 4),
        ("post", 5),
        ("ADJUS", 6),
        ("M ", 13),
    ]
    return [(2 * i, *entry) for i, entry in enumerate(assignments)][::-1]


def face_photos(rng: random.Random) -> list[tuple]:
    folders = [
        "01_female_x_29",
        "1_male_x_30",
        "02_Female_x_59",
        "03_fe_x_060",
        "_m__200",
        "é_male_x_0",
        "01_male_y_45",
    ]
    paths = [
        f"train/images/{folder}/{name}"
        for folder in folders
        for name in ["mask1.jpg", "incorrect_mask", "normal_mask"]
    ]
    paths += [
        f"train/{folder}/mask.jpg"
        for folder in [
            "4_m_x_201",
            "4_m_x_-1",
            "4_m_x_٣",
            "4_m_x_3 ",
            "4_m_3",
            "4_m_x_3_y",
        ]
    ]
    paths += [
        "train/4_m_x_99999999999/mask.jpg",
        "train/4_m_x_3/MASK.jpg",
        "4_m_x_3/mask",
        "mask.jpg",
        "",
        "4_m_x_3/",
    ]
    paths += [
        "eval/images/a.jpg",
        "eval/other/a.jpg",
        'eval/b, "c" .jpg',
        "EVAL/d.jpg",
        "eval/5_m_x_3/mask.jpg",
        "eval/",
    ]
    paths += [f"eval/images/{n}.jpg" for n in range(8)] + paths[:4] * 2
    rows = []
    for photo_id, path in enumerate(paths):
        height, width = rng.choice([(12, 12), (13, 17), (16, 12), (16, 12), (11, 30)])
        pixels = rng.randbytes(3 * height * width)
        malformed = [
            (None, width, pixels),
            (height, width, None),
            (height, width, pixels[:-1]),
            (-height, -width, pixels),
        ]
        malformed += [(height, width, b""), (2**31 - 1, 2**31 - 1, pixels)]
        rows.append(
            (
                photo_id,
                path,
                *(
                    malformed[photo_id // 7 % 6]
                    if photo_id % 7 == 0
                    else (height, width, pixels)
                ),
            )
        )
    return rows


def _random_values(
    rng: random.Random, length: int, broken: float = 0.15, huge: float = 0.1
) -> list | None:
    """Return a vector with many ties, scaled up with probability ``huge`` and invalid with probability ``broken``."""
    scale = 3000 if rng.random() < huge else 1
    values = [scale * rng.randrange(-6, 7) / 4 for _ in range(length)]
    if rng.random() < broken:
        return rng.choice(
            [
                None,
                [],
                values[1:],
                [*values, 0.0],
                *[[invalid, *values[1:]] for invalid in (NAN, INF, -INF, None)],
            ]
        )
    return values


def photo_scores(rng: random.Random) -> list[tuple]:
    tasks = {
        "mask": 3,
        "gender": 2,
        "age": 10,
        "class": 18,
        "age_if_0": 3,
        "age_if_1": 3,
        "multilabel": 7,
        "other": 3,
    }
    rows = [
        (photo, task, model, _random_values(rng, n))
        for photo in range(60)
        for task, n in tasks.items()
        for model in (0, 5)
    ]
    return rng.sample(rows, 900) + rows[::9]


def photo_features(rng: random.Random) -> list[tuple]:
    shared_vector = _random_values(rng, 32, 0)
    overrides = {
        1: [0.0] * 32,
        40: [0.0] * 32,
        41: [2 * value for value in shared_vector],
        **dict.fromkeys(range(5, 13), shared_vector),
    }
    return [
        (
            photo,
            overrides.get(photo, _random_values(rng, 32, huge=0)),
            _random_values(rng, rng.choice([8, 24, 24])),
        )
        for photo in range(1, 58)
    ]


def _random_run_lengths(rng: random.Random, n_pixels: int) -> list[int]:
    boundaries = sorted(rng.randrange(n_pixels + 1) for _ in range(rng.randrange(6)))
    return [
        end - start for start, end in zip([0, *boundaries], [*boundaries, n_pixels])
    ]


IMAGE_SIZES = {
    "a.jpg": (3, 5),
    "b.jpg": (4, 4),
    "é,😀.jpg": (1, 1),
    "d.jpg": (5, 2),
    "e.jpg": (2, 3),
    "f.jpg": (3, 3),
}


def annotation_files(rng: random.Random) -> list[tuple]:
    def make_coco_json(names: list[str], **overrides) -> str:
        images = [
            dict(
                zip(
                    ["id", "file_name", "height", "width"],
                    [i, name, *IMAGE_SIZES[name]],
                )
            )
            for i, name in enumerate(names)
        ]
        annotations = []
        for annotation_id in range(14):
            image = rng.choice(images)
            counts = _random_run_lengths(
                rng, image["height"] * image["width"] - (annotation_id == 3)
            )
            segmentation = {4: None, 5: {"counts": []}}.get(
                annotation_id, {"size": [9, 9], "counts": counts}
            )
            image_id = 77 if annotation_id == 6 else image["id"]
            annotations.append(
                {
                    "id": annotation_id,
                    "image_id": image_id,
                    "category_id": rng.randrange(12),
                    "segmentation": segmentation,
                }
            )
        categories = [
            {"id": category_id, "name": f"Kategorie ä{category_id}"}
            for category_id in rng.sample(range(11), 9)
        ]
        content = {
            "info": {"images": 1},
            "images": images,
            "categories": categories,
            "annotations": annotations,
        }
        return json.dumps(
            content | overrides,
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )

    names = list(IMAGE_SIZES)
    docs = [
        make_coco_json(names[:5]),
        make_coco_json(names[1:4]),
        make_coco_json(names[4:], annotations=None),
        make_coco_json(names[:1]),
    ]
    docs += [
        make_coco_json(names)[:-1],
        make_coco_json(names)[:200],
        make_coco_json(names) + "}",
        f"[{make_coco_json(names)}]",
        None,
        "",
        "null",
    ]
    return [(10 * i, f"upload{i % 3}.json", doc) for i, doc in enumerate(docs)]


def segmenter_outputs(rng: random.Random) -> list[tuple]:
    def make_row(
        name: str, subset: str, fold: int, size: tuple[int, int], broken: float = 0.0
    ) -> tuple:
        presence = [rng.choice([0.0, 1.0, 0.5, 0.25, rng.random()]) for _ in range(12)]
        return (
            name,
            subset,
            fold,
            *size,
            presence,
            _random_values(rng, 60 * size[0] * size[1], broken, huge=0.2),
        )

    rows = [
        make_row(name, "val", fold, size)
        for name, size in IMAGE_SIZES.items()
        for fold in rng.sample(range(3), 2)
    ]
    rows += [
        make_row("a.jpg", "val", 4, (5, 3)),
        make_row("unknown.jpg", "val", 4, (2, 2)),
        make_row("b.jpg", "val", 4, (4, 4), 1),
    ]
    rows += [
        make_row(f"t{n}.jpg", "test", fold, (n, 6 - n), 0.2)
        for n in range(1, 6)
        for fold in range(5)
    ]
    rows += [
        make_row("mixed.jpg", "test", 0, (3, 4)),
        make_row("mixed.jpg", "test", 1, (4, 4)),
        make_row("t1.jpg", "test", 7, (-1, -5)),
    ]
    rows += [
        ("zero.jpg", "test", 0, 0, 3, [0.5] * 12, []),
        ("over.jpg", "test", 0, 1, 1, [1.5] * 12, [0.0] * 60),
    ]
    return rows + rows[::4]


def metric_history(rng: random.Random) -> list[tuple]:
    def sample_metric(upper_bound: int) -> float | None:
        return (
            rng.choice([None, NAN])
            if rng.random() < 0.1
            else rng.randrange(upper_bound) / 400
        )

    entries = [("long", 0, rng.randrange(120)) for _ in range(200)] + [
        (run, head, epoch) for run in "ab" for head in (0, 6) for epoch in range(5)
    ]
    return [
        (7 * i, run, head, epoch, sample_metric(10 + epoch // 4), sample_metric(30))
        for i, (run, head, epoch) in enumerate(entries)
    ]


def ui_events(rng: random.Random) -> list[tuple]:
    def sample_measurement() -> float | None:
        return rng.choice(
            [
                None,
                NAN,
                INF,
                -INF,
                -40.0,
                1e12,
                *[float(rng.randrange(900)) for _ in range(8)],
            ]
        )

    rows = [
        (
            session,
            channel,
            seq,
            rng.choice([0, 0, 1, 1, 2, 3, -1, None]),
            *[sample_measurement() for _ in range(5)],
            rng.choice([0, 65, 2256, 2257, None]),
        )
        for session in range(12)
        for channel in rng.sample(["mouse", "key_id", "key_pw", "touch"], 3)
        for seq in rng.sample(range(-3, 90), 60 if session == 0 else 5)
    ]
    return [*rows, *rows[::5], (50, "touch", 0, 0, 1.0, None, None, None, None, None)]


def session_scores(rng: random.Random) -> list[tuple]:
    rows = [
        (
            session,
            model,
            rng.choice([None, 2, session % 2 if session % 5 else None]),
            _random_values(rng, 2, broken=0.04, huge=0.02),
        )
        for session in range(3, 60)
        for model in range(7)
    ]
    return rng.sample(rows, 390) + rows[::6]


def embeddings(rng: random.Random) -> list[tuple]:
    shared_vector = _random_values(rng, 64, 0)
    return [
        (i, shared_vector if i % 2 else _random_values(rng, 64), 0) for i in range(90)
    ] + [(-1, [0.0] * 64, None)]
