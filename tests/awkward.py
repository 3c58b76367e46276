"""Small tables covering the edge cases the jobs must handle. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import timedelta
from math import inf, nan

from axlewatch.profiles import CARS, ENGINE, INPUT_FIELDS, VEHICLE
from tests.support import utc

_random = random.Random(7)
TEST_BENCH_VIN = "TESTBENCH00000001"
_VINS = [
    TEST_BENCH_VIN,
    TEST_BENCH_VIN,
    "ELEVENCHARS",
    "TEN_CHARS_",
    "NOMAKE00000000001",
    "NEVERDECODED00001",
    "élan00000001",
    None,
]
_VALUES_BY_TYPE = {
    "int": [None, 0, 0, 1, 2, 3, 6, 10, 11, -4, 150_000],
    "double": [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        0.15,
        0.25,
        2.0,
        4.0,
        4.5,
        14.0,
        30.05,
        -7.5,
        100_000.0,
        150_000.0,
        150_001.9,
    ],
    "string": [
        None,
        "",
        "0",
        "nan",
        "Good",
        "New",
        "Worn Out",
        "worn out",
        " Weak\xa0",
        "Weak",
        "Strong",
        "É",
        "\U0001f697",
    ],
    "date": [None, "2025-01-31", "2025-02-30", ""],
}


def _make_random_row(column_types):
    return {
        name: _random.choice(_VALUES_BY_TYPE[dtype])
        for name, dtype in column_types.items()
    }


def _assign_shuffled_ids(id_column, rows):
    """Assign each row a unique random ID, which may be negative."""
    ids = _random.sample(range(-5, 3 * len(rows)), len(rows))
    return [{**row, id_column: row_id} for row_id, row in zip(ids, rows)]


def _make_records(profile, targets, **constants):
    rows = [
        {
            **_make_random_row(profile.columns),
            profile.target: _random.choice(targets),
            **constants,
        }
        for _ in range(40)
    ]
    zeros = {name: 0 for name in profile.measurements if name not in constants}
    return _assign_shuffled_ids(
        "record_id",
        [
            *rows,
            *rows[:4],
            *[rows[0]] * 20,
            constants,
            constants,
            {**zeros, **constants},
        ],
    )


def _log():
    timestamps = [
        utc(2026, 1, 24),
        utc(2026, 1, 24) - timedelta(microseconds=1),
        utc(2026, 1, 1),
        utc(2026, 2, 1, 3),
    ]
    timestamps += [
        utc(2026, 1, 30, 12),
        utc(2025, 12, 31, 23, 59, 59),
        utc(1969, 12, 31, 12),
    ]
    rows = [
        {
            "ts": _random.choice(timestamps),
            "profile_name": _random.choice(
                ["vehicle"] * 4
                + ["cars", "engine"] * 3
                + ["Engine", "cars ", "", "a/b=%"]
            ),
            "vin": _random.choice(_VINS),
            "inputs": (
                _make_random_row(INPUT_FIELDS) if _random.random() < 0.95 else None
            ),
            "score": _random.choice([None, nan, 0.49, 0.5, 2.0]),
            "label": _random.choice([None, 0, 1, 1, 2]),
            "status": _random.choice(
                [None, "Normal", "ANOMALY Detected", "Engine Issue Detected"]
            ),
        }
        for _ in range(400)
    ]
    return _assign_shuffled_ids("log_id", rows + rows[:10])


def _requests():
    car_fields = '"engine_temperature": 90, "brake_pad_thickness": " 8.5e0 ", "tire_pressure": 32.0, "maintenance_type": ""'
    vehicle_payload = {
        name: "Good" if dtype == "string" else 3
        for name, dtype in VEHICLE.request_fields.items()
    }
    bodies = [
        ("cars", body)
        for body in (
            None,
            "",
            "[]",
            "null",
            "3",
            "{}",
            "{" + car_fields,
            "{" + car_fields + "} x",
            "{\n" + car_fields + "\n}",
        )
    ]
    bodies += [
        ("cars", "{" + car_fields + ", " + extra_field + "}")
        for extra_field in (
            '"tire_pressure": null',
            '"tire_pressure": "31"',
            '"maintenance_type": 4',
            '"tire_pressure": true',
            '"tire_pressure": [1]',
            '"tire_pressure": "NaN"',
            '"tire_pressure": "1e999"',
            '"Tire_Pressure": "x"',
            '"note": {"tire_pressure": "x", "a": 1, "a": 2}',
            '"engine_rpm": 900',
            r'"maintenance_type": "~\"é\\"',
        )
    ]
    bodies += [
        ("vehicle", json.dumps({**vehicle_payload, "vehicle_age": age}))
        for age in (3.0, 2.5, "7", 2**31, -(2**31), "1e2", "0x1")
    ]
    bodies += [
        (name, json.dumps(dict.fromkeys(ENGINE.request_fields, 2.5)))
        for name in ("engine", "Engine", "", "engine ")
    ]
    rows = _assign_shuffled_ids(
        "request_id",
        [
            {
                "received_at": utc(2026, 1, 5),
                "profile_name": name,
                "vin": _random.choice(_VINS),
                "body": body,
            }
            for name, body in bodies
        ],
    )
    return rows + rows[5:12] + rows[-2:] * 3


def _make_forms():
    valid_form = {
        "submitted_at": utc(2026, 1, 5),
        "vin": TEST_BENCH_VIN,
        "model_year": "2019",
        "make": "Orvanta",
        "model_name": "Lark",
        "engine_size": "1600",
        "vehicle_model": " Van",
        "fuel_type": "Diesel",
        "transmission_type": "Manual",
        "reported_issues": "2",
        "odometer_reading": "84000",
        "accident_history": None,
        "fuel_efficiency": "　14.5",
        "tire_condition": "Good",
        "brake_condition": "worn out ",
        "battery_status": "Weak",
    }
    overrides = [
        {name: value} for name in list(valid_form)[1:] for value in (None, " \xa0\t")
    ]
    overrides += [{"vin": vin and f" {vin.lower()}\n"} for vin in _VINS]
    overrides += [
        {name: value}
        for name in ("model_year", "reported_issues", "odometer_reading")
        for value in ("0", "2.5", "2.03e3", "10000", "-1", "84,000")
    ]
    return _assign_shuffled_ids(
        "form_id",
        [
            {**valid_form, **override, "entry_mode": mode}
            for override in overrides
            for mode in ("vin", "manual", "VIN")
        ],
    )


def _make_vin_decodes():
    numeric_strings = [
        None,
        "",
        "0",
        "-1",
        " 1598 ",
        ".65",
        "2.4e3",
        "1,998",
        "2.0L",
        "NaN",
        "1e999",
        "1.0005",
        "2\xa0",
        "5.",
        "1d",
    ]
    values_by_column = {
        "vin": [*_VINS[:4], None, TEST_BENCH_VIN.lower()],
        "model_year": [*numeric_strings, "2019", "2031", "0000", "2019.0"],
        "make": [None, "", " ", "Orvanta", " orvanta", "Élvarro"],
        "model_name": [None, "", "Lark", "lark", "Ärger"],
        "body_class": [
            None,
            "Caravan",
            "Sport Utility Vehicle (SUV)",
            "Motorcycle - Sport",
            "Trailer",
            "Bus",
            "Sedan",
            "sport",
        ],
        "vehicle_type": [None, "TRUCK", "PASSENGER CAR", "utility"],
        "fuel_type_primary": [
            None,
            "Hybrid Electric",
            "Electric\nhybrid gas",
            "BEV",
            "Compressed Natural Gas",
            "Biodiesel",
        ],
        "displacement_cc": numeric_strings,
        "displacement_l": numeric_strings,
        "transmission_style": [None, "Automated Manual", "CVT", "Direct Drive"],
        "engine_cylinders": numeric_strings,
    }
    rows = _assign_shuffled_ids(
        "decode_id",
        [
            {name: _random.choice(values) for name, values in values_by_column.items()}
            for _ in range(120)
        ],
    )
    success_then_failure = [
        {"decode_id": 1000, "vin": _VINS[4], "make": "Kelbrook"},
        {"decode_id": 1001, "vin": _VINS[4], "make": ""},
    ]
    return rows + success_then_failure


def _make_predictions():
    def score_sampler(num_classes):
        return lambda: [
            _random.choice([0.0, -0.0, 0.2, 0.5, 7.0]) for _ in range(num_classes)
        ]

    def inject_invalid(invalid_scores, sampler):
        return lambda: invalid_scores if _random.random() < 0.1 else sampler()

    runs = [
        ([0, 1], score_sampler(2)),
        ([1], score_sampler(2)),
        ([0, 2], score_sampler(3)),
        ([0, 1], score_sampler(1)),
        ([0, 1, 2], score_sampler(3)),
        ([0, 1, 3], score_sampler(3)),
        ([0, 1, 2], score_sampler(4)),
        ([0, 1, 2], score_sampler(2)),
        ([-1, 0, 1], score_sampler(3)),
        ([0, 1], inject_invalid(None, score_sampler(2))),
        ([0, 1], inject_invalid([], score_sampler(2))),
        ([0, 1], inject_invalid([nan, 0.3], score_sampler(2))),
        ([0, 1, 2], inject_invalid([0.1, 0.2, inf], score_sampler(3))),
        ([0, 1, 2], inject_invalid([0.1, 0.2, 0.3, None], score_sampler(3))),
    ]
    return [
        {
            "run_id": run_id,
            "model_name": model,
            "trial_no": trial,
            "fold": fold,
            "true_label": _random.choice(labels),
            "predicted_label": _random.choice([0, *labels]),
            "class_scores": sample_scores(),
        }
        for run_id, (labels, sample_scores) in enumerate(runs)
        for model in _random.sample(
            ["logistic", "forest", "svm", "boosting", "tuned", "deployed", "Tuned"], 5
        )
        for trial, fold in [(None, None)] * 9
        + [(None, 1), (0, None), (1, 0), *[(0, 0), (0, 1), (0, 2)] * 2]
    ]


def _make_documents():
    def make_metrics():
        return {
            name: _random.choice([None, nan, 0.0, -0.1, 0.6, 0.7, 0.8])
            for name in ("f1", "precision_score", "accuracy")
        }

    def make_model():
        family = _random.choice([None, "", "linear", "kernel-svm-hpo", "other"])
        return {
            **make_metrics(),
            "model_family": family,
            "winner": _random.choice([None, False, True]),
        }

    rows = [
        {
            "doc_kind": _random.choice(["manifest", "baselines"] * 4 + ["Manifest"]),
            "store_name": _random.choice(stores),
            "profile_name": profile,
            "created_at": utc(2026, 1, _random.randint(1, 6)),
            "model_version": _random.choice([None, "v1"]),
            "promoted": _random.choice([None, True, False]),
            "metrics": _random.choice([None, make_metrics(), make_metrics()]),
            "models": _random.choice(
                [
                    None,
                    [],
                    [None, make_model()],
                    [make_model(), make_model(), make_model()],
                    [make_model(), make_model()],
                ]
            ),
        }
        for profile, count, stores in [
            ("engine", 60, ["database", "database", "disk"]),
            ("", 6, ["bucket", "disk"]),
            ("elsewhere", 2, ["tape"]),
            *[(f"depot{i}", 4, ["database", "bucket"]) for i in range(8)],
        ]
        for _ in range(count)
    ]
    return _assign_shuffled_ids("doc_id", rows + rows[:5])


def _make_files():
    car_header = ",".join(CARS.columns)
    vehicle_header = ",".join(VEHICLE.columns)
    baselines_json = json.dumps(
        {
            "models": [
                {"winner": False},
                {
                    "model_family": "linear",
                    "hyperparams": {"c": "1"},
                    "f1": 0.5,
                    "winner": True,
                },
            ]
        }
    )
    contents_by_path = {
        "data/a/car_records.csv": (
            f'\r\n{car_header}\r\n90,NA,"1,250","a ""b""",1\r\n\r\n1,2\r\n1,2,3,4,5,6\r\nna, 8 ,1e999,,2.5'
        ),
        "data/a/car_records.jsonl": '{"_id": 1, "ignored": true}',
        "data/b/car_records.csv": "",
        "data/b/car_records.jsonl": (
            '{"_id": "x", "a": 1, "A": "1", "a": null}\r\n[1]\n{"a": 2.5, "b": [1], "": 0}\n\n{"cut\n{}\n{"a": 3} x'
        ),
        "data/c/car_records.csv": "",
        "data/d/car_records.csv": "\n\n",
        "data/e/car_records.csv": car_header,
        "data/f/car_records.csv": (
            'Anomaly Indication,maintenance-type,MAINTENANCE TYPE,"tire_pressure",tire_pressure\n1,2,3,4,x'
        ),
        "data/g/engine_records.csv": 'coolant_temp,"x, y",engine_rpm\n,,\n"1",2,"cut, off',
        "data/g/vehicle_records.csv": (
            f"{vehicle_header}\n Car,1e3,null,3.0,2.5,N/A,#N/A N/A,2147483648,-7,2025-02-30,2024-02-29\n{',' * 20}"
        ),
        "data/h/vehicle_records.csv": (
            'NEED_MAINTENANCE,mileage,mileage,last_service_date,fuel_type\n1,5,6,2025-1-1,""\n1,+5.,6,na,"NA"'
        ),
        "data/h/tyres.v2.csv": "a\n1\n1,2",
        "data/h/engine_records.CSV": "a\n1",
        "data/h/deeper/engine_records.csv": "a\n1",
        "data/h/notes.jsonl": '{"only_null": null, "text": "7"}',
        "runs/engine/12_31_2025_23_59_59/model.txt": "é",
        "runs/engine/12_31_2025_23_59_59/baselines.json": baselines_json,
        "runs/engine/01_01_2026_00_00_00/baselines.json": baselines_json[:-1],
        "runs/engine/01_02_2026_00_00_00/baselines.json": '{"models": []}',
        "runs/engine/01_09_2026_00_00_00/transform/notes.txt": "",
        "runs/engine/stray.txt": "",
        **{f"runs/engine/01_0{day}_2026_00_00_00/model.txt": "" for day in range(1, 7)},
        **{f"runs/depot{i}/03_08_2026_02_30_00/model.txt": "m" for i in range(10)},
        **{
            f"runs/cars/{name}/model.txt": "m"
            for name in (
                "02_30_2026_00_00_00",
                "01_01_2026_00_00_60",
                "1_1_2026_0_0_0",
                "latest",
            )
        },
        **{
            f"logs/{name}": name
            for name in ("a.log", "b.log", "deep/c.log", "é.log", "Z.log")
        },
        "Logs/other.log": "",
    }
    return [
        {
            "file_path": path,
            "modified_at": utc(2026, 1, _random.randint(1, 2)),
            "file_text": text,
        }
        for path, text in contents_by_path.items()
    ]


def _bands():
    sensor_ranges = [
        ("engine_temperature", "cars", 2, 2.0, 4.0),
        ("tire_pressure", "cars", 2, 0.0, 0.0),
        ("brake_pad_thickness", "cars", 1, 0.0, 2e5),
        ("engine_rpm", "engine", 1, 4.0, 30.0),
        ("vehicle_age", "vehicle", 1, 0.0, 10.0),
        ("coolant_temp", "Engine", 1, -1.0, 1.0),
        ("maintenance_type", "cars", 0, 0.0, 1.0),
        ("no_such_input", "cars", 0, 0.0, 1.0),
    ]
    return [
        (
            key,
            profile,
            position,
            f"É {key.upper()}",
            "°C",
            low,
            high,
            "Too LOW",
            "100% too high",
            "fine",
        )
        for key, profile, position, low, high in sensor_ranges
    ]


EDGE_CASE_TABLES = {
    "vehicle_records": _make_records(VEHICLE, [0, 0, 1, None, 2], accident_history=1),
    "car_records": _make_records(CARS, ["Repair", "repair", "Good", None]),
    "engine_records": _make_records(ENGINE, [0, 0, 1, None], coolant_temp=None),
    "prediction_log": _log(),
    "score_requests": _requests(),
    "intake_forms": _make_forms(),
    "vin_decodes": _make_vin_decodes(),
    "eval_predictions": _make_predictions(),
    "registry_docs": _make_documents(),
    "stored_files": _make_files(),
    "repair_costs": [
        (1, None, "Wash", 0.0, 0.0, 0.1, 0.2, None),
        (2, "tire_mild", "Rotate", 10.0, None, 0.5, 1.0, ""),
        (3, "brake_worn", "Old price", 1.0, 2.0, 3.0, 4.0, None),
        (4, "multiple_flags", "Inspect", 100.0, 200.0, 1.1, 2.2, "All of it"),
        (5, "battery_weak_severe", None, 5.0, 6.0, 7.0, 8.0, None),
        (6, "high_mileage_trans", "Fluid", 5.0, 6.0, 7.0, 8.0, None),
        (7, "high_mileage_routine", "Oil", 5.0, 6.0, 7.0, 8.0, None),
        (9, "brake_worn", "New price", 11.0, 12.0, None, 14.0, "Winter"),
    ],
    "sensor_ranges": _bands(),
}
