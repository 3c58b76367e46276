"""Profiles: the declarative configuration for each modelling task."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

RECORD_ID = "record_id"
SEED = 42

# Condition grades from worst to best.
GRADES = {
    "maintenance_history": ("Poor", "Average", "Good"),
    "tire_condition": ("Worn Out", "Good", "New"),
    "brake_condition": ("Worn Out", "Good", "New"),
    "battery_status": ("Weak", "Good", "Strong"),
}


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive ranges for the random forest hyperparameters, and whether the search also includes SVMs."""

    trees: Sequence[int]
    max_depth: Sequence[int]
    min_leaf: Sequence[int]
    with_svm: bool = False


@dataclass(frozen=True)
class Profile:
    """Configuration for a record collection, the model trained on it and its prediction requests.

    ``columns`` and ``request_fields`` map names to ``int``, ``double``, ``string`` or ``date``.
    ``target`` must match one of ``columns``, ignoring case and punctuation.
    ``target_headers`` are the accepted aliases for the target in delivered files, in priority order. If
    ``renames_target`` is set, the matching column is renamed to the declared target before validation.
    ``other_labels`` are optional label columns that must never be used as features.
    ``statuses`` are the response messages for label 0 and label 1.
    ``screen_features_on`` specifies which rows feature selection uses to drop uninformative features.
    """

    name: str
    collection: str
    columns: Mapping[str, str]
    target: str
    target_headers: Sequence[str]
    request_fields: Mapping[str, str]
    statuses: Sequence[str]
    search_space: SearchSpace
    numeric: Sequence[str]
    ordinal: Mapping[str, Sequence[str]] = field(default_factory=dict)
    nominal: Sequence[str] = ()
    other_labels: Sequence[str] = ()
    screen_features_on: Literal["all", "train"] | None = None
    cap_outliers: bool = False
    oversample: bool = False
    renames_target: bool = False

    def __post_init__(self) -> None:
        if self.target not in self.columns:
            column_lookup = {_normalize_name(name): name for name in self.columns}
            if _normalize_name(self.target) not in column_lookup:
                raise ValueError(
                    f"the target {self.target!r} of profile {self.name} is none of its columns"
                )
            object.__setattr__(
                self, "target", column_lookup[_normalize_name(self.target)]
            )

    @property
    def categorical(self) -> list[str]:
        return [*self.ordinal, *self.nominal]

    @property
    def features(self) -> list[str]:
        """Feature columns in encoding order."""
        return [*self.categorical, *self.numeric]

    @property
    def required_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.other_labels]

    @property
    def has_named_classes(self) -> bool:
        """Whether the target holds class names rather than a 0/1 flag."""
        return not is_numeric_type(self.columns[self.target])

    @property
    def measurements(self) -> list[str]:
        """All numeric non-label columns, including those not used as features."""
        label_cols = {self.target, *self.other_labels}
        return [
            name
            for name, dtype in self.columns.items()
            if is_numeric_type(dtype) and name not in label_cols
        ]

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, dtype in self.columns.items() if not is_numeric_type(dtype)
        ]


def _normalize_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name.lower())


def is_numeric_type(dtype: str) -> bool:
    return dtype in ("int", "double")


VEHICLE = Profile(
    name="vehicle",
    collection="vehicle_records",
    columns={
        "vehicle_model": "string",
        "mileage": "int",
        "maintenance_history": "string",
        "reported_issues": "int",
        "vehicle_age": "int",
        "fuel_type": "string",
        "transmission_type": "string",
        "engine_size": "int",
        "odometer_reading": "int",
        "last_service_date": "date",
        "warranty_expiry_date": "date",
        "owner_type": "string",
        "insurance_premium": "int",
        "service_history": "int",
        "accident_history": "int",
        "fuel_efficiency": "double",
        "tire_condition": "string",
        "brake_condition": "string",
        "battery_status": "string",
        "need_maintenance": "int",
    },
    target="need_maintenance",
    target_headers=("NEED_MAINTENANCE",),
    request_fields={
        "reported_issues": "int",
        "vehicle_age": "int",
        "engine_size": "double",
        "odometer_reading": "double",
        "accident_history": "int",
        "fuel_efficiency": "double",
        "tire_condition": "string",
        "brake_condition": "string",
        "battery_status": "string",
        "vehicle_model": "string",
        "fuel_type": "string",
        "transmission_type": "string",
    },
    statuses=("No Maintenance Needed", "Maintenance Required"),
    search_space=SearchSpace(trees=(100, 600), max_depth=(4, 30), min_leaf=(1, 10)),
    numeric=(
        "reported_issues",
        "vehicle_age",
        "engine_size",
        "odometer_reading",
        "accident_history",
        "fuel_efficiency",
    ),
    ordinal={
        name: GRADES[name]
        for name in ("tire_condition", "brake_condition", "battery_status")
    },
    nominal=("vehicle_model", "fuel_type", "transmission_type"),
    screen_features_on="all",
    cap_outliers=True,
    oversample=True,
    renames_target=True,
)

_CAR_SENSORS = ("engine_temperature", "brake_pad_thickness", "tire_pressure")

CARS = Profile(
    name="cars",
    collection="car_records",
    columns={
        **dict.fromkeys(_CAR_SENSORS, "double"),
        "maintenance_type": "string",
        "anomaly_indication": "int",
    },
    target="maintenance_type",
    target_headers=("Maintenance Type", "Anomaly Indication"),
    request_fields={
        **dict.fromkeys(_CAR_SENSORS, "double"),
        "maintenance_type": "string",
    },
    statuses=("Normal", "Anomaly Detected"),
    search_space=SearchSpace(
        trees=(100, 500), max_depth=(3, 20), min_leaf=(1, 8), with_svm=True
    ),
    numeric=_CAR_SENSORS,
    other_labels=("anomaly_indication",),
)

_ENGINE_SENSORS = (
    "engine_rpm",
    "lub_oil_pressure",
    "fuel_pressure",
    "coolant_pressure",
    "lub_oil_temp",
    "coolant_temp",
)

ENGINE = Profile(
    name="engine",
    collection="engine_records",
    columns={
        **dict.fromkeys(_ENGINE_SENSORS, "double"),
        "engine_rpm": "int",
        "engine_condition": "int",
    },
    target="engine_condition",
    target_headers=("Engine Condition",),
    request_fields=dict.fromkeys(_ENGINE_SENSORS, "double"),
    statuses=("Engine Healthy", "Engine Issue Detected"),
    search_space=SearchSpace(trees=(100, 600), max_depth=(3, 25), min_leaf=(1, 10)),
    numeric=_ENGINE_SENSORS,
    oversample=True,
)

PROFILES = (VEHICLE, CARS, ENGINE)
PROFILE_NAMES = tuple(profile.name for profile in PROFILES)
COLLECTIONS = tuple(profile.collection for profile in PROFILES)

# Schema of the prediction log's ``inputs`` struct: the union of all profiles' request fields.
INPUT_FIELDS = {
    name: dtype
    for profile in PROFILES
    for name, dtype in profile.request_fields.items()
}


def select_profiles(
    names: Iterable[str] = (), profiles: Sequence[Profile] = PROFILES
) -> list[Profile]:
    """Return the named profiles, or all profiles if ``names`` is empty. Raise ``ValueError`` for unknown names."""
    by_name = {profile.name: profile for profile in profiles}
    requested_names = list(dict.fromkeys(names)) or list(by_name)
    if unknown_names := sorted(set(requested_names) - set(by_name)):
        raise ValueError(
            f"no such profile: {', '.join(unknown_names)} (configured: {', '.join(by_name)})"
        )
    return [by_name[name] for name in requested_names]


def profiles_from_json(text: str) -> list[Profile]:
    """Parse a JSON list of profiles. An entry with a built-in profile's name only needs the fields it overrides."""
    defaults = {profile.name: vars(profile) for profile in PROFILES}
    profiles = []
    for entry in json.loads(text):
        if "search_space" in entry:
            entry["search_space"] = SearchSpace(**entry["search_space"])
        profiles.append(Profile(**{**defaults.get(entry["name"], {}), **entry}))
    return profiles
