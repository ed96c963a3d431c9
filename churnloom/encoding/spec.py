"""Feature spec that defines the names, order and kinds of a model's input columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from churnloom.sources.csv_files import read_csv, write_csv
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import create_local_dataframe

# "detail" columns are passed through without encoding. "interval" columns are continuous numeric
# values, and "list" columns are strings of tokens.
KINDS = ("detail", "count", "interval", "nominal", "list")

_STORED_SCHEMA = "name string, type string"


@dataclass(frozen=True)
class FeatureSpec:
    """An ordered collection of (column name, kind) pairs."""

    features: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        for name, kind in self.features:
            if kind not in KINDS:
                raise ValueError(
                    f"{name} has kind {kind!r}, which is not one of {KINDS}"
                )
            if not name.isidentifier():
                raise ValueError(f"{name!r} is not a plain column name")
        if len(set(self.names())) < len(self.features):
            raise ValueError("A column is declared more than once")

    @classmethod
    def of(cls, **names_by_kind: Iterable[str]) -> FeatureSpec:
        """Create a spec from columns grouped by kind, e.g. `FeatureSpec.of(interval=["age"])`."""
        return cls(
            tuple(
                (name, kind) for kind, names in names_by_kind.items() for name in names
            )
        )

    def __add__(self, other: FeatureSpec) -> FeatureSpec:
        return FeatureSpec(self.features + other.features)

    def names(self, *kinds: str) -> list[str]:
        """Return column names grouped by the given kinds, or all names in order if none are given."""
        if not kinds:
            return [name for name, _ in self.features]
        return [
            name
            for requested_kind in kinds
            for name, kind in self.features
            if kind == requested_kind
        ]

    def kind_of(self, name: str) -> str:
        """Return the kind of a declared column."""
        return dict(self.features)[name]

    @property
    def numeric(self) -> list[str]:
        """The interval and count columns, encoded as one slot each."""
        return self.names("interval", "count")

    @property
    def nominal(self) -> list[str]:
        """The single-valued categorical columns."""
        return self.names("nominal")

    @property
    def textual(self) -> list[str]:
        """The nominal and list columns, encoded as one slot per category or token seen in training."""
        return self.names("nominal", "list")

    @property
    def inputs(self) -> list[str]:
        """The model's input columns, in slot order."""
        return self.numeric + self.textual

    def require(self, df: DataFrame) -> None:
        """Raise ValueError if `df` is missing any declared column."""
        available_cols = set(df.columns)
        if missing_cols := [
            name for name in self.names() if name not in available_cols
        ]:
            raise ValueError(
                f"The rows lack declared columns: {', '.join(missing_cols)}"
            )

    def save(self, folder: Folder) -> None:
        """Save the spec as a single CSV file of names and types, preserving column order."""
        write_csv(
            create_local_dataframe(
                folder.spark, self.features, _STORED_SCHEMA
            ).coalesce(1),
            folder,
        )

    @classmethod
    def load(cls, folder: Folder) -> FeatureSpec:
        """Load a saved spec. Columns without a type default to `detail`."""
        rows = read_csv(folder, _STORED_SCHEMA).collect()
        return cls(tuple((row.name, row.type or "detail") for row in rows))


# Feature table columns used by the churn models.
MEMBER_SPEC = FeatureSpec.of(
    detail=["member_id"],
    count=["contact_count", "paid_count", "denied_count", "cc_disease_cnt"],
    interval=[
        "age",
        "rpl_theme1",
        "rpl_theme2",
        "rpl_theme3",
        "rpl_theme4",
        "rpl_themes",
        "denied_amt",
        "allowed_amt",
        "member_amt",
        "distance_in_km",
    ],
    nominal=[
        "gender_code",
        "member_physical_zip_code",
        "county_name",
        "provider_organization_name",
        "practitioner_full_name",
        "practitioner_primary_region",
        "practitioner_provider_type_code",
        "product_type_code",
        "product_name",
        "member_esrd_flag",
        "part_c_flag",
        "part_d_flag",
        "cchg_cat_rollup_code",
        "cchg_cat",
        "cancer_severity_code",
        "copd_severity_code",
        "diabetes_severity_code",
        "hypertension_severity_code",
        "high_opioid_usage_flag",
        "polypharmacy_status_flag",
        "frequent_er_flag",
        "frequent_imaging_flag",
        "frequent_inpatient_admission_flag",
        "comorbidity_flag",
    ],
)

# Archived feature rows also include each member's support contact topics.
TOPICS_SPEC = FeatureSpec.of(list=["contact_topics"])
