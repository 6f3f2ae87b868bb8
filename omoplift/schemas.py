"""Source and target schemas, and the constants the loads share.

Source schemas are the column types each hospital extract is read with. Target schemas follow the OMOP Common
Data Model tables this library writes; column order is the table order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    """Build a nullable StructType from 'name type, name type, ...'."""
    types = {
        "string": StringType(),
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "date": DateType(),
        "timestamp_ntz": TimestampNTZType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# ---------------------------------------------------------------- sources

SOURCE_SCHEMAS: dict[str, StructType] = {
    "rss": _schema("idpat string, sej string, rssdentree date, rssdsortie date, ddn date"),
    "rum": _schema(
        "idpat string, sej string, rumdentree date, rumdsortie date, rumsexe int, um string, "
        "rummodeentree string, rummodesortie string, ummodehospitalisation string"
    ),
    "diag": _schema("idpat string, sej string, rsstypediagnostic string, diag string"),
    "dict_mode_ent": _schema("code string, libelle string"),
    "dict_mode_sor": _schema("code string, libelle string"),
    "lab_demands": _schema("id bigint, idpat string, sej string"),
    "lab_results": _schema(
        "demand_id bigint, concept_id bigint, unit_id bigint, date_result timestamp_ntz, value double, verbatim string"
    ),
    "dict_lab_units": _schema("id bigint, unit_name string"),
    "dict_lab_concepts": _schema("id bigint, concept_name string, norm_lower double, norm_upper double"),
    "vocab_concept": _schema(
        "concept_id bigint, concept_name string, domain_id string, vocabulary_id string, concept_class_id string, "
        "standard_concept string, concept_code string, valid_start_date date, valid_end_date date, "
        "invalid_reason string"
    ),
    "vocab_concept_relationship": _schema(
        "concept_id_1 bigint, concept_id_2 bigint, relationship_id string, valid_start_date date, "
        "valid_end_date date, invalid_reason string"
    ),
    "mapping_sheet": _schema(
        "source_concept string, vocabulary_id string, target_concept_id string, target_vocabulary_id string"
    ),
}

# Stays that must never be loaded: (idpat, sej) pairs.
EXCLUDED_STAYS_SCHEMA = _schema("idpat string, sej string")
# The single stay excluded by default.
DEFAULT_EXCLUDED_STAYS = [("IDPAT344036", "SEJ0165083")]

# ---------------------------------------------------------------- targets

CONCEPT = _schema(
    "concept_id bigint, concept_name string, domain_id string, vocabulary_id string, concept_class_id string, "
    "standard_concept string, concept_code string, valid_start_date date, valid_end_date date, invalid_reason string"
)
VOCABULARY = _schema(
    "vocabulary_id string, vocabulary_name string, vocabulary_reference string, vocabulary_version string, "
    "vocabulary_concept_id bigint"
)
CONCEPT_RELATIONSHIP = _schema(
    "concept_id_1 bigint, concept_id_2 bigint, relationship_id string, valid_start_date date, valid_end_date date, "
    "invalid_reason string"
)
SOURCE_TO_CONCEPT_MAP = _schema(
    "source_code string, source_concept_id bigint, source_vocabulary_id string, source_code_description string, "
    "target_concept_id bigint, target_vocabulary_id string, valid_start_date date, valid_end_date date, "
    "invalid_reason string"
)
PERSON = _schema(
    "person_id bigint, gender_concept_id bigint, year_of_birth int, month_of_birth int, day_of_birth int, "
    "birth_datetime timestamp_ntz, race_concept_id bigint, ethnicity_concept_id bigint, location_id bigint, "
    "provider_id bigint, care_site_id bigint, person_source_value string, gender_source_value string, "
    "gender_source_concept_id bigint, race_source_value string, race_source_concept_id bigint, "
    "ethnicity_source_value string, ethnicity_source_concept_id bigint"
)
VISIT_OCCURRENCE = _schema(
    "visit_occurrence_id bigint, person_id bigint, visit_concept_id bigint, visit_start_date date, "
    "visit_start_datetime timestamp_ntz, visit_end_date date, visit_end_datetime timestamp_ntz, "
    "visit_type_concept_id bigint, provider_id bigint, care_site_id bigint, visit_source_value string, "
    "visit_source_concept_id bigint, admitted_from_concept_id bigint, admitted_from_source_value string, "
    "discharged_to_concept_id bigint, discharged_to_source_value string, preceding_visit_occurrence_id bigint"
)
CONDITION_OCCURRENCE = _schema(
    "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, condition_start_date date, "
    "condition_end_date date, condition_type_concept_id bigint, condition_status_concept_id bigint, "
    "provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, condition_source_value string, "
    "condition_source_concept_id bigint, condition_status_source_value string"
)
PROCEDURE_OCCURRENCE = _schema(
    "procedure_occurrence_id bigint, person_id bigint, procedure_concept_id bigint, procedure_date date, "
    "procedure_type_concept_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, "
    "procedure_source_value string, procedure_source_concept_id bigint"
)
MEASUREMENT = _schema(
    "measurement_id bigint, person_id bigint, measurement_concept_id bigint, measurement_date date, "
    "measurement_type_concept_id bigint, value_as_number double, unit_concept_id bigint, range_low double, "
    "range_high double, visit_occurrence_id bigint, measurement_source_value string, "
    "measurement_source_concept_id bigint, unit_source_value string, unit_source_concept_id bigint, "
    "value_source_value string"
)

TARGET_SCHEMAS: dict[str, StructType] = {
    "vocabulary": VOCABULARY,
    "concept": CONCEPT,
    "source_to_concept_map": SOURCE_TO_CONCEPT_MAP,
    "concept_relationship": CONCEPT_RELATIONSHIP,
    "person": PERSON,
    "visit_occurrence": VISIT_OCCURRENCE,
    "condition_occurrence": CONDITION_OCCURRENCE,
    "procedure_occurrence": PROCEDURE_OCCURRENCE,
    "measurement": MEASUREMENT,
}

# Table order used by the load reports.
TARGET_TABLES = list(TARGET_SCHEMAS)

# Tables built from a loaded target, kept in a store of their own.
DERIVED_SCHEMAS: dict[str, StructType] = {
    "observation_period": _schema(
        "observation_period_id bigint, person_id bigint, observation_period_start_date date, "
        "observation_period_end_date date, period_type_concept_id bigint"
    ),
    "condition_era": _schema(
        "condition_era_id bigint, person_id bigint, condition_concept_id bigint, condition_era_start_date date, "
        "condition_era_end_date date, condition_occurrence_count bigint"
    ),
    "concept_ancestor": _schema(
        "ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int"
    ),
    "visit_detail": _schema(
        "visit_detail_id bigint, person_id bigint, visit_detail_concept_id bigint, visit_detail_start_date date, "
        "visit_detail_start_datetime timestamp_ntz, visit_detail_end_date date, "
        "visit_detail_end_datetime timestamp_ntz, visit_detail_type_concept_id bigint, provider_id bigint, "
        "care_site_id bigint, visit_detail_source_value string, visit_detail_source_concept_id bigint, "
        "admitted_from_concept_id bigint, admitted_from_source_value string, discharged_to_source_value string, "
        "discharged_to_concept_id bigint, preceding_visit_detail_id bigint, parent_visit_detail_id bigint, "
        "visit_occurrence_id bigint"
    ),
    "person_history": _schema(
        "person_id bigint, person_source_value string, gender_concept_id bigint, gender_source_value string, "
        "birth_datetime timestamp_ntz, valid_start_date date, valid_end_date date"
    ),
}

# Lab values seen by the alert stream and its log of alerts: `change` is 1 for one raised, -1 for one withdrawn.
ALERT_SCHEMAS: dict[str, StructType] = {
    "lab_values": _schema("idpat string, concept_id bigint, unit_id bigint, date_result timestamp_ntz, value double"),
    "lab_alert_changes": _schema(
        "idpat string, concept_id bigint, unit_id bigint, date_result timestamp_ntz, value double, alert string, "
        "reference_value double, change int"
    ),
}

# Tables of the research export, with new ids and moved dates.
EXPORT_SCHEMAS: dict[str, StructType] = {
    "subjects": _schema("subject_id bigint, gender_concept_id bigint, year_of_birth int"),
    "visits": _schema(
        "subject_id bigint, visit_id bigint, gender_concept_id bigint, year_of_birth int, start_date date, end_date date"
    ),
    "conditions": _schema(
        "subject_id bigint, visit_id bigint, condition_concept_id bigint, condition_status_concept_id bigint, "
        "start_date date, end_date date"
    ),
    "procedures": _schema("subject_id bigint, visit_id bigint, procedure_concept_id bigint, procedure_date date"),
    "measurements": _schema(
        "subject_id bigint, visit_id bigint, measurement_concept_id bigint, measurement_date date, "
        "value_as_number double, unit_concept_id bigint, range_low double, range_high double"
    ),
}

# Reloading a table empties the tables whose rows point into it.
DEPENDANTS: dict[str, list[str]] = {
    "person": ["visit_occurrence", "condition_occurrence", "procedure_occurrence", "measurement"],
    "visit_occurrence": ["condition_occurrence", "procedure_occurrence", "measurement"],
}

# Intermediate shapes.
LOOKUP = _schema("source_concept_code string, source_concept_id bigint, target_concept_id bigint")
CONCEPT_SOURCE = _schema("source_code string, source_label string, vocabulary_id string")
VOCABULARY_DESCRIPTOR = _schema(
    "vocabulary_id string, vocabulary_name string, vocabulary_reference string, vocabulary_version string"
)

# ---------------------------------------------------------------- constants

# Ids at or above this value are local concepts created by the terminology loads.
LOCAL_CONCEPT_FLOOR = 2_000_000_000
# Validity window written on every terminology row this library creates.
VALID_START = _dt.date(2020, 1, 1)
VALID_END = _dt.date(2099, 12, 31)

# Placeholder that the sources write for an unknown date.
UNKNOWN_DATE = _dt.date(1900, 1, 1)

MAPS_TO = "Maps to"
# Name of the reverse edge written for each mapping.
DEFAULT_REVERSE_RELATIONSHIP = "Is mapped to"

# OMOP concept ids written as constants.
INPATIENT_VISIT = 9201
VISIT_FROM_EHR = 32818
TYPE_FROM_EHR = 32810

# Sex codes of the unit segments and the local gender codes they become.
SEX_CODES = {1: "GENDER:M", 2: "GENDER:F", 3: "GENDER:I"}

# A discharge mode code that means the patient died in hospital.
DEATH_DISCHARGE_MODE = "9"
