"""The whole transformation: terminology, then person and visit, then the three fact tables.

`run_pipeline` is a plain composition of the loads. Each load reads its inputs from the target tables as the
previous load committed them, so the lineage never grows across loads, and a run stopped midway can be rerun:
terminology and person loads skip what exists, and reload mode replaces the clinical tables.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.plans import clinical, extracts
from omoplift.plans import terminology as term
from omoplift.schemas import DEFAULT_REVERSE_RELATIONSHIP, TARGET_TABLES
from omoplift.session import ensure_checkpoint_dir, store_rows
from omoplift.sources.tables import Sources
from omoplift.sources.warehouse import Warehouse

# Steps of a full run, in order. The three fact loads only depend on person and visit.
ALL_STEPS = ("terminology", "person", "visit_occurrence", "condition_occurrence", "procedure_occurrence",
             "measurement")

_CLINICAL = {
    "person": clinical.load_person,
    "visit_occurrence": clinical.load_visit_occurrence,
    "condition_occurrence": clinical.load_condition_occurrence,
    "procedure_occurrence": clinical.load_procedure_occurrence,
    "measurement": clinical.load_measurement,
}


class PipelineRun:
    """What one run appended, per target table."""

    def __init__(self):
        self.appended: dict[str, list[DataFrame]] = {name: [] for name in TARGET_TABLES}
        self.terminology: dict | None = None

    def rows_written(self) -> dict[str, int]:
        return {name: sum(frame.count() for frame in frames) for name, frames in self.appended.items()}


def run_pipeline(sources: Sources, warehouse: Warehouse, steps=ALL_STEPS, truncate: bool = True,
                 terminology_steps=None, reverse: str = DEFAULT_REVERSE_RELATIONSHIP) -> PipelineRun:
    """Run the chosen steps in order; clinical steps reload when `truncate`, else append.

    `terminology_steps` narrows the terminology load (for example to the gender vocabulary only). The first failing
    step raises and later steps do not run. Stay bounds and the diagnoses of loaded visits are written once for all
    steps that read them.
    """
    run = PipelineRun()
    ensure_checkpoint_dir(warehouse.spark)

    @cache
    def bounds() -> DataFrame:
        return extracts.stay_bounds(sources.rss, sources.excluded_stays).checkpoint()

    @cache
    def diagnoses() -> DataFrame:
        return store_rows(clinical.diagnoses_with_visits(sources, warehouse.table("visit_occurrence"), bounds()))

    for step in steps:
        if step == "terminology":
            out = term.run_terminology(warehouse, sources, terminology_steps, reverse)
            run.terminology = out
            for table in ("concept", "vocabulary", "source_to_concept_map", "concept_relationship"):
                run.appended[table].append(out[table])
        elif step in _CLINICAL:
            shared = {}
            if step == "visit_occurrence":
                shared = {"bounds": bounds()}
                diagnoses.cache_clear()
            elif step in ("condition_occurrence", "procedure_occurrence"):
                shared = {"diagnoses": diagnoses()}
            run.appended[step].append(_CLINICAL[step](warehouse, sources, reload=truncate, **shared))
        else:
            raise ValueError(f"unknown step {step}")
    return run


def load_report(run: PipelineRun, spark) -> DataFrame:
    """Rows appended per target table by one run."""
    counts = run.rows_written()
    rows = [(name, counts[name]) for name in TARGET_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def row_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.row_counts(TARGET_TABLES).select("table_name", F.col("row_count").cast("long"))
