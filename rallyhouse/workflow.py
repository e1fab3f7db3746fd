"""A resumable job that runs ingestion, the star schema build and the report."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.rounds import LATE_CODES
from rallyhouse.metrics.report import REPORT_SCHEMA, REPORT_YEARS, build_yearly_report
from rallyhouse.plans.ingestion import ingest_files
from rallyhouse.plans.star import Star, build_star
from rallyhouse.plans.zone import zone_table
from rallyhouse.sources import storage
from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.sources.storage import join

log = logging.getLogger(__name__)

PHASES = ("ingest", "star", "report")


class Warehouse:
    """The job's input directory, tables and journal under a base path."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.inbox = join(base_path, "inbox")
        self.zone = zone_table(spark, join(base_path, "raw_zone"))
        self.star = Star(spark, join(base_path, "star"))
        self.report = ParquetTable(spark, join(base_path, "report"), REPORT_SCHEMA)
        self._journal = join(base_path, "journal")

    def last_entry(self, phase: str) -> dict[str, Any]:
        """Return the latest journal entry for `phase`, or an empty dict if there is none."""
        names = [
            name for name in self._entry_names() if name.endswith(f"-{phase}.json")
        ]
        return (
            storage.read_json_record(self.spark, join(self._journal, names[-1]))
            if names
            else {}
        )

    def add_entry(self, phase: str, **fields: Any) -> dict[str, Any]:
        """Append a numbered entry to the journal and return it."""
        entry = {"number": len(self._entry_names()) + 1, "phase": phase, **fields}
        name = f"{entry['number']:08d}-{phase}.json"
        storage.write_json_record(self.spark, join(self._journal, name), entry)
        return entry

    def _entry_names(self) -> list[str]:
        return storage.list_visible_names(self.spark, self._journal)


@dataclass(frozen=True)
class PhaseOutcome:
    """A phase's row counts from this run or, if it was `skipped`, from its last completed run."""

    phase: str
    skipped: bool
    report: dict[str, Any]


@dataclass(frozen=True)
class _Phase:
    name: str
    parameters: Any
    outputs: Sequence[ParquetTable]
    run: Callable[[], dict[str, Any]]


def run_workflow(
    spark: SparkSession,
    base_path: str,
    years: Sequence[int] = REPORT_YEARS,
    late_codes: Sequence[str] = LATE_CODES,
    stop_after: str = PHASES[-1],
    multi_line: bool = False,
) -> list[PhaseOutcome]:
    """Run the pipeline from the CSV files in `<base_path>/inbox` to the report table.

    A phase is skipped only if the journal shows it finished with the same parameters and the same
    upstream run, and its output tables are complete. New files, changed parameters or a partially
    written table therefore rerun that phase and all downstream phases.
    """
    warehouse = Warehouse(spark, base_path)
    outcomes, upstream_entry_number = [], None
    for phase in _build_phases(warehouse, years, late_codes, multi_line)[
        : PHASES.index(stop_after) + 1
    ]:
        finished_fields = {
            "status": "finished",
            "parameters": phase.parameters,
            "built_on": upstream_entry_number,
        }
        entry = warehouse.last_entry(phase.name)
        up_to_date = all(
            entry.get(key) == value for key, value in finished_fields.items()
        )
        skipped = up_to_date and all(table.is_complete() for table in phase.outputs)
        if not skipped:
            warehouse.add_entry(phase.name, status="started")
            entry = warehouse.add_entry(
                phase.name, **finished_fields, report=phase.run()
            )
        outcomes.append(PhaseOutcome(phase.name, skipped, entry["report"]))
        log.info("%s", outcomes[-1])
        upstream_entry_number = entry["number"]
    return outcomes


def _build_phases(
    warehouse: Warehouse,
    years: Sequence[int],
    late_codes: Sequence[str],
    multi_line: bool,
) -> list[_Phase]:
    spark = warehouse.spark
    zone = warehouse.zone
    star = warehouse.star
    if not storage.exists(spark, warehouse.inbox):
        raise FileNotFoundError(
            f"there is no folder of delivered files at {warehouse.inbox}"
        )

    def run_ingestion() -> dict[str, Any]:
        return asdict(
            ingest_files(spark, warehouse.inbox, zone.path, multi_line=multi_line)
        )

    def run_star_build() -> dict[str, Any]:
        return asdict(build_star(spark, zone.path, star.path, late_codes))

    def run_report() -> dict[str, Any]:
        return {
            "rows": warehouse.report.overwrite(
                build_yearly_report(spark, star.fact.path, years)
            )
        }

    return [
        _Phase(
            "ingest",
            [*_fingerprint(spark, warehouse.inbox), multi_line],
            [zone],
            run_ingestion,
        ),
        _Phase("star", list(late_codes), star.tables, run_star_build),
        _Phase("report", list(years), [warehouse.report], run_report),
    ]


def _fingerprint(spark: SparkSession, folder: str) -> list[int]:
    """Return the file count and a hash of paths, sizes and mtimes, without opening any file."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return list(files_df.agg(F.count("*"), metadata_hash).first())
